"""DuckDB reference SQL for the queries in ``evaluation``."""

from clickcast.plans import shared_sql as sql

ROC_AUC = f"""
SELECT run_id, coalesce(positives, 0) AS positives, coalesce(negatives, 0) AS negatives,
    n_rows - coalesce(positives + negatives, 0) AS skipped, auc
FROM (SELECT run_id, count(*) AS n_rows FROM holdout_scores GROUP BY run_id)
LEFT JOIN {sql.auc(sql.VALID_SCORES, "run_id", "probability")} USING (run_id)"""

AUC_BY_SITE = f"""
WITH sites AS (
    SELECT id, first(site ORDER BY received_at DESC, site) AS site_id
    FROM (SELECT *, {sql.level("site_id")} AS site FROM impressions) GROUP BY id),
placed AS (FROM {sql.VALID_SCORES} LEFT JOIN sites USING (id))
SELECT * FROM {sql.auc("placed", "run_id, site_id", "probability")}"""

COMPARE_RUNS_AUC = f"""
WITH per_id AS (
    SELECT run_id, id, max(probability) AS p, max(label) AS label
    FROM {sql.VALID_SCORES} GROUP BY ALL),
baseline AS (SELECT run_id FROM per_id GROUP BY run_id ORDER BY count(*) DESC, run_id LIMIT 1),
sides AS (
    SELECT o.run_id, b.run_id AS baseline_run_id, id, b.label,
        unnest([1, -1]) AS side, unnest([o.p, b.p]) AS p
    FROM per_id o JOIN (FROM per_id SEMI JOIN baseline USING (run_id)) b USING (id)
    WHERE o.run_id <> b.run_id),
ranks AS (
    SELECT *,
        rank() OVER (PARTITION BY run_id, side ORDER BY p)
            - rank() OVER (PARTITION BY run_id, side, label ORDER BY p) AS others_below,
        count(*) OVER (PARTITION BY run_id, side, p)
            - count(*) OVER (PARTITION BY run_id, side, p, label) AS others_tied,
        count(*) OVER (PARTITION BY run_id, side)
            - count(*) OVER (PARTITION BY run_id, side, label) AS others
    FROM sides),
placements AS (
    SELECT run_id, baseline_run_id, id, label, sum(side * share) AS difference,
        max(share) FILTER (side = 1) AS own, max(share) FILTER (side = -1) AS base
    FROM (
        SELECT *, abs(1 - label - (others_below + others_tied / 2) / nullif(others, 0)) AS share
        FROM ranks)
    GROUP BY ALL)
SELECT * REPLACE (if(std_error < 1e-12, 0, std_error) AS std_error)
FROM (
    SELECT run_id, baseline_run_id, {sql.CLASS_COUNTS},
        avg(own) FILTER (label = 1) AS auc, avg(base) FILTER (label = 1) AS baseline_auc,
        sqrt(var_samp(difference) FILTER (label = 1) / positives
            + var_samp(difference) FILTER (label = 0) / negatives) AS std_error
    FROM placements GROUP BY run_id, baseline_run_id)
WHERE positives >= 2 AND negatives >= 2"""

ROC_PR_CURVE = f"""
SELECT DISTINCT run_id, threshold, true_pos, false_pos, true_pos / nullif(positives, 0) AS tpr,
    false_pos / nullif(negatives, 0) AS fpr, true_pos / (true_pos + false_pos) AS precision
FROM (
    SELECT run_id, probability AS threshold,
        count(*) FILTER (label = 1) OVER (run ORDER BY probability DESC) AS true_pos,
        count(*) FILTER (label = 0) OVER (run ORDER BY probability DESC) AS false_pos,
        count(*) FILTER (label = 1) OVER run AS positives,
        count(*) FILTER (label = 0) OVER run AS negatives
    FROM {sql.VALID_SCORES} WINDOW run AS (PARTITION BY run_id))"""

GAINS_BY_DECILE = f"""
SELECT run_id, decile, count(*) AS n_rows, sum(label)::BIGINT AS clicks,
    min(probability) AS min_probability, avg(label) / (all_clicks / all_rows) AS lift,
    sum(clicks) OVER (PARTITION BY run_id ORDER BY decile) / all_clicks AS gain
FROM (
    SELECT *, count(*) OVER run AS all_rows, nullif(sum(label) OVER run, 0) AS all_clicks,
        (1 + 10 * (rank() OVER (run ORDER BY probability DESC) - 1) // all_rows)::INT AS decile
    FROM {sql.VALID_SCORES} WINDOW run AS (PARTITION BY run_id))
GROUP BY run_id, decile, all_rows, all_clicks"""

CONFUSION_BY_THRESHOLD = f"""
SELECT run_id, threshold_pct,
    count(*) FILTER (predicted AND label = 1) AS tp,
    count(*) FILTER (predicted AND label = 0) AS fp,
    count(*) FILTER (NOT predicted AND label = 1) AS fn,
    count(*) FILTER (NOT predicted AND label = 0) AS tn,
    tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM (
    SELECT *, probability > threshold_pct / 100 AS predicted
    FROM {sql.VALID_SCORES}, (SELECT unnest(range(10, 100, 10))::INT AS threshold_pct))
GROUP BY run_id, threshold_pct"""

PROBABILITY_LOSSES = f"""
SELECT run_id, count(*) AS n_rows, avg(label) AS click_rate, avg(probability) AS mean_probability,
    {sql.log_loss("probability")} AS log_loss, avg((probability - label) ** 2) AS brier,
    CASE WHEN click_rate NOT IN (0, 1)
        THEN -log_loss / (click_rate * ln(click_rate) + (1 - click_rate) * ln(1 - click_rate))
    END AS normalized_entropy
FROM {sql.VALID_SCORES} GROUP BY run_id"""

CALIBRATION_TABLE = f"""
SELECT run_id, least(floor(probability * 10), 9)::INT AS band, count(*) AS n_rows,
    sum(label)::BIGINT AS clicks, avg(probability) AS mean_probability, avg(label) AS click_rate,
    n_rows / sum(n_rows) OVER (PARTITION BY run_id) AS share
FROM {sql.VALID_SCORES} GROUP BY run_id, band"""
