"""DuckDB SQL that reproduces the final output tables of the queries in ``streams``."""

from clickcast.plans import shared_sql as sql

STREAM_STAGE_IMPRESSIONS = f"""
SELECT DISTINCT * EXCLUDE (received_at), {sql.HOUR_START}::DATE AS day FROM impressions"""

STREAM_HOURLY_BALANCE = f"""
SELECT {sql.HOUR_START} AS hour_start, {sql.CLASS_COUNTS},
    count(*) - positives - negatives AS unlabelled,
    positives / nullif(positives + negatives, 0) AS ctr,
    negatives / greatest(positives, 1) AS balance_ratio
FROM (SELECT hour, {sql.LABEL} AS label FROM impressions) GROUP BY 1"""

STREAM_SCORE_IMPRESSIONS = f"""
WITH {sql.LATEST_SCORES_CTES} SELECT id, received_at, model_id, score AS click FROM scores"""

STREAM_LIVE_ACCURACY = f"""
WITH {sql.LATEST_SCORES_CTES}
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS n_rows,
    sum(clicked)::BIGINT AS clicks, avg(score) AS mean_score, avg((score - clicked) ** 2) AS brier
FROM (
    SELECT received_at, score, EXISTS (
        FROM click_reports r WHERE r.id = s.id AND r.received_at
            BETWEEN s.received_at - INTERVAL 24 HOURS AND s.received_at + INTERVAL 24 HOURS
    )::INT AS clicked
    FROM scores s)
GROUP BY 1"""

STREAM_UNSEEN_LEVELS = f"""
SELECT date_trunc('hour', received_at) AS hour_start, column_name, count(*) AS n_rows,
    count(*) FILTER (seen IS NULL) AS unseen_rows,
    count(DISTINCT level) FILTER (seen IS NULL) AS unseen_levels
FROM {sql.unpivot_categoricals("scoring_impressions")}
LEFT JOIN (SELECT DISTINCT column_name, level, true AS seen FROM {sql.unpivot_categoricals("impressions")})
    USING (column_name, level)
GROUP BY 1, 2"""

STREAM_LEADERBOARD = f"""
SELECT row_number() OVER (ORDER BY {sql.RANKING_ORDER}) AS rank, run_id, name, val_auc, step
FROM (
    SELECT *, if(step IS NULL, {sql.REPORTED_AUC}, {sql.finite_or_null("metric_value")}) AS val_auc
    FROM {sql.SWEEP_RUNS} LEFT JOIN (
        FROM metric_logs WHERE metric = 'val_auc'
        QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY step DESC) = 1
    ) USING (run_id))
QUALIFY rank <= 10"""
