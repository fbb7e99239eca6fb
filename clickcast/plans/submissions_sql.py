"""DuckDB SQL equivalents of the queries in ``submissions``."""

from clickcast.plans import shared_sql as sql

_EXPECTED_IDS_CTE = (
    "expected AS (SELECT DISTINCT id FROM scoring_impressions WHERE id IS NOT NULL)"
)

CHECK_SUBMISSIONS = f"""
WITH {_EXPECTED_IDS_CTE},
marked AS (
    SELECT *, coalesce(id IN (FROM expected), false) AS known,
        count(*) OVER (PARTITION BY run_id, id) AS copies
    FROM submissions)
SELECT *, missing_ids + unknown_rows + repeated_ids + bad_clicks = 0 AS passed
FROM (
    SELECT run_id, count(*) AS n_rows,
        (SELECT count(*) FROM expected) - count(DISTINCT id) FILTER (known) AS missing_ids,
        count(*) FILTER (NOT known) AS unknown_rows,
        count(DISTINCT id) FILTER (copies > 1) AS repeated_ids,
        count(*) FILTER ({sql.is_probability("click")} IS NOT TRUE) AS bad_clicks
    FROM marked GROUP BY run_id)"""

BLEND_SUBMISSIONS = f"""
WITH {_EXPECTED_IDS_CTE}
SELECT id, avg(click) AS click, count(run_id) AS n_runs
FROM expected LEFT JOIN {sql.PREDICTIONS} USING (id) GROUP BY id"""

PUBLISH_BEST_SUBMISSION = f"""
SELECT * FROM {sql.PREDICTIONS}
WHERE run_id = (
    SELECT run_id FROM {sql.flatten_runs(sql.SWEEP_RUNS)} SEMI JOIN {sql.PREDICTIONS} USING (run_id)
    ORDER BY {sql.RANKING_ORDER} LIMIT 1)"""

GRADE_SUBMISSIONS = f"""
WITH {_EXPECTED_IDS_CTE},
judged AS (
    SELECT *, (id IN (SELECT id FROM click_reports))::INT AS label
    FROM {sql.PREDICTIONS} JOIN expected USING (id))
SELECT run_id, positives, negatives, auc AS test_auc, log_loss, {sql.REPORTED_AUC} AS val_auc
FROM {sql.auc("judged", "run_id", "click", f"{sql.log_loss('click')} AS log_loss")}
LEFT JOIN trial_runs USING (run_id)"""
