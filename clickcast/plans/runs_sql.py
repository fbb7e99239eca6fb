"""DuckDB SQL equivalents of the queries in ``runs``."""

from clickcast.plans import shared_sql as sql
from clickcast.schema import HYPERPARAMETER_KEYS

BUILD_LEADERBOARD = sql.rank_runs(sql.SWEEP_RUNS)

TOP_RUNS = f"{BUILD_LEADERBOARD} QUALIFY rank <= 10"

SWEEP_PROGRESS = f"""
WITH trials AS (
    SELECT run_id, sweep_id, row_number() OVER so_far AS trial_no, {sql.REPORTED_AUC} AS val_auc,
        max(val_auc) OVER so_far AS best_auc
    FROM trial_runs WHERE sweep_id IS NOT NULL
    WINDOW so_far AS (PARTITION BY sweep_id ORDER BY created_at, run_id))
SELECT *,
    CASE WHEN best_auc IS NOT NULL
        THEN first(run_id) OVER (PARTITION BY sweep_id, best_auc ORDER BY trial_no)
    END AS best_run_id,
    best_run_id IS NOT DISTINCT FROM run_id AS improved
FROM trials"""

SWEEP_PARAMETER_EFFECTS = f"""
SELECT parameter,
    if(parameter IN ('regParam', 'elasticNetParam'), floor(10 * config[parameter]) / 10,
        config[parameter]) AS bucket,
    count(*) AS n_runs, count(auc) AS n_scored, avg(auc) AS mean_auc, median(auc) AS median_auc,
    max(auc) AS best_auc
FROM (
    SELECT config, {sql.REPORTED_AUC} AS auc, unnest({list(HYPERPARAMETER_KEYS.values())}) AS parameter
    FROM {sql.SWEEP_RUNS})
WHERE isfinite(config[parameter]) GROUP BY parameter, bucket"""


def _select_map_entries(map_column: str) -> str:
    return f"""
    SELECT run_id, '{map_column}' AS section, unnest(map_keys({map_column})) AS entry,
        unnest(map_values({map_column})) AS value
    FROM trial_runs"""


RUN_LOG_WRITE_READ = f"""
SELECT run_id, section, entry, {sql.finite_or_null("value")} AS entry_value,
    name, sweep_id, tags, created_at
FROM trial_runs LEFT JOIN ({_select_map_entries("config")} UNION ALL {_select_map_entries("summary")}) USING (run_id)"""

MERGE_RUN_METRICS = f"""
SELECT run_id, metric, {sql.finite_or_null("if(step IS NULL, value, metric_value)")} AS metric_value, step,
    CASE WHEN step IS NULL THEN 'kept' WHEN section IS NULL THEN 'inserted' ELSE 'updated' END
        AS action
FROM (SELECT *, entry AS metric FROM ({_select_map_entries("summary")}))
FULL JOIN (
    FROM metric_logs QUALIFY row_number() OVER (PARTITION BY run_id, metric ORDER BY step DESC) = 1
) USING (run_id, metric)"""
