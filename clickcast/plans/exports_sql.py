"""DuckDB SQL equivalents of the queries in ``exports``."""

from clickcast.plans import shared_sql as sql

PARQUET_SINK = f"SELECT *, {sql.HOUR_START}::DATE AS day FROM impressions"

SUBMISSION_SINK = f"SELECT id, click, run_id FROM {sql.PREDICTIONS}"

LEADERBOARD_SINK = sql.rank_runs(sql.SWEEP_RUNS)

RUN_LOG_SINK = "SELECT sweep_id, count(*) AS n_runs FROM trial_runs GROUP BY sweep_id"

RUN_LOG_SCAN = f"SELECT * FROM {sql.flatten_runs('trial_runs')}"

MODEL_SAVE = sql.MODEL_DESCRIPTIONS

MODEL_LOAD = f"WITH {sql.LATEST_SCORES_CTES} SELECT id, score AS click FROM scores"
