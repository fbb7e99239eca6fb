"""DuckDB SQL equivalents of the queries in ``steps``."""

from clickcast.plans import shared_sql as sql
from clickcast.schema import CATEGORICALS, NUMERICS, REQUIRED_FIELDS

REQUIRE_COLUMNS = f"SELECT {', '.join(REQUIRED_FIELDS)} FROM impressions"

CAST_NUMERICS = f"""
SELECT id, {", ".join(f"{sql.number(name)} AS {name}" for name in NUMERICS)} FROM impressions"""

FILL_CATEGORICALS = f"""
SELECT id, {", ".join(f"{sql.level(name)} AS {name}" for name in CATEGORICALS)} FROM impressions"""

DERIVE_LABEL = f"SELECT id, click, {sql.LABEL} AS label FROM impressions"

LABEL_DISTRIBUTION = (
    f"SELECT {sql.LABEL} AS label, count(*) AS n_rows FROM impressions GROUP BY 1"
)

CLASS_BALANCE = f"""
SELECT count(*) FILTER (label = 1) AS train_pos, count(*) FILTER (label = 0) AS train_neg,
    train_neg / greatest(train_pos, 1) AS ratio
FROM {sql.LABELLED_IMPRESSIONS} WHERE {sql.draw("split")} < 0.9"""

PARSE_HOUR = f"SELECT id, hour, {sql.HOUR_START} AS hour_start FROM impressions"

HOUR_OF_DAY = (
    f"SELECT id, hour, hour({sql.HOUR_START})::INT AS hour_of_day FROM impressions"
)

HOUR_OF_DAY_MOD = """
SELECT id, hour,
    CASE WHEN regexp_full_match(hour, ' *[0-9]{1,18} *') THEN right(trim(hour), 2)::INT END
        AS hour_mod
FROM impressions"""

DAY_OF_WEEK = f"""
SELECT id, hour, (dayofweek({sql.HOUR_START}) + 1)::INT AS day_of_week FROM impressions"""

DAY_OF_WEEK_ISO = f"""
SELECT id, hour, isodow({sql.HOUR_START})::INT AS day_of_week_iso FROM impressions"""

ENSURE_ROW_ID = "SELECT id FROM scoring_impressions"

VECTORIZE_SCORING_INPUT = sql.build_vector_query("scoring_impressions", 262144)

SCORE_ROWS = f"""
WITH {sql.LATEST_SCORES_CTES}
SELECT id, model_id, margin, score AS probability, (score > 0.5)::INT AS prediction FROM scores"""

POSITIVE_PROBABILITY = f"""
WITH {sql.LATEST_SCORES_CTES} SELECT id, margin, score AS probability FROM scores"""

SUBMISSION_PROJECTION = (
    f"WITH {sql.LATEST_SCORES_CTES} SELECT id, score AS click FROM scores"
)

FILTER_RUNS_BY_TAG = f"SELECT run_id, name, tags FROM {sql.SWEEP_RUNS}"

FLATTEN_RUNS = f"SELECT * FROM {sql.flatten_runs('trial_runs')}"

RANK_RUNS = sql.rank_runs("trial_runs")
