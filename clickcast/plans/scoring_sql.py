"""DuckDB SQL equivalents of the queries in ``scoring``."""

from clickcast.plans import shared_sql as sql
from clickcast.schema import CATEGORICALS

BATCH_INFERENCE = f"WITH {sql.LATEST_SCORES_CTES} SELECT id, score AS click FROM scores"

_ALL_SCORES_CTES = sql.build_score_ctes("scoring_impressions", sql.ALL_MODELS)

SCORE_WITH_ALL_MODELS = f"""
WITH {_ALL_SCORES_CTES}
SELECT id, model_id, margin, score AS probability, (score > 0.5)::INT AS prediction FROM scores"""

BACKFILL_SCORES = f"""
WITH {_ALL_SCORES_CTES}
SELECT id, received_at, received_at::DATE AS day, model_id, score AS click
FROM source LEFT JOIN (
    SELECT row_no, model_id, score FROM scores WHERE saved_at <= received_at
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY saved_at DESC, model_id DESC) = 1
) USING (row_no)"""

MODEL_SAVE_LOAD = f"""
WITH {_ALL_SCORES_CTES}
SELECT * FROM ({sql.MODEL_DESCRIPTIONS})
LEFT JOIN (SELECT model_id, avg(score) AS mean_score FROM scores GROUP BY ALL) USING (model_id)"""

_METRIC_AGGS = (f"{sql.log_loss('score')} AS log_loss", "avg(score) AS mean_score")

EVALUATE_SAVED_MODELS = f"""
WITH {sql.build_score_ctes(sql.with_null_time_features(sql.LABELLED_IMPRESSIONS), sql.ALL_MODELS)}
SELECT model_id, coalesce(positives, 0) AS positives, coalesce(negatives, 0) AS negatives,
    auc, log_loss, mean_score
FROM saved_models LEFT JOIN {sql.auc("scores", "model_id", "margin", *_METRIC_AGGS)} USING (model_id)"""

EXPECTED_CLICKS_BY_SITE = f"""
WITH {sql.LATEST_SCORES_CTES}
SELECT {sql.level("site_id")} AS site_id, count(*) AS n_rows, avg(score) AS mean_score,
    sum(rate) AS expected_clicks, avg(rate) AS expected_rate
FROM (SELECT *, score / (score + (1 - score) * train_neg / train_pos) AS rate FROM scores)
GROUP BY 1"""

EXPLAIN_SCORES = f"""
WITH {sql.LATEST_SCORES_CTES}
SELECT id,
    row_number() OVER (PARTITION BY row_no ORDER BY abs(contribution) DESC, column_name)::INT
        AS place,
    column_name, contribution
FROM terms JOIN source USING (row_no) QUALIFY place <= 3"""

TOP_WEIGHTED_LEVELS = f"""
WITH {sql.LEVEL_TOKENS_CTES}
SELECT column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY abs(weight) DESC, level)::INT AS place,
    level, slot, weight, n_rows, count(*) OVER (PARTITION BY slot) AS slot_tokens
FROM (
    SELECT *, {sql.slot("hash_bins")} AS slot
    FROM tokens JOIN hashes USING (token), {sql.LATEST_MODEL})
JOIN model_weights USING (model_id, slot) WHERE weight <> 0 QUALIFY place <= 20"""

SCORING_MISMATCH_AUDIT = f"""
WITH {sql.LATEST_SCORES_CTES},
codes AS (SELECT unnest(['c1', 'banner_pos', 'device_type', 'device_conn_type']) AS token),
code_weights AS (
    WITH {sql.build_hash_ctes("codes")}
    SELECT token AS column_name, coalesce(weight, 0) AS code_weight
    FROM (SELECT *, {sql.slot("hash_bins")} AS slot FROM hashes, models)
    LEFT JOIN model_weights USING (model_id, slot)),
varied AS (
    SELECT variant, row_no, score, 1 / (1 + exp(-intercept - sum(CASE
        WHEN variant IN ('numeric_codes', 'all') AND code_weight IS NOT NULL
            THEN code_weight * {sql.number("raw")}
        WHEN variant IN ('monday_first', 'all') AND column_name = 'day_of_week'
            THEN weight * coalesce(day_of_week, isodow({sql.HOUR_START}))
        WHEN variant IN ('no_fill', 'all') AND raw = '' THEN 0
        ELSE contribution END ORDER BY slot))) AS other
    FROM terms JOIN scores USING (row_no)
    LEFT JOIN code_weights USING (column_name)
    LEFT JOIN (
        SELECT row_no, column_name, coalesce(value, '') AS raw
        FROM {sql.unpivot("source", CATEGORICALS)}) USING (row_no, column_name),
    (VALUES ('numeric_codes'), ('monday_first'), ('no_fill'), ('all')) variants(variant)
    GROUP BY variant, row_no, score, intercept)
SELECT variant, count(*) AS n_rows, avg(abs(other - score)) AS mean_shift,
    max(abs(other - score)) AS max_shift,
    count(*) FILTER ((other > 0.5) <> (score > 0.5)) AS flipped_rows
FROM varied GROUP BY variant"""
