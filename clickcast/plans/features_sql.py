"""DuckDB SQL equivalents of the queries in ``features``."""

from clickcast.plans import shared_sql as sql

_TRAINING_LOG = sql.with_null_time_features("impressions")

PREPARE_FEATURES = (
    f"SELECT id, {sql.LABEL} AS label, {sql.PREPARED_INPUTS} FROM {_TRAINING_LOG}"
)

CONFORM_SCORING_INPUT = f"SELECT id, {sql.PREPARED_INPUTS} FROM scoring_impressions"

SAMPLE_IMPRESSIONS = f"SELECT * FROM impressions WHERE {sql.draw('sample')} < 0.05"

TRAIN_VALIDATION_SPLIT = f"""
SELECT id, click, received_at,
    CASE WHEN {sql.draw("split")} >= 0.9 THEN 'validation' ELSE 'train' END AS split
FROM impressions"""

CLASS_WEIGHTS = f"""
SELECT id, label, CASE WHEN label = 1 THEN train_neg / train_pos ELSE 1 END AS weight,
    train_pos, train_neg
FROM (
    SELECT id, label, count(*) FILTER (label = 1) OVER () AS train_pos,
        count(*) FILTER (label = 0) OVER () AS train_neg
    FROM {sql.LABELLED_IMPRESSIONS} WHERE {sql.draw("split")} < 0.9)"""

HASH_FEATURES = f"""
WITH {sql.build_entry_ctes(_TRAINING_LOG, sql.stub_model_with_bins(65536))}
SELECT id, list(slot ORDER BY slot) AS slots, list(total ORDER BY slot) AS slot_values
FROM (SELECT row_no, slot, sum(value) AS total FROM entries WHERE slot < 65536 GROUP BY ALL)
JOIN source USING (row_no) GROUP BY row_no, id"""

ASSEMBLE_FEATURES = sql.build_vector_query(_TRAINING_LOG, 262144)

SLOT_STATISTICS = f"""
WITH {sql.build_entry_ctes(_TRAINING_LOG, sql.stub_model_with_bins(262144))},
cells AS (
    SELECT slot, sum(value) AS x, (SELECT count(*) FROM impressions) AS n,
        sum(x) OVER (PARTITION BY slot) / (SELECT count(*) FROM impressions) AS mean_value
    FROM entries WHERE value <> 0 GROUP BY row_no, slot)
SELECT slot, count(*) AS n_nonzero, mean_value,
    if(n_nonzero = n AND min(x) = max(x), 0,
        sqrt((sum((x - mean_value) ** 2) + (n - n_nonzero) * mean_value ** 2) / n)) AS std_value,
    least(min(x), CASE WHEN n_nonzero < n THEN 0 END) AS min_value,
    greatest(max(x), CASE WHEN n_nonzero < n THEN 0 END) AS max_value
FROM cells GROUP BY slot, n, mean_value"""

HASH_COLLISIONS = f"""
WITH {sql.LEVEL_TOKENS_CTES},
slots AS (
    SELECT hash_bins, {sql.slot("hash_bins")} AS slot, count(*) AS k, sum(n_rows) AS uses
    FROM tokens JOIN hashes USING (token),
        (VALUES (65536), (131072), (262144), (524288)) sizes(hash_bins)
    GROUP BY ALL)
SELECT hash_bins, sum(k)::BIGINT AS n_tokens, count(*) AS used_slots,
    count(*) FILTER (k > 1) AS shared_slots, sum(if(k > 1, k, 0))::BIGINT AS colliding_tokens,
    max(k) AS max_tokens, sum(if(k > 1, uses, 0)) / sum(uses) AS colliding_share
FROM slots GROUP BY hash_bins"""
