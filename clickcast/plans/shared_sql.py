"""DuckDB expressions, subqueries and CTEs shared by the SQL query modules."""

from clickcast.schema import CATEGORICALS, NUMERICS, TIME_FEATURES, HYPERPARAMETER_KEYS


def number(expr: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    cast_expr = f"TRY_CAST(trim({expr}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {finite_or_null(cast_expr)} END"


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def level(expr: str) -> str:
    return f"coalesce(nullif({expr}, ''), 'missing')"


def draw(salt: str) -> str:
    return f"('0x' || left(md5('{salt}:42:' || id), 8))::BIGINT / 4294967296.0::DOUBLE"


def is_probability(expr: str) -> str:
    """Build a predicate that checks whether ``expr`` is in [0, 1].

    NaN is excluded explicitly because DuckDB skips range checks that file statistics satisfy.
    """
    return f"({expr} BETWEEN 0 AND 1 AND NOT isnan({expr}))"


def unpivot(table: str, columns: tuple[str, ...]) -> str:
    """Unpivot ``columns`` into ``(column_name, value)`` rows, keeping the original columns."""
    structs = ", ".join(
        f"{{'column_name': '{name}', 'value': {name}}}" for name in columns
    )
    return f"(SELECT *, unnest([{structs}], recursive := true) FROM {table})"


def unpivot_categoricals(table: str) -> str:
    return f"(SELECT *, {level('value')} AS level FROM {unpivot(table, CATEGORICALS)})"


def log_loss(probability: str, label: str = "label") -> str:
    likelihood = f"CASE WHEN {label} = 1 THEN {probability} ELSE 1 - {probability} END"
    return f"avg(-ln(greatest({likelihood}, 1e-15)))"


def auc(table: str, group_by: str, score: str, *extra_aggs: str) -> str:
    """Build a subquery for class counts and AUC per group, using the Mann-Whitney U statistic."""
    return f"""(
        SELECT {group_by}, {CLASS_COUNTS}, {"".join(f"{agg}, " for agg in extra_aggs)}
            (sum(mid_rank) FILTER (label = 1) - positives * (positives + 1) / 2)
                / nullif(positives * negatives, 0) AS auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY {score})
                + (count(*) OVER (PARTITION BY {group_by}, {score}) - 1) / 2 AS mid_rank
            FROM {table})
        GROUP BY {group_by})"""


HOUR_START = """CASE WHEN regexp_full_match(lpad(hour, 10, '0'), '[0-9]{8}([01][0-9]|2[0-3])')
    THEN try_strptime(regexp_replace(lpad(hour, 10, '0'), '^00', '20'), '%Y%m%d%H') END"""
LABEL = number("click")
CLASS_COUNTS = (
    "count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives"
)
REPORTED_AUC = finite_or_null("summary['val_auc']")
RANKING_ORDER = "val_auc DESC NULLS LAST, created_at, run_id"

LABELLED_IMPRESSIONS = (
    f"(SELECT *, {LABEL}::INT AS label FROM impressions WHERE {LABEL} IN (0, 1))"
)
VALID_SCORES = (
    f"(FROM holdout_scores WHERE label IN (0, 1) AND {is_probability('probability')})"
)
SWEEP_RUNS = "(FROM trial_runs WHERE list_contains(tags, 'sweep'))"
PREDICTIONS = f"""(
    SELECT id, run_id, max(click) AS click FROM submissions
    WHERE id IS NOT NULL AND {is_probability("click")} GROUP BY ALL)"""


def flatten_runs(table: str) -> str:
    hyperparameters = ", ".join(
        f"config['{key}'] AS {name}" for name, key in HYPERPARAMETER_KEYS.items()
    )
    return f"(SELECT run_id, name, {REPORTED_AUC} AS val_auc, {hyperparameters}, created_at FROM {table})"


def rank_runs(table: str) -> str:
    return f"SELECT row_number() OVER (ORDER BY {RANKING_ORDER}) AS rank, * FROM {flatten_runs(table)}"


def with_null_time_features(table: str) -> str:
    return (
        f"(SELECT *, NULL::INT AS hour_of_day, NULL::INT AS day_of_week FROM {table})"
    )


PREPARED_INPUTS = ", ".join(
    [
        *(f"{level(name)} AS {name}" for name in CATEGORICALS),
        *(f"{number(name)} AS {name}" for name in NUMERICS),
        f"coalesce(hour_of_day, hour({HOUR_START}))::INT AS hour_of_day",
        f"coalesce(day_of_week, dayofweek({HOUR_START}) + 1)::INT AS day_of_week",
    ]
)


def _multiply_uint32(expr: str, factor: int) -> str:
    return f"(({expr}) * {factor}::HUGEINT % {2**32})"


def _rotate_left_uint32(expr: str, bits: int) -> str:
    return f"({_multiply_uint32(expr, 2**bits)} + ({expr}) // {2 ** (32 - bits)})"


def build_hash_ctes(tokens_table: str) -> str:
    """Build CTEs ending in ``hashes(token, hash)``, with each token's signed MurmurHash3 (seed 42)."""
    block_hex = " || ".join(
        f"substr(digits, 8 * i + {offset}, 2)" for offset in (7, 5, 3, 1)
    )
    return f"""
    words AS (
        SELECT token, strlen(token) AS n, hex(encode(token)) || '00000000' AS digits,
            [{_multiply_uint32(f"('0x' || {block_hex})::BIGINT", 0xCC9E2D51)} FOR i IN range(n // 4 + 1)] AS raw,
            [{_multiply_uint32(_rotate_left_uint32("k", 15), 0x1B873593)} FOR k IN raw] AS mixed
        FROM (SELECT DISTINCT token FROM {tokens_table})),
    folded AS MATERIALIZED (
        SELECT token, xor(xor(mixed[-1], n), list_reduce(
            list_prepend(42::HUGEINT, mixed[:n // 4]),
            lambda h, k: ({_rotate_left_uint32("xor(h, k)", 13)} * 5 + {0xE6546B64}) % {2**32})) AS a
        FROM words),
    hashes AS (
        SELECT token, {_multiply_uint32("xor(a, a >> 16)", 0x85EBCA6B)} AS b,
            {_multiply_uint32("xor(b, b >> 13)", 0xC2B2AE35)} AS c,
            ((xor(c, c >> 16) + {2**31}) % {2**32} - {2**31})::BIGINT AS hash
        FROM folded)"""


def slot(hash_bins: str | int) -> str:
    return f"((hash % {hash_bins} + {hash_bins}) % {hash_bins})::INT"


def build_entry_ctes(table: str, models_query: str) -> str:
    """Build CTEs ending in ``entries``, with each feature's slot and value per row and model."""
    numeric_features = (*NUMERICS, *TIME_FEATURES)
    return f"""
    source AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM {table}),
    inputs AS MATERIALIZED (SELECT row_no, {PREPARED_INPUTS} FROM source),
    tokens AS (
        SELECT row_no, column_name, column_name || '=' || value AS token
        FROM {unpivot("inputs", CATEGORICALS)}),
    {build_hash_ctes("tokens")},
    models AS {models_query},
    entries AS (
        SELECT row_no, model_id, column_name, {slot("hash_bins")} AS slot, 1::DOUBLE AS value
        FROM tokens JOIN hashes USING (token), models
        UNION ALL
        SELECT row_no, model_id, column_name,
            hash_bins + list_position({list(numeric_features)}, column_name) - 1, value
        FROM {unpivot("inputs", numeric_features)}, models)"""


def build_score_ctes(table: str, models_query: str) -> str:
    """Build CTEs ending in ``scores``, with each model's margin and score for every row."""
    return f"""
    {build_entry_ctes(table, models_query)},
    terms AS (
        SELECT *, coalesce(weight * value, 0) AS contribution
        FROM entries LEFT JOIN model_weights USING (model_id, slot)),
    scores AS (
        SELECT source.*, models.*, intercept + total AS margin, 1 / (1 + exp(-margin)) AS score
        FROM (
            SELECT row_no, model_id, sum(contribution ORDER BY slot) AS total
            FROM terms GROUP BY ALL)
        JOIN source USING (row_no) JOIN models USING (model_id))"""


def stub_model_with_bins(hash_bins: int) -> str:
    return f"(SELECT 0 AS model_id, {hash_bins} AS hash_bins)"


def build_vector_query(table: str, hash_bins: int) -> str:
    return f"""
    WITH {build_entry_ctes(table, stub_model_with_bins(hash_bins))}
    SELECT id, {hash_bins + 10} AS vector_size,
        list(slot ORDER BY slot) FILTER (total <> 0) AS slots,
        list(total ORDER BY slot) FILTER (total <> 0) AS slot_values,
        (count(*) FILTER (total IS NULL))::INT AS n_filled
    FROM (SELECT row_no, slot, sum(value) AS total FROM entries GROUP BY ALL)
    JOIN source USING (row_no) GROUP BY row_no, id"""


ALL_MODELS = "(FROM saved_models)"
LATEST_MODEL = "(FROM saved_models ORDER BY saved_at DESC, model_id DESC LIMIT 1)"
LATEST_SCORES_CTES = build_score_ctes("scoring_impressions", LATEST_MODEL)
LEVEL_TOKENS_CTES = f"""
    tokens AS (
        SELECT column_name, level, column_name || '=' || level AS token, count(*) AS n_rows
        FROM {unpivot_categoricals("impressions")} GROUP BY ALL),
    {build_hash_ctes("tokens")}"""
MODEL_DESCRIPTIONS = """
    SELECT m.model_id, hash_bins, intercept, reg_param, elastic_net_param, max_iter,
        count(weight) AS n_weights, coalesce(sum(abs(weight)), 0) AS weight_norm
    FROM saved_models m LEFT JOIN model_weights w
        ON w.model_id = m.model_id AND slot BETWEEN 0 AND hash_bins + 9 AND weight <> 0
    GROUP BY ALL"""
