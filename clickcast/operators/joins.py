"""Skew-aware joins between a large table and a lookup table with one row per join key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 64 * 2**20
_ROW_OVERHEAD_BYTES = 200

# A key is hot if it would fill half an average shuffle partition and has at least this many rows.
MIN_HOT_ROWS = 1000

# Sketch counters per potential hot key. Spark limits the sketch to one million counters.
_COUNTERS_PER_KEY = 8
_MAX_HOT_KEYS = 10**6 // _COUNTERS_PER_KEY

_SALT_COL = "_salt"


def find_hot_key_hashes(rows: DataFrame, key_cols: Sequence[str]) -> list[int]:
    """Return the hashes of the hot keys, found in one pass with a fixed-size top-k sketch."""
    k = min(2 * _get_shuffle_partitions(rows), _MAX_HOT_KEYS)
    sketch = F.expr(f"approx_top_k(key, {k}, {_COUNTERS_PER_KEY * k})")
    n_rows, top_keys = (
        rows.select(F.xxhash64(*key_cols).alias("key"))
        .agg(F.count("*"), sketch)
        .first()
    )
    return [key for key, count in top_keys if count >= max(n_rows / k, MIN_HOT_ROWS)]


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Perform a left, inner or semi join, salting hot keys to spread their rows across tasks.

    Only lookup rows with hot keys are replicated. The choice of hot keys never affects the
    result, so if ``rows`` is expensive to compute, they can be detected on a cheaper ``probe``
    with the same skew instead.
    """
    hot_hashes = find_hot_key_hashes(rows if probe is None else probe, join_keys)
    if not hot_hashes:
        return rows.join(lookup, list(join_keys), how)
    n_salts = F.when(
        F.xxhash64(*join_keys).isin(hot_hashes), _get_shuffle_partitions(rows)
    ).otherwise(1)
    # Salting by input partition id also spreads identical rows and is stable across task retries.
    salted = rows.withColumn(_SALT_COL, F.spark_partition_id() % n_salts)
    replicated_lookup = lookup.withColumn(
        _SALT_COL, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated_lookup, [*join_keys, _SALT_COL], how).drop(_SALT_COL)


def size_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    text_bytes: Column,
    how: str = "left",
) -> DataFrame:
    """Broadcast a small lookup to avoid shuffling ``rows``; otherwise fall back to a salted join.

    The lookup is read twice, so it should be cached or materialized. ``text_bytes`` is the size
    of the variable-length part of a lookup row.
    """
    estimated_bytes = (
        lookup.agg(F.sum(text_bytes + _ROW_OVERHEAD_BYTES)).first()[0] or 0
    )
    if estimated_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), list(join_keys), how)
    return salted_join(rows, lookup, join_keys, how)
