"""Deduplicate redelivered rows and compute content hashes for change detection."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcast.functions.fields import quoted
from clickcast.schema import FIELDS


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Keep the first row per key, according to ``order_by``.

    Spark pushes the ``row_number`` limit down to each task before the shuffle, so even a skewed
    key holding a third of the rows shuffles only one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).where(F.col("_place") == 1).drop("_place")
    )


def current_impressions(impressions: DataFrame) -> DataFrame:
    """Return the latest row per id, breaking ties deterministically by greatest field values."""
    order_by = [
        F.desc_nulls_last(name) for name in ("received_at", *FIELDS) if name != "id"
    ]
    return deduplicate_by_key(impressions, ["id"], order_by)


def row_digest() -> Column:
    """Return a SHA-256 of an impression's fields, to detect duplicates without reading the fields.

    Each field is length-prefixed, so distinct rows never serialise to the same string.
    """
    encoded_fields = (
        F.coalesce(F.concat(F.octet_length(f), F.lit(":"), f), F.lit("-"))
        for f in FIELDS
    )
    return F.unhex(F.sha2(F.concat(*encoded_fields), 256))


def fingerprint(df: DataFrame) -> str:
    """Return a content checksum that is independent of row order and partitioning."""
    return df.agg(_fingerprint(df)).first()[0]


def compute_daily_fingerprints(df: DataFrame) -> dict[date, str]:
    """Compute a fingerprint for each ``received_at`` date."""
    grouped_by_date = df.groupBy(F.col("received_at").cast("date"))
    return dict(grouped_by_date.agg(_fingerprint(df)).collect())


def _fingerprint(df: DataFrame) -> Column:
    # xxhash64 skips nulls, so null flags are needed to detect a value moving to an adjacent column.
    hash_args = ", ".join(f"{name}, isnull({name})" for name in map(quoted, df.columns))
    return F.expr(
        f"concat_ws('_', count(*), sum(cast(xxhash64({hash_args}) AS decimal(28))))"
    )
