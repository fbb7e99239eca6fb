"""Streaming ingestion of the training log into a staging table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.functions.hour_codes import hour_code_to_date
from clickcast.operators.joins import size_aware_join
from clickcast.operators.versions import row_digest
from clickcast.schema import FIELDS, string_columns_ddl
from clickcast.sources.tables import (
    collect_distinct_days,
    read_day_partitions,
    replace_partitions,
)
from clickcast.sources.workspace import cached
from clickcast.streaming.base import StreamJob, result_path

_STAGED_SCHEMA = f"{string_columns_ddl(FIELDS)}, day date"
_DIGEST_SCHEMA = "digest binary, batch int"


def stage_deduplicated_impressions(impressions: DataFrame, folder: str) -> StreamJob:
    """Append rows to a day-partitioned table, dropping duplicates however late they arrive.

    Deduplicating against the table itself avoids unbounded streaming state. Duplicates fall on
    the same day, so a batch reads only the digests in the day partitions it affects.
    Each batch writes its own subpartition within a day, which a retry overwrites.
    """
    output_path = result_path(folder)

    def write_new_rows(batch_df: DataFrame, batch_id: int) -> None:
        derived_cols = {"day": hour_code_to_date(F.col("hour")), "digest": row_digest()}
        with cached(batch_df.distinct().withColumns(derived_cols)) as df:
            stored_digests = read_day_partitions(
                df.sparkSession, output_path, _DIGEST_SCHEMA, collect_distinct_days(df)
            )
            new_df = df
            if stored_digests.inputFiles():
                prior_digests = stored_digests.where(F.col("batch") < batch_id)
                duplicates = size_aware_join(
                    prior_digests,
                    df.select("digest"),
                    ["digest"],
                    F.lit(0),
                    "left_semi",
                )
                new_df = df.join(duplicates, "digest", "left_anti").select(*df.columns)
            replace_partitions(
                new_df.withColumn("batch", F.lit(batch_id)), output_path, "day", "batch"
            )

    return StreamJob(
        impressions.select(*FIELDS), write_new_rows, folder, _STAGED_SCHEMA
    )
