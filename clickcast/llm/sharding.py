"""Equal shards in random order, from a two-pass external shuffle.

The first pass scatters rows into small buckets by a seeded hash. The second shuffles each bucket
with Fisher-Yates. The buckets, end to end, are a uniformly random order of the whole table, and
that order is cut into shards. The rows cross the network once.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcast.llm.frames import (
    ROW_COL,
    column,
    pack_columns,
    integer_divide,
    get_shuffle_partitions,
    unpack_columns,
)
from clickcast.sources.tables import records_to_df
from clickcast.sources.workspace import materialize

_TASK_BYTES = 2**28


def shuffle_into_shards(
    docs: DataFrame,
    n_shards: int,
    seed: int = 0,
    bucket_rows: int = 512,
    bucket_bytes: int = 2**24,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Give every row a ``shard`` and a gapless ``slot`` in it, both from 0.

    Shards differ by one row at most. A bucket is expected to stay within both ``bucket_rows`` and
    ``bucket_bytes`` of text. The order depends on the seed and the table, not on its partitioning.

    Every row is kept, with null, empty or long text too, and an empty table stays empty. If ids
    repeat or are null, rows are told apart by their place in the input, so copies scatter like
    other rows. Input columns named ``shard`` or ``slot`` are replaced.
    """
    if n_shards < 1:
        raise ValueError(f"There must be at least one shard, not {n_shards}")
    n_rows, n_ids, n_bytes = docs.agg(
        F.count("*"),
        F.count_distinct(column(id_col)),
        F.coalesce(F.sum(F.octet_length(column(text_col))), F.lit(0)),
    ).first()
    n_buckets = max(
        1, math.ceil(n_rows / bucket_rows), math.ceil(n_bytes / bucket_bytes)
    )
    n_tasks = min(
        n_buckets, max(get_shuffle_partitions(docs), math.ceil(n_bytes / _TASK_BYTES))
    )

    records = docs.select(pack_columns(docs.columns), column(id_col).alias("key"))
    if n_ids < n_rows:
        records = materialize(
            records.withColumn("key", F.monotonically_increasing_id())
        )
    scattered = records.withColumn(
        "bucket", F.pmod(F.xxhash64(F.lit(seed), "key"), n_buckets)
    )
    task = integer_divide(F.col("bucket") * n_tasks, n_buckets).cast("int")
    ordered = _shuffle_buckets(scattered.withColumn("task", task), n_tasks, seed)

    shard = integer_divide(F.col("position") * n_shards, max(n_rows, 1))
    slot = F.col("position") - integer_divide(shard * n_rows + n_shards - 1, n_shards)
    placed = ordered.withColumns({"shard": shard.cast("int"), "slot": slot})
    return placed.select(*unpack_columns(docs.columns, "shard", "slot"))


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table with a folder for each shard, and return it as read from there.

    A shard's files, in the order of their names, hold its rows in the order of their slots.
    """
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )
    stored = sharded.sparkSession.read.schema(sharded.schema).parquet(path)
    return stored.select(*map(column, sharded.columns))


def fisher_yates(size: Column, seed: Column) -> Column:
    """The numbers 0 to ``size`` - 1, shuffled.

    Each swap copies the array, as SQL cannot change one in place. That is why buckets hold
    hundreds of rows rather than millions.
    """

    def choose(last: Column) -> Column:
        other = F.pmod(F.xxhash64(seed, last), last + 1).cast("int")
        return F.struct(last.alias("last"), other.alias("other"))

    def swap(deck: Column, pair: Column) -> Column:
        last, other = pair["last"], pair["other"]

        def swapped(card: Column, at: Column) -> Column:
            return (
                F.when(at == last, deck[other])
                .when(at == other, deck[last])
                .otherwise(card)
            )

        return F.transform(deck, swapped)

    swaps = F.transform(F.sequence(size - 1, F.lit(0), F.lit(-1)), choose)
    return F.aggregate(swaps, F.sequence(F.lit(0), size - 1), swap)


def _shuffle_buckets(scattered: DataFrame, n_tasks: int, seed: int) -> DataFrame:
    """Each row's ``position`` in the whole order. A task takes a run of neighbouring buckets."""
    counts = dict(scattered.groupBy("task").count().collect())
    starts = accumulate((counts.get(task, 0) for task in range(n_tasks)), initial=0)
    task_starts = records_to_df(
        scattered.sparkSession,
        ({"task": task, "task_start": start} for task, start in enumerate(starts)),
        "task int, task_start bigint",
    )
    in_bucket = Window.partitionBy("task", "bucket").orderBy("key")
    whole_bucket = in_bucket.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = scattered.repartitionById(n_tasks, "task").select(
        "*",
        F.row_number()
        .over(Window.partitionBy("task").orderBy("bucket", "key"))
        .alias("in_task"),
        F.row_number().over(in_bucket).alias("in_bucket"),
        F.count("*").over(whole_bucket).cast("int").alias("bucket_size"),
    )
    # A bucket's first row shuffles the deck for all of them.
    deck = fisher_yates(
        F.col("bucket_size"), F.xxhash64(F.lit(seed), F.lit("deck"), "bucket")
    )
    dealt = numbered.withColumn("deck", F.when(F.col("in_bucket") == 1, deck))
    card = F.element_at(F.first("deck").over(whole_bucket), F.col("in_bucket"))
    position = (
        F.col("task_start") + F.col("in_task") - F.col("in_bucket") + F.col("card")
    )
    return (
        dealt.withColumn("card", card)
        .join(F.broadcast(task_starts), "task")
        .select(ROW_COL, position.alias("position"))
    )
