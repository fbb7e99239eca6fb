"""Weighted mixing of sources into shards that are each an unbiased sample of the mixture.

Each source's documents are concatenated in a seeded random order and split into equal blocks. Its
target becomes an exact block quota, spanning several epochs if needed. A binary tree splits the
quotas across shards: each node assigns half of its blocks to its left child by multivariate
hypergeometric sampling, which is equivalent to shuffling all blocks but needs only counts. Each
shard then takes its own range of a permutation of each source's blocks and shuffles its rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcast.llm.frames import (
    column,
    null_safe_join,
    pack_columns,
    integer_divide,
    get_shuffle_partitions,
    unpack_columns,
    with_columns_evaluated_once,
)
from clickcast.llm.hypergeometric import sample_multivariate_hypergeometric
from clickcast.operators.ordered import with_running_totals, with_row_number
from clickcast.sources.workspace import materialize

_BLOCKS_PER_SHARD = 2**16

# A prime larger than any quota, so multiplying by it permutes the indices modulo the quota.
_STRIDE = 618_033_988_749_894_923

# Number of tree levels between repartitions of the nodes.
_LEVELS_PER_STAGE = 5

_DOCUMENT_COLUMNS = ("source", "id", "size")


def assign_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add ``weight`` round-robin to one row per ``source``, in code point order with null last."""
    ranked = with_row_number(sources, [], [F.asc_nulls_last("source")], "_rank")
    weight_idx = F.pmod(F.col("_rank") - 1, len(weights)).cast("int")
    return ranked.withColumn("weight", F.lit([*map(float, weights)])[weight_idx]).drop(
        "_rank"
    )


def compute_source_targets(
    sources: DataFrame, fraction: float = 1.0, max_epochs: float = 3
) -> DataFrame:
    """Add each source's ``target`` by allocating ``fraction`` of the total size by weight.

    ``sources`` has one row per ``source``, with its ``source_size`` and ``weight``. Each target is
    capped at ``max_epochs`` times the source's size, and the excess is redistributed by weight.
    A source without a positive weight gets a target of zero.
    """
    sources = materialize(sources)
    weight = F.col("weight").cast("double")
    cap = F.col("source_size") * float(max_epochs)
    budget = fraction * (sources.agg(F.sum("source_size")).first()[0] or 0)
    eligible = sources.where(weight > 0).select(
        "source", weight.alias("weight"), cap.alias("cap")
    )
    # Water-filling: sources reach their caps in this order. Each row assumes that exactly the
    # preceding sources are capped. A wrong assumption gives less per unit weight, so take the max.
    running_totals = with_running_totals(
        eligible, [], [F.col("cap") / weight, F.col("source")], ["cap", "weight"]
    )
    remaining_budget = budget - (F.col("running_cap") - F.col("cap"))
    uncapped_weight = F.col("total_weight") - F.col("running_weight") + weight
    size_per_weight = (
        running_totals.agg(F.max(remaining_budget / uncapped_weight)).first()[0] or 0.0
    )
    target = F.when(weight > 0, F.least(cap, weight * size_per_weight)).otherwise(0.0)
    return sources.withColumn("target", target)


def mix_sources(
    docs: DataFrame,
    targets: DataFrame,
    size: Column,
    seed: int = 0,
    min_shards: int = 8,
    shard_size: int = 2**23,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Return one row per sampled document occurrence, with its ``epoch``, ``shard`` and ``slot``.

    ``targets`` has one ``target`` per ``source``, in the same unit as ``size``. The shard count is
    chosen to keep each shard near or below ``shard_size``. Documents are never split and belong to
    the block containing their midpoint, so a source misses its target by at most half a block plus
    half a document. No document repeats until every document in its source has been sampled.

    A null source is treated as a regular source. Documents with null or zero size, and sources
    without a target, are excluded. Rows with the same source, id and size are sampled together.
    Empty input gives empty output. Existing columns named like the three new ones are overwritten.
    The result is deterministic for a given seed and input, regardless of partitioning.
    """
    packed_docs = docs.select(
        pack_columns(docs.columns),
        column(source_col).alias("source"),
        column(id_col).alias("id"),
        size.cast("bigint").alias("size"),
    )
    targets = materialize(targets.select("source", "target").where(F.col("target") > 0))
    total_target = targets.agg(F.sum(F.ceil("target"))).first()[0] or 0
    n_shards = max(1, min_shards, math.ceil(total_target / shard_size))
    block_size = max(1, total_target // (n_shards * _BLOCKS_PER_SHARD))

    spans = materialize(
        packed_docs.groupBy(*_DOCUMENT_COLUMNS).agg(F.sum("size").alias("span"))
    )
    spans = spans.where(F.col("span") > 0)
    quotas = materialize(_compute_block_quotas(spans, targets, block_size))
    shard_ranges = split_quotas(
        quotas.select("source_no", "running_quota"), n_shards, seed
    )
    assignments = _place(
        _sample_documents(spans, quotas, seed), shard_ranges, quotas, n_shards
    )

    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(seed), "epoch", *_DOCUMENT_COLUMNS),
        "epoch",
        *_DOCUMENT_COLUMNS,
    )
    slot = F.row_number().over(shard_window).cast("bigint") - 1
    mixed = null_safe_join(
        packed_docs, assignments, _DOCUMENT_COLUMNS, "inner"
    ).withColumn("slot", slot)
    return mixed.select(*unpack_columns(docs.columns, "epoch", "shard", "slot"))


def split_quotas(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Split each source's quota across shards so that shard totals differ by at most one block.

    ``quotas`` has each source's zero-based ``source_no`` and its ``running_quota``. Each result
    row assigns a source's block range [``first``, ``end``) to a ``shard``. Each tree node is
    stored as one row, with two counts per source.
    """
    n_sources, total = quotas.agg(F.count("*"), F.max("running_quota")).first()
    depth = max(n_sources - 1, 0).bit_length()
    zero = F.lit(0).cast("bigint")
    total = F.lit(total or 0).cast("bigint")
    cum_quotas = F.sort_array(F.collect_list("running_quota"))
    nodes = quotas.agg(
        F.lit(0).alias("shard"),
        F.lit(n_shards).alias("width"),
        F.concat(
            F.array(zero), cum_quotas, F.array_repeat(total, 2**depth - n_sources)
        ).alias("held"),
        F.array_repeat(zero, 2**depth + 1).alias("passed"),
    )
    for level in range((n_shards - 1).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                min(2**level, get_shuffle_partitions(nodes)), "shard"
            )
        nodes = _split_nodes(nodes, depth, seed)

    def get_block_count(col_name: str, source_no: Column) -> Column:
        return F.col(col_name)[source_no + 1] - F.col(col_name)[source_no]

    def get_block_range(source_no: Column) -> Column:
        start = get_block_count("passed", source_no)
        end = start + get_block_count("held", source_no)
        return F.struct(
            source_no.alias("source_no"), start.alias("first"), end.alias("end")
        )

    block_ranges = F.transform(
        F.sequence(F.lit(0), F.lit(2**depth - 1)), get_block_range
    )
    return nodes.select("shard", F.inline(block_ranges)).where(
        F.col("end") > F.col("first")
    )


def _split_nodes(nodes: DataFrame, depth: int, seed: int) -> DataFrame:
    """Split each node into its children to produce the next level of the tree.

    A node covers ``width`` shards starting at ``shard``. ``held`` counts its own blocks and
    ``passed`` counts those of all preceding shards, both as running totals over the sources.
    """
    shard, width, counts, offsets, left_counts = map(
        F.col, ("shard", "width", "held", "passed", "dealt")
    )
    left_width = F.shiftright(width, 1)
    left_capacity = integer_divide(F.element_at(counts, -1) * left_width, width)
    sample = sample_multivariate_hypergeometric(
        counts, depth, left_capacity, F.xxhash64(F.lit(seed), shard, width)
    )
    left = F.struct(
        shard, left_width.alias("width"), left_counts.alias("held"), offsets
    )
    right = F.struct(
        (shard + left_width).alias("shard"),
        (width - left_width).alias("width"),
        F.zip_with(counts, left_counts, lambda total, n_left: total - n_left).alias(
            "held"
        ),
        F.zip_with(offsets, left_counts, lambda offset, n_left: offset + n_left).alias(
            "passed"
        ),
    )
    return (
        with_columns_evaluated_once(nodes, dealt=sample)
        .select(F.inline(F.array(left, right)))
        .where(width > 0)
    )


def _compute_block_quotas(
    spans: DataFrame, targets: DataFrame, block_size: int
) -> DataFrame:
    """Compute each source's block count and the number of blocks to sample from it."""
    source_sizes = spans.groupBy("source").agg(F.sum("span").alias("source_size"))
    n_blocks = F.ceil(F.col("source_size") / block_size)
    quota = F.round(F.col("target") / F.col("source_size") * n_blocks).cast("bigint")
    quotas = null_safe_join(source_sizes, targets, ["source"], "inner").select(
        "source",
        n_blocks.alias("n_blocks"),
        quota.alias("quota"),
        F.lit(1).alias("one"),
    )
    running_totals = with_running_totals(
        quotas, [], [F.col("source")], ["one", "quota"]
    )
    source_no = (F.col("running_one") - 1).cast("int").alias("source_no")
    return running_totals.select(
        "source", source_no, "n_blocks", "quota", "running_quota"
    )


def _sample_documents(spans: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    """Return one row per sampled occurrence; ``draw`` is its block's permuted quota index."""
    order_by = [F.xxhash64(F.lit(seed), "id", "size"), F.col("id"), F.col("size")]
    doc_offsets = null_safe_join(
        with_running_totals(spans, ["source"], order_by, ["span"]),
        quotas,
        ["source"],
        "inner",
    )
    n_blocks = F.col("n_blocks")
    quota = F.col("quota")
    midpoint = (F.col("running_span") - F.col("span") / 2) / F.col("total_span")
    block_idx = F.least(F.floor(midpoint * n_blocks), n_blocks - 1)
    quota_indices = F.when(
        block_idx < quota, F.sequence(block_idx, quota - 1, n_blocks)
    )
    samples = doc_offsets.select(
        "*", F.posexplode(quota_indices).alias("epoch", "turn")
    )
    strided_idx = F.col("turn").cast("decimal(18,0)") * F.lit(_STRIDE).cast(
        "decimal(18,0)"
    )
    permuted_idx = F.pmod(strided_idx + F.xxhash64(F.lit(seed), "source"), quota).cast(
        "bigint"
    )
    return samples.select(
        *_DOCUMENT_COLUMNS, "epoch", "source_no", "quota", permuted_idx.alias("draw")
    )


def _place(
    samples: DataFrame, shard_ranges: DataFrame, quotas: DataFrame, n_shards: int
) -> DataFrame:
    """Assign samples to shards. Bins about one range wide turn the range join into an equi-join."""

    def get_bin(idx: Column) -> Column:
        return integer_divide(idx, integer_divide(F.col("quota"), n_shards) + 1)

    idx, start, end = map(F.col, ("draw", "first", "end"))
    binned = null_safe_join(
        shard_ranges, quotas.select("source_no", "quota"), ["source_no"]
    ).select(
        *shard_ranges.columns,
        F.explode(F.sequence(get_bin(start), get_bin(end - 1))).alias("bin"),
    )
    # Force a sort-merge join: Spark sizes the leaves from the tree's root and would broadcast them.
    leaves = binned.hint("merge")
    candidates = null_safe_join(
        samples.withColumn("bin", get_bin(idx)), leaves, ["source_no", "bin"], "inner"
    )
    return candidates.where((start <= idx) & (idx < end)).select(
        *_DOCUMENT_COLUMNS, "epoch", "shard"
    )
