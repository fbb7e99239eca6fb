"""Link similar members within groups of any size, without materializing all pairs.

The unit of work is a cell of bounded size. A task runs a breadth-first search over the cell,
skipping comparisons between already connected members, and emits one link per member.

A small group is a single cell. A large group is split into blocks, with a few anchors replicated
to each. In a cluster of near-duplicates, almost all members connect to the same anchor and are
resolved in linear time. Unresolved members are then compared with every member, block by block,
so the links yield the same connected components as an all-pairs comparison.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcast.llm.batches import slice_batches
from clickcast.llm.frames import null_safe_join, get_shuffle_partitions
from clickcast.llm.shingles import SimilarityPredicate
from clickcast.sources.workspace import materialize

_CELL_KEYS = ("group", "first_block", "second_block")
_LABELLED_COLUMNS = ("group", "id", "weight", "at_home", "label")
_ROWS_PER_BATCH = 2**14


@dataclass(frozen=True)
class Comparison:
    """``unpack`` deserializes payloads to items; ``among`` builds a cell's similarity predicate."""

    unpack: Callable[[pa.Array], Sequence]
    among: Callable[[Sequence], SimilarityPredicate]


@dataclass(frozen=True)
class BlockSize:
    """Soft row and byte limits per block, and the number of anchors per large group."""

    rows: int = 512
    bytes: int = 2**22
    anchors: int = 16

    def count(self, n_rows: Column, n_bytes: Column) -> Column:
        return F.least(
            n_rows, F.greatest(F.ceil(n_rows / self.rows), F.ceil(n_bytes / self.bytes))
        )


def link_similar(
    members: DataFrame,
    payloads: DataFrame,
    comparison: Comparison,
    block_size: BlockSize = BlockSize(),
) -> DataFrame:
    """Return (``id``, ``label``) links connecting the similar members of each group.

    ``members`` has ``group``, ``id`` and ``centrality``; a group's most central member is always
    an anchor. ``payloads`` has each id's ``payload`` and its size in bytes as ``weight``. Both
    inputs are read more than once.
    """
    labelled = materialize(
        _cluster_cells(_build_anchor_cells(members, payloads, block_size), comparison)
    )
    links = labelled.select("id", "label")
    large_group_members = labelled.where(F.col("at_home") == 1)
    unresolved_groups = materialize(
        _find_unresolved_groups(large_group_members, block_size)
    )
    if not unresolved_groups.isEmpty():
        cells = _build_remaining_cells(large_group_members, unresolved_groups, payloads)
        links = links.union(_cluster_cells(cells, comparison).select("id", "label"))
    return links.where(F.col("id") != F.col("label"))


def _build_anchor_cells(
    members: DataFrame, payloads: DataFrame, block_size: BlockSize
) -> DataFrame:
    large_groups = (
        null_safe_join(members, payloads.select("id", "weight"), ["id"], "inner")
        .groupBy("group")
        .agg(
            F.count("*").alias("n_members"),
            block_size.count(F.count("*"), F.sum("weight")).alias("n_blocks"),
            F.min_by("id", F.struct(-F.col("centrality"), "id")).alias("hub"),
        )
        .where(F.col("n_blocks") > 1)
    )
    n_blocks = F.coalesce("n_blocks", F.lit(1))
    primary_block = F.pmod(F.xxhash64("id"), n_blocks)
    is_sampled = (
        F.pmod(F.xxhash64("group", "id"), F.col("n_members")) < block_size.anchors
    )
    priority = F.when(F.col("id") == F.col("hub"), 0).when(is_sampled, 1).otherwise(2)
    target_blocks = F.when(priority < 2, F.sequence(F.lit(0), n_blocks - 1)).otherwise(
        F.array(primary_block)
    )
    with_payloads = null_safe_join(
        null_safe_join(members, large_groups, ["group"]), payloads, ["id"], "inner"
    )
    target_block = F.col("visit")
    return with_payloads.withColumn("visit", F.explode(target_blocks)).withColumns(
        {
            "first_block": target_block,
            "second_block": target_block,
            "standing": priority,
            "side": F.col("id"),
            "at_home": ((n_blocks > 1) & (target_block == primary_block)).cast("int"),
        }
    )


def _find_unresolved_groups(labelled: DataFrame, block_size: BlockSize) -> DataFrame:
    """Return groups with members outside the most frequent label, and their block counts."""
    label_stats = labelled.groupBy("group", "label").agg(
        F.count("*").alias("n_rows"), F.sum("weight").alias("n_bytes")
    )
    largest = F.max(F.struct("n_rows", "n_bytes", "label"))
    n_unresolved_blocks = block_size.count(
        F.sum("n_rows") - largest["n_rows"], F.sum("n_bytes") - largest["n_bytes"]
    )
    groups = label_stats.groupBy("group").agg(
        largest["label"].alias("main_label"),
        n_unresolved_blocks.alias("n_open"),
        block_size.count(largest["n_rows"], largest["n_bytes"]).alias("n_settled"),
    )
    return groups.where(F.col("n_open") > 0)


def _build_remaining_cells(
    labelled: DataFrame, unresolved_groups: DataFrame, payloads: DataFrame
) -> DataFrame:
    """Build cells pairing each unresolved block with itself and every other block in its group."""
    n_unresolved_blocks = F.col("n_open")
    n_resolved_blocks = F.col("n_settled")
    id_hash = F.xxhash64("id")
    is_resolved = F.col("label") == F.col("main_label")
    primary_block = F.when(
        is_resolved, n_unresolved_blocks + F.pmod(id_hash, n_resolved_blocks)
    ).otherwise(F.pmod(id_hash, n_unresolved_blocks))
    n_paired_blocks = F.when(is_resolved, n_unresolved_blocks).otherwise(
        n_unresolved_blocks + n_resolved_blocks
    )
    members = null_safe_join(
        labelled.drop("weight"), unresolved_groups, ["group"], "inner"
    )
    with_payloads = null_safe_join(members, payloads, ["id"], "inner")
    paired_block = F.col("partner")
    paired_blocks = F.sequence(F.lit(0), n_paired_blocks - 1)
    return with_payloads.withColumn("partner", F.explode(paired_blocks)).withColumns(
        {
            "first_block": F.least(primary_block, paired_block),
            "second_block": F.greatest(primary_block, paired_block),
            "standing": F.lit(0),
            "side": F.when(primary_block == paired_block, F.col("id")).otherwise(
                primary_block
            ),
            "at_home": F.lit(0),
        }
    )


def _cluster_cells(cells: DataFrame, comparison: Comparison) -> DataFrame:
    """Label each row with the first id of its connected component within the cell."""
    return (
        cells.select(
            *_CELL_KEYS, "standing", "id", "weight", "at_home", "side", "payload"
        )
        .repartition(get_shuffle_partitions(cells), *_CELL_KEYS)
        .sortWithinPartitions(*_CELL_KEYS, "standing", "id")
        .mapInArrow(
            partial(_label_cells, comparison=comparison),
            ", ".join(f"`{name}` bigint" for name in _LABELLED_COLUMNS),
        )
    )


def _label_cells(
    batches: Iterator[pa.RecordBatch], comparison: Comparison
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for batch in slice_batches(batches, "payload"):
            cell_keys, metadata = (
                zip(*(batch[name].to_numpy().tolist() for name in names))
                for names in (_CELL_KEYS, (*_LABELLED_COLUMNS[:-1], "side"))
            )
            yield from zip(cell_keys, metadata, comparison.unpack(batch["payload"]))

    def to_record_batch(arrays: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(list(np.concatenate(arrays).T), names=_LABELLED_COLUMNS)

    buffer, n_buffered_rows = [], 0
    for _, cell_rows in groupby(iter_rows(), key=lambda row: row[0]):
        _, metadata, items = zip(*cell_rows)
        group, ids, weights, in_primary_block, sides = np.array(metadata, np.int64).T
        labels = ids[_label_components(sides, comparison.among(items))]
        buffer.append(np.column_stack([group, ids, weights, in_primary_block, labels]))
        n_buffered_rows += len(ids)
        if n_buffered_rows >= _ROWS_PER_BATCH:
            yield to_record_batch(buffer)
            buffer, n_buffered_rows = [], 0
    if buffer:
        yield to_record_batch(buffer)


def _label_components(sides: np.ndarray, is_similar: SimilarityPredicate) -> np.ndarray:
    """Map each row to its component's first row index. Rows on the same side are not compared."""
    roots = np.arange(len(sides))
    unvisited = np.ones(len(sides), bool)
    for root in range(len(sides)):
        frontier = [root] if unvisited[root] else []
        unvisited[root] = False
        while frontier:
            row = frontier.pop()
            candidates = np.flatnonzero(unvisited & (sides != sides[row]))
            matches = (
                candidates[is_similar(row, candidates)]
                if len(candidates)
                else candidates
            )
            roots[matches], unvisited[matches] = root, False
            frontier += matches.tolist()
    return roots
