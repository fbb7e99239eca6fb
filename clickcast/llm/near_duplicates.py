"""Near-duplicate detection with MinHash.

1. Compute a MinHash signature for each text. Texts with the same shingles share one
   representative, so exact duplicates add no further work.
2. Bucket the representatives by LSH band and compare signatures within each bucket.
   The connected components of the matching pairs are the candidate groups.
3. Verify pairs within each group on their full shingle sets. Each text is shuffled to its group
   once rather than once per pair. The connected components of the verified pairs are the result.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from clickcast.llm.batches import slice_batches, values
from clickcast.llm.components import connected_components
from clickcast.llm.frames import (
    ROW_COL,
    WORD_PATTERN,
    column,
    null_safe_join,
    pack_columns,
    text_or_empty,
    unpack_columns,
)
from clickcast.llm.group_links import BlockSize, Comparison, link_similar
from clickcast.llm.shingles import MinHash
from clickcast.sources.workspace import materialize

_SKETCH_SCHEMA = "id bigint, n_shingles bigint, content binary, signature binary, buckets array<bigint>"


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    block: BlockSize = BlockSize(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``kept`` flag for each row of ``docs``.

    ``component_id`` is the smallest id in a connected component of near-duplicates, and that
    document is the one kept. Buckets and groups are not capped; ``block`` only sizes work units.

    Rows with a null id, or with text that is null or has no words, are never matched and are kept.
    Rows that share an id are treated as one document and get one component. Other columns are
    ignored, and empty input gives empty output.
    """
    texts = docs.select(
        column(id_col).cast("bigint").alias("id"), text_or_empty(text_col).alias("text")
    )
    sketches = materialize(
        texts.mapInArrow(partial(_compute_sketches, minhash=minhash), _SKETCH_SCHEMA)
    )
    is_eligible = F.col("id").isNotNull() & (F.col("n_shingles") > 0)
    representatives = (
        sketches.where(is_eligible)
        .groupBy("content")
        .agg(
            F.min("id").alias("id"),
            *(F.first(name).alias(name) for name in ("signature", "buckets")),
        )
    )
    candidates = _find_candidate_groups(representatives, minhash, block)
    edges = _verify_candidates(candidates, texts, minhash, block)
    components = connected_components(
        edges.union(_link_shared_ids(sketches.where(is_eligible), representatives))
    )

    content_components = null_safe_join(
        representatives.select("content", "id"), components, ["id"]
    ).select("content", F.coalesce("component", "id").alias("component"))
    component = F.when(is_eligible, F.col("component")).otherwise(F.col("id"))
    return null_safe_join(sketches, content_components, ["content"]).select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` keeps, with all their columns.

    Rows that share a kept id are deduplicated to one row per distinct text.
    """
    dedup_results = find_near_duplicates(
        docs.select(column(id_col).alias("doc_id"), column(text_col).alias("text")),
        minhash,
    )
    packed_docs = docs.select(
        pack_columns(docs.columns),
        column(id_col).alias("doc_id"),
        F.xxhash64(column(text_col)).alias("content"),
    )
    deduped = null_safe_join(
        packed_docs,
        dedup_results.where(~F.col("kept")).select("doc_id"),
        ["doc_id"],
        "left_anti",
    )
    n_rows, n_ids = packed_docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if n_ids < n_rows:
        deduped = deduped.groupBy("doc_id", "content").agg(
            F.min_by(ROW_COL, F.to_json(ROW_COL)).alias(ROW_COL)
        )
    return deduped.select(*unpack_columns(docs.columns))


def _find_candidate_groups(
    representatives: DataFrame, minhash: MinHash, block: BlockSize
) -> DataFrame:
    """Assign a candidate ``group`` to each text whose signature is similar to another's."""
    banded = representatives.select("id", F.explode("buckets").alias("group"))
    # Deduplicate buckets by membership: near-duplicates collide in many bands, so most repeat.
    candidate_buckets = (
        banded.groupBy("group")
        .agg(F.count("*").alias("centrality"), F.min("id"), F.bit_xor(F.xxhash64("id")))
        .toDF("group", "centrality", "first_id", "all_ids")
        .where(F.col("centrality") > 1)
        .groupBy("centrality", "first_id", "all_ids")
        .agg(F.min("group").alias("group"))
    )
    members = materialize(
        null_safe_join(
            banded, candidate_buckets.select("group", "centrality"), ["group"], "inner"
        )
    )
    signatures = representatives.select(
        "id",
        F.col("signature").alias("payload"),
        F.lit(minhash.bands * minhash.band_rows).alias("weight"),
    )
    edges = link_similar(members, signatures, Comparison(values, minhash.screen), block)
    groups = connected_components(edges).withColumnRenamed("component", "group")
    # An original document shares more buckets with its variants than they share with each other.
    centrality = members.groupBy("id").agg(F.sum("centrality").alias("centrality"))
    return materialize(groups.join(centrality, "id"))


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, minhash: MinHash, block: BlockSize
) -> DataFrame:
    candidate_texts = (
        null_safe_join(texts, candidates.select("id"), ["id"], "left_semi")
        .where(F.col("text").rlike(WORD_PATTERN))
        .distinct()
        .select(
            "id", F.col("text").alias("payload"), F.octet_length("text").alias("weight")
        )
    )
    shingle_comparison = Comparison(minhash.shingle_sets, minhash.confirm)
    return link_similar(
        candidates, materialize(candidate_texts), shingle_comparison, block
    )


def _link_shared_ids(sketches: DataFrame, representatives: DataFrame) -> DataFrame:
    """Return edges from each id with multiple distinct texts to each text's representative."""
    content_hash = F.xxhash64("content")
    ids = sketches.groupBy("id").agg(
        (F.min(content_hash) != F.max(content_hash)).alias("has_several")
    )
    shared_id_rows = null_safe_join(
        sketches.select("id", "content"), ids.where("has_several"), ["id"], "left_semi"
    )
    labels = representatives.select("content", F.col("id").alias("label"))
    return null_safe_join(shared_id_rows, labels, ["content"], "inner").select(
        "id", "label"
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        shingle_sets = minhash.shingle_sets(batch["text"])
        minima = minhash.minima(shingle_sets)
        offsets = np.arange(len(shingle_sets) + 1, dtype=np.int32) * minhash.bands
        yield pa.record_batch(
            {
                "id": batch["id"],
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "content": pa.array(
                    xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
                ),
                "signature": pa.array(row.tobytes() for row in minima.astype(np.uint8)),
                "buckets": pa.ListArray.from_arrays(
                    offsets, minhash.band_keys(minima).ravel()
                ),
            }
        )
