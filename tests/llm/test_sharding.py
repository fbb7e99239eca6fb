import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickcast.llm import queries
from clickcast.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.helpers import get_physical_plan, read_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    frame,
    sort_nulls_first,
    with_conflicting_columns,
)

pytestmark = pytest.mark.concurrent


def assert_shards_balanced_and_contiguous(rows, n_shards: int) -> None:
    counts = Counter(row.shard for row in rows)
    sizes = [counts[shard] for shard in range(n_shards)]
    assert max(sizes) - min(sizes) <= 1
    expected_slots = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


def test_fisher_yates_permutations_are_uniform(spark):
    counts = (
        spark.range(24_000)
        .groupBy(fisher_yates(F.lit(4), F.col("id")))
        .count()
        .collect()
    )
    assert {
        tuple(permutation): count for permutation, count in counts
    } == pytest.approx(dict.fromkeys(permutations(range(4)), 1000), rel=0.12)


def test_shuffle_order_is_random_and_depends_only_on_seed(spark):
    docs = frame(spark, [(i, "x") for i in range(2003)])

    def get_shuffled_ids(docs, seed) -> list[int]:
        sharded = shuffle_into_shards(docs, 7, seed, bucket_rows=40)
        assert not any(
            keyword in get_physical_plan(sharded) for keyword in ("Python", "Arrow")
        )
        rows = sharded.collect()
        assert_shards_balanced_and_contiguous(rows, 7)
        return [
            row.doc_id for row in sorted(rows, key=lambda row: (row.shard, row.slot))
        ]

    shuffled_ids = get_shuffled_ids(docs, 1)
    assert (
        shuffled_ids
        == get_shuffled_ids(docs.repartition(3), 1)
        != get_shuffled_ids(docs, 2)
    )
    assert abs(np.corrcoef(shuffled_ids, range(2003))[0, 1]) < 0.08
    assert abs(np.corrcoef(shuffled_ids[1:], shuffled_ids[:-1])[0, 1]) < 0.08


def test_writes_all_edge_case_rows_in_slot_order(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "no id")] * 30, *[(7, "copy")] * 300]
    docs = with_conflicting_columns(frame(spark, rows)).withColumn(
        "Shard", F.lit("old")
    )
    stored = write_shards(
        shuffle_into_shards(docs, 4, bucket_rows=16), str(tmp_path / "out")
    )
    result = stored.collect()
    assert sort_nulls_first(row[:2] for row in result) == sort_nulls_first(rows)
    assert_shards_balanced_and_contiguous(result, 4)
    assert_conflicting_columns_preserved(stored)
    assert len({row.shard for row in result if row.doc_id is None}) == 4
    files = sorted((tmp_path / "out" / "shard=1").glob("*.parquet"))
    slots = [
        slot
        for path in files
        for slot in pq.ParquetFile(path).read()["slot"].to_pylist()
    ]
    assert slots == list(range(len(slots)))


@pytest.mark.parametrize("n_rows", [0, 3])
def test_fewer_rows_than_shards(spark, tmp_path, n_rows):
    sharded = shuffle_into_shards(frame(spark, [(i, None) for i in range(n_rows)]), 8)
    rows = write_shards(sharded, str(tmp_path / "out")).collect()
    assert len(rows) == n_rows
    assert_shards_balanced_and_contiguous(rows, 8)


def test_query_round_trips_all_documents(spark, data_dir):
    result = queries.shuffled_shards(spark, data_dir).collect()
    texts = {
        doc["doc_id"]: doc["text"].encode() for doc in read_rows(data_dir, "documents")
    }
    assert sorted(row[:3] for row in result) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert_shards_balanced_and_contiguous(result, 8)
