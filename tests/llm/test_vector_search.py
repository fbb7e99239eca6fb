import math
import random

import duckdb
import numpy as np
import pytest

from clickcast.llm import queries
from clickcast.llm.mtree import MTree
from clickcast.llm.vector_search import build_index, search_index
from tests.llm.corpus import frame, with_conflicting_columns

pytestmark = pytest.mark.concurrent


def brute_force_top_k(rows, query_rows, k) -> list[tuple]:
    hits = []
    for query_id, query in query_rows:
        candidates = (
            (-sum(a * b for a, b in zip(query, v)), i) for i, v in rows if i != query_id
        )
        hits += [
            (query_id, rank, i, -s)
            for rank, (s, i) in enumerate(sorted(candidates)[:k], 1)
        ]
    return sorted(hits)


@pytest.mark.parametrize("spread", [2, 300, 2**28])
def test_mtree_search_matches_brute_force(spread):
    rng = np.random.default_rng(spread)
    vectors = rng.integers(-spread, spread, (900, 6))
    vectors[::3], vectors[5] = vectors[0], 0
    tree = MTree.build(np.arange(900), vectors.astype(float), page_size=6)
    rows = list(enumerate(vectors.tolist()))
    for query_id in range(30):
        hits, _ = tree.search(vectors[query_id].astype(float), 7, query_id, whole=True)
        assert hits == [hit[2:] for hit in brute_force_top_k(rows, [rows[query_id]], 7)]


def test_pruning_skips_most_inner_products_on_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(50, 16)).repeat(100, axis=0) + rng.normal(
        0, 0.02, (5000, 16)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    tree = MTree.build(np.arange(5000), vectors, page_size=32)
    assert all(len(page.refs) <= 32 for page in tree.pages)
    for query in vectors[::500]:
        hits, n_inner_products = tree.search(query, 5)
        assert [vec_id for vec_id, _ in hits] == np.argsort(-vectors @ query)[
            :5
        ].tolist()
        assert n_inner_products < 1000


def test_search_raises_on_int64_score_overflow():
    vectors = np.full((2, 2), 2.0**40)
    with pytest.raises(OverflowError):
        MTree.build(np.arange(2), vectors, 4).search(vectors[0], 1, whole=True)


def test_batched_search_of_persisted_index_matches_brute_force(spark, tmp_path):
    rng = random.Random(2)
    rows = [
        (i, [rng.randint(-3, 3) if i % 3 else 2 for _ in range(4)]) for i in range(600)
    ]
    vectors = frame(spark, rows, "vec_id bigint, embedding array<int>")
    build_index(vectors, tree_rows=50, page_size=4).write.parquet(
        str(tmp_path / "index")
    )
    index = spark.read.parquet(str(tmp_path / "index"))
    hits = search_index(index, vectors.where("vec_id < 40"), 5, block_rows=15)
    assert sorted(hits.collect()) == brute_force_top_k(rows, rows[:40], 5)


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1.5, 2.0]),
        (2, [0.0, 0.0]),
        (3, [4.0]),
        (3, [4.0]),
        (4, []),
        (5, [1.0, 1.0, 9.0]),
    ]
    invalid_rows = [
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan, 1.0]),
        (9, [-math.inf]),
        (None, [1.0]),
    ]
    vectors = with_conflicting_columns(
        frame(
            spark, valid_rows + invalid_rows, "vec_id bigint, embedding array<double>"
        )
    )
    hits = search_index(build_index(vectors), vectors, 10)
    assert sorted(hits.collect()) == brute_force_top_k(
        valid_rows, dict(valid_rows).items(), 10
    )
    assert search_index(build_index(vectors.limit(0)), vectors, 3).count() == 0
    assert search_index(build_index(vectors), vectors.limit(0), 3).count() == 0


def test_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(queries.BEST_INNER_PRODUCTS_SQL).fetchall()
    assert sorted(queries.best_inner_products(spark, data_dir).collect()) == sorted(
        expected
    )
