import random
import re
import string
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from clickcast.llm import queries
from clickcast.llm.batches import values
from clickcast.llm.components import connected_components
from clickcast.llm.group_links import BlockSize, Comparison, link_similar
from clickcast.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.helpers import read_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    mutate_text,
    frame,
    generate_words,
    sort_nulls_first,
    generate_prose,
    with_conflicting_columns,
)

pytestmark = pytest.mark.concurrent

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def find_connected_components(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def brute_force_near_duplicates(rows, shingle_size: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(r"[^ \t-\r]+", (text or "").translate(ASCII_LOWERCASE_TABLE))
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
        shingles[doc_id] = {" ".join(words[i : i + shingle_size]) for i in starts}

    def meets_jaccard_threshold(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= 80 * (len(left) + len(right) - overlap)

    roots = find_connected_components(
        shingles,
        (
            p
            for p in combinations(shingles, 2)
            if meets_jaccard_threshold(*map(shingles.get, p))
        ),
    )
    return sorted(
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(100, 200))]
    edges += [tuple(rng.sample(range(-90, 0), 2)) for _ in range(60)]
    edges_df = frame(
        spark, [*edges, *edges[:9], (5000, 5000), (None, 1)], "a bigint, b bigint"
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(connected_components(edges_df).collect()) == sorted(expected.items())


@pytest.mark.parametrize(
    "block",
    [BlockSize(), BlockSize(rows=6, anchors=2), BlockSize(bytes=4000, anchors=0)],
)
def test_clusters_near_similarity_threshold_match_brute_force(spark, block):
    rng = random.Random(2)
    original = generate_prose(rng, 200)
    variant = generate_prose(rng, 150)
    prefix = generate_prose(rng, 80)
    texts = [mutate_text(rng, original, rng.randint(1, 7)) for _ in range(70)] + [
        original
    ] * 5
    texts += [f"{prefix} {generate_prose(rng, rng.randint(2, 30))}" for _ in range(40)]
    for _ in range(12):
        variant = mutate_text(rng, variant, 2)
        texts.append(variant)
    # These pairs share 40 of 50 shingles (exactly at the threshold) and 39 of 50 (just below).
    for n_shared_words in (44, 43):
        words = generate_words(rng, 54)
        texts += [" ".join(words), "\n".join(words[:n_shared_words]).replace("k", "K")]
    texts += 2 * EDGE_CASE_TEXTS + ["ONE", "É", "é"]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result = find_near_duplicates(frame(spark, rows), block=block)
    assert sorted(result.collect()) == brute_force_near_duplicates(rows, 5)


def test_comparison_count_is_linear_for_large_duplicate_cluster(spark):
    n_comparisons = spark.sparkContext.accumulator(0)

    def make_match_all_comparator(items):
        return (
            lambda row, candidates: n_comparisons.add(len(candidates))
            or candidates >= 0
        )

    members = spark.range(6000).select(
        "id", F.lit(1).alias("group"), F.lit(0).alias("centrality")
    )
    payloads = members.select(
        "id", F.lit("x").alias("payload"), F.lit(1).alias("weight")
    )
    edges = link_similar(
        members,
        payloads,
        Comparison(values, make_match_all_comparator),
        BlockSize(rows=100),
    )
    assert set(edges.collect()) == {(member, 0) for member in range(1, 6000)}
    assert n_comparisons.value < 2 * 6000


def test_deduplication_keeps_one_row_per_cluster_and_unmatchable_rows(spark):
    rng = random.Random(3)
    text = generate_prose(rng, 300)
    unique_text = generate_prose(rng, 50)
    expected = [(1, text), (5, unique_text), (6, None), (7, ""), (8, ""), (None, text)]
    docs = with_conflicting_columns(
        frame(spark, [*expected, (1, text), (2, text), (3, mutate_text(rng, text, 1))])
    )
    deduplicated = drop_near_duplicates(docs)
    assert sort_nulls_first(
        row[:2] for row in deduplicated.collect()
    ) == sort_nulls_first(expected)
    assert_conflicting_columns_preserved(deduplicated)


def test_id_with_multiple_texts_merges_their_clusters(spark):
    rng = random.Random(4)
    a, b, c, d, unique_text = (generate_prose(rng, 60) for _ in range(5))
    rows = [
        (2, a),
        (5, a),
        (5, b),
        (9, b),
        (3, c),
        (7, c),
        (7, d),
        (4, d),
        (8, unique_text),
    ]
    result = (
        find_near_duplicates(frame(spark, rows))
        .select("doc_id", "component_id")
        .collect()
    )
    component_by_id = {2: 2, 5: 2, 9: 2, 3: 3, 4: 3, 7: 3, 8: 8}
    assert sorted(result) == sorted(
        (doc_id, component_by_id[doc_id]) for doc_id, _ in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(frame(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_rows(data_dir, "documents")]
    assert sorted(
        queries.near_duplicates(spark, data_dir).collect()
    ) == brute_force_near_duplicates(rows, 4)
