import math
import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pytest import approx

from clickcast.llm import queries
from clickcast.llm.hypergeometric import (
    sample_hypergeometric,
    sample_multivariate_hypergeometric,
)
from clickcast.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    compute_source_targets,
    split_quotas,
)
from tests.helpers import read_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    frame,
    sort_nulls_first,
    with_conflicting_columns,
)

pytestmark = pytest.mark.concurrent

DOC_SIZE_SCHEMA = "doc_id bigint, source string, n_words bigint"
TARGET_SCHEMA = "source string, target double"


def cap_and_redistribute(sizes: dict, weights: dict) -> dict:
    """Cap targets at 3x the source size, redistributing the excess until none exceeds its cap."""
    capped = {}
    while True:
        budget, uncapped = (
            sum(sizes.values()) - sum(capped.values()),
            sizes.keys() - capped.keys(),
        )
        shares = {
            name: budget * weights[name] / sum(map(weights.get, uncapped))
            for name in uncapped
        }
        newly_capped = {
            name: 3 * sizes[name] for name in uncapped if shares[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_samples_follow_hypergeometric_distribution(spark):
    def draw_samples(population, successes, n_draws, n_samples):
        sample = sample_hypergeometric(
            F.lit(population), F.lit(successes), F.lit(n_draws), F.col("id")
        )
        return [value for (value,) in spark.range(n_samples).select(sample).collect()]

    observed = Counter(draw_samples(20, 15, 9, 20_000))
    pmf = {
        k: math.comb(15, k) * math.comb(5, 9 - k) / math.comb(20, 9)
        for k in range(4, 10)
    }
    assert {k: count / 20_000 for k, count in observed.items()} == approx(pmf, abs=0.01)
    samples = draw_samples(10**12, 5 * 10**11, 10**4, 400)
    assert sum(samples) / 400 == approx(5000, abs=10)
    assert math.sqrt(sum((value - 5000) ** 2 for value in samples) / 400) == approx(
        50, rel=0.15
    )
    assert draw_samples(0, 0, 0, 1) + draw_samples(7, 3, 7, 1) == [0, 3]


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    counts = [3, 0, 2, 4]
    sample = sample_multivariate_hypergeometric(
        F.lit([0, *accumulate(counts)]), 2, F.lit(4), F.col("id")
    )
    for cumulative, observed in spark.range(20_000).groupBy(sample).count().collect():
        ways = math.prod(
            math.comb(n, b - a) for n, a, b in zip(counts, cumulative, cumulative[1:])
        )
        assert cumulative[-1] == 4 and observed / 20_000 == approx(
            ways / math.comb(9, 4), abs=0.012
        )


@pytest.mark.parametrize("n_shards", [1, 5, 70])
def test_split_quotas_assigns_each_block_once_and_balances_shards(spark, n_shards):
    quotas = [30_000, 0, 1, 9000, 777]
    quotas_df = frame(
        spark, enumerate(accumulate(quotas)), "source_no int, running_quota bigint"
    )
    assigned_blocks = [[] for _ in quotas]
    shard_sizes = Counter()
    for shard, source_no, start, end in sorted(
        split_quotas(quotas_df, n_shards, seed=1).collect()
    ):
        assigned_blocks[source_no] += range(start, end)
        shard_sizes[shard] += end - start
        assert source_no != 0 or end - start == approx(30_000 / n_shards, rel=0.12)
    assert assigned_blocks == [list(range(quota)) for quota in quotas]
    assert (
        sorted(shard_sizes) == list(range(n_shards))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


def test_source_targets_are_capped_and_excess_is_redistributed(spark):
    sizes = {"B": 9000, "a": 10, "b": 700, "c": 0, "é": 1100, None: 400}
    sources = assign_cyclic_weights(
        frame(spark, sizes.items(), "source string, source_size bigint"), (1, 2, 3)
    )
    result = compute_source_targets(sources).collect()
    weights = dict(zip(sizes, (1, 2, 3) * 2))
    assert {row.source: row.weight for row in result} == weights
    assert {row.source: row.target for row in result} == approx(
        cap_and_redistribute(sizes, weights)
    )


def test_mix_meets_targets_regardless_of_partitioning(spark):
    rng = random.Random(1)
    rows = [
        (i, rng.choice(["hot", "hot", "up", None, "unwanted"]), rng.randint(1, 40))
        for i in range(900)
    ]
    rows += [
        (None, "thrice", 7),
        (1000, "thrice", 5),
        (1000, "thrice", 5),
        (1001, "thrice", 0),
        (1002, "up", None),
    ]
    targets = {
        "hot": 2500.0,
        "up": 8000.5,
        None: 3000.0,
        "thrice": 51.0,
        "absent": 99.0,
    }
    docs = with_conflicting_columns(frame(spark, rows, DOC_SIZE_SCHEMA))

    def mix(docs, seed=0):
        return mix_sources(
            docs,
            frame(spark, targets.items(), TARGET_SCHEMA),
            F.col("n_words"),
            seed,
            min_shards=3,
        )

    mixed = mix(docs)
    sampled = mixed.collect()
    assert_conflicting_columns_preserved(mixed)
    assert sort_nulls_first(sampled) == sort_nulls_first(
        mix(docs.repartition(5)).collect()
    )
    for source in ("hot", "up", None):
        assert sum(row.n_words for row in sampled if row.source == source) == approx(
            targets[source], abs=21
        )
    assert Counter(row.doc_id for row in sampled if row.source == "thrice") == {
        None: 3,
        1000: 6,
    }
    assert set(
        Counter(row.doc_id for row in sampled if row.source == "up").values()
    ) == {2, 3}
    for shard in range(3):
        shard_rows = sorted(
            (row for row in sampled if row.shard == shard), key=lambda row: row.slot
        )
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        assert {row.source for row in shard_rows[:50]} >= {"hot", "up", None}
        assert len(shard_rows) == approx(len(sampled) / 3, rel=0.2)


def test_empty_input_returns_empty_mix(spark):
    docs = frame(spark, [], DOC_SIZE_SCHEMA)
    targets = queries.compute_mix_targets(docs, F.col("n_words"))
    assert mix_sources(docs, targets, F.col("n_words")).collect() == []


def test_query_reports_all_documents_and_meets_targets(spark, data_dir):
    docs = {
        doc["doc_id"]: (doc["source"], len(doc["text"].encode().split()))
        for doc in read_rows(data_dir, "documents")
    }
    result = queries.source_mix(spark, data_dir).collect()
    assert sorted((row.doc_id, (row.source, row.size)) for row in result) == sorted(
        docs.items()
    )
    sizes = Counter()
    for source, size in docs.values():
        sizes[source] += size
    weights = {name: i % 3 + 1 for i, name in enumerate(sorted(sizes))}
    for source, target in cap_and_redistribute(sizes, weights).items():
        rows = [row for row in result if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], approx(target))
            for row in rows
        )
        assert all(row.taken <= 3 * row.size for row in rows)
        assert sum(row.taken for row in rows) == approx(
            target, abs=max(row.size for row in rows) / 2 + 1
        )
