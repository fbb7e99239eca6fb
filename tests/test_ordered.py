import random
from itertools import accumulate, groupby

from pyspark.sql import functions as F

from clickcast.operators.ordered import (
    repartition_by_range_id,
    with_running_totals,
    with_range_id,
    with_row_number,
)
from tests.helpers import assert_same_rows, settings, count_shuffled_rows


def test_hot_key_is_balanced_across_partitions(spark):
    df = spark.range(20_000).withColumn("run", F.lit("hot"))
    partitioned_df = repartition_by_range_id(with_range_id(df, ["run"], [F.col("id")]))
    sizes = (
        partitioned_df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    )
    assert len(sizes) == 4 and max(row["count"] for row in sizes) < 8000


def test_running_totals_across_range_partitions(spark):
    rng = random.Random(3)
    groups = ["hot"] * 300 + [None] * 150 + [f"g{i % 40}" for i in range(100)]
    rows = [
        (g, i, rng.randrange(9), rng.choice([None, -i])) for i, g in enumerate(groups)
    ]
    df = spark.createDataFrame(rows, "g string, at int, amount int, low int")
    expected = []
    for _, group_rows in groupby(
        sorted(rows, key=lambda r: (str(r[0]), -r[1])), lambda r: r[0]
    ):
        group_rows = list(group_rows)
        sums = list(accumulate(row[2] for row in group_rows))
        for row_number, row in enumerate(group_rows, 1):
            low_values = [r[3] for r in group_rows[:row_number] if r[3] is not None]
            expected.append(
                (*row, sums[row_number - 1], sums[-1], min(low_values, default=None))
            )
    with settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        result = with_running_totals(
            df, ["g"], [F.desc("at")], ["amount"], ["low"]
        ).collect()
    assert_same_rows(result, expected)


def test_row_numbers_within_groups(spark):
    df = spark.range(1000).withColumn("g", F.when(F.col("id") >= 600, F.col("id") % 2))
    numbered_rows = with_row_number(df, ["g"], [F.col("id")], "place").collect()
    assert all(
        row.place == 1 + (row.id if row.g is None else (row.id - 600) // 2)
        for row in numbered_rows
    )
    assert len(numbered_rows) == 1000


def test_row_numbers_require_one_shuffle(spark, tmp_path):
    def collect_row_numbers():
        with_row_number(spark.range(1000), [], [F.desc("id")], "place").collect()

    assert (
        1000
        <= count_shuffled_rows(spark, collect_row_numbers, tmp_path / "events")
        < 1100
    )


def test_global_row_numbers(spark):
    numbered_df = with_row_number(spark.range(1000), [], [F.desc("id")], "place")
    assert sorted(numbered_df.collect()) == [(n, 1000 - n) for n in range(1, 1001)]
