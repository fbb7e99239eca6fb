from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from clickcast.operators.features import (
    sparse_slots,
    with_hashed_features,
    with_token_slot,
)
from clickcast.operators.prepare import MissingColumnsError, ensure_id, prepare_inputs
from clickcast.operators.sampling import compute_class_balance, sample_rows, with_split
from clickcast.plans import features, profiles
from clickcast.schema import FIELDS
from clickcast.settings import FeatureSpec, FitSettings, TrainingConfig
from clickcast.sources.tables import read_table
from tests.helpers import impression, read_rows, create_table_df, write_tables


@pytest.mark.parametrize(
    ("bins", "red", "green"), [(262144, 141596, 236297), (1000, 684, 553)]
)
def test_tokens_hash_to_expected_murmur3_slots(spark, bins, red, green):
    spec = FeatureSpec(bins, ("colour",), (), ())
    df = with_hashed_features(
        spark.createDataFrame([("red",), ("green",)], "colour string"), spec
    )
    df = with_token_slot(df, F.concat(F.lit("colour="), "colour"), bins, "slot")
    slots = df.select(sparse_slots(spec.hashed_column), "slot").collect()
    assert slots == [([red], red), ([green], green)]


def test_error_lists_all_missing_columns(spark):
    df = create_table_df(spark, "impressions", [impression()]).drop(
        "site_id", "c21", "hour"
    )
    with pytest.raises(MissingColumnsError, match="hour, site_id, c21"):
        prepare_inputs(df, FeatureSpec())


def test_time_features_can_be_provided_derived_or_mixed(spark):
    df = create_table_df(
        spark, "scoring_impressions", [impression(hour="24031105", hour_of_day=9)]
    )

    def get_time_features(input_df, spec=FeatureSpec()):
        return prepare_inputs(input_df, spec).first()[-2:]

    assert get_time_features(df) == (9, 2)
    assert get_time_features(df, FeatureSpec(monday_first=True)) == (9, 1)
    assert get_time_features(df.drop("hour_of_day", "day_of_week")) == (5, 2)
    assert get_time_features(df.drop("hour")) == (9, None)


def test_prepare_inputs_normalizes_column_types_and_case(spark):
    df = create_table_df(spark, "impressions", [impression(c1="1005", c14="320")])
    typed_df = df.withColumns(
        {name: F.col(name).cast("int") for name in ("c1", "c14", "hour")}
    )
    typed_df = typed_df.toDF(*(name.upper() for name in typed_df.columns))
    assert (
        prepare_inputs(typed_df, FeatureSpec()).collect()
        == prepare_inputs(df, FeatureSpec()).collect()
    )


@pytest.mark.parametrize(
    ("fault", "message"),
    [({"c17": "n/a"}, "c17.*n/a"), ({"hour": "24023005"}, "24023005")],
)
def test_strict_assembly_raises_instead_of_imputing(spark, tmp_path, fault, message):
    valid_dir = write_tables(tmp_path / "clean", impressions=[impression()])
    assert (
        features.assemble_features(spark, valid_dir, strict=True).first().n_filled == 0
    )
    invalid_dir = write_tables(
        tmp_path / "faulty", impressions=[impression(), impression(**fault)]
    )
    with pytest.raises(PySparkException, match=message):
        features.assemble_features(spark, invalid_dir, strict=True).collect()


def test_generated_row_ids_are_unique_for_duplicate_rows(spark, awkward_dir):
    rows = features.assign_row_ids(spark, awkward_dir).collect()
    source_rows = read_rows(awkward_dir, "scoring_impressions")
    assert len({row.row_id for row in rows if row.row_id}) == len(source_rows)
    preserved_cols = ("id", "hour", "device_ip", "received_at")
    assert Counter(row[1:] for row in rows) == Counter(
        tuple(r[k] for k in preserved_cols) for r in source_rows
    )


def test_ids_are_generated_only_when_column_is_missing(spark):
    assert ensure_id(spark.range(5, 7)).collect() == [("5",), ("6",)]
    rows = ensure_id(spark.range(100, numPartitions=5).select(F.lit("same"))).collect()
    assert len({row.id for row in rows}) == 100


def test_samples_are_nested_and_independent_of_partitioning(spark, small_dir):
    df = read_table(spark, small_dir, "impressions")

    def sample_ids(input_df, fraction, seed=42):
        return Counter(
            row.id for row in sample_rows(input_df, fraction, seed).collect()
        )

    assert (
        sample_ids(df, 0.05) < sample_ids(df, 0.2) == sample_ids(df.repartition(7), 0.2)
    )
    assert sample_ids(df, 0.2) != sample_ids(df, 0.2, seed=1)
    assert sample_ids(df, 0).total() == df.count()


def test_rows_without_ids_are_sampled_and_split_by_content(spark, data_dir):
    df = read_table(spark, data_dir, "impressions").drop("id")
    split_counts = dict(
        with_split(sample_rows(df, 0.5)).groupBy("split").count().collect()
    )
    n_rows = df.count()
    assert split_counts == pytest.approx(
        {"train": 0.45 * n_rows, "validation": 0.05 * n_rows}, rel=0.1
    )


@pytest.mark.parametrize(
    ("positives", "negatives", "ratio"), [(2, 8, 4), (0, 5, 5), (5, 0, 0)]
)
def test_class_balance(spark, positives, negatives, ratio):
    df = spark.createDataFrame([(1,)] * positives + [(0,)] * negatives, "label int")
    assert compute_class_balance(df).first() == (positives, negatives, ratio)


def test_profiling_reports_schema(spark, small_dir, caplog):
    with caplog.at_level("INFO", "clickcast"):
        profiles.explore_impressions(spark, small_dir)
    assert "id string, click string" in caplog.text
    n_rows = len(read_rows(small_dir, "impressions"))
    columns = [*((name, "string") for name in FIELDS), ("received_at", "timestamp_ntz")]
    expected = [
        (position, *column, n_rows) for position, column in enumerate(columns, 1)
    ]
    assert sorted(profiles.table_profile(spark, small_dir).collect()) == expected


@pytest.mark.parametrize(
    "build",
    [
        lambda: FeatureSpec(0),
        lambda: FeatureSpec(2**31),
        lambda: FeatureSpec(categoricals=()),
        lambda: FeatureSpec(time_features=("month",)),
        lambda: TrainingConfig(fit=FitSettings(reg_param=-1)),
        lambda: TrainingConfig(fit=FitSettings(elastic_net_param=1.5)),
    ],
)
def test_invalid_settings_are_rejected(build):
    with pytest.raises(ValueError):
        build()
