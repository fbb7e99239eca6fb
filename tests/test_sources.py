import math
from dataclasses import replace
from itertools import permutations
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from clickcast import model as limits
from clickcast.jobs.ingest import stage_folder
from clickcast.operators.prepare import prepare_inputs
from clickcast.operators.sampling import filter_labelled
from clickcast.operators.scoring import expected_clicks, score
from clickcast.schema import FIELDS
from clickcast.settings import FeatureSpec
from clickcast.sources import workspace
from clickcast.sources.csv_files import read_csv, read_csv_lines, write_csv
from clickcast.sources.impressions import read_training_log
from clickcast.sources.models import (
    ModelNotFoundError,
    ModelRegistry,
    load_model,
    save_model,
)
from clickcast.sources.run_log import append_runs, read_runs, record_run
from clickcast.sources.snapshots import SnapshotTable
from clickcast.sources.tables import read_table, spread, write_table
from tests.helpers import (
    assert_same_rows,
    impression,
    read_rows,
    settings,
    create_table_df,
    write_csv_file,
)


@pytest.mark.parametrize("name", ["log.csv", "log.gz"])
def test_csv_columns_are_strings_unless_type_inference_is_enabled(
    spark, tmp_path, name
):
    row = {
        "id": "10000000000000000001",
        "c1": "00000123",
        "site": ' a,"b" ',
        "c14": "1.5",
    }
    write_csv_file(tmp_path / name, [row], ["id", "C1", "site", "C14"])
    assert read_csv(spark, str(tmp_path / name)).first().asDict() == row
    typed_df = read_csv(spark, str(tmp_path / name), infer_types=True)
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "decimal(20,0)",
        "int",
        "string",
        "double",
    ]


def test_each_csv_file_is_parsed_with_its_own_header(spark, tmp_path):
    write_csv_file(tmp_path / "one file.csv", [{"a": "1", "b": "2"}], ["a", "b"])
    write_csv_file(
        tmp_path / "two+[2].csv.gz", [{"a": "3", "b": "4", "c": "5"}], ["c", "B", "A"]
    )
    (tmp_path / "three.csv").write_text(
        "\N{BYTE ORDER MARK}b,a\n7,6\n", encoding="utf-8"
    )
    rows = read_csv(spark, str(tmp_path)).select("a", "b", "c").collect()
    assert sorted(rows) == [("1", "2", None), ("3", "4", "5"), ("6", "7", None)]
    assert read_csv(spark, str(tmp_path), required=["a", "c"]).columns == ["a", "b"]


def test_read_csv_matches_staging_on_malformed_lines_and_duplicate_columns(
    spark, tmp_path
):
    header = ",".join([*FIELDS, "SITE_ID"])
    valid_line = ",".join(map(str, range(25)))
    # Synthetic lines: valid, truncated, extra field, unclosed quote, and skipped (blank, header).
    lines = [
        header,
        valid_line,
        "2,1,24031005",
        f"{valid_line},more",
        f'"{valid_line}',
        "",
        header,
    ]
    (tmp_path / "log.csv").write_text("\n".join(lines))
    [parsed_row] = read_csv(spark, str(tmp_path / "log.csv")).collect()
    [staged_row] = stage_folder(
        spark, str(tmp_path / "log.csv"), str(tmp_path / "out")
    ).collect()
    assert parsed_row.asDict() == {name: str(i) for i, name in enumerate(FIELDS)}
    assert staged_row[:-1] == ("log.csv", 2, *parsed_row)


def test_staging_distinguishes_same_filename_in_different_directories(spark, tmp_path):
    for day, columns in ((1, FIELDS), (2, FIELDS[::-1])):
        write_csv_file(
            tmp_path / "in" / f"dt={day}" / "log.csv", [impression(str(day))], columns
        )
    staged_df = stage_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert sorted(row[:3] for row in staged_df.collect()) == [
        ("dt=1/log.csv", 2, "1"),
        ("dt=2/log.csv", 2, "2"),
    ]


def test_read_csv_handles_many_column_orders_in_one_directory(spark, tmp_path):
    for i, columns in enumerate(permutations("abcde")):
        write_csv_file(tmp_path / f"{i}.csv", [dict(zip("abcde", "12345"))], columns)
    assert (
        read_csv(spark, str(tmp_path)).select(*"abcde").collect()
        == [tuple("12345")] * 120
    )


def test_rebalancing_avoids_small_files_per_partition(spark, tmp_path):
    df = spark.range(300, numPartitions=10).withColumn("day", F.col("id") % 3)
    write_table(df, str(tmp_path), "day", rebalance=True)
    assert len(list(tmp_path.glob("day=*/*.parquet"))) == 3


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    lines = ["" if number % 50 == 0 else f"line {number}" for number in range(1, 3001)]
    (tmp_path / "big 1+1.csv").write_text("\r\n".join(lines) + "\r\n")
    write_csv_file(tmp_path / "small.gz", [{"a": "1"}], ["a"])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        rows = read_csv_lines(spark, str(tmp_path)).collect()
    expected = [("big 1+1.csv", *line) for line in enumerate(lines, 1)]
    assert sorted(rows) == [*expected, ("small.gz", 1, "a"), ("small.gz", 2, "1")]


def test_gzip_input_is_repartitioned_to_default_parallelism(spark, tmp_path):
    rows = ({"a": f"{i**7 % 10**30:x}"} for i in range(200_000))
    write_csv_file(tmp_path / "train.gz", rows, ["a"])
    partition_ids_df = spread(read_csv(spark, str(tmp_path / "train.gz"))).select(
        F.spark_partition_id()
    )
    assert partition_ids_df.distinct().count() == spark.sparkContext.defaultParallelism


def test_missing_training_log_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="train.gz"):
        read_training_log(spark, str(tmp_path))


def test_model_round_trip_preserves_feature_settings_and_scores(
    spark, awkward_dir, tmp_path
):
    latest = ModelRegistry.open(spark, awkward_dir).latest()
    model = replace(latest, spec=replace(latest.spec, monday_first=True))
    save_model(spark, latest, str(tmp_path))
    (tmp_path / "left_over").write_text("from an earlier model")
    save_model(spark, model, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    assert not (tmp_path / "left_over").exists()
    assert vars(loaded) | {"weights": None} == vars(model) | {"weights": None}
    df = read_table(spark, awkward_dir, "scoring_impressions")
    assert score(df, loaded).collect() == score(df, model).collect()
    assert score(df, loaded).collect() != score(df, latest).collect()


def test_large_model_can_overwrite_its_source_path(
    spark, awkward_dir, tmp_path, monkeypatch
):
    save_model(spark, ModelRegistry.open(spark, awkward_dir).latest(), str(tmp_path))
    weights = sorted(spark.read.parquet(str(tmp_path)).collect())
    monkeypatch.setattr(limits, "MAX_SHIPPED_WEIGHTS", 3)
    save_model(spark, load_model(spark, str(tmp_path)), str(tmp_path))
    assert (
        sorted(load_model(spark, str(tmp_path)).weights.frame(spark).collect())
        == weights
    )


def test_scoring_does_not_allocate_empty_hash_bins(spark, awkward_dir):
    bins = 2**31 - 1
    model_row = read_rows(awkward_dir, "saved_models")[0] | {
        "hash_bins": bins,
        "intercept": 0.0,
    }
    weight_row = {
        "model_id": model_row["model_id"],
        "slot": bins,
        "weight": math.log(3),
    }
    tables = create_table_df(spark, "saved_models", [model_row]), create_table_df(
        spark, "model_weights", [weight_row]
    )
    df = create_table_df(spark, "scoring_impressions", [impression(c14="1")])
    assert score(df, ModelRegistry(*tables).latest()).first().click == pytest.approx(
        0.75
    )


def test_model_load_save_and_export_errors_are_raised(spark, awkward_dir, tmp_path):
    with pytest.raises(ModelNotFoundError, match="train one first"):
        load_model(spark, str(tmp_path))
    with pytest.raises(TypeError):
        save_model(spark, "not a model", str(tmp_path))
    (tmp_path / "file").write_text("")
    with pytest.raises(Exception, match="Mkdirs|not a directory"):
        ModelRegistry.open(spark, awkward_dir).export(str(tmp_path / "file"))


def test_saved_mllib_pipeline_loads_and_matches_mllib_scores(
    spark, small_dir, tmp_path
):
    spec = FeatureSpec(500, ("C1", "site_id", "app_id"), ("C14", "C20"))
    labelled_df = filter_labelled(read_table(spark, small_dir, "impressions"))
    prepared_df = prepare_inputs(labelled_df, spec, "id", "label").fillna(0)
    stages = [
        FeatureHasher(
            inputCols=list(spec.categoricals), outputCol="block", numFeatures=500
        ),
        VectorAssembler(inputCols=["block", *spec.magnitudes], outputCol="features"),
        LogisticRegression(maxIter=5, regParam=0.01),
    ]
    pipeline_model = Pipeline(stages=stages).fit(prepared_df)
    pipeline_model.save(str(tmp_path / "model"))
    model = load_model(spark, str(tmp_path / "model"))
    assert model.spec == spec
    expected_df = pipeline_model.transform(prepared_df).select(
        "id", vector_to_array("probability")[1]
    )
    assert_same_rows(score(labelled_df, model, "id").collect(), expected_df.collect())
    with pytest.raises(ValueError, match="class counts"):
        expected_clicks(labelled_df, model, "site_id")
    assert (
        load_model(spark, str(tmp_path / "model"), class_counts=(2, 9)).train_neg == 9
    )


def test_run_log_append_preserves_existing_records(spark, tmp_path):
    log_dir = str(tmp_path / "runs")
    assert read_runs(spark, log_dir).count() == 0
    for run_id in ("a", "b"):
        run = {"run_id": run_id, "name": "two\nlines", "created_at": "2024"}
        append_runs(create_table_df(spark, "trial_runs", [run]), log_dir)
    assert sorted(row.run_id for row in read_runs(spark, log_dir).collect()) == [
        "a",
        "b",
    ]
    assert (
        sum(
            len(path.read_text().splitlines()) for path in Path(log_dir).rglob("*.json")
        )
        == 2
    )


def test_record_run_rejects_duplicate_run_id(spark, tmp_path):
    run = {"run_id": "a/b", "summary": {"val_auc": None, "train_pos": 3}}
    record_run(spark, run, str(tmp_path))
    with pytest.raises(FileExistsError):
        record_run(spark, run, str(tmp_path))
    assert read_runs(spark, str(tmp_path)).select(*run).collect() == [
        tuple(run.values())
    ]


@pytest.mark.parametrize("write", [write_csv, write_table])
def test_path_not_written_by_job_is_not_overwritten(spark, tmp_path, write):
    notes_file = tmp_path / "notes.txt"
    notes_file.write_text("keep")
    for path in (tmp_path, notes_file):
        with pytest.raises(FileExistsError):
            write(spark.range(1), str(path))
    assert notes_file.read_text() == "keep"


def test_commit_from_stale_writer_is_rejected(spark, tmp_path):
    writer, stale_writer = (
        SnapshotTable(spark, str(tmp_path), "id bigint") for _ in range(2)
    )
    writer.replace_all(spark.range(3))
    with pytest.raises(FileExistsError):
        stale_writer.replace_all(spark.range(9))
    assert SnapshotTable(spark, str(tmp_path), "id bigint").read().count() == 3


def test_intermediate_results_are_staged_in_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert workspace.new_scratch_path(spark, "test").startswith(checkpoint_dir)
    with workspace.staged(spark.range(3)) as staged_df:
        staged_file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert staged_file.is_relative_to(checkpoint_dir) and staged_file.exists()
    assert not staged_file.parent.exists()


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
