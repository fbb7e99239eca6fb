"""Tests that skew handling and non-broadcast paths, forced by low thresholds, preserve results."""

import pytest
from pyspark.sql import functions as F

from clickcast import model
from clickcast.operators import joins
from clickcast.plans import (
    evaluation,
    evaluation_sql,
    ingest,
    ingest_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    submissions,
    submissions_sql,
)
from tests.helpers import assert_matches_sql, settings

pytestmark = pytest.mark.concurrent


@pytest.fixture(scope="module")
def nothing_is_small(spark):
    no_broadcasts = settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with no_broadcasts, pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
        patch.setattr(joins, "MIN_HOT_ROWS", 2)
        patch.setattr(model, "MAX_SHIPPED_WEIGHTS", 3)
        yield


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (evaluation.auc_by_site, evaluation_sql.AUC_BY_SITE),
        (evaluation.compare_runs_auc, evaluation_sql.COMPARE_RUNS_AUC),
        (ingest.check_csv_files, ingest_sql.CHECK_CSV_FILES),
        (ingest.stage_csv_files, ingest_sql.STAGE_CSV_FILES),
        (scoring.batch_inference, scoring_sql.BATCH_INFERENCE),
        (scoring.explain_scores, scoring_sql.EXPLAIN_SCORES),
        (scoring.model_save_load, scoring_sql.MODEL_SAVE_LOAD),
        (scoring.top_weighted_levels, scoring_sql.TOP_WEIGHTED_LEVELS),
        (streams.stream_live_accuracy, streams_sql.STREAM_LIVE_ACCURACY),
        (streams.stream_unseen_levels, streams_sql.STREAM_UNSEEN_LEVELS),
        (submissions.check_submissions, submissions_sql.CHECK_SUBMISSIONS),
        (submissions.grade_submissions, submissions_sql.GRADE_SUBMISSIONS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_matches_sql_without_broadcasts(
    spark, awkward_dir, nothing_is_small, query, statement
):
    assert_matches_sql(query(spark, awkward_dir), statement, awkward_dir)


def test_salted_join_spreads_identical_hot_key_rows_across_partitions(
    spark, nothing_is_small
):
    skewed_key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("key")
    df = spark.range(9000, numPartitions=8).select(skewed_key)
    lookup_df = spark.range(-1, 9000).selectExpr("id AS key", "id * 2 AS twice")
    joined = (
        joins.salted_join(df, lookup_df, ["key"])
        .select("*", F.spark_partition_id())
        .collect()
    )
    assert len(joined) == 9000 and all(doubled == 2 * key for key, doubled, _ in joined)
    assert len({partition_id for key, _, partition_id in joined if key == -1}) > 1
