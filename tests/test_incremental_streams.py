"""Tests that a small incremental batch does not reshuffle a large processed history."""

from datetime import datetime
from functools import partial

import pytest

from clickcast.plans import streams
from tests.helpers import (
    impression,
    read_rows,
    settings,
    count_shuffled_rows,
    write_rows,
    write_tables,
)

HISTORY_ROWS = 5000
NOON = datetime(2024, 3, 10, 12)


def make_input_batch(ids: range) -> dict[str, list[dict]]:
    metric_row = {
        "metric": "val_auc",
        "step": len(ids),
        "metric_value": 0.5,
        "logged_at": NOON,
    }
    return {
        "scoring_impressions": [impression(str(n), device_ip=f"new {n}") for n in ids],
        "click_reports": [{"id": str(n), "received_at": NOON} for n in ids],
        "metric_logs": [metric_row | {"run_id": str(n)} for n in ids],
    }


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_live_accuracy,
        streams.stream_unseen_levels,
        streams.stream_leaderboard,
    ],
)
def test_incremental_batch_does_not_reshuffle_history(
    spark, awkward_dir, tmp_path, query
):
    data_dir = write_tables(
        tmp_path / "data",
        impressions=[impression(device_ip=str(n)) for n in range(HISTORY_ROWS)],
        trial_runs=[
            {"run_id": str(n), "tags": ["sweep"], "created_at": ""}
            for n in range(HISTORY_ROWS)
        ],
        **{
            name: read_rows(awkward_dir, name)
            for name in ("saved_models", "model_weights")
        },
    )
    shuffle_counts = []
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for batch_id, ids in enumerate([range(HISTORY_ROWS), range(3)]):
            for table, rows in make_input_batch(ids).items():
                write_rows(
                    tmp_path / "data" / f"{table}.parquet" / f"{batch_id}.parquet",
                    table,
                    rows,
                )
            run_query = partial(query, spark, data_dir, str(tmp_path / "job"))
            shuffle_counts.append(
                count_shuffled_rows(spark, run_query, tmp_path / f"events-{batch_id}")
            )
    assert shuffle_counts[0] >= HISTORY_ROWS and shuffle_counts[1] < HISTORY_ROWS / 10
