"""Scoring jobs: write submissions for new impressions and backfill the score history."""

import logging
from collections.abc import Collection
from datetime import UTC, date, datetime
from itertools import batched
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.functions.hour_codes import is_on_days
from clickcast.model import ClickModel
from clickcast.operators.prepare import ensure_id
from clickcast.operators.scoring import score, score_as_of_arrival
from clickcast.operators.versions import compute_daily_fingerprints
from clickcast.sources.csv_files import read_written_csv, write_csv
from clickcast.sources.files import Journal, SharedPath
from clickcast.sources.tables import read_stored, replace_partitions

HISTORY_SCHEMA = (
    "id string, received_at timestamp_ntz, day date, model_id bigint, click double"
)

_log = logging.getLogger(__name__)


def timestamped_folder(output_dir: str) -> str:
    return f"{output_dir}/submissions/submission_{datetime.now(UTC):%Y%m%d_%H%M%S}"


def run_folder(output_dir: str, run_id: str) -> str:
    """Return a run's submission folder. The id is URL-encoded to prevent path traversal."""
    return f"{output_dir}/submissions/run_{quote(run_id, safe='')}"


def write_submission(
    impressions: DataFrame, model: ClickModel, folder: str, single_file: bool = False
) -> None:
    """Score every row and overwrite ``folder`` with an ``id,click`` CSV.

    Ids are generated if the input has no id column.
    """
    write_csv(score(ensure_id(impressions), model, "id"), folder, single_file)
    _log.info("Wrote a submission to %s", folder)


def read_submission(spark: SparkSession, folder: str) -> DataFrame:
    return read_written_csv(spark, folder, "id string, click double")


def backfill(
    impressions: DataFrame,
    models: list[ClickModel],
    table_dir: str,
    force_days: Collection[date] = (),
    days_per_write: int = 7,
) -> list[date]:
    """Backfill point-in-time scores into a table partitioned by arrival date.

    Each written day is journaled with a signature: its data fingerprint and available models. A
    day is skipped if its signature is unchanged, unless it is in ``force_days``. Writing a day
    overwrites only that partition. Returns the days that were written.
    """
    journal = Journal(SharedPath(impressions.sparkSession, f"{table_dir}/_finished"))
    signatures = {
        day: [
            fingerprint,
            *(f"{m.model_id} {m.saved_at}" for m in models if m.saved_at.date() <= day),
        ]
        for day, fingerprint in compute_daily_fingerprints(impressions).items()
    }
    pending_days = sorted(
        d
        for d in signatures
        if journal.state.get(str(d)) != signatures[d] or d in force_days
    )
    dated_df = impressions.withColumn("day", F.col("received_at").cast("date"))
    for days in batched(pending_days, days_per_write):
        # Invalidate old signatures first so that a partially written day never looks complete.
        if stale_days := [str(day) for day in days if journal.state.get(str(day))]:
            journal.commit(journal.state | dict.fromkeys(stale_days))
        batch_df = dated_df.where(is_on_days(F.col("received_at"), days))
        scores = score_as_of_arrival(batch_df, models, "id", "received_at", "day")
        replace_partitions(scores, table_dir, "day")
        journal.commit(journal.state | {str(day): signatures[day] for day in days})
        _log.info("Scored the days %s to %s", days[0], days[-1])
    return pending_days


def read_score_history(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_stored(spark, table_dir, HISTORY_SCHEMA)
