"""Test helpers for building small tables and comparing results against DuckDB."""

import csv
import gzip
import io
import itertools
import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from clickcast.schema import CATEGORICALS, NUMERICS, TABLE_SCHEMAS
from clickcast.sources.tables import records_to_df

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "map<string,double>": pa.map_(pa.string(), pa.float64()),
}


def impression(row_id: str | None = "1", **changes) -> dict:
    """Build a valid training or scoring impression with the given field overrides."""
    fields = {name: "a" for name in CATEGORICALS} | {name: "1" for name in NUMERICS}
    time_fields = {"hour": "24031002", "received_at": datetime(2024, 3, 10, 2, 30)}
    return {"id": row_id, "click": "0"} | time_fields | fields | changes


def write_rows(path: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Write rows to a Parquet file using the named table's schema."""
    columns = (column.split() for column in TABLE_SCHEMAS[table_name].split(", "))
    schema = pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns)
    path.parent.mkdir(parents=True, exist_ok=True)
    # Write atomically so that a running stream never reads a partial file.
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(pa.Table.from_pylist(list(rows), schema), temp_path)
    temp_path.rename(path)


def write_tables(output_dir: Path, **tables: Iterable[dict]) -> str:
    for name, rows in tables.items():
        write_rows(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)


def create_table_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    return records_to_df(spark, rows, TABLE_SCHEMAS[table_name])


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_csv_file(path: Path, rows: Iterable[dict], columns: Sequence[str]) -> None:
    """Write a CSV with a header, gzipped if the path ends in ``.gz``. Columns may use any case."""
    path.parent.mkdir(parents=True, exist_ok=True)
    opener = gzip.open if path.suffix == ".gz" else open
    with opener(path, "wt", newline="", encoding="utf-8") as file:
        writer = csv.writer(file)
        writer.writerow(columns)
        writer.writerows([row.get(name.lower()) for name in columns] for row in rows)


def read_csv_files(directory: Path | str) -> list[list[list[str]]]:
    """Return the rows of each CSV file in a directory, parsed independently of Spark."""
    contents = []
    for path in sorted(Path(directory).glob("*.csv")):
        with open(path, newline="", encoding="utf-8") as file:
            contents.append(list(csv.reader(file)))
    return contents


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


class Stop(Exception):
    """Raised to simulate the job being killed."""


def fail_on_call(target: object, name: str, at_call: int):
    """Patch a function to raise ``Stop`` on call number ``at_call`` and run normally otherwise."""
    original = getattr(target, name)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == at_call:
            raise Stop
        return original(*args, **kwargs)

    return mock.patch.object(target, name, wrapper)


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def count_shuffled_rows(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> int:
    """Count the shuffle records written by ``action``, using a dedicated event log."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    log_conf = sc.getConf().set("spark.eventLog.compress", "false")
    log_conf.set("spark.eventLog.rolling.enabled", "false")
    log_dir.mkdir()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "work", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), log_conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    counts = re.findall(
        r'"Shuffle Records Written":(\d+)', (log_dir / "work").read_text()
    )
    return sum(map(int, counts))


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect(config={"threads": "2"}) as connection:
        connection.execute("SET enable_progress_bar = false")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(query))


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB query, ignoring row order."""
    actual = result_df.toArrow()
    expected = run_sql(query, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected, strict=True):
        assert _is_close(got, wanted), f"{got} is not {wanted}"


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sort_key(row: Sequence) -> tuple:
    """Sort by exact values first so that floating-point rounding cannot change the row order."""
    inexact_mask = [isinstance(value, float) and math.isfinite(value) for value in row]
    pairs = list(zip(row, inexact_mask, strict=True))
    return (
        ["" if is_inexact else repr(value) for value, is_inexact in pairs],
        [float(f"{value:.12g}") for value, is_inexact in pairs if is_inexact],
    )


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    return got == wanted
