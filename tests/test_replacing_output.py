"""Tests that overwriting output never loses the previous version."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from clickcast.sources.csv_files import read_written_csv, write_csv
from clickcast.sources.tables import read_stored, write_table

pytestmark = [
    pytest.mark.concurrent,
    pytest.mark.parametrize(
        ("write", "read"), [(write_table, read_stored), (write_csv, read_written_csv)]
    ),
]


def read_stored_ids(spark, read, path) -> list[int]:
    return sorted(row.id for row in read(spark, str(path), "id bigint").collect())


def test_failed_write_preserves_previous_output(spark, tmp_path, write, read):
    output_dir = str(tmp_path / "out")
    write(spark.range(3), output_dir)
    failing_expr = F.when(F.col("id") < 8, F.col("id")).otherwise(
        F.raise_error("stopped")
    )
    with pytest.raises(PySparkException, match="stopped"):
        write(spark.range(9).select(failing_expr.alias("id")), output_dir)
    assert read_stored_ids(spark, read, output_dir) == [0, 1, 2]


def test_overwriting_source_path_retains_previous_version(spark, tmp_path, write, read):
    output_dir = str(tmp_path / "out")
    write(spark.range(3), output_dir)
    write(read(spark, output_dir, "id bigint").where("id > 0"), output_dir)
    assert read_stored_ids(spark, read, output_dir) == [1, 2]
    assert read_stored_ids(spark, read, tmp_path / ".out.versions" / "00000001") == [
        0,
        1,
        2,
    ]
