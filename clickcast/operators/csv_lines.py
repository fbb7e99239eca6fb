"""Validation and parsing of delivered CSV files, given as (file_name, line_no, line_text) rows.

Each file has its own header on line 1. Lines are joined to their header rather than grouped by
file, so even a single large file is processed in parallel. Each later line gets a status:

- ``skipped`` if it is empty or repeats the header,
- ``malformed`` if its quoting is invalid or its field count differs from the header's,
- ``sound`` (valid) otherwise.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcast.functions.codegen import without_whole_stage_codegen
from clickcast.functions.csv_text import (
    CSV_TYPES,
    project_fields,
    find_field_indices,
    parse_header,
    classify_line,
    infer_type_index,
    split_fields,
)
from clickcast.functions.hour_codes import hour_code_to_date
from clickcast.operators.joins import size_aware_join
from clickcast.schema import FIELDS, REQUIRED_FIELDS, string_columns_ddl
from clickcast.sources.workspace import cached, materialize

STAGED_SCHEMA = (
    f"file_name string, line_no bigint, {string_columns_ddl(FIELDS)}, day date"
)
_STATUSES = ("sound", "malformed", "skipped")


def _missing_required_fields(column_names: Column) -> Column:
    return F.array_except(
        F.lit(list(REQUIRED_FIELDS)), F.coalesce(column_names, F.array())
    )


class CsvDelivery:
    """A batch of delivered CSV files. A file missing a required column is rejected entirely."""

    def __init__(self, lines: DataFrame):
        self._lines = lines

    @cached_property
    def _headers(self) -> DataFrame:
        first_lines = self._lines.where(F.col("line_no") == 1)
        headers = first_lines.select("file_name", F.col("line_text").alias("header"))
        return materialize(headers.withColumn("names", parse_header(F.col("header"))))

    def _with_layouts(self, lines: DataFrame) -> DataFrame:
        """Join each line to its file's header, column count, field indices and accepted flag."""
        column_names = F.col("names")
        layouts = self._headers.select(
            "file_name",
            "header",
            F.array_size(column_names).alias("n_columns"),
            find_field_indices(column_names, FIELDS).alias("places"),
            (F.array_size(_missing_required_fields(column_names)) == 0).alias(
                "accepted"
            ),
        )
        return size_aware_join(lines, layouts, ["file_name"], F.octet_length("header"))

    @cached_property
    def _classified(self) -> DataFrame:
        data_line_status = classify_line(
            *map(F.col, ("line_text", "header", "n_columns"))
        )
        status = F.when(F.col("line_no") == 1, "header").otherwise(data_line_status)
        return self._with_layouts(self._lines).withColumn("status", status)

    @contextmanager
    def classified_once(self) -> Iterator["CsvDelivery"]:
        """Yield a cached copy of this delivery, so its lines are read and classified only once."""
        with cached(self._classified.select(*self._lines.columns, "status")) as lines:
            delivery = CsvDelivery(lines)
            delivery._headers, delivery._classified = self._headers, self._with_layouts(
                lines
            )
            yield delivery

    def report(self) -> DataFrame:
        """Return each file's header validation results and line counts by status."""
        status_counts = self._classified.groupBy("file_name").agg(
            *(
                F.count_if(F.col("status") == name).alias(f"{name}_lines")
                for name in _STATUSES
            )
        )
        column_names = F.coalesce("names", F.array())
        return status_counts.join(self._headers, "file_name", "left").select(
            "file_name",
            (F.array_size(_missing_required_fields(column_names)) == 0).alias(
                "accepted"
            ),
            F.array_join(_missing_required_fields(column_names), ",").alias(
                "missing_columns"
            ),
            F.array_contains(column_names, "id").alias("has_id"),
            F.array_contains(column_names, "click").alias("has_click"),
            *(f"{name}_lines" for name in _STATUSES),
        )

    def refused_files(self) -> DataFrame:
        """Return the rejected files, each with all of its missing required columns."""
        files = (
            self._lines.select("file_name")
            .distinct()
            .join(self._headers, "file_name", "left")
        )
        missing = F.array_join(_missing_required_fields(F.col("names")), ",")
        return files.select("file_name", missing.alias("missing_columns")).where(
            missing != ""
        )

    def malformed_lines(self) -> DataFrame:
        """Return the malformed lines of accepted files."""
        return self._accepted("malformed").select("file_name", "line_no", "line_text")

    def impressions(self) -> DataFrame:
        """Parse valid lines of accepted files into ``STAGED_SCHEMA``; empty fields become null."""
        parsed = self._accepted("sound").withColumn(
            "fields", split_fields(F.col("line_text"))
        )
        line_no = without_whole_stage_codegen(F.col("line_no")).alias("line_no")
        records = parsed.select("file_name", line_no, *project_fields(FIELDS))
        return records.withColumn("day", hour_code_to_date(F.col("hour")))

    def _accepted(self, status: str) -> DataFrame:
        return self._classified.where(F.col("accepted") & (F.col("status") == status))

    def column_types(self) -> DataFrame:
        """Infer the narrowest type that fits all values, for each column of each file."""
        valid_lines = self._classified.where(F.col("status") == "sound")
        fields = F.posexplode(split_fields(F.col("line_text"))).alias("at", "value")
        inferred_types = (
            valid_lines.select("file_name", fields)
            .where(F.col("value") != "")
            .groupBy("file_name", "at")
            .agg(
                F.max(infer_type_index("value")).alias("type"), F.count("*").alias("n")
            )
        )
        columns = self._headers.select(
            "file_name", F.posexplode("names").alias("at", "name")
        )
        type_name = F.coalesce(F.get(F.lit(list(CSV_TYPES)), "type"), F.lit("string"))
        return columns.join(inferred_types, ["file_name", "at"], "left").select(
            "file_name",
            (F.col("at") + 1).alias("position"),
            F.col("name").alias("column_name"),
            type_name.alias("inferred_type"),
            F.coalesce("n", F.lit(0)).alias("n_values"),
        )
