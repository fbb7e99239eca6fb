"""Strict parsing of individual CSV lines.

Spark's CSV parser silently repairs malformed quoting and needs one schema for all its input. These
expressions reject malformed lines and support any number of fields.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickcast.functions.fields import number, quoted

# A field is either double-quoted, with inner quotes doubled, or contains no quotes. Possessive
# quantifiers avoid backtracking and stack growth, regardless of line length.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_VALID_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"

# Column types from narrowest to widest; each accepts every value of the preceding types.
CSV_TYPES = ("int", "bigint", "decimal", "double", "string")


def _extract_raw_fields(line: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})"), 1
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN),
        F.transform(_extract_raw_fields(line), _unquote),
    )


def count_fields(line: Column) -> Column:
    """Count fields, without splitting where possible. Return null if quoting is malformed."""
    n_commas = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
    return F.when(~line.contains('"'), n_commas + 1).when(
        line.rlike(_VALID_LINE_PATTERN), F.array_size(_extract_raw_fields(line))
    )


def strip_bom(line: Column) -> Column:
    return F.regexp_replace(line, "\\A\N{BYTE ORDER MARK}", "")


def parse_header(line: Column) -> Column:
    """Return the header's lowercase column names, or an empty array if it is malformed."""
    names = split_fields(strip_bom(line))
    return F.coalesce(F.transform(names, lambda name: F.lower(name)), F.array())


def classify_line(line: Column, header: Column, n_columns: Column) -> Column:
    """Label a line 'skipped' (empty or header), 'sound' (expected field count) or 'malformed'."""
    return (
        F.when((line == "") | (line == header), "skipped")
        .when(count_fields(line) == n_columns, "sound")
        .otherwise("malformed")
    )


def find_field_indices(header: Column, columns: Sequence[str]) -> Column:
    """Return the first index of each column in the parsed header, or -1 if it is missing."""
    names = F.lit(list(columns)).cast("array<string>")
    return F.transform(names, lambda name: F.array_position(header, name) - 1).cast(
        "array<int>"
    )


def project_fields(columns: Sequence[str]) -> list[Column]:
    """Select columns from ``fields`` using the indices in ``places``. Empty strings become null."""
    return [
        F.expr(f"nullif(get(fields, places[{i}]), '') AS {quoted(name)}")
        for i, name in enumerate(columns)
    ]


def infer_type_index(name: str) -> Column:
    """Return the ``CSV_TYPES`` index of the narrowest type that fits the space-trimmed field."""
    text = F.col(quoted(name))
    integer_value = text.try_cast("decimal(38,0)")
    integer_type_index = (
        F.when(F.octet_length(text) < 10, 0)
        .when(integer_value.between(-(2**31), 2**31 - 1), 0)
        .when(integer_value.between(-(2**63), 2**63 - 1), 1)
        .otherwise(2)
    )
    return (
        F.when(
            text.rlike(r"\A *+[+-]?(?=[0-9])0*+[0-9]{0,38}+ *+\z"), integer_type_index
        )
        .when(number(name).isNotNull(), 3)
        .otherwise(4)
    )
