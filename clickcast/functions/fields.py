"""Parsers for the string fields of an impression log.

The parsers take a column name and accept any type that can be cast to string. They are written
as SQL because a plan contains dozens of them, and each then costs a single call into the JVM.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickcast.schema import MISSING_LEVEL

# Spark's cast alone is too lenient: it also accepts "NaN", "1d" and hexadecimal floats.
_DECIMAL_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def text_sql(name: str) -> str:
    return f"string({quoted(name)})"


def _parse_double_sql(name: str) -> str:
    numeric_sql = f"CASE WHEN {text_sql(name)} RLIKE r'{_DECIMAL_NUMBER}' THEN {text_sql(name)} END"
    return f"try_cast({numeric_sql} AS double)"


def text(name: str) -> Column:
    return F.expr(text_sql(name))


def number_sql(name: str) -> str:
    return f"nullif(nullif({_parse_double_sql(name)}, double('inf')), double('-inf'))"


def number(name: str) -> Column:
    """Parse the field as a finite double, ignoring surrounding spaces. Return null if invalid."""
    return F.expr(number_sql(name))


def label(name: str = "click") -> Column:
    """Parse a binary label: 1 for a click, 0 for no click and null for any other value."""
    parsed = f"CASE {_parse_double_sql(name)} WHEN 0 THEN 0 WHEN 1 THEN 1 END"
    return F.expr(
        f"CASE {text_sql(name)} WHEN '0' THEN 0 WHEN '1' THEN 1 ELSE {parsed} END"
    )


def category_sql(name: str) -> str:
    return f"if({text_sql(name)} <> '', {text_sql(name)}, '{MISSING_LEVEL}')"


def level(name: str) -> Column:
    """Return a categorical value as a string, replacing null and empty with ``MISSING_LEVEL``."""
    return F.expr(category_sql(name))


def content_key(names: list[str]) -> Column:
    """Hash the values of the named columns into a single string key."""
    return F.expr(f"string(xxhash64({', '.join(map(text_sql, names))}))")


def token(column_name: Column, category: Column) -> Column:
    """Build a ``name=value`` token to hash. The name distinguishes equal values across columns."""
    return F.concat(column_name, F.lit("="), category)


def is_finite(value: Column) -> Column:
    """Return whether the value is finite. NaN gives false, as Spark orders it above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)
