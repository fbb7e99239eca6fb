"""DataFrame helpers shared by the text operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In Spark regexes, whitespace is the space and the ASCII controls from tab to carriage return.
WORD_PATTERN = r"\S+"
ROW_COL = "row"


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    # The JVM bypasses the regex engine when splitting on a single literal character.
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def pack_columns(names: Sequence[str]) -> Column:
    """Pack the caller's columns into a struct to avoid name collisions with internal columns."""
    return F.struct(*map(column, names)).alias(ROW_COL)


def unpack_columns(names: Sequence[str], *added_cols: str) -> list[Column]:
    """Return the unpacked columns followed by ``added_cols``, which replace any of the same name."""
    passthrough_cols = (
        name for name in names if name.lower() not in map(str.lower, added_cols)
    )
    return [
        *(F.col(ROW_COL)[name].alias(name) for name in passthrough_cols),
        *map(column, added_cols),
    ]


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated only once per row.

    The optimizer inlines a plain projection into downstream filters and lambdas, which would
    rebuild an array once per element. It does not inline through a generator.
    """
    struct_col = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", F.inline(F.array(struct_col)))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on keys that may be null or skewed.

    Null-safe equality gives each side its own shuffle, even if ``right`` was just grouped by the
    join keys. Adaptive query execution needs this to split a skewed key across tasks.
    """
    key_aliases = {key: f"_looked_up_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide as integers, staying exact beyond a double's 53 bits of precision."""
    return F.call_function(
        "div", dividend.cast("bigint"), F.lit(divisor).cast("bigint")
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
