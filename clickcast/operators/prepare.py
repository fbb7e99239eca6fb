"""Convert raw log rows to typed model inputs. Training and scoring both use ``prepare_inputs``."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcast.functions.fields import level, number, text
from clickcast.functions.hour_codes import hour_start, weekday
from clickcast.schema import CATEGORICALS
from clickcast.settings import FeatureSpec


class MissingColumnsError(ValueError):
    """Raised when the input is missing required columns."""

    def __init__(self, names: Sequence[str]):
        super().__init__(f"The input lacks required columns: {', '.join(names)}")
        self.names = tuple(names)


def has_column(df: DataFrame, name: str) -> bool:
    return name.lower() in (column.lower() for column in df.columns)


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise a single ``MissingColumnsError`` listing all missing columns, if there are any."""
    if missing := [name for name in names if not has_column(df, name)]:
        raise MissingColumnsError(missing)


def get_required_columns(df: DataFrame, spec: FeatureSpec) -> list[str]:
    """Return the columns ``prepare_inputs`` needs, including ``hour`` if a time feature is absent."""
    needs_hour = not all(has_column(df, name) for name in spec.time_features)
    return [*(["hour"] if needs_hour else []), *spec.categoricals, *spec.numerics]


def prepare_inputs(
    df: DataFrame, spec: FeatureSpec, *passthrough_cols: Column | str
) -> DataFrame:
    """Select ``passthrough_cols``, then categorical levels, numerics as doubles, and time features.

    Time features in the input take precedence over those derived from the hour code. Unparseable
    numerics and times become null, or fail the job if the spec is strict.
    """
    require_columns(df, get_required_columns(df, spec))
    hour_code = text("hour") if has_column(df, "hour") else F.lit(None).cast("string")
    timestamp = F.col("_hour_start")
    derived_cols = {
        "hour_of_day": F.hour(timestamp),
        "day_of_week": weekday(timestamp, spec.monday_first),
    }
    numeric_cols = {name: number(name) for name in spec.numerics}
    for name in spec.time_features:
        provided_cols = [F.col(name).try_cast("int")] if has_column(df, name) else []
        numeric_cols[name] = F.coalesce(*provided_cols, derived_cols[name])
    if spec.strict:
        numeric_cols = {
            name: _raise_if_null(
                value, name, hour_code if name in derived_cols else text(name)
            )
            for name, value in numeric_cols.items()
        }
    return df.withColumn("_hour_start", hour_start(hour_code)).select(
        *passthrough_cols,
        *(level(name).alias(name) for name in spec.categoricals),
        *(value.alias(name) for name, value in numeric_cols.items()),
    )


def _raise_if_null(value: Column, name: str, raw_value: Column) -> Column:
    message = F.format_string(f"Cannot read {name} from the text '%s'", raw_value)
    return F.coalesce(value, F.raise_error(message))


def unpivot_categoricals(df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot the categorical columns to long format: ``id_cols``, column_name and level."""
    long_df = df.unpivot(list(id_cols), list(CATEGORICALS), "column_name", "level")
    return long_df.withColumn("level", level("level"))


def count_levels(df: DataFrame) -> DataFrame:
    """Return the row count, n_rows, of each observed (column_name, level) pair."""
    return (
        unpivot_categoricals(df)
        .groupBy("column_name", "level")
        .agg(F.count("*").alias("n_rows"))
    )


def generate_row_id() -> Column:
    """Generate a unique string ID without a shuffle. Values depend on the input partitioning."""
    return F.monotonically_increasing_id().cast("string")


def ensure_id(df: DataFrame) -> DataFrame:
    """Convert ``id`` to a string, or generate IDs if the column is missing."""
    return df.withColumn(
        "id", text("id") if has_column(df, "id") else generate_row_id()
    )
