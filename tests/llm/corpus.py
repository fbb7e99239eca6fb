"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickcast.sources.tables import records_to_df

TEXT_SCHEMA = "doc_id bigint, text string"
DOCUMENT_SCHEMA = f"{TEXT_SCHEMA}, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Two  words ",
    "no break　wide \u0085 next\x1cline",
    "İstanbul ΟΔΟΣ straße é ́x 😀😀 漢字かな\0nul",
    "it's  we'll 'd <|endoftext|> x<|startoftext|>y 12345 a,b. c!? ...",
    "unbroken" * 3000,
]

# Column names that collide with the operators' internal columns or require quoting.
_CONFLICTING_COLUMNS = [
    "row",
    "id",
    "key",
    "bucket",
    "task",
    "content",
    "count",
    "size",
    "a.b",
    "c`d",
]


def frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = TEXT_SCHEMA
) -> DataFrame:
    column_names = StructType.fromDDL(schema).names
    return records_to_df(spark, (dict(zip(column_names, row)) for row in rows), schema)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in _CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    assert all(
        row[name] == name for row in df.collect() for name in _CONFLICTING_COLUMNS
    )


def sort_nulls_first(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "sha",
        "bé",
        "dor",
        "in",
        "vo",
        "pra",
        "ul",
    ]
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def generate_prose(
    rng: random.Random,
    n_words: int,
    stop_words: Sequence[str] = ("the", "of", "and", "to"),
) -> str:
    """Generate random sentences in which about 40% of the words are stop words."""
    words = [
        rng.choice(stop_words) if rng.random() < 0.4 else w
        for w in generate_words(rng, n_words)
    ]
    sentences = (" ".join(words[i : i + 12]) for i in range(0, n_words, 12))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def mutate_text(rng: random.Random, text: str, n_changes: int) -> str:
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_changes):
        words[i] = f"x{rng.getrandbits(40):x}"
    return " ".join(words)
