"""Quality rules: reject documents whose make-up is far from that of their language.

Each document has two histograms, of character classes and of its language's most common words.
A language's reference is the median document, bin by bin, so neither junk nor a large group of
copies moves it much. Menus, shouting, symbol spam and keyword lists all lie far from it.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcast.llm import text_statistics as statistics
from clickcast.llm.frames import (
    column,
    null_safe_join,
    pack_columns,
    text_or_empty,
    unpack_columns,
    with_columns_evaluated_once,
    words,
)
from clickcast.operators.joins import size_aware_join
from clickcast.sources.workspace import materialize

# Shares are rounded to this many steps, which keeps an exact median's state small.
_SHARE_QUANTIZATION_STEPS = 2000

_LETTER = r"\p{L}"
# Takes the longest word's length and the words. Longer ones are passed over before any is tried.
_COMMON_WORD = rf"\s(?={_LETTER}{{1,%d}}+(?!{_LETTER}))(%s)(?!{_LETTER})"
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class DistanceThreshold:
    """How far a histogram may lie from its reference.

    One of fewer than ``min_length`` items is not judged. In a longer one a few odd items still
    weigh much, so the squared limit is widened by ``slack`` over its length.
    """

    distance: float
    min_length: int
    slack: float

    def measure(self, histogram: Column, reference: Column) -> Column:
        is_long = statistics.total(histogram) >= self.min_length
        return F.when(is_long, statistics.jensen_shannon_distance(histogram, reference))

    def allows(self, distance: Column, histogram: Column) -> Column:
        widening = F.try_divide(F.lit(self.slack), statistics.total(histogram))
        return F.coalesce(distance <= F.sqrt(self.distance**2 + widening), F.lit(True))


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    n_common_words: int = 24
    min_reference_docs: int = 10
    characters: DistanceThreshold = DistanceThreshold(0.17, min_length=100, slack=12)
    common_words: DistanceThreshold = DistanceThreshold(0.30, min_length=50, slack=8)

    def __post_init__(self):
        if self.repeat_window < 1:
            raise ValueError(
                f"A window holds one word or more, not {self.repeat_window}"
            )


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """One row for each row of ``docs``: its id, counts, both distances and whether it is ``kept``.

    ``base_failed`` marks texts that are too short or repeat themselves too much. The others are
    kept unless ``char_distance`` or ``word_distance`` is over its limit. A distance is null, and
    does not count, if the text is too short for it or its language has too few documents for a
    reference. References come from all of ``docs``.

    A null text is empty, and so fails. Texts of null or empty language are compared with each
    other by characters only. Repeated rows count each time, other columns are ignored, and no
    rows give no rows.
    """
    judged = _apply_quality_rules(
        _prepare_texts(docs, id_col, text_col, lang_col), rules
    )
    verdict = ("base_failed", "kept", "char_distance", "word_distance")
    return judged.select(F.col("id").alias(id_col), *_COUNT_COLUMNS, *verdict)


def filter_by_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """The rows that ``assess_quality`` keeps, unchanged, even if their ids repeat or are null."""
    texts = _prepare_texts(docs, id_col, text_col, lang_col, pack_columns(docs.columns))
    rejected = (
        _apply_quality_rules(texts, rules)
        .where(~F.col("kept"))
        .select("id", "content")
        .distinct()
    )
    return null_safe_join(texts, rejected, ["id", "content"], "left_anti").select(
        *unpack_columns(docs.columns)
    )


def _prepare_texts(
    docs: DataFrame, id_col: str, text_col: str, lang_col: str, *more: Column
) -> DataFrame:
    text = text_or_empty(text_col)
    language = text_or_empty(lang_col)
    return docs.select(
        column(id_col).alias("id"),
        F.xxhash64(language, text).alias("content"),
        language.alias("language"),
        text.alias("text"),
        *more,
    )


def _apply_quality_rules(texts: DataFrame, rules: QualityRules) -> DataFrame:
    measured = materialize(
        _compute_text_metrics(
            texts, materialize(_find_common_words(texts, rules)), rules
        )
    )
    n_bins = len(statistics.CHARACTER_CLASSES) + rules.n_common_words + 1
    compared = size_aware_join(
        measured,
        materialize(_build_reference_histograms(measured, rules)),
        ["language"],
        F.lit(8 * n_bins),
    )
    chars = F.col("char_counts")
    common = F.col("word_counts")
    distances = with_columns_evaluated_once(
        compared,
        char_distance=rules.characters.measure(chars, F.col("char_reference")),
        word_distance=rules.common_words.measure(common, F.col("word_reference")),
    )
    return distances.withColumn(
        "kept",
        ~F.col("base_failed")
        & rules.characters.allows(F.col("char_distance"), chars)
        & rules.common_words.allows(F.col("word_distance"), common),
    )


def _find_common_words(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """For each language, the lower-case words that most of its documents use."""
    used = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(f"{_LETTER}+"), 0)
    )
    uses = texts.where(F.col("language") != "").select(
        "language", F.explode(used).alias("word")
    )
    # Each task cuts its part of the ranking to the limit before the parts meet.
    rank = F.row_number().over(
        Window.partitionBy("language").orderBy(F.desc("count"), "word")
    )
    return (
        uses.groupBy("language", "word")
        .count()
        .withColumn("rank", rank)
        .where(F.col("rank") <= rules.n_common_words)
        .groupBy("language")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "word")))["word"].alias(
                "common"
            )
        )
    )


def _compute_text_metrics(
    texts: DataFrame, common_words: DataFrame, rules: QualityRules
) -> DataFrame:
    """Everything that the rules need of a text, so that the text itself is not read again."""
    text = F.col("text")
    list_bytes = F.octet_length(F.array_join("common", "")) + 16 * rules.n_common_words
    split = with_columns_evaluated_once(
        size_aware_join(texts, common_words, ["language"], list_bytes),
        words=words(text),
        char_counts=statistics.character_histogram(text),
        uses=_extract_common_words(text, F.col("common")),
    )
    n_words = F.size("words").cast("bigint")
    n_uses = F.array_size("uses")
    each_common = F.transform(
        "common", lambda word: n_uses - F.size(F.array_remove("uses", word))
    )

    def n_chars(name: str) -> Column:
        return F.col("char_counts")[statistics.CHARACTER_CLASSES.index(name)]

    counted = split.select(
        "id",
        "content",
        "language",
        "char_counts",
        F.concat(F.array(n_words - n_uses), each_common).alias("word_counts"),
        n_words.alias("n_words"),
        (F.length(text) - n_chars("space") - n_chars("line_break")).alias("word_chars"),
        n_chars("symbol").alias("n_symbols"),
        statistics.count_duplicate_lines(text).alias("n_dup_lines"),
        statistics.count_repeated_words(F.col("words"), rules.repeat_window).alias(
            "n_repeat_words"
        ),
    )
    base_failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    return counted.withColumn("base_failed", base_failed)


def _extract_common_words(text: Column, common: Column) -> Column:
    """Each word of the text that, in lower case and up to its first non-letter, is a common one."""
    longest = F.array_max(F.transform(common, F.length))
    pattern = F.format_string(_COMMON_WORD, longest, F.array_join(common, "|"))
    found = F.regexp_extract_all(F.concat(F.lit(" "), F.lower(text)), pattern, 1)
    return F.when(common.isNotNull(), found)


def _build_reference_histograms(measured: DataFrame, rules: QualityRules) -> DataFrame:
    """Each language's median share of every bin, among the texts that pass the base rules."""

    def steps(name: str) -> Column:
        n = F.col(f"n_{name}")
        return F.transform(
            name,
            lambda count: F.rint(F.try_divide(count * _SHARE_QUANTIZATION_STEPS, n)),
        )

    def medians(name: str, n_bins: int) -> Column:
        bins = (F.median(F.get(name, at)).cast("bigint") for at in range(n_bins))
        return F.array_compact(F.array(*bins))

    sound = with_columns_evaluated_once(
        measured.where(~F.col("base_failed")),
        n_char_counts=statistics.total(F.col("char_counts")),
        n_word_counts=statistics.total(F.col("word_counts")),
    )
    shares = with_columns_evaluated_once(
        sound, char_steps=steps("char_counts"), word_steps=steps("word_counts")
    )
    references = shares.groupBy("language").agg(
        F.count("*").alias("n_docs"),
        medians("char_steps", len(statistics.CHARACTER_CLASSES)).alias(
            "char_reference"
        ),
        medians("word_steps", rules.n_common_words + 1).alias("word_reference"),
    )
    return references.where(F.col("n_docs") >= rules.min_reference_docs).drop("n_docs")
