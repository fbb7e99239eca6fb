"""Column expressions for per-document text statistics."""

from collections.abc import Callable
from functools import partial
from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickcast.llm.frames import WORD_PATTERN, let

# Lowercase and caseless letters make up most prose; the rarer classes categorize what remains.
_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
_RARER_CLASSES = {
    "line_break": r"\x09-\x0D",
    "capital": r"\p{Lu}\p{Lt}",
    "digit": r"\p{N}",
    "punctuation": r""".,;:'"()\-""",
    "emphasis": r"!?",
    "symbol": r"#*$%&|<>",
}
CHARACTER_CLASSES = ("letter", "space", *_RARER_CLASSES, "other")


def character_histogram(text: Column) -> Column:
    """Count the code points in each of ``CHARACTER_CLASSES``, in that order."""

    def count_classes(remaining: Column) -> Column:
        rare_counts = (
            F.length(F.regexp_replace(remaining, f"[^{chars}]+", ""))
            for chars in _RARER_CLASSES.values()
        )
        n_spaces = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))
        return let(
            F.array(n_spaces, *rare_counts),
            lambda counts: add_derived_counts(counts, F.length(remaining)),
        )

    def add_derived_counts(counts: Column, n_remaining: Column) -> Column:
        n_letters = F.length(text) - n_remaining - counts[0]
        return F.concat(
            F.array(n_letters), counts, F.array(n_remaining + counts[0] - total(counts))
        )

    # An explicit character list is fastest to match and leaves about 10% of the text for other patterns.
    stripped = F.regexp_replace(text, f"[ {ascii_lowercase}]+", "")
    return let(F.regexp_replace(stripped, f"[{_LETTERS}]+", ""), count_classes)


def count_duplicate_lines(text: Column) -> Column:
    """Count lines that duplicate an earlier line, ignoring lines with no words."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    ).cast("bigint")


def count_repeated_words(words: Column, width: int) -> Column:
    """Count the words covered by n-grams of length ``width`` that occur more than once.

    ``words`` is referenced several times, so pass a precomputed column.
    """
    n_ngrams = F.size(words) - width + 1
    hashes = _sliding_windows(
        F.transform(words, lambda word: F.xxhash64(word)),
        width,
        lambda left, right, step: left.bitwiseXOR(F.shiftleft(right, step)),
    )
    ngrams = _sliding_windows(
        words, width, lambda left, right, _: F.concat_ws(" ", left, right)
    )

    def count_covered_words(starts: Column) -> Column:
        def count_non_overlapping(start: Column, i: Column) -> Column:
            return F.least(F.get(starts, i + 1) - start, F.lit(width))

        return total(F.transform(starts, count_non_overlapping))

    # Distinct hashes imply distinct n-grams, so most texts skip building the n-gram strings.
    duplicate_starts = _find_duplicate_indices(F.slice(ngrams, 1, n_ngrams))
    return (
        F.when(n_ngrams < 2, 0)
        .when(F.size(F.array_distinct(F.slice(hashes, 1, n_ngrams))) == n_ngrams, 0)
        .otherwise(let(F.sort_array(duplicate_starts), count_covered_words))
    )


def _sliding_windows(
    items: Column, width: int, combine: Callable[[Column, Column, int], Column]
) -> Column:
    """Compute a value for the ``width``-item window starting at each item. Trailing windows are partial.

    Each pass up to doubles the window size. ``combine`` takes two windows and their start offset.
    """

    def extend_windows(windows: Column, step: int) -> Column:
        shifted = F.slice(windows, step + 1, F.size(windows))
        return F.zip_with(
            windows, shifted, lambda left, right: combine(left, right, step)
        )

    current_width = 1
    while step := min(current_width, width - current_width):
        items = let(items, partial(extend_windows, step=step))
        current_width = current_width + step
    return items


def _find_duplicate_indices(keys: Column) -> Column:
    """Return the zero-based indices of all keys that occur more than once."""

    def find_duplicates(sorted_pairs: Column) -> Column:
        def is_duplicate(pair: Column, i: Column) -> Column:
            prev_key, next_key = (
                F.get(sorted_pairs, i + step)["key"] for step in (-1, 1)
            )
            return (pair["key"] == prev_key) | (pair["key"] == next_key)

        return F.filter(sorted_pairs, is_duplicate)["place"]

    indexed_keys = F.transform(
        keys, lambda key, i: F.struct(key.alias("key"), i.alias("place"))
    )
    return let(F.sort_array(indexed_keys), find_duplicates)


def total(counts: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(counts, F.lit(0).cast("bigint"), lambda acc, count: acc + count)


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the distance from 0 (same distribution) to 1 (disjoint), or null if either is empty."""

    def normalize(counts: Column) -> Column:
        return let(
            total(counts),
            lambda n: F.transform(counts, lambda count: F.try_divide(count, n)),
        )

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p == 0, 0.0).otherwise(p * F.log2(2 * p / (p + q)))

    terms = F.zip_with(
        normalize(left), normalize(right), lambda p, q: kl_term(p, q) + kl_term(q, p)
    )
    return F.sqrt(
        F.abs(F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)) / 2
    )
