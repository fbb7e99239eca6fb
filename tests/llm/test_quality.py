import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickcast.llm import queries
from clickcast.llm.quality import assess_quality, filter_by_quality
from clickcast.llm.text_statistics import (
    character_histogram,
    jensen_shannon_distance,
    count_repeated_words,
)
from tests.helpers import read_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    frame,
    generate_words,
    sort_nulls_first,
    generate_prose,
    with_conflicting_columns,
)

pytestmark = pytest.mark.concurrent

WORD_PATTERN = re.compile(r"[^ \t-\r]+")


def compute_reference_counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    symbols = sum(char in "#*$%&|<>" for char in text)
    failed = len(words) < 20 or 100 * repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def test_distances_and_histograms_match_known_values(spark):
    pairs = [([1, 1], [5, 5]), ([3, 0], [0, 2]), ([1, 0], [1, 1]), ([0, 0], [1, 1])]
    distances = (
        jensen_shannon_distance(F.lit(left), F.lit(right)) for left, right in pairs
    )
    row = (
        spark.range(1)
        .select(*distances, character_histogram(F.lit("Aé漢 1,\n!#😀b")))
        .first()
    )
    assert row[:3] == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])
    assert row[3:] == (None, [3, 1, 1, 1, 1, 1, 1, 1, 1])


def test_edge_case_text_counts_match_reference(spark):
    rng = random.Random(1)
    repetitive = (
        "".join(rng.choices(["a ", "b ", "a\n", " \n"], k=n)) for n in range(0, 150, 3)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "x\r\nx\nx\n\n \n \n",
        generate_prose(rng, 20_000) * 2,
        *repetitive,
    ]
    rows = [
        *((i, text, None if i % 2 else "en") for i, text in enumerate(texts)),
        (None, "a"),
        (3, "one"),
    ]
    result = assess_quality(
        with_conflicting_columns(frame(spark, rows, DOCUMENT_SCHEMA))
    ).collect()
    assert sort_nulls_first(row[:7] for row in result) == sort_nulls_first(
        (r[0], *compute_reference_counts(r[1])) for r in rows
    )
    assert not any(row.kept for row in result if row.base_failed)


@pytest.mark.parametrize("width", [1, 3, 5, 8, 13])
def test_counts_repeated_words_for_any_ngram_width(spark, width):
    rng = random.Random(width)
    texts = [rng.choices(["a", "b", "ab"], [9, 3, 1], k=n) for n in range(80)]

    def count_by_brute_force(words: list[str]) -> int:
        ngrams = [words[i : i + width] for i in range(len(words) - width + 1)]
        starts = (i for i, ngram in enumerate(ngrams) if ngrams.count(ngram) > 1)
        return len({i + k for i in starts for k in range(width)})

    words_df = frame(spark, zip(texts), "words array<string>")
    result = words_df.select(
        "words", count_repeated_words(F.col("words"), width)
    ).collect()
    assert sorted(result) == sorted(
        (words, count_by_brute_force(words)) for words in texts
    )


def test_filter_keeps_only_clean_prose_in_spam_heavy_corpus(spark):
    rng = random.Random(2)
    french = ("le", "la", "et", "de")
    clean = [(generate_prose(rng, rng.randint(25, 400)), "en") for _ in range(60)]
    clean += [(generate_prose(rng, 200, french), "fr") for _ in range(20)]
    clean += [
        (generate_prose(rng, 200, french), None),
        (generate_prose(rng, 200, ("ja", "ei")), "rare"),
    ]
    # Synthetic low-quality documents.
    low_quality = [
        generate_prose(rng, 200).upper(),
        " | ".join(generate_words(rng, 200)),
        generate_prose(rng, 400, french),
    ]
    low_quality += [
        " ".join(generate_words(rng, 400)),
        *["$$$ ".join(generate_words(rng, 99))] * 40,
    ]
    rows = [
        (None if i % 7 == 0 else i % 50, *doc)
        for i, doc in enumerate(clean + [(t, "en") for t in low_quality])
    ]
    docs = with_conflicting_columns(frame(spark, rows, DOCUMENT_SCHEMA))
    filtered = filter_by_quality(docs)
    assert filtered.dtypes == docs.dtypes
    assert sort_nulls_first(row[:3] for row in filtered.collect()) == sort_nulls_first(
        rows[: len(clean)]
    )
    assert_conflicting_columns_preserved(filtered)


def test_empty_input_returns_no_rows(spark):
    assert filter_by_quality(frame(spark, [], DOCUMENT_SCHEMA)).collect() == []


def test_query_matches_reference_counts_and_held_out_labels(spark, data_dir):
    result = {
        row.doc_id: row for row in queries.quality_rules(spark, data_dir).collect()
    }
    expected = {
        doc["doc_id"]: compute_reference_counts(doc["text"])
        for doc in read_rows(data_dir, "documents")
    }
    assert {doc_id: row[1:7] for doc_id, row in result.items()} == expected
    labelled = [
        (label["quality"], result[label["doc_id"]])
        for label in read_rows(data_dir, "labels")
    ]
    positives, negatives = (
        [row.kept for quality, row in labelled if quality == q and not row.base_failed]
        for q in (1, 0)
    )
    assert (
        sum(positives) / len(positives) > 0.98
        and sum(negatives) / len(negatives) < 0.25
    )
