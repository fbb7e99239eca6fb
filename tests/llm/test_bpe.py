import os
import random
import string
from functools import cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from clickcast.llm import bpe, queries
from clickcast.llm.chunking import find_chunk_bounds
from clickcast.llm.word_encoder import WordEncoder
from tests.helpers import get_physical_plan, read_rows
from tests.helpers import settings as spark_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    frame,
    sort_nulls_first,
    generate_prose,
    with_conflicting_columns,
)

TOKENIZERS = [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER]
FRAGMENTS = st.sampled_from(
    [
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "'s",
        "'",
        "The",
        "İ",
        "ß",
        "é",
        "́",
        ".",
        "!",
        "7",
        " ",
        "<|endoftext|>",
    ]
)
TRICKY_TEXT = st.lists(FRAGMENTS | st.text(max_size=3), max_size=80).map("".join)


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@cache
def encoder(name: str) -> WordEncoder:
    return WordEncoder(Path(os.environ["TOKENIZER_DIR"], name).read_text())


def encode_with_library(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def make_stored_chunk(name: str, text: str, start: int, end: int) -> dict:
    checksum = bpe._hash_chunk(text[start:end], bpe._PROOF_SEED)
    ids = encoder(name).encode(text[start:end])
    return {"start": start, "end": end, "proof": checksum, "ids": ids}


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(text=TRICKY_TEXT, cuts=st.sets(st.integers(0, 200), max_size=3))
def test_encoding_matches_reference_for_any_chunk_boundaries(name, text, cuts):
    boundaries = sorted({0, len(text), *(cut for cut in cuts if cut < len(text))})
    cached_chunks = [
        make_stored_chunk(name, text, *bounds)
        for bounds in zip(boundaries, boundaries[1:])
    ]
    [(ids, _)] = bpe.encode_with_cached_chunks([text], [cached_chunks], encoder(name))
    assert encoder(name).encode_all(["", text, " ", text])[1::2] == [ids, ids]
    assert np.frombuffer(ids, np.uint16).tolist() == encode_with_library(name, text)


@pytest.mark.parametrize("name", TOKENIZERS)
def test_latin_character_encoding_matches_reference(name):
    text = "".join(
        f" {letter} a{letter}{letter}b, {letter}." for letter in map(chr, range(0x300))
    )
    assert np.frombuffer(
        encoder(name).encode(text), np.uint16
    ).tolist() == encode_with_library(name, text)


@pytest.mark.parametrize("name", TOKENIZERS)
def test_punctuation_and_whitespace_encoding_matches_reference(name):
    separators = [*string.punctuation, "\n", " "]
    spaces = filter(str.isspace, map(chr, range(0x3001)))
    texts = [f"It{a}{b}so{b}{a} on" for a in separators for b in separators]
    texts += [f"a{space} b{space}{space} c{space}  d" for space in spaces]
    for text, ids in zip(texts, encoder(name).encode_all(texts), strict=True):
        assert np.frombuffer(ids, np.uint16).tolist() == encode_with_library(name, text)
    assert encoder(name).encode_all([]) == []


def test_ignores_cached_chunk_on_checksum_mismatch():
    name, (text, other_text) = queries.WORD_TOKENIZER, (
        generate_prose(random.Random(seed), 50) for seed in (1, 2)
    )
    result = bpe.encode_with_cached_chunks(
        [text], [[make_stored_chunk(name, other_text, 0, 200)]], encoder(name)
    )
    assert result == [(encoder(name).encode(text), 0)]


def test_rejects_tokenizer_that_merges_across_words():
    tokenizer = Tokenizer(models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")]))
    with pytest.raises(ValueError, match="words"):
        WordEncoder(tokenizer.to_str()).check()


def test_chunking_is_independent_of_passage_offset():
    rng = random.Random(3)
    passage = generate_prose(rng, 3000)
    texts = [passage, "", f"{generate_prose(rng, 77)} {passage} and more"]
    standalone_chunks, empty_chunks, embedded_chunks = (
        [text[start:end] for start, end in bounds]
        for text, bounds in zip(texts, find_chunk_bounds(texts))
    )
    assert "".join(embedded_chunks) == texts[2] and not empty_chunks
    assert (
        len(standalone_chunks) > 20
        and len(set(standalone_chunks) - set(embedded_chunks)) <= 3
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("name", TOKENIZERS)
def test_edge_case_and_overlapping_texts_match_reference(spark, name):
    rng = random.Random(4)
    passage = generate_prose(rng, 1500)
    overlapping_docs = [
        (100 + i, f"{generate_prose(rng, 40)}{passage}{generate_prose(rng, 40)}")
        for i in range(5)
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS),
        *overlapping_docs,
        (None, passage),
        (200, generate_prose(rng, 900)),
    ]
    result = bpe.decode_documents(
        bpe.encode_documents(frame(spark, rows), name), name
    ).collect()
    expected_ids = [(doc_id, encode_with_library(name, text)) for doc_id, text in rows]
    expected = [
        (*row, library(name).decode(row[1], skip_special_tokens=False))
        for row in expected_ids
    ]
    actual = ((row.doc_id, row.ids, row.decoded) for row in result)
    assert sort_nulls_first(actual) == sort_nulls_first(expected)
    reuse_ratios = {
        row.doc_id: row.n_reused / len(row.ids) for row in result if row.ids
    }
    assert reuse_ratios[200] == 0 and all(
        reuse_ratios[doc_id] > 0.6 for doc_id, _ in overlapping_docs
    )


@pytest.mark.concurrent
def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs = with_conflicting_columns(frame(spark, [(1, "a b")])).withColumn(
        "IDS", F.lit("old")
    )
    encoded_df = bpe.encode_documents(docs, queries.WORD_TOKENIZER, docs.columns)
    assert encoded_df.columns == [*docs.columns[:-1], "ids", "n_reused"]
    assert_conflicting_columns_preserved(encoded_df)
    assert bpe.encode_documents(frame(spark, []), queries.WORD_TOKENIZER).count() == 0


@pytest.mark.concurrent
def test_round_trip_query_digests_match_reference(spark, small_dir):
    def build_expected_row(doc: dict) -> tuple:
        ids = encode_with_library(queries.WORD_TOKENIZER, doc["text"])
        texts = " ".join(map(str, ids)), library(queries.WORD_TOKENIZER).decode(
            ids, False
        )
        return (
            doc["doc_id"],
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in texts),
        )

    result = queries.bpe_round_trip(spark, small_dir).collect()
    assert sorted(row[:4] for row in result) == sorted(
        map(build_expected_row, read_rows(small_dir, "documents"))
    )


def test_texts_are_chunked_once_and_shuffled_once(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        encoded_df = bpe.encode_documents(docs, queries.WORD_TOKENIZER)
        encoded_df.collect()
    final_plan = get_physical_plan(encoded_df).partition("Initial Plan")[0]
    assert final_plan.count("FileScan") == 1 and "ReusedExchange" in final_plan
