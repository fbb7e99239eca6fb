import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clickcast.llm.queries import WORD_TOKENIZER
from tests.helpers import read_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    mutate_text,
    frame,
    sort_nulls_first,
    generate_prose,
    with_conflicting_columns,
)
from tests.llm.test_bpe import encode_with_library

pytestmark = pytest.mark.concurrent


def collect_stage_outputs(spark, docs, output_dir) -> list[list]:
    tables = [docs]
    for name, stage in corpus_pipeline.STAGES:
        assert tables[-1].dtypes == docs.dtypes
        stage(spark, tables[-1], str(output_dir)).write.parquet(str(output_dir / name))
        tables.append(spark.read.parquet(str(output_dir / name)))
    return [table.collect() for table in tables[1:]]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    clean = [
        (i, generate_prose(rng, 150), "en", "big" if i < 32 else None)
        for i in range(40)
    ]
    # The email address and low-quality documents are synthetic.
    pii_doc = (
        50,
        f"{generate_prose(rng, 150)} Write to ann@example.org now.",
        None,
        None,
    )
    duplicates = [
        clean[3],
        (60, clean[1][1], "en", "big"),
        (61, mutate_text(rng, clean[2][1], 1), "en", "big"),
    ]
    low_quality = [
        (70 + i, text, "en", "big")
        for i, text in enumerate([*EDGE_CASE_TEXTS, generate_prose(rng, 200).upper()])
    ]
    docs = frame(
        spark, [*clean, pii_doc, *duplicates, *low_quality], DOCUMENT_SCHEMA
    ).withColumn("n_chars", F.length("text").cast("bigint"))
    filtered, deduplicated, masked, mixed, encoded = collect_stage_outputs(
        spark, with_conflicting_columns(docs), tmp_path
    )

    assert sorted(row.doc_id for row in filtered) == sorted([*range(40), 3, 50, 60, 61])
    assert sorted(row.doc_id for row in deduplicated) == [*range(40), 50]
    [changed] = set(masked) - set(deduplicated)
    assert changed.text.endswith("to [EMAIL] now.") and changed.n_chars == len(
        changed.text
    )
    assert set(mixed) <= set(masked)
    assert Counter(row.source for row in mixed) == pytest.approx(
        {"big": 41 / 3, None: 82 / 3}, abs=1
    )
    expected = sort_nulls_first(
        (row.doc_id, encode_with_library(WORD_TOKENIZER, row.text)) for row in mixed
    )
    assert sort_nulls_first((row.doc_id, row.ids) for row in encoded) == expected


def test_all_stages_handle_empty_input(spark, tmp_path):
    assert (
        collect_stage_outputs(spark, frame(spark, [], DOCUMENT_SCHEMA), tmp_path)
        == [[]] * 5
    )


def test_pipeline_encodes_subset_of_input_documents(spark, small_dir):
    encoded = corpus_pipeline.run(spark, small_dir).collect()
    input_ids = {doc["doc_id"] for doc in read_rows(small_dir, "documents")}
    assert (
        len(input_ids) / 2 < len(encoded)
        and {row.doc_id for row in encoded} < input_ids
    )
    assert all(row.n_tokens == len(row.ids) >= 20 for row in encoded)
