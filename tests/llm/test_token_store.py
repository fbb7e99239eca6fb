import random
import zlib
from itertools import accumulate

import numpy as np
import pytest

from clickcast.llm import perfect_hash, queries
from clickcast.llm.token_store import TokenStore, write_token_store
from tests.helpers import read_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    frame,
    generate_prose,
    with_conflicting_columns,
)
from tests.llm.test_bpe import encode_with_library

pytestmark = pytest.mark.concurrent

TOKENIZER = queries.BYTE_TOKENIZER


@pytest.mark.parametrize("n_keys", [1, 2, 3, 10, 1000, 50_000])
def test_perfect_hash_is_minimal_and_collision_free(n_keys):
    keys = np.arange(n_keys, dtype=np.uint64) * np.uint64(2**40 + 8)
    pilots = perfect_hash.find_pilots(keys)
    slots = perfect_hash.compute_slots(
        keys, pilots[perfect_hash.compute_buckets(keys, n_keys)], n_keys
    )
    assert sorted(slots) == list(range(n_keys))


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError):
        perfect_hash.find_pilots(np.array([7, 7], np.uint64))


def test_edge_case_documents_round_trip_by_key_and_in_order(spark, tmp_path):
    rng = random.Random(1)
    ordered = [
        (-(2**63), "least"),
        *enumerate(EDGE_CASE_TEXTS),
        (50, "a"),
        (50, "a"),
        (50, "b"),
    ]
    ordered += [(i * 2**40, generate_prose(rng, 30)) for i in range(1, 200)] + [
        (None, "x"),
        (None, "y"),
    ]
    docs = with_conflicting_columns(frame(spark, rng.sample(ordered, len(ordered))))
    store_dir = tmp_path / "a store"
    write_token_store(
        docs,
        str(store_dir),
        TOKENIZER,
        end_id=50256,
        shard_text_bytes=5000,
        part_keys=20,
    )
    store = TokenStore.open(spark, str(store_dir))

    token_ids = [encode_with_library(TOKENIZER, text) + [50256] for _, text in ordered]
    raw = b"".join(path.read_bytes() for path in sorted(store_dir.glob("tokens/*.bin")))
    assert np.frombuffer(raw, "<u2").tolist() == sum(token_ids, [])
    # Simulate an orphaned file left by a lost executor.
    (store_dir / "tokens" / "0000000-abandoned.bin").write_bytes(b"\xff" * 9)
    fetched = sorted(
        store.fetch(store.keys(spark)).collect(), key=lambda row: row.start
    )
    offsets = accumulate(map(len, token_ids), initial=0)
    assert [(row.doc_id, row.start, row.ids) for row in fetched] == list(
        zip(next(zip(*ordered)), offsets, token_ids)
    )

    assert all(
        store.get(row.doc_id, row.copy).tolist() == row.ids for row in fetched[:-2]
    )
    assert (
        all(store.get(missing_id) is None for missing_id in range(100, 300))
        and store.get(50, 3) is None
    )
    subset = store.fetch(frame(spark, [(3,), (3,), (77,), (2**41,)], "doc_id bigint"))
    assert sorted(row.doc_id for row in subset.collect()) == [3, 2**41]


def test_handles_missing_empty_and_existing_stores(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        TokenStore.open(spark, str(tmp_path))
    store = write_token_store(frame(spark, []), str(tmp_path), TOKENIZER, end_id=0)
    assert store.get(1) is None and store.fetch(frame(spark, [(1, "")])).collect() == []
    with pytest.raises(FileExistsError):
        write_token_store(frame(spark, []), str(tmp_path), TOKENIZER, end_id=0)


def test_query_checksums_match_reference_tokenizer(spark, small_dir):
    expected, offset = [], 0
    for doc in sorted(read_rows(small_dir, "documents"), key=lambda doc: doc["doc_id"]):
        token_ids = np.array([*encode_with_library(TOKENIZER, doc["text"]), 0], "<u4")
        expected.append((doc["doc_id"], offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert sorted(queries.token_store(spark, small_dir).collect()) == expected
