"""Test the predefined queries on empty tables and tables with only nulls and duplicate IDs."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickcast.llm import queries

pytestmark = pytest.mark.concurrent

ROW_PRESERVING_QUERIES = [
    queries.bpe_round_trip,
    queries.near_duplicates,
    queries.personal_data,
    queries.quality_rules,
    queries.shuffled_shards,
    queries.source_mix,
    queries.token_store,
    queries.warc_round_trip,
]
RESULT_COLUMNS = (
    "size",
    "shard",
    "spans",
    "kept",
    "ids",
    "target",
    "start",
    "score",
    "payload",
)


def write_null_tables(output_dir, reference_dir: str, ids: list[int | None]) -> str:
    """Write tables with null non-key columns, plus extra columns that collide with result names."""
    for name in ("documents", "embeddings", "pages"):
        key_field, *value_fields = pq.read_schema(f"{reference_dir}/{name}.parquet")
        columns = {key_field.name: pa.array(ids, key_field.type)}
        columns |= {
            field.name: pa.nulls(len(ids), field.type) for field in value_fields
        }
        columns |= dict.fromkeys(
            RESULT_COLUMNS, pa.array(["extra"] * len(ids), pa.string())
        )
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize("ids", [[], [0, 0, 1, None]], ids=["empty", "nulls"])
@pytest.mark.parametrize(
    "query", [*ROW_PRESERVING_QUERIES, queries.best_inner_products]
)
def test_queries_handle_empty_and_null_tables(spark, small_dir, tmp_path, query, ids):
    rows = query(spark, write_null_tables(tmp_path, small_dir, ids)).collect()
    expected = ids if query in ROW_PRESERVING_QUERIES else []
    assert sorted((row[0] for row in rows), key=str) == expected
    assert not any("extra" in tuple(row) for row in rows)
