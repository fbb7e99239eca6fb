"""Exact top-k inner product search over a forest of M-trees stored as a table of pages.

Vectors are hash-partitioned into trees of bounded size, and queries into blocks. Each (block, tree)
pair is searched independently, and the per-tree results are merged by query.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from clickcast.llm.batches import arrow_schema, values
from clickcast.llm.frames import column, get_shuffle_partitions
from clickcast.llm.mtree import MTree, Page
from clickcast.sources.workspace import materialize

_PAGE_SCHEMA = (
    "tree int, page_no int, sphere_radius double, is_leaf boolean, refs array<bigint>, "
    "parent_distances array<double>, radii array<double>, vectors array<{number}>"
)
_HIT_SCHEMA = "query_id bigint, query_hash bigint, vec_id bigint, score {number}"


def build_index(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    tree_rows: int = 2**16,
    page_size: int = 256,
) -> DataFrame:
    """Build an M-tree index over all valid vectors, with one row per page.

    The index can be saved and searched later. Rows with a null id or vector, or with a null or
    non-finite component, are dropped. Duplicate rows are all indexed, and shorter vectors are
    zero-padded.
    """
    if page_size < 2:
        raise ValueError(f"A page must hold two entries or more, not {page_size}")
    valid_vectors = _with_row_id(_select_valid_vectors(vectors, id_col, vector_col))
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    n_trees = max(parallelism, math.ceil(valid_vectors.count() / tree_rows))
    ddl = _PAGE_SCHEMA.format(
        number="bigint" if _has_integral_elements(valid_vectors, "vector") else "double"
    )
    schema = arrow_schema(ddl)
    return (
        valid_vectors.withColumn("tree", _hash_bucket(n_trees))
        .repartitionById(n_trees, "tree")
        .groupBy("tree")
        .applyInArrow(lambda rows: _build_tree_pages(rows, page_size, schema), ddl)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_own_id: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_rows: int = 2**12,
) -> DataFrame:
    """Return the top ``k`` inner products per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Ranks start at 1 and ties go to the smaller id. Scores are exact integers if both sides have
    integer components. Queries are validated as in ``build_index`` and deduplicated. A query with
    fewer than ``k`` candidates returns all of them, so an empty index returns no rows. Other
    columns are ignored.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    index = materialize(index)
    valid_queries = _with_row_id(
        _select_valid_vectors(queries, id_col, vector_col).distinct()
    )
    n_trees = (index.agg(F.max("tree")).first()[0] or 0) + 1
    n_blocks = max(1, math.ceil(valid_queries.count() / block_rows))
    n_tasks = min(n_trees * n_blocks, max(n_trees, get_shuffle_partitions(index)))

    def replicate_and_group(
        df: DataFrame, replica_col: str, n_replicas: int
    ) -> GroupedData:
        replicated = df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        task_id = F.pmod(
            F.col("block").cast("bigint") * n_trees + F.col("tree"), n_tasks
        ).cast("int")
        partitioned = replicated.withColumn("task", task_id).repartitionById(
            n_tasks, "task"
        )
        return partitioned.groupBy("task", "tree", "block")

    is_integral = _has_integral_elements(index, "vectors") and _has_integral_elements(
        valid_queries, "vector"
    )
    ddl = _HIT_SCHEMA.format(number="bigint" if is_integral else "double")
    search = partial(
        _search_tree,
        k=k,
        exclude_own_id=exclude_own_id,
        whole=is_integral,
        schema=arrow_schema(ddl),
    )
    query_blocks = valid_queries.withColumns(
        {"block": _hash_bucket(n_blocks), "query_hash": F.xxhash64("vector")}
    )
    hits = (
        replicate_and_group(index, "block", n_blocks)
        .cogroup(replicate_and_group(query_blocks, "tree", n_trees))
        .applyInArrow(lambda pages, block: search(pages, block), ddl)
    )
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked = hits.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.where(F.col("rank") <= k)


def is_finite_vector(vector: Column) -> Column:
    """Check that a vector is non-null and all its components are non-null and finite."""
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.coalesce(all_finite, F.lit(False))


def _select_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    df = vectors.select(
        column(id_col).cast("bigint").alias("id"), column(vector_col).alias("vector")
    )
    return df.where(F.col("id").isNotNull() & is_finite_vector(F.col("vector")))


def _with_row_id(df: DataFrame) -> DataFrame:
    """Add a stable, unique row id so that even duplicate rows can be partitioned evenly."""
    return materialize(df.withColumn("row_no", F.monotonically_increasing_id()))


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("row_no"), n_buckets).cast("int")


def _has_integral_elements(df: DataFrame, array_col: str) -> bool:
    return isinstance(df.schema[array_col].dataType.elementType, IntegralType)


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack the vectors as matrix rows, truncated or zero-padded to ``dim`` columns."""
    matrix = np.zeros((len(vectors), dim))
    for row, vector in zip(matrix, values(vectors)):
        row[: len(vector)] = vector[:dim]
    return matrix


def _build_tree_pages(rows: pa.Table, page_size: int, schema: pa.Schema) -> pa.Table:
    dim = pc.max(pc.list_value_length(rows["vector"])).as_py()
    tree = MTree.build(
        rows["id"].to_numpy(), _to_matrix(rows["vector"], dim), page_size
    )
    dtype = schema.field("vectors").type.value_type.to_pandas_dtype()
    tree_fields = {"tree": rows["tree"][0].as_py(), "sphere_radius": tree.sphere_radius}
    pages = [
        tree_fields
        | vars(page)
        | {"page_no": page_no, "vectors": page.vectors.ravel().astype(dtype)}
        for page_no, page in enumerate(tree.pages)
    ]
    return pa.Table.from_pylist(pages, schema)


def _read_tree(pages: pa.Table) -> MTree:
    pages = pages.sort_by("page_no")
    fields = (
        values(pages[name])
        for name in ("is_leaf", "refs", "vectors", "parent_distances", "radii")
    )
    tree_pages = [
        Page(
            is_leaf,
            refs,
            flat_vectors.astype(float).reshape(
                len(refs), len(flat_vectors) // len(refs)
            ),
            distances.tolist(),
            radii,
        )
        for is_leaf, refs, flat_vectors, distances, radii in zip(*fields)
    ]
    return MTree(tree_pages, pages["sphere_radius"][0].as_py())


def _search_tree(
    pages: pa.Table,
    queries: pa.Table,
    k: int,
    exclude_own_id: bool,
    whole: bool,
    schema: pa.Schema,
) -> pa.Table:
    if not len(pages) or not len(queries):
        return schema.empty_table()
    tree, hits = _read_tree(pages), []
    vectors = _to_matrix(queries["vector"], tree.pages[0].vectors.shape[1])
    ids = values(queries["id"])
    hashes = values(queries["query_hash"])
    for query_id, query_hash, vector in zip(ids, hashes, vectors):
        neighbors, _ = tree.search(
            vector, k, query_id if exclude_own_id else None, whole
        )
        hits += [
            dict(zip(schema.names, (query_id, query_hash, *hit))) for hit in neighbors
        ]
    return pa.Table.from_pylist(hits, schema)
