"""Predefined queries that run the text operators on a data folder and return metrics and digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.llm import bpe, mixing, pii, quality, sharding, vector_search
from clickcast.llm.frames import null_safe_join, text_or_empty, words
from clickcast.llm.near_duplicates import find_near_duplicates
from clickcast.llm.shingles import MinHash
from clickcast.llm.token_store import write_token_store
from clickcast.llm.warc_reader import build_page_index, read_archives
from clickcast.llm.warc_writer import write_archives
from clickcast.sources.tables import spread, table_path
from clickcast.sources.workspace import materialize, new_scratch_path

SOURCE_WEIGHTS = (1, 2, 3)
N_SHARDS = 8
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
COUNTED_PII_TYPES = ("email", "ip", "card", "phone")

BEST_INNER_PRODUCTS_SQL = """
WITH quantized AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM quantized q JOIN quantized c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5"""


def read_corpus_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def word_count() -> Column:
    """Return a document's word count, used as its size when mixing sources."""
    return F.size(words(text_or_empty("text"))).cast("bigint")


def compute_mix_targets(docs: DataFrame, size: Column) -> DataFrame:
    """Allocate the total corpus size across sources by ``SOURCE_WEIGHTS``, capped at three epochs."""
    sources = materialize(docs.groupBy("source").agg(F.sum(size).alias("source_size")))
    return mixing.compute_source_targets(
        mixing.assign_cyclic_weights(sources, SOURCE_WEIGHTS)
    )


def _read_documents(spark: SparkSession, sf_dir: str, *extra_cols: str) -> DataFrame:
    return spread(
        read_corpus_table(spark, sf_dir, "documents").select(
            "doc_id", "text", *extra_cols
        )
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts, distances from its language reference and ``kept`` flag."""
    return quality.assess_quality(_read_documents(spark, sf_dir, "lang"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    keys = ["doc_id", "source", "size"]
    docs = materialize(
        _read_documents(spark, sf_dir, "source")
        .withColumn("size", word_count())
        .select(keys)
    )
    targets = compute_mix_targets(docs, F.col("size"))
    mixed = mixing.mix_sources(docs, targets, F.col("size"))
    doc_usage = mixed.groupBy(keys).agg(
        (F.max("epoch") + 1).alias("epochs"),
        F.min(F.struct("shard", "slot")).alias("first"),
    )
    return null_safe_join(
        null_safe_join(docs, doc_usage, keys), targets, ["source"]
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.coalesce("epochs", F.lit(0))).alias("taken"),
        "source",
        F.col("first.shard").alias("first_shard"),
        F.col("first.slot").alias("first_slot"),
    )


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write eight shuffled shards of equal row counts and read back each document's position."""
    sharded = sharding.shuffle_into_shards(
        read_corpus_table(spark, sf_dir, "documents"), N_SHARDS
    )
    content = text_or_empty("text").cast("binary")
    return sharding.write_shards(sharded, new_scratch_path(spark, "shards")).select(
        "doc_id",
        (F.length(content).cast("bigint") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def best_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 5 inner-product neighbors of every 50th embedding after 8-bit quantization."""
    finite = F.when(
        vector_search.is_finite_vector(F.col("embedding")), F.col("embedding")
    )
    quantized = F.transform(finite, lambda x: F.floor(256 * x.cast("double")))
    vectors = read_corpus_table(spark, sf_dir, "embeddings").withColumn(
        "embedding", quantized
    )
    query_vectors = vectors.where(F.col("vec_id") % 50 == 0)
    return vector_search.search_index(
        vector_search.build_index(vectors), query_vectors, k=5
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    encoded = bpe.encode_documents(
        _read_documents(spark, sf_dir), WORD_TOKENIZER, decode=True
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "n_reused",
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for ``COUNTED_PII_TYPES``."""

    def filter_spans(*pii_types: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*pii_types))

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return pii.detect_pii(_read_documents(spark, sf_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(pii_type)).cast("bigint").alias(f"n_{pii_type}")
            for pii_type in COUNTED_PII_TYPES
        ),
        F.sha2(serialize_spans(filter_spans(*COUNTED_PII_TYPES)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using four-word shingles."""
    return find_near_duplicates(
        _read_documents(spark, sf_dir), MinHash(shingle_words=4)
    )


def token_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a token store, fetch each document by key and return its offset, length and checksum."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    store = write_token_store(
        docs, new_scratch_path(spark, "tokens"), BYTE_TOKENIZER, end_id=0
    )
    fetched = store.fetch(store.keys(spark), packed=True)
    return fetched.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to new WARC archives and read them back as a page index."""
    folder = new_scratch_path(spark, "archives")
    write_archives(spread(read_corpus_table(spark, sf_dir, "pages")), folder)
    return build_page_index(read_archives(spark, folder))
