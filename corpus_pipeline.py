"""From raw documents to token ids: filter, deduplicate, mask, mix and encode.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve their input columns. See each operator's docstring for how it handles
nulls, empty texts, duplicate rows and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.llm import bpe, mixing, near_duplicates, pii, quality
from clickcast.llm.frames import pack_columns, text_or_empty, unpack_columns
from clickcast.llm.queries import (
    WORD_TOKENIZER,
    compute_mix_targets,
    read_corpus_table,
    word_count,
)
from clickcast.sources.tables import spread
from clickcast.sources.workspace import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or atypical of their language."""
    return quality.filter_by_quality(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping the smallest ID per group."""
    return near_duplicates.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and adjust ``n_chars`` by the change in text length."""
    if "n_chars" not in docs.columns:
        return pii.mask_pii(docs)
    n_chars = F.col("n_chars")
    text_length = F.length(text_or_empty("text"))
    masked_df = pii.mask_pii(docs.withColumn("n_chars", n_chars - text_length))
    return masked_df.withColumn("n_chars", n_chars + text_length)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Upsampled documents appear as duplicate rows."""
    packed_df = docs.select(
        pack_columns(docs.columns), "doc_id", "source", word_count().alias("size")
    )
    mixed_df = mixing.mix_sources(
        packed_df, compute_mix_targets(packed_df, F.col("size")), F.col("size")
    )
    return mixed_df.select(*unpack_columns(docs.columns))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each input row and return ``doc_id``, ``source``, ``ids`` and ``n_tokens``."""
    encoded_df = bpe.encode_documents(docs, WORD_TOKENIZER, keep=("doc_id", "source"))
    return encoded_df.select(
        "doc_id", "source", "ids", F.size("ids").cast("bigint").alias("n_tokens")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage writes a new table under ``output_dir``, which defaults to a shared scratch path.
    """
    output_root = output_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, spread(docs), sf_dir)
        result_df.write.parquet(f"{output_root}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output_root}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output_dir", help="folder for each stage's table")
    args = parser.parse_args()
    builder = SparkSession.builder.appName("corpus pipeline").config(
        "spark.ui.enabled", False
    )
    run(builder.getOrCreate(), args.data_dir, args.output_dir)


if __name__ == "__main__":
    main()
