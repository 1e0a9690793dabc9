"""Corpus pipeline that filters, deduplicates, mixes and tokenizes raw documents into shuffled token ids.

Each stage takes a Spark session, the previous stage's output and the data directory. Edge-case rows are
handled by the stage's operator, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.columns import prevent_filter_pushdown
from hazeline.llm.byte_bpe import round_trip
from hazeline.llm.line_dedup import remove_similar_lines
from hazeline.llm.mixing import mix_sources, source_rates
from hazeline.llm.quality import drop_low_quality
from hazeline.llm.queries import (
    DOCUMENT_SITE_COLUMNS,
    read_table,
    load_standard_vocabulary,
)
from hazeline.llm.simhash import drop_near_duplicates
from hazeline.session import new_work_folder

_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, including those with no words, using a classifier trained on ``labels``."""
    return drop_low_quality(
        docs.select(_COLUMNS),
        read_table(spark, sf_dir, "labels"),
        **DOCUMENT_SITE_COLUMNS,
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents that become blank as a result."""
    deduped_df = remove_similar_lines(docs.select(_COLUMNS), threshold=0.8)
    deduped_df = deduped_df.withColumn("text", prevent_filter_pushdown(F.col("text")))
    became_blank = (F.size("removed_lines") > 0) & ~F.col("text").rlike(r"\S")
    return (
        deduped_df.filter(~became_blank)
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(_COLUMNS)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs.select(_COLUMNS), shingle_words=4, max_distance=4)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents so each source's share is proportional to the square root of its size."""
    return mix_sources(
        docs.select(_COLUMNS), source_rates(docs, exponent=0.5, epochs=1.0)
    ).select(_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids and flag whether they decode to its text. Null text is treated as empty."""
    return round_trip(docs.select(_COLUMNS), load_standard_vocabulary()).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias(
            "decodes_to_text"
        ),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared work directory."""
    docs = read_table(spark, sf_dir, "documents")
    work_dir = new_work_folder(spark, "corpus")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{work_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{work_dir}/{name}")
    return docs
