"""Queries that run each corpus operator with production settings on the full tables in a data directory."""

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm import byte_bpe, warc
from hazeline.llm.embedding_dedup import link_near_duplicates
from hazeline.llm.impact_search import top_k
from hazeline.llm.line_dedup import remove_similar_lines
from hazeline.llm.mixing import mix_sources, source_rates
from hazeline.llm.quality import quality_scores
from hazeline.llm.sharding import assign_shards, regular_layout, shard_for_key
from hazeline.llm.simhash import near_duplicate_groups
from hazeline.llm.substring_dedup import remove_repeated_passages
from hazeline.session import checkpointed, new_work_folder

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}
# Documents have no URL, so use source as the host and language as the path.
DOCUMENT_SITE_COLUMNS = {"host": "source", "path": "lang"}
SHARDS = 24

# DuckDB reference SQL for the expected results of warc_round_trip and exact_top_k.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
latest AS (SELECT *, max(page_id) OVER (PARTITION BY payload) AS last_id FROM payloads),
planned AS (SELECT *, CASE WHEN strlen(payload) >= 1000 THEN nullif(last_id, page_id) END AS refers_to FROM latest)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM planned
"""
TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir`` using its schema in ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> byte_bpe.Vocabulary:
    """Load the 50k byte-level BPE vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return byte_bpe.Vocabulary.from_file(
        os.path.join(
            tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"
        )
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC files in a new shared directory, read them back, and return each record's metadata."""
    archive_dir = new_work_folder(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = checkpointed(
        warc.read_archives(spark, archive_dir).drop("archive", "url", "date", "payload")
    )
    return warc.resolve_revisits(records).select(
        "page_id",
        F.coalesce("payload_bytes", "original.payload_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth vector, find the top 20 other vectors by integer inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20, scale=64)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded bytes."""

    @F.arrow_udf("string")
    def hash_token_ids(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in id_lists
            ]
        )

    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return byte_bpe.round_trip(
        documents, load_standard_vocabulary(tokenizer_dir)
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        hash_token_ids("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors within each label at a cosine similarity threshold of 0.98, and flag one per cluster to keep."""
    clustered = link_near_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.98
    )
    return clustered.select("vec_id", "n_links", "component_id", "kept")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is good from its text, source and language within that source."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality_scores(documents, labels, **DOCUMENT_SITE_COLUMNS)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 400-byte substrings, and return removal counts and a digest of each remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), length=400
    )
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def hash_tree_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards by id, and also report each assignment after adding one more shard."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.zeroifnull(F.octet_length("text")).cast("long") + 8).alias("size"),
        F.crc32(F.coalesce(F.col("text").cast("binary"), F.lit(b""))).alias(
            "text_crc32"
        ),
        F.lit("key").alias("law"),
    )
    sharded = assign_shards(checkpointed(documents), regular_layout(SHARDS))
    return sharded.withColumn(
        "grown_shard", shard_for_key(F.col("doc_id"), regular_layout(SHARDS + 1))
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash over four-word shingles, and cluster fingerprints within Hamming distance 4."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose word-level Jaccard similarity to an earlier line is at least 0.8."""
    cleaned = remove_similar_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), threshold=0.8
    )
    return cleaned.withColumn("n_removed", F.size("removed_lines").cast("long"))


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a shuffled, corpus-sized mix that weights each source by the square root of its size."""
    documents = read_table(spark, data_dir, "documents")
    return mix_sources(documents, source_rates(documents, exponent=0.5, epochs=1.0))
