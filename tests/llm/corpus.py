"""Helpers for building small test corpora. All words, texts and vectors are synthetic."""

import random
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from hazeline.session import settings
from tests.support import make_df

TEXT_SCHEMA = "doc_id bigint, text string"
VECTOR_SCHEMA = "vec_id bigint, embedding array<float>, label int"
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "doc",
    "digest",
    "content",
    "part",
    "key",
    "count",
    "line",
    "hash",
    "rate",
    "first",
    "a.b",
]


def generate_text(seed, num_words, vocabulary=3000):
    """Generate sentences of synthetic words with a long-tailed frequency distribution."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "ru", "sa", "té", "vo", "wi", "zu"]
    word_ids = (int(vocabulary ** rng.random()) for _ in range(num_words))
    words = (
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def with_conflicting_columns(df, *extra_columns):
    """Add the conflicting columns and any extras, each with its own name as its value."""
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, *extra_columns]),
    )


def preserves_conflicting_columns(rows):
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def make_text_df(spark, rows):
    return make_df(spark, TEXT_SCHEMA, rows).repartition(3)


def largest_task_share(spark, build_df):
    """Return the fraction of rows in the largest partition of ``build_df()``, using eight shuffle partitions."""
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        rows_per_task = Counter(
            row.task
            for row in build_df().withColumn("task", F.spark_partition_id()).collect()
        )
    return max(rows_per_task.values()) / rows_per_task.total()


def read_table_rows(data_dir, name):
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def fetch_sql_rows(sql, data_dir, table):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW {table} AS FROM '{Path(data_dir) / table}.parquet'"
    )
    return connection.sql(sql).fetchall()


def brute_force_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component, checking all pairs for edges."""
    roots = {}
    for root in sorted(nodes):
        queue = [] if root in roots else [root]
        roots.setdefault(root, root)
        for node in queue:
            for other in nodes:
                if other not in roots and has_edge(node, other):
                    roots[other] = root
                    queue.append(other)
    return roots
