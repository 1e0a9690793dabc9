"""DataFrame utilities shared by the corpus operators."""

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.session import new_work_folder, settings

DOCUMENT_KEY = ["doc", "digest"]

_MAX_ID = 2**63 - 1
_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small: several off-heap copies of each exist during transfer and in the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
# Intermediate tables hold mostly hashes, which do not benefit from dictionary encoding or heavy compression.
_HASH_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
}


def pack_row(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct so they cannot collide with the ``temp_cols`` added alongside it."""
    return df.select(
        *(value.alias(name) for name, value in temp_cols.items()),
        F.struct("*").alias("row"),
    )


def unpack_row(df: DataFrame, **new_cols: Column) -> DataFrame:
    """Expand the ``row`` struct into columns and add ``new_cols``, replacing any with the same name."""
    row = reduce(
        lambda acc, name: acc.withField(name, new_cols[name]), new_cols, F.col("row")
    )
    return df.select(row.alias("row")).select("row.*")


def make_temp_column_names(df: DataFrame, *suffixes: str) -> list[str]:
    """Return temporary column names that avoid collisions by being longer than any column name in ``df``."""
    return ["_" * max(map(len, df.columns)) + suffix for suffix in suffixes]


def with_document_key(documents: DataFrame) -> DataFrame:
    """Apply :func:`pack_row` and add ``DOCUMENT_KEY``, a join key that handles null and duplicate ids.

    The key sorts by id, nulls last. Rows share a key only if they have the same id and text.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))
    return pack_row(documents, doc=doc_id, digest=F.xxhash64("doc_id", "text"))


def union(dfs: list[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def all_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and contains no null, NaN or infinite values."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), F.lit(False)
    )


class Scratch:
    """Context manager that stores intermediate tables in a temporary subfolder of the shared work folder.

    A materialized table survives executor loss, so its upstream shuffle files are released immediately.
    A job's disk usage is therefore that of its largest step rather than the sum of all steps.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = new_work_folder(spark, purpose)
        self._numbers = itertools.count()

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back."""
        path = f"{self._folder}/{next(self._numbers)}"
        with settings(self._spark, _WRITE_CONF):
            df.write.options(**_HASH_WRITE_OPTIONS).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        folder = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        folder.getFileSystem(
            self._spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(folder, True)
