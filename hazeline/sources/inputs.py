"""Readers for the input tables, each a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.sources.schemas import INPUT_SCHEMAS, LOG_SCHEMA


def _scan(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def _repartition_small_log(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Repartition a JSON log across all cores if it has too few input splits to use them.

    JSON compresses well and is slow to parse, so its size on disk understates the processing cost.
    Large logs already have more splits than there are cores and are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        INPUT_SCHEMAS[name] != LOG_SCHEMA
        or _scan(df.sparkSession, data_dir, name).rdd.getNumPartitions() * 2 >= cores
    ):
        return df
    return df.repartition(cores, "message_id")


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return _repartition_small_log(_scan(spark, data_dir, name), data_dir, name)


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of existing and newly arriving files, oldest first.

    Without ``files_per_batch``, all existing files form the first micro-batch, so no backlog
    row is treated as late.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source requires a plain path to be a directory; a glob can also match a single file.
    return _repartition_small_log(
        reader.parquet(f"{data_dir}/{{{name}.parquet}}"), data_dir, name
    )
