"""Kafka source and sink for the message log. Reading and writing require the ``spark-sql-kafka`` package."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_OFFSET_BITS = 48


def records_to_log(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to log rows. Each station maps to one partition, so its IDs increase in send order."""
    message_id = F.shiftleft(F.col("partition").cast("long"), _OFFSET_BITS).bitwiseOR(
        F.col("offset")
    )
    return records_df.select(
        message_id.alias("message_id"),
        F.col("timestamp").alias("arrived_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
    )


def log_to_records(log_df: DataFrame) -> DataFrame:
    """Convert a log batch to Kafka records keyed by station. Each key is sent by one task, in arrival order."""
    sorted_df = log_df.repartition("msg_key").sortWithinPartitions(
        "arrived_at", "message_id"
    )
    return sorted_df.select(
        F.col("msg_key").alias("key"), F.col("payload").alias("value")
    )


class Topic(NamedTuple):
    """A Kafka topic and its bootstrap ``servers``."""

    servers: str
    name: str

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream of log rows, starting from the earliest offsets."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }
        # A high-volume station skews its partition, so split the offset range across several tasks.
        reader = spark.readStream.format("kafka").option(
            "minPartitions", spark.sparkContext.defaultParallelism
        )
        return records_to_log(reader.options(**options).load())

    def send(self, log_df: DataFrame) -> None:
        """Write a log batch to the topic. Task retries can send duplicates, which all hazeline consumers tolerate."""
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        log_to_records(log_df).write.format("kafka").options(**options).save()
