"""Encoding of log message envelopes, and decoding into one flat row per message."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.columns import prevent_filter_pushdown
from hazeline.sources.schemas import ENVELOPE_SCHEMA, RECORD_FIELDS

HEADER_COLUMNS = ("schema_version", "feed_source", "ingested_at", "event_time")
MESSAGE_COLUMNS = ("message_id", "arrived_at", *HEADER_COLUMNS, *RECORD_FIELDS)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _is_single_json_object(payload: Column) -> Column:
    """Return whether the payload is exactly one valid JSON object. The result is never null.

    ``from_json`` ignores text after the first value and returns partial results for malformed input.
    To detect both, the payload is wrapped in an array and followed by a sentinel holding its hash. The
    sentinel is parsed as the second element only if the payload is exactly one complete value.
    """
    sentinel = F.xxhash64(payload)
    wrapped = F.concat(
        F.lit("["),
        payload,
        F.lit(',{"payload_seal":'),
        sentinel.cast("string"),
        F.lit("}]"),
    )
    parsed_sentinel = F.get(
        F.from_json(
            wrapped, "array<struct<payload_seal: string>>", _STRICT_JSON_OPTIONS
        ),
        1,
    )["payload_seal"]
    return F.coalesce(
        payload.rlike(r"^[ \t\r\n]*+\{") & (parsed_sentinel == sentinel.cast("string")),
        F.lit(False),
    )


def decode_log(log: DataFrame) -> DataFrame:
    """Decode every log row into the message columns plus ``msg_key``, ``payload`` and ``well_formed``.

    The envelope columns are null for malformed payloads.
    """
    validated = log.select(
        "*",
        prevent_filter_pushdown(_is_single_json_object(F.col("payload"))).alias(
            "well_formed"
        ),
    )
    envelope = F.when(
        F.col("well_formed"),
        F.from_json("payload", ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS),
    )
    return validated.select(
        "*", prevent_filter_pushdown(envelope).alias("envelope")
    ).select(
        "message_id",
        "arrived_at",
        "envelope.schema_version",
        F.col("envelope.source").alias("feed_source"),
        "envelope.ingested_at",
        "envelope.event_time",
        "envelope.raw.*",
        "msg_key",
        "payload",
        "well_formed",
    )


def parse_log_messages(log: DataFrame) -> DataFrame:
    """Parse the JSON log into messages, dropping malformed payloads."""
    return decode_log(log).filter("well_formed").select(*MESSAGE_COLUMNS)


def select_archive_messages(archive: DataFrame) -> DataFrame:
    """Select messages from the decoded archive, with the same schema as :func:`parse_log_messages`."""
    return archive.select("message_id", "arrived_at", *HEADER_COLUMNS, "raw.*")


def envelope_json() -> Column:
    """Serialize a row's header columns and record fields into a JSON envelope."""
    envelope = F.struct(
        "schema_version",
        F.col("feed_source").alias("source"),
        "ingested_at",
        "event_time",
        F.struct(*RECORD_FIELDS).alias("raw"),
    )
    return F.to_json(envelope, {"ignoreNullFields": "false"})
