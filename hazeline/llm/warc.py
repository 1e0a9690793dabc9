"""Read and write WARC files, deduplicating payloads with revisit records."""

import hashlib
import io
import itertools
import re
import uuid
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hazeline.llm.warc_format import (
    CorruptRecordError,
    Record,
    format_record,
    gzip_member,
    format_digest,
    parse_digest,
    read_records,
)
from hazeline.operators.joins import lookup_join
from hazeline.sources.files import Folder

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES = 2**23
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "original_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)


def _format_record_id(record_hash: str | None) -> str | None:
    return record_hash and f"<{uuid.UUID(record_hash, version=3).urn}>"


def _format_page_record(page: dict, date: str) -> bytes:
    is_revisit = page["original"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _format_record_id(page["identity"]),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]",
            lambda match: quote(match[0]),
            page["url"] or "about:blank",
        ),
        "WARC-Page-ID": page["page_id"],
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _format_record_id(page["original"]),
        "WARC-Payload-Digest": format_digest(page["payload"]),
        "Content-Type": "application/http; msgtype=response",
    }
    return format_record(
        headers,
        _HTTP_HEADER_TEMPLATE % len(page["payload"])
        + (b"" if is_revisit else page["payload"]),
    )


def _strip_trailing_zero(member: bytes) -> bytes:
    """Strip a gzip member's trailing zero byte, first appending an empty member if there is none.

    The last byte is the most significant byte of the uncompressed size, which is zero below 16 MiB.
    """
    return (member if member.endswith(b"\0") else member + gzip_member(b""))[:-1]


def _plan_records(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """Add each page's ``payload``, its ``identity`` hash and, for a revisit, the hash of its ``original``."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    records = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    )
    records = records.withColumn(
        "identity", F.md5(F.to_json(F.struct("page_id", "url", "content")))
    )
    responses = (
        records.where(F.length("payload") >= revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "identity"))["identity"].alias("response"),
            F.count("*").alias("copies"),
        )
        .where(F.col("copies") > 1)
    )
    joined = lookup_join(records, responses, ["content"], "left")
    return joined.withColumn(
        "original", F.nullif(F.col("response"), F.col("identity"))
    ).drop("content", "response")


def write_archives(
    pages: DataFrame,
    path: str,
    revisit_bytes: int = 1000,
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to ``*.warc.gz`` files in a new directory.

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the page with the largest id becomes
    a response record and the others become revisits. Null ids sort lowest, and ties are broken by a hash
    of the URL. Exact duplicate rows produce identical records. Null html is written as an empty payload.
    A missing URL becomes ``about:blank``, and spaces and control characters in URLs are percent-encoded.
    Other columns are ignored, and empty input produces a directory with no records. ``date`` is the
    crawl timestamp.
    """

    @F.arrow_udf("binary")
    def serialize_records(records: pa.Array) -> pa.Array:
        members = (
            gzip_member(_format_page_record(page.as_py(), date)) for page in records
        )
        return pa.array(map(_strip_trailing_zero, members), pa.binary())

    # Spark's text writer restores the zero byte as the line separator. Using it supports every
    # filesystem that Spark does and ensures that only one attempt of each task is committed.
    members = _plan_records(pages, revisit_bytes).select(
        serialize_records(F.struct("*")).cast("string")
    )
    members.write.text(path, compression="none", lineSep="\0")
    output_dir = Folder(pages.sparkSession, path)
    for name in output_dir.names():
        if name.endswith(".txt"):
            output_dir.rename(name, name.removesuffix(".txt") + ".warc.gz")


def _payload_digest(record: Record) -> str | None:
    if record.payload is not None:
        return hashlib.sha1(record.payload).hexdigest()
    algorithm, digest = parse_digest(record.headers.get("warc-payload-digest", "sha1:"))
    return digest.hex() if digest and algorithm == "sha1" else None


def _record_to_row(archive: str, record: Record) -> dict:
    get_header = record.headers.get
    return {
        "archive": archive,
        "offset": record.offset,
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "original_id": get_header("warc-refers-to"),
        "page_id": (
            int(get_header("warc-page-id"))
            if re.fullmatch("-?[0-9]+", get_header("warc-page-id", ""))
            else None
        ),
        "url": get_header("warc-target-uri"),
        "date": get_header("warc-date"),
        "payload": record.payload,
        "payload_bytes": None if record.payload is None else len(record.payload),
        "payload_digest": _payload_digest(record),
        "error": record.error,
    }


def _open_file(file: dict) -> BinaryIO:
    if "content" in file:
        return io.BytesIO(file["content"])
    filesystem, path = FileSystem.from_uri(file["uri"])
    return filesystem.open_input_stream(path, compression=None)


def _read_file_batches(file: dict, strict: bool) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    with _open_file(file) as source:
        for record in read_records(source):
            if strict and record.error:
                raise CorruptRecordError(
                    f"{file['uri']} at byte {record.offset}: {record.error}"
                )
            rows.append(_record_to_row(file["uri"], record))
            buffered_bytes += 1024 + len(record.payload or b"")
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def read_archives(
    spark: SparkSession, path: str, strict: bool = True, stream: bool | None = None
) -> DataFrame:
    """Read the ``*.warc.gz`` files at ``path`` into one row per record, verifying lengths and digests.

    Files are read in parallel, each one sequentially. With ``stream``, tasks open them through Arrow
    and read one record at a time. Otherwise Spark loads each compressed file in full, which works on
    any filesystem it supports, up to 2 GB per file. Streaming is the default for local or mounted paths.

    ``payload`` is the HTTP body, or the whole block for non-HTTP records, and ``payload_digest`` is its
    hex SHA-1. A revisit has only the digest; see :func:`resolve_revisits`. A corrupt record fails the
    job if ``strict`` is set, and otherwise produces a row with its ``archive``, ``offset`` and ``error``.
    """
    files = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    files = files.select(F.col("_metadata.file_path").alias("uri"), "content")
    if stream is None:
        stream = all(
            urlsplit(row.uri).scheme == "file" for row in files.select("uri").take(1)
        )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in itertools.chain.from_iterable(
            batch.to_struct_array() for batch in batches
        ):
            yield from _read_file_batches(file.as_py(), strict)

    return (files.drop("content") if stream else files).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add an ``original`` struct with the record each revisit refers to, or null if that record is missing."""
    records = records.drop("original")
    originals = (
        records.where(F.col("record_type") != "revisit")
        .select(
            F.col("record_id").alias("original_id"), F.struct("*").alias("original")
        )
        .dropDuplicates(["original_id"])
    )
    has_reference = (
        F.col("record_type").eqNullSafe("revisit") & F.col("original_id").isNotNull()
    )
    revisits = lookup_join(
        records.where(has_reference), originals, ["original_id"], "left"
    )
    return records.where(~has_reference).unionByName(revisits, allowMissingColumns=True)
