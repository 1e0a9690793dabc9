"""Test writing and reading WARC archives. The pages and corrupt archives are synthetic."""

import gzip
import hashlib
import io
import random

import pytest

from hazeline.llm import queries
from hazeline.llm.warc import read_archives, resolve_revisits, write_archives
from hazeline.llm.warc_format import (
    format_record,
    gzip_member,
    format_digest,
    read_records,
)
from tests.llm.corpus import fetch_sql_rows, with_conflicting_columns
from tests.support import assert_same_rows, collect_dicts, make_df, collect_tuples

PAGES = queries.TABLE_SCHEMAS["pages"]


def make_resource_record(payload):
    return format_record(
        {"WARC-Type": "resource", "WARC-Payload-Digest": format_digest(payload)},
        payload,
    )


def read(*records):
    return list(read_records(io.BytesIO(b"".join(map(gzip_member, records)))))


class OneByteReader(io.BytesIO):
    def read(self, size=-1):
        return super().read(1)


def test_content_length_delimits_payload_with_embedded_record():
    nested_payload = b"\r\n\r\n" + make_resource_record(b"inner")
    assert [
        record.payload
        for record in read(
            make_resource_record(nested_payload), make_resource_record(b"")
        )
    ] == [nested_payload, b""]


@pytest.mark.parametrize("source", [io.BytesIO, OneByteReader])
def test_offsets_match_gzip_members_regardless_of_read_size(source):
    payloads = [random.Random(size).randbytes(size) for size in (0, 10, 70_000, 3)]
    members = [gzip_member(make_resource_record(payload)) for payload in payloads]
    records = list(read_records(source(b"".join(members))))
    assert [record.payload for record in records] == payloads
    assert [record.offset for record in records] == [
        sum(map(len, members[:count])) for count in range(4)
    ]


@pytest.mark.parametrize(
    ("damaged", "error"),
    [
        (
            make_resource_record(b"hello").replace(b"hello", b"jello"),
            "warc-block-digest",
        ),
        (
            format_record({"WARC-Payload-Digest": format_digest(b"other")}, b"hello"),
            "warc-payload-digest",
        ),
        (
            format_record({"WARC-Payload-Digest": "sha1:!!"}, b"hello"),
            "unreadable digest",
        ),
        (
            make_resource_record(b"hello").replace(b"Length: 5", b"Length: 4"),
            "Content-Length",
        ),
        (
            make_resource_record(b"hello").replace(
                b"Length: 5", b"Length: 99999999999999"
            ),
            "Content-Length",
        ),
        (
            make_resource_record(b"hello")
            + make_resource_record(b"second in one member"),
            "Content-Length",
        ),
        (b"WARC/1.1\r\nno colon\r\n\r\n", "malformed header"),
        (b"plain text", "no version line"),
    ],
)
def test_reports_corrupt_record_and_continues_reading(damaged, error):
    corrupt_record, valid_record = read(damaged, make_resource_record(b"fine"))
    assert error in corrupt_record.error and valid_record.payload == b"fine"


def test_truncated_file_yields_complete_records_and_one_error():
    data = (
        gzip_member(make_resource_record(b"one"))
        + gzip_member(make_resource_record(b"two"))[:-5]
    )
    complete_record, truncated_record = read_records(io.BytesIO(data))
    assert (
        complete_record.payload == b"one"
        and "ends inside a member" in truncated_record.error
    )


def test_parses_folded_headers_and_hex_digests_from_other_writers():
    digest = hashlib.sha256(b"hi").hexdigest().encode()
    header = (
        b"WARC/1.0\r\nNOTE: one\r\n\ttwo\r\nwarc-block-digest: SHA-256:%s\r\ncontent-length: 2\r\n"
        % digest
    )
    (record,) = read(header + b"\r\nhi\r\n\r\n")
    assert (record.headers["note"], record.payload) == ("one two", b"hi")


@pytest.mark.parametrize("stream", [True, False])
def test_edge_case_pages_round_trip_with_revisits_resolved(spark, tmp_path, stream):
    large_html, small_html = "é" * 500, "x" * 999
    pages = [
        (1, "a", large_html),
        (9, "b", large_html),
        (9, "b", large_html),
        (None, "c", large_html),
        (2, "d", small_html),
        (3, "e", small_html),
    ]
    pages += [(4, None, None), (5, "two\r\nlines here", "\0\r\n\r\n")]
    write_archives(
        with_conflicting_columns(make_df(spark, PAGES, pages), "payload"),
        archive_dir := str(tmp_path / "a b"),
    )
    records_df = resolve_revisits(read_archives(spark, archive_dir, stream=stream))
    assert collect_tuples(
        records_df.selectExpr(
            "page_id", "url", "record_type", "original.page_id AS refers_to"
        )
    ) == [
        (None, "c", "revisit", 9),
        (1, "a", "revisit", 9),
        (2, "d", "response", None),
        (3, "e", "response", None),
        (4, "about:blank", "response", None),
        (5, "two%0D%0Alines%20here", "response", None),
        *[(9, "b", "response", None)] * 2,
    ]
    payloads = collect_tuples(
        records_df.selectExpr(
            "page_id", "coalesce(payload, original.payload) AS payload"
        )
    )
    assert_same_rows(
        payloads, [(page_id, (html or "").encode()) for page_id, _, html in pages]
    )


def test_large_pages_are_written_as_standard_gzip_files(spark, tmp_path):
    write_archives(
        make_df(spark, PAGES, [(1, "a", "ab" * 9_000_000), (2, "b", "short")]),
        str(tmp_path / "out"),
    )
    content = b"".join(
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "out").glob("[!.]*.warc.gz")
    )
    assert content.count(b"WARC/1.1\r\n") == 2
    assert collect_tuples(
        read_archives(spark, str(tmp_path / "out")), "page_id", "payload_bytes"
    ) == [(1, 18_000_000), (2, 5)]


def test_corrupt_record_raises_in_strict_mode_and_is_reported_in_lenient_mode(
    spark, tmp_path
):
    (tmp_path / "bad.warc.gz").write_bytes(
        gzip_member(b"plain text") + gzip_member(make_resource_record(b"fine"))
    )
    lenient_rows = collect_dicts(read_archives(spark, str(tmp_path), strict=False))
    assert [(row["error"], row["payload"]) for row in lenient_rows] == [
        ("no version line", None),
        (None, b"fine"),
    ]
    with pytest.raises(Exception, match="at byte 0: no version line"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_table_produces_no_records(spark, tmp_path):
    make_df(spark, PAGES, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.warc_round_trip(spark, str(tmp_path)).isEmpty()


def test_query_matches_reference_sql(spark, tmp_path, medium_data):
    pages_df = queries.read_table(spark, medium_data, "pages")
    duplicates_df = pages_df.where("page_id % 3 = 0").selectExpr(
        "page_id + 100000", "url", "html"
    )
    pages_df.union(duplicates_df).toPandas().to_parquet(tmp_path / "pages.parquet")
    expected = fetch_sql_rows(queries.ARCHIVED_PAGES_SQL, tmp_path, "pages")
    assert {row[3] for row in expected} == {"response", "revisit"}
    assert_same_rows(
        collect_tuples(queries.warc_round_trip(spark, str(tmp_path))), expected
    )
