"""Test that WARC archives are well formed, deduplicate payloads and round-trip every page."""

import gzip
import hashlib
import io
import zlib
from collections import Counter
from datetime import datetime, timezone

import pytest

from airweft.errors import AirweftError
from airweft.llm import queries, statements, warc, warc_files
from tests.llm.corpus import run_duckdb_query
from tests.support import assert_same_rows, create_df, records

NOW = datetime(2024, 3, 9, 12, tzinfo=timezone.utc)
PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
# Synthetic page that mimics the boundary between two WARC records.
EDGE_CASE_HTML = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00" * 5
SHORT_PAYLOADS = [None, "", "x" * 99, "x" * 99, "é" * 50, "é" * 50]
PAGE_ROWS = [
    *((n, f"http://example.com/{n}", EDGE_CASE_HTML) for n in range(50, 10, -1)),
    (None, "http://example.com/nameless", EDGE_CASE_HTML),
    *((n, None, html) for n, html in enumerate(SHORT_PAYLOADS)),
    (7, "http://example.com/long", "long " * 400_000),
]


def create_pages_df(spark, rows):
    df = create_df(
        spark, [dict(zip(("page_id", "url", "html"), row)) for row in rows], PAGE_SCHEMA
    )
    return df.selectExpr("*", "1 AS digest", "2 AS payload", "3 AS original")


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("warc") / "with space"
    num_written = warc.write_archives(
        create_pages_df(spark, PAGE_ROWS), str(folder), NOW, max_file_bytes=9000
    )
    assert num_written == len(PAGE_ROWS)
    return folder


def test_pages_round_trip(spark, archive):
    actual = records(warc.read_pages(spark, str(archive)))
    expected = [(page_id, url, html or "") for page_id, url, html in PAGE_ROWS]
    assert Counter(tuple(row.values()) for row in actual) == Counter(expected)


def test_duplicates_of_at_least_100_bytes_refer_to_min_page_id(spark, archive):
    rows_by_id = {
        row["page_id"]: row for row in records(warc.read_index(spark, str(archive)))
    }
    revisits = {
        page_id: row["refers_to"]
        for page_id, row in rows_by_id.items()
        if row["record_type"] == "revisit"
    }
    assert revisits == {5: 4, None: 11, **dict.fromkeys(range(12, 51), 11)}
    for page_id, _, html in PAGE_ROWS:
        payload = (html or "").encode()
        assert rows_by_id[page_id]["payload_bytes"] == len(payload)
        assert (
            rows_by_id[page_id]["payload_digest"] == hashlib.sha256(payload).hexdigest()
        )


def test_each_record_is_a_gzip_member_and_payloads_are_deduplicated(archive):
    files = list(archive.glob("*.warc.gz"))
    members = []
    for file in files:
        remaining = file.read_bytes()
        while remaining:
            member = zlib.decompressobj(31)
            members.append(member.decompress(remaining))
            remaining = member.unused_data
    assert (
        len(files) > 1
        and len(members) == len(PAGE_ROWS)
        and (archive / "_SUCCESS").exists()
    )
    assert sum(EDGE_CASE_HTML.encode() in member for member in members) == 1
    for member in members:
        header, _, block = member.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (version, fields["WARC-Date"]) == ("WARC/1.1", "2024-03-09T12:00:00Z")
        assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        has_revisit_headers = {"WARC-Profile", "WARC-Refers-To"} <= fields.keys()
        assert has_revisit_headers == (fields["WARC-Type"] == "revisit")


def test_writes_one_record_per_duplicate_row(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "REPEATS_PER_RUN", 3)
    row_counts = {
        (1, "a", EDGE_CASE_HTML): 8,
        (2, "b", EDGE_CASE_HTML): 2,
        (3, "c", "tiny"): 4,
        (4, "d", "x" * 100): 2,
    }
    rows = list(Counter(row_counts).elements())
    folder = f"{tmp_path}/a"
    assert warc.write_archives(create_pages_df(spark, rows), folder, NOW) == len(rows)
    assert Counter(map(tuple, warc.read_pages(spark, folder).collect())) == row_counts
    assert warc.read_captures(spark, folder).select(
        "record_id"
    ).distinct().count() == len(rows)
    index_df = warc.read_index(spark, folder).select(
        "page_id", "record_type", "refers_to"
    )
    assert Counter(map(tuple, index_df.collect())) == {
        (1, "response", None): 1,
        (1, "revisit", 1): 7,
        (2, "revisit", 1): 2,
        (3, "response", None): 4,
        (4, "response", None): 1,
        (4, "revisit", 4): 1,
    }


def test_url_encoding_prevents_header_injection(spark, tmp_path):
    warc.write_archives(
        create_pages_df(spark, [(1, "a b\r\nWARC-Type: revisit", "x")]),
        f"{tmp_path}/a",
        NOW,
    )
    (actual,) = records(warc.read_captures(spark, f"{tmp_path}/a"))
    assert (actual["url"], actual["record_type"]) == (
        "a%20b%0D%0AWARC-Type:%20revisit",
        "response",
    )


def test_write_to_existing_directory_raises(spark, archive):
    with pytest.raises(AirweftError, match="exists"):
        warc.write_archives(create_pages_df(spark, []), str(archive), NOW)


def test_reads_uncompressed_file_with_orphaned_revisit(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type: revisit\r\nWARC-Refers-To: <a>\r\nContent-Length: 0\r\n"
    (tmp_path / "other.warc").write_bytes(record + b"\r\n" * 3)
    (actual,) = records(warc.read_index(spark, str(tmp_path)))
    assert (actual["record_type"], actual["payload_digest"]) == ("revisit", None)


def test_truncated_record_raises(archive):
    content = gzip.decompress(next(archive.glob("*.warc.gz")).read_bytes())
    with pytest.raises(ValueError, match="cut off"):
        list(warc_files.parse_records(io.BytesIO(content[:-9])))


def test_query_matches_reference_sql(spark, small_dir):
    expected = run_duckdb_query(statements.ARCHIVED_PAGES_SQL, small_dir)
    assert_same_rows(queries.archived_pages(spark, small_dir), expected)
