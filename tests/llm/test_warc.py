"""Tests for WARC round trips, third-party records and corrupt archives. All test data is synthetic."""

import base64
import gzip
import hashlib
import io
from collections import Counter

import pytest

from candlelake.llm import queries, warc
from candlelake.llm.warc_format import DamagedArchive, iter_gzip_members, parse_record
from tests.comparison import assert_matches_sql
from tests.llm.samples import make_random_text, table, add_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"


def make_crawler_record(body=b"hello", length_error=0, digest_payload=b"hello"):
    """Build a gzipped crawler-style record: WARC 1.0 with a folded header and a base32 SHA-1 digest."""
    block = b"HTTP/1.1 200 OK\r\n\r\n" + body
    headers = [
        b"WARC/1.0",
        b"warc-type: response",
        b"Content-Type: application/http;\r\n msgtype=response",
        b"WARC-Payload-Digest: sha1:"
        + base64.b32encode(hashlib.sha1(digest_payload).digest()),
        b"Content-Length: %d" % (len(block) + length_error),
    ]
    return gzip.compress(b"\r\n".join(headers) + b"\r\n\r\n" + block + b"\r\n\r\n")


def test_edge_case_pages_round_trip(spark, tmp_path):
    large_html = make_random_text(1, 200_000)
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00\x1f\x8b é"
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a.example/é x\r\nWARC-Type: no", warc_like_html),
        (None, None, large_html),
    ]
    rows += [(4, "http://b.example/", large_html)] * 2 + [
        (4, "http://c.example/", large_html),
        (None, "u", "no id"),
    ]
    archive_dir = str(tmp_path / "with space")
    assert warc.write_archives(
        add_conflicting_columns(table(spark, rows, PAGE_SCHEMA), "payload"), archive_dir
    ) == len(rows)
    records = warc.resolve_revisits(
        warc.read_archives(spark, archive_dir), ["page_id", "payload"]
    ).collect()
    page_counts = Counter(
        (row.page_id, bytes((row.original or row).payload).decode()) for row in records
    )
    assert page_counts == Counter((page_id, html or "") for page_id, _, html in rows)
    revisits = {
        (row.url, row.original.page_id, len(row.payload))
        for row in records
        if row.record_type == "revisit"
    }
    assert revisits == {("about:blank", 4, 0), ("http://c.example/", 4, 0)}
    for row in records:
        archive_bytes = (
            tmp_path / "with space" / row.file.rpartition("/")[2]
        ).read_bytes()
        assert gzip.decompress(archive_bytes[row.offset :]).startswith(b"WARC/1.1\r\n")
    with pytest.raises(FileExistsError):
        warc.write_archives(table(spark, rows, PAGE_SCHEMA), archive_dir)


def test_revisits_at_size_threshold_with_many_duplicates(spark, tmp_path):
    pages = [
        (
            n,
            f"http://x.example/{n}",
            ["é" * 50, "x" * 99, None, make_random_text(n, 30)][n % 4],
        )
        for n in range(900, 0, -1)
    ]
    table(spark, pages, PAGE_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert_matches_sql(
        queries.archive_round_trip(spark, str(tmp_path)),
        queries.ARCHIVE_ROUND_TRIP_SQL,
        tmp_path,
    )


def test_full_table_round_trip(spark, data_dir):
    assert_matches_sql(
        queries.archive_round_trip(spark, data_dir),
        queries.ARCHIVE_ROUND_TRIP_SQL,
        data_dir,
    )


def test_empty_table_round_trip(spark, tmp_path):
    table(spark, [], PAGE_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.archive_round_trip(spark, str(tmp_path)).collect() == []


def test_gzip_members_are_read_incrementally():
    class ShortReadStream(io.BytesIO):
        def read(self, size):
            return super().read(7)

    stream = ShortReadStream(make_crawler_record() * 3)
    record_size = len(make_crawler_record())
    members = iter_gzip_members(stream)
    assert (
        parse_record(next(members)[1]).payload == b"hello"
        and stream.tell() < record_size + 7
    )
    assert [offset for offset, _ in members] == [record_size, 2 * record_size]
    with pytest.raises(DamagedArchive, match="over 1000 bytes"):
        list(iter_gzip_members(io.BytesIO(gzip.compress(bytes(10**6))), max_bytes=1000))


def test_corruption_is_reported_or_raises_in_strict_mode(spark, tmp_path):
    valid_record = make_crawler_record()
    (tmp_path / "a.warc.gz").write_bytes(
        make_crawler_record(b"hullo")
        + make_crawler_record(length_error=-1)
        + valid_record
    )
    (tmp_path / "b.warc.gz").write_bytes(
        valid_record + gzip.compress(b"plain text") + valid_record[:-5]
    )
    (tmp_path / "c.warc.gz").write_bytes(valid_record + b"not gzip")
    records = warc.read_archives(spark, str(tmp_path), strict=False).collect()
    assert [bytes(row.payload) for row in records if not row.problem] == [b"hello"] * 3
    errors = " ".join(row.problem for row in records if row.problem)
    assert len(records) == 8
    assert all(
        fragment in errors
        for fragment in (
            "does not match",
            "does not end",
            "no WARC",
            "cut off",
            "not gzip",
        )
    )
    with pytest.raises(Exception, match="DamagedArchive"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_round_trip_through_viewfs_mount(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.crawls.link./mounted", tmp_path.as_uri()
    )
    archive_dir = "viewfs://crawls/mounted/not yet/100% é"
    assert (
        warc.write_archives(
            table(spark, [(1, "http://a.example/", "<p>one</p>")], PAGE_SCHEMA),
            archive_dir,
        )
        == 1
    )
    assert list((tmp_path / "not yet" / "100% é").glob("*.warc.gz"))
    assert [
        (row.page_id, row.payload)
        for row in warc.read_archives(spark, archive_dir).collect()
    ] == [(1, b"<p>one</p>")]


def test_s3_uri_schemes_are_normalized():
    assert {
        warc._to_arrow_uri(f"{scheme}://bucket/s3a:") for scheme in ("s3", "s3a", "s3n")
    } == {"s3://bucket/s3a:"}
