"""Tests for writing and reading WARC files. All pages and archives, including corrupt ones, are synthetic."""

import gzip
import hashlib
import io
import random
import re
import zlib
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.sql import datasource as ds

from demandcast.llm import jobs, jobs_sql, warc, warc_source
from demandcast.llm.warc_format import (
    MalformedArchiveError,
    gzip_member,
    payload_of,
    read_compressed_records,
    read_records,
    serialize_record,
)
from tests.compare import assert_matches_sql, plan_text, to_sorted_tuples
from tests.datasets import create_df
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
HTTP_CONTENT_TYPE = "application/http; msgtype=response"


def expected_inventory(pages):
    payloads = [
        (page_id, (html or "").encode())
        for page_id, _, html in pages
        if page_id is not None
    ]
    rows = []
    for page_id, payload in payloads:
        original_id = max(
            other_id for other_id, other_payload in payloads if other_payload == payload
        )
        type_and_ref = (
            ("revisit", original_id)
            if len(payload) >= 1000 and original_id != page_id
            else ("response", None)
        )
        rows.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    return sorted(rows)


def write_task(directory, blocks, **options):
    """Run one write task without committing and return the writer and its commit message."""
    writer = warc_source.WarcWriter({"path": f"file:{directory}", **options})
    return writer, writer.write(iter([pa.record_batch({"block": blocks})]))


def read_tasks(directory, **options):
    """Return the payloads read by each scan task."""
    reader = warc_source.WarcReader({"path": f"file:{directory}", **options})
    tasks = map(reader.read, reader.partitions())
    return [
        [payload for batch in batches for payload in batch["payload"].to_pylist()]
        for batches in tasks
    ]


@pytest.fixture
def crawl(tmp_path):
    """Return a directory with two crawler-style WARC files, one uncompressed and one gzipped."""

    def make_record(record_type, uri, block):
        content_type = HTTP_CONTENT_TYPE if record_type == "response" else "text/plain"
        return serialize_record(
            {
                "warc-type": record_type,
                "WARC-Target-URI": uri,
                "Content-Type": content_type,
            },
            block,
        )

    plain_archive = make_record("warcinfo", None, b"info") + make_record(
        "response", "http://a.example/1", b"HTTP/1.1 200 OK\r\n\r\none"
    )
    uri = "http://b.example/2"
    records_to_compress = [
        make_record("request", uri, b"GET"),
        make_record("response", uri, b"HTTP/1.0\n\ntwo"),
    ]
    (tmp_path / "a.warc").write_bytes(plain_archive)
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records_to_compress))
    )
    (tmp_path / "notes.txt").write_text("not an archive")
    return str(tmp_path)


def test_edge_case_pages_round_trip_with_duplicates_as_revisits(spark, tmp_path):
    nested_record = serialize_record(
        {"WARC-Type": "response"}, b"\r\n\r\n" * 300
    ).decode()
    htmls = [
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1],
        nested_record,
        nested_record,
        nested_record,
        "é" * 500,
        "é" * 500,
        "x" * 999,
        "x" * 999,
    ]
    urls = [None, "", "http://a.example/x y\r\nWARC-Type: revisit", "http://é.example/"]
    pages = [(i - 3, urls[i % 4], html) for i, html in enumerate(htmls)]
    pages += [pages[13], pages[15], (None, "http://no-id.example/", nested_record)]
    warc.archive_pages(
        with_conflicting_columns(create_df(spark, pages, PAGE_SCHEMA)), str(tmp_path)
    )
    assert to_sorted_tuples(
        warc.read_page_inventory(spark, str(tmp_path))
    ) == expected_inventory(pages)
    assert {
        row.payload
        for row in warc.read_warc(
            spark, str(tmp_path), "record_type = 'revisit'"
        ).collect()
    } == {b""}


def test_files_roll_over_and_uncommitted_files_are_ignored(spark, tmp_path):
    warc.archive_pages(create_df(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert warc.read_page_inventory(spark, str(tmp_path)).isEmpty()
    pages_df = create_df(
        spark, [(page_id, None, "html") for page_id in range(3)], PAGE_SCHEMA
    )
    warc.write_warc(
        warc.build_page_records(pages_df, datetime(2024, 5, 6, tzinfo=UTC)).coalesce(1),
        str(tmp_path),
        1,
    )
    paths = list(tmp_path.rglob("*.warc.gz"))
    assert len(paths) == 3 and gzip.decompress(paths[0].read_bytes()).startswith(
        b"WARC/1.1\r\nWARC-Type: response"
    )
    paths[0].with_name("lost-attempt.warc.gz").write_bytes(paths[0].read_bytes())
    actual_df = warc.read_warc(spark, str(tmp_path)).select("target_uri", "date")
    assert to_sorted_tuples(actual_df) == [
        (f"urn:page:{page_id}", "2024-05-06T00:00:00Z") for page_id in range(3)
    ]


def test_large_file_is_split_across_read_tasks(spark, tmp_path):
    pages = [
        (page_id, None, random.Random(page_id).randbytes(page_id * 10).hex())
        for page_id in range(100)
    ]
    records_df = warc.build_page_records(
        create_df(spark, pages, PAGE_SCHEMA), datetime(2024, 5, 6, tzinfo=UTC)
    )
    warc.write_warc(records_df.coalesce(1), str(tmp_path), split_bytes=4000)
    assert (
        len(list(tmp_path.rglob("*.warc.gz"))) == 1
        and len(read_tasks(tmp_path, minPartitions="8")) >= 8
    )
    actual_df = warc.read_warc(spark, str(tmp_path)).selectExpr(
        "page_id", "string(payload)"
    )
    assert to_sorted_tuples(actual_df) == [
        (page_id, html) for page_id, _, html in pages
    ]


def test_concurrent_writers_append_to_existing_crawl_directory(crawl):
    existing_payloads = [b"GET", b"info", b"one", b"two"]
    pending_writes = [write_task(crawl, [block]) for block in (b"x", b"y")]
    assert sorted(*read_tasks(crawl)) == existing_payloads
    for writer, message in pending_writes:
        writer.commit([message])
    assert sorted(*read_tasks(crawl)) == [*existing_payloads, b"x", b"y"]


def test_paths_manifest_selects_files_to_read(crawl, tmp_path):
    (tmp_path / "warc.paths").write_text("a.warc\n")
    assert read_tasks(crawl) == [[b"info", b"one"]]
    (tmp_path / "warc.paths").write_text("a.warc\nc.warc\n")
    with pytest.raises(FileNotFoundError, match="c.warc"):
        read_tasks(crawl)


def test_read_fails_on_file_truncated_at_record_boundary(tmp_path):
    writer, message = write_task(tmp_path, [b"kept", b"lost"], splitBytes="1")
    writer.commit([message])
    with open(tmp_path / message.splits[0].path, "r+b") as archive:
        archive.truncate(message.splits[0].stop)
    with pytest.raises(MalformedArchiveError):
        read_tasks(tmp_path)


def test_serialize_rejects_header_injection():
    with pytest.raises(ValueError, match="line break"):
        serialize_record(
            {"WARC-Target-URI": "http://a.example/\r\nWARC-Type: revisit"}, b""
        )


@pytest.mark.parametrize(
    ("condition", "payloads"),
    [
        ("record_type = 'response' AND target_uri LIKE 'http://b%'", [b"two"]),
        ("record_type IN ('request', 'warcinfo') AND content_length > 3", [b"info"]),
        ("target_uri NOT LIKE '%b.example%'", [b"one"]),
    ],
)
def test_header_predicates_are_pushed_down(spark, crawl, condition, payloads):
    df = warc.read_warc(spark, crawl, condition).select("payload")
    assert [row.payload for row in df.collect()] == payloads
    assert not re.search(
        "Filter .*(record_type|target_uri|content_length)", plan_text(df)
    )


def test_filters_on_same_source_are_independent(spark, crawl):
    records_df = warc.read_warc(spark, crawl)
    assert (
        records_df.filter("record_type = 'request' AND length(payload) = 3").count()
        == 1
    )
    assert records_df.count() == 4
    assert (
        records_df.filter("record_type = 'response'")
        .union(records_df.filter("content_length = 4"))
        .count()
        == 3
    )


def test_filtered_out_payloads_are_not_decoded(crawl, monkeypatch):
    decoded = []
    monkeypatch.setattr(
        warc_source, "payload_of", lambda _, block: decoded.append(block)
    )
    reader = warc_source.WarcReader(
        {"path": f"file:{crawl}", "partitionBytes": "1", "pushDown": "true"}
    )
    payload_filter = ds.IsNotNull(("payload",))
    assert reader.pushFilters(
        [ds.EqualTo(("record_type",), "request"), payload_filter]
    ) == [payload_filter]
    assert [len(partition.splits) for partition in reader.partitions()] == [1, 1]
    assert (
        sum(
            len(batch)
            for partition in reader.partitions()
            for batch in reader.read(partition)
        )
        == 1
    )
    assert decoded == [b"GET"]


def test_sized_gzip_member_block_is_decompressed_lazily():
    corrupt_member = bytearray(
        gzip_member(
            serialize_record(
                {"WARC-Type": "resource"}, random.Random(0).randbytes(50_000)
            )
        )
    )
    corrupt_member[-1000] ^= 1
    archive = bytes(corrupt_member) + gzip_member(
        serialize_record({"WARC-Type": "response"}, b"wanted")
    )
    (_, read_corrupt_block), (headers, read_valid_block) = read_compressed_records(
        io.BytesIO(archive)
    )
    assert (headers["warc-type"], read_valid_block()) == ("response", b"wanted")
    with pytest.raises(zlib.error):
        read_corrupt_block()


@pytest.mark.parametrize("compress_two", [gzip.compress, gzip_member])
def test_sized_members_interoperate_with_standard_gzip(compress_two):
    blocks = [
        b"",
        b"long headers",
        b"x" * 100_000,
        b"first of two",
        b"second of two",
        b"last",
    ]
    records = [
        serialize_record({"WARC-Target-URI": "u" * 5000 * (i == 1)}, block)
        for i, block in enumerate(blocks)
    ]
    archive = b"".join(
        [
            *map(gzip_member, records[:3]),
            compress_two(records[3] + records[4]),
            gzip_member(records[5]),
        ]
    )
    assert gzip.decompress(archive) == b"".join(records)
    assert [
        read_block() for _, read_block in read_compressed_records(io.BytesIO(archive))
    ] == blocks


def test_header_only_read_fails_on_truncated_gzip_member():
    member = gzip_member(serialize_record({}, b"block"))
    for size in range(1, len(member)):
        with pytest.raises((MalformedArchiveError, EOFError, gzip.BadGzipFile)):
            list(read_compressed_records(io.BytesIO(member + member[:size])))


def test_chunked_and_compressed_bodies_are_decoded():
    body = gzip.compress(b"<p>hello</p>")
    http_headers = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\nContent-Encoding:\r\n gzip\r\n\r\n"
    chunks = b"".join(
        b"%x\r\n%s\r\n" % (len(part), part) for part in (body[:11], body[11:], b"")
    )
    assert (
        payload_of({"content-type": HTTP_CONTENT_TYPE}, http_headers + chunks)
        == b"<p>hello</p>"
    )
    assert (
        payload_of(
            {"content-type": HTTP_CONTENT_TYPE}, http_headers + b"<p>stored decoded</p>"
        )
        == b"<p>stored decoded</p>"
    )


@pytest.mark.parametrize(
    "content", [b"<html>", b"WARC/1.1\r\n\r\n", serialize_record({}, b"cut short")[:-6]]
)
def test_read_fails_on_malformed_archive(content):
    with pytest.raises(MalformedArchiveError):
        list(read_records(io.BytesIO(content)))


def test_archived_pages_job_lists_every_page(spark, sample_dir):
    assert_matches_sql(
        jobs.archived_pages(spark, sample_dir), jobs_sql.PAGE_INVENTORY_SQL, sample_dir
    )
