"""Tests for WACZ package round trips and interoperability with third-party tools."""

import base64
import gzip
import hashlib
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark import TaskContext

from dimweave.llm import jobs, jobs_sql
from dimweave.llm.warc import zip_directory
from dimweave.llm.warc.reading import (
    fetch_records,
    fetch_resolved_records,
    list_members,
    read_index,
    read_records,
)
from dimweave.llm.warc.writing import PackagingConfig, write_packages
from dimweave.sources.catalog import create_local_df
from tests.comparing import assert_same_rows
from tests.llm import corpus

# Synthetic page content that mimics a WARC record boundary.
TEXT_WITH_FORMAT_MARKERS = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\nPK\x05\x06"


def create_pages_df(spark, rows):
    return create_local_df(
        spark, rows, "page_id bigint, url string, html string"
    ).coalesce(2)


def create_packages_df(spark, *paths):
    return create_local_df(
        spark, [(f"file:{path}",) for path in paths], "package string"
    )


def write_third_party_package(path, index_name="indexes/index.cdxj", methods=(0, 0)):
    """Write a crawler-style package with two non-gzipped records and a Base32 digest."""
    digest = base64.b32encode(hashlib.sha1(b"hello").digest()).decode()
    records = [
        b"WARC/1.0\r\nwarc-type: resource\r\ncontent-length: 5\r\n\r\nhello\r\n\r\n",
        f"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Payload-Digest: sha1:{digest}\r\n"
        "Content-Length: 0\r\n\r\n\r\n\r\n".encode(),
    ]
    entries = [
        {"filename": "crawl.warc", "offset": str(offset), "length": str(len(record))}
        for offset, record in zip((0, len(records[0])), records)
    ]
    lines = [
        b"!meta 0 {}\n",
        *[f"key 2024 {json.dumps(entry)}\n".encode() for entry in entries],
    ]
    index = b"".join(map(gzip.compress, lines) if index_name.endswith(".gz") else lines)
    with zipfile.ZipFile(path, "w") as archive:
        archive.writestr(index_name, index, methods[0])
        archive.writestr("archive/crawl.warc", b"".join(records), methods[1])
    return path


def test_edge_case_pages_round_trip_with_large_payloads_deduplicated(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    duplicates = [(n, "http://example.org/", large_html) for n in (*range(100), None)]
    edge_cases = [
        (200 + n, None, html)
        for n, html in enumerate([TEXT_WITH_FORMAT_MARKERS, *corpus.EDGE_CASE_TEXTS])
    ]
    rows = [
        *duplicates,
        duplicates[99],
        (-1, "a b\r\nc", small_html),
        (-2, "", small_html),
        *edge_cases,
    ]
    packages = write_packages(
        corpus.with_clashing_columns(
            create_pages_df(spark, rows), "original", "payload"
        ),
        str(tmp_path / "a folder"),
        PackagingConfig(package_records=20),
    )
    assert packages.count() >= len(rows) / 20

    def build_expected_record(page_id, url, html):
        payload = (html or "").encode()
        url = url and url.replace(" b\r\n", "%20b%0D%0A")
        size_and_digest = len(payload), hashlib.sha1(payload).hexdigest()
        if html == large_html and page_id != 99:
            return page_id, url, "revisit", 99, *size_and_digest, None
        return page_id, url, "response", None, *size_and_digest, payload

    assert_same_rows(
        read_records(packages).drop("package"),
        [build_expected_record(*row) for row in rows],
    )


def test_package_is_valid_and_supports_split_and_partial_reads(spark, tmp_path):
    rows = [
        (n, f"http://example.org/{n}", corpus.generate_text(n, 50)) for n in range(60)
    ]
    members = list_members(write_packages(create_pages_df(spark, rows), str(tmp_path)))
    warcs = [
        zipfile.ZipFile(path).read("archive/data.warc.gz")
        for path in tmp_path.glob("*.wacz")
    ]
    assert gzip.decompress(b"".join(warcs)).count(b"WARC/1.1\r\n") == 60
    index = read_index(members, split_bytes=7)
    records = fetch_records(index, split_bytes=999)
    assert_same_rows(records.selectExpr("page_id", "url", "string(payload)"), rows)
    assert fetch_records(index.filter("url LIKE '%/17'")).select(
        "page_id"
    ).collect() == [(17,)]


def test_resolves_revisit_payloads_across_packages(large, tmp_path):
    frequent_html = corpus.generate_text("frequent", 300)
    rare_html = corpus.generate_text("twice", 300)
    htmls = [*[frequent_html] * 100, rare_html, rare_html, "small", "small", ""]
    rows = [(n, f"http://example.org/{n}", html) for n, html in enumerate(htmls)]
    rows.append(rows[99])
    packages = write_packages(
        create_pages_df(large, rows), str(tmp_path), PackagingConfig(package_records=20)
    )
    index = read_index(list_members(packages))

    def fetch_pages(entries, lookup_index):
        return fetch_resolved_records(entries, lookup_index).selectExpr(
            "page_id", "url", "string(payload)"
        )

    assert_same_rows(fetch_pages(index, index), rows)
    revisit = index.filter("url LIKE '%/17'")
    assert fetch_pages(revisit, index).collect() == [rows[17]]
    assert fetch_pages(revisit, revisit).collect() == [(*rows[17][:2], None)]


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_central_directory_written_by_zipfile(tmp_path, monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    contents = {"empty": b"", "ünï/cödé": b"some bytes" * 9, "small": b"PK\x01\x02"}
    with zipfile.ZipFile(tmp_path / "some.zip", "w") as archive:
        archive.comment = b"PK\x05\x06 in a comment that is longer than the end record"
        for name, content in contents.items():
            archive.writestr(name, content)
    assert (b"PK\x06\x06" in (tmp_path / "some.zip").read_bytes()) == zip64
    with pa.OSFile(str(tmp_path / "some.zip")) as file:
        assert contents == {
            member.name: file.read_at(
                member.size, zip_directory.read_data_offset(file, member)
            )
            for member in zip_directory.iter_members(file)
        }


def test_reads_packages_with_uncompressed_records_and_compressed_indexes(
    spark, tmp_path
):
    uncompressed = write_third_party_package(tmp_path / "plain.wacz")
    gzipped = write_third_party_package(
        tmp_path / "gzipped.wacz", "indexes/index.cdx.gz"
    )
    deflated = write_third_party_package(
        tmp_path / "deflated.wacz", methods=(zipfile.ZIP_DEFLATED, 0)
    )
    records = read_records(
        create_packages_df(spark, uncompressed, uncompressed, gzipped, deflated)
    )
    digest = hashlib.sha1(b"hello").hexdigest()
    expected = [("resource", digest, b"hello"), ("revisit", digest, None)] * 3
    assert_same_rows(
        records.select("record_type", "payload_digest", "payload"), expected
    )


def test_unreadable_package_error_includes_file_name(spark, tmp_path):
    # The first two packages under test are deliberately corrupted.
    valid_bytes = write_third_party_package(tmp_path / "whole.wacz").read_bytes()
    (tmp_path / "cut.wacz").write_bytes(valid_bytes[:-30])
    (tmp_path / "astray.wacz").write_bytes(
        valid_bytes.replace(b'"crawl.warc"', b'"other.warc"')
    )
    write_third_party_package(tmp_path / "bare.wacz", "notes.txt")
    write_third_party_package(
        tmp_path / "packed.wacz", methods=(0, zipfile.ZIP_DEFLATED)
    )
    for name in ("cut", "astray", "bare", "packed"):
        with pytest.raises(Exception, match=f"{name}.wacz"):
            read_records(create_packages_df(spark, tmp_path / f"{name}.wacz")).collect()


def test_task_retries_do_not_duplicate_records(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    pages = create_pages_df(spark, [(n, None, "page") for n in range(30_000)])
    packages = write_packages(
        pages.mapInArrow(fail_first_attempt, pages.schema), str(tmp_path)
    )
    assert read_index(list_members(packages)).count() == 30_000


def test_empty_input_writes_no_packages_or_records(spark, tmp_path):
    assert (
        read_records(
            write_packages(create_pages_df(spark, []), str(tmp_path))
        ).collect()
        == []
    )
    assert not list(tmp_path.glob("*.wacz"))


def test_job_matches_reference_sql(spark, tables):
    expected = corpus.run_sql(jobs_sql.ARCHIVED_RECORDS, tables)
    assert_same_rows(jobs.archived_pages(spark, tables), expected)
