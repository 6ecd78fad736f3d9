"""Web archive tests. All pages and archives are synthetic, and some are deliberately malformed."""

import gzip
import io
import json
import zipfile
from datetime import datetime, timezone
from hashlib import sha1, sha256
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from accessio.llm import queries, warc, web_archives, zip_directory
from tests.llm.samples import (
    add_edge_cases,
    collect_by_id,
    make_corpus,
    random_passage,
    read_texts,
)
from tests.support.compare import assert_same_rows

PAGE_SCHEMA = "page_id long, url string, html string"
REPORT_COLUMNS = ("payload_bytes", "payload_digest", "record_type", "refers_to")
CAPTURE_TIME = datetime(2025, 3, 20, 12, tzinfo=timezone.utc)


def expected_report(pages):
    payloads = {
        page_id: (html or "").encode() for page_id, html in sorted(pages.items())
    }
    max_id_by_payload = {
        payload: page_id
        for page_id, payload in payloads.items()
        if len(payload) >= 1000
    }
    report = {}
    for page_id, payload in payloads.items():
        canonical_id = max_id_by_payload.get(payload, page_id)
        record_fields = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        report[page_id] = (len(payload), sha1(payload).hexdigest(), *record_fields)
    return report


def make_resource_record(payload):
    return warc.format_record({"WARC-Type": "resource"}, payload)


def test_pages_round_trip_and_large_duplicates_become_revisits(spark, tmp_path):
    pages = make_corpus(
        *["é" * 500] * 3,
        *["x" * 999] * 2,
        *[random_passage(1, 400_000)] * 2,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
        *(random_passage(n, 300) for n in range(30)),
    )
    urls = [
        None,
        "http://example.com/a b\r\nWARC-Type: revisit",
        "https://example.org/é",
    ]
    rows = [(page_id, urls[page_id % 3], html) for page_id, html in pages.items()]
    add_edge_cases(spark.createDataFrame(rows, PAGE_SCHEMA)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    actual = collect_by_id(
        queries.archived_pages(spark, str(tmp_path)), *REPORT_COLUMNS
    )
    assert actual == expected_report(pages)
    assert [actual[n][3] for n in range(7)] == [2, 2, None, None, None, 6, None]


def test_packages_are_valid_zip_files_with_indexed_record_lookup(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(web_archives, "PACKAGE_RECORDS", 4)
    rows = [(n, f"http://example.com/{n}", f"<p>{n}</p>") for n in range(20)]
    pages_df = spark.createDataFrame(rows, PAGE_SCHEMA)
    archive_dir = tmp_path / "a crawl"
    assert (
        web_archives.write_packages(pages_df, str(archive_dir), CAPTURE_TIME).count()
        >= 5
    )
    archives = [
        zipfile.ZipFile(path).read("archive/data.warc.gz")
        for path in archive_dir.glob("*.wacz")
    ]
    assert gzip.decompress(b"".join(archives)).count(b"WARC-Type: response") == 20

    (archive_dir / "left-by-a-lost-task.wacz").write_bytes(b"PK")
    index = web_archives.index_packages(
        web_archives.find_packages(spark, str(archive_dir))
    )
    [record] = web_archives.read_records(index.filter("url LIKE '%/13'")).collect()
    assert (record.payload, record.headers["warc-date"]) == (
        b"<p>13</p>",
        "2025-03-20T12:00:00Z",
    )
    with pytest.raises(FileExistsError):
        web_archives.write_packages(pages_df, str(archive_dir), CAPTURE_TIME)


def test_package_lists_pages_and_member_hashes(spark, tmp_path):
    html = "<p>é</p>" * 200
    rows = [(n, f"http://example.com/{n}", html) for n in range(3)]
    web_archives.write_packages(
        spark.createDataFrame(rows, PAGE_SCHEMA), str(tmp_path), CAPTURE_TIME
    )
    pages, entries = [], []
    for package in map(zipfile.ZipFile, tmp_path.glob("*.wacz")):
        members = {name: package.read(name) for name in package.namelist()}
        resources = json.loads(members.pop("datapackage.json"))["resources"]
        assert {r["path"]: (r["bytes"], r["hash"]) for r in resources} == {
            name: (len(data), f"sha256:{sha256(data).hexdigest()}")
            for name, data in members.items()
        }
        pages += map(json.loads, members["pages/pages.jsonl"].splitlines()[1:])
        lines = members["indexes/index.cdxj"].splitlines()
        entries += (json.loads(line.split(b" ", 2)[2]) for line in lines)
    assert sorted(page["url"] for page in pages) == [url for _, url, _ in rows]
    assert sorted(entry["mime"] for entry in entries) == [
        "text/html",
        *["warc/revisit"] * 2,
    ]
    assert {entry["digest"] for entry in entries} == {
        f"sha1:{sha1(html.encode()).hexdigest()}"
    }


@pytest.mark.parametrize("limit", [zipfile.ZIP64_LIMIT, 100, 10])
def test_locates_members_with_and_without_zip64(monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    contents = {
        "first": b"1" * 50,
        "é/second": random_passage(1, 90_000).encode(),
        "third": b"3",
        "none": b"",
    }
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as package:
        for i, (name, content) in enumerate(contents.items()):
            package.writestr(
                name, content, zipfile.ZIP_DEFLATED if i % 2 else zipfile.ZIP_STORED
            )
        package.comment = b"PK\x05\x06 in a comment is no directory PK\x05\x06"
    assert (b"PK\x06\x06" in buffer.getvalue()[-200:]) == (limit <= 100)
    file = pa.BufferReader(buffer.getvalue())
    members = zip_directory.list_members(file)
    assert {
        m.name: b"".join(zip_directory.stream_member(file, m)) for m in members
    } == contents


def test_lists_members_beyond_standard_zip_entry_limit():
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as package:
        for i in range(2**16 + 1):
            package.writestr(zipfile.ZipInfo(str(i)), b"")
    assert (
        len(zip_directory.list_members(pa.BufferReader(buffer.getvalue()))) == 2**16 + 1
    )


@pytest.mark.parametrize("data", [b"", b"PK\x05\x06", b"no archive at all" * 10])
def test_rejects_invalid_zip_file(data):
    with pytest.raises(ValueError):
        zip_directory.list_members(pa.BufferReader(data))


def test_reads_third_party_packages(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    chunked_response = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    chunked_response += b"2;x\r\nin\r\n6\r\n parts\r\n0\r\n\r\n"
    indexed_records = [
        make_resource_record(b"listed"),
        warc.format_record({"Content-Type": "application/http"}, chunked_response),
    ]
    lines = (
        json.dumps(
            {"filename": "a.warc.gz", "offset": str(offset), "length": str(len(record))}
        )
        for record, offset in zip(
            indexed_records, accumulate(map(len, indexed_records), initial=0)
        )
    )
    large_payload = random_passage(1, 200_000).encode()
    with zipfile.ZipFile(tmp_path / "a b+c.zip", "w") as package:
        index = b"".join(gzip.compress(f"key 2025 {line}\n".encode()) for line in lines)
        package.writestr("indexes/index.cdx.gz", index)
        package.writestr("archive/a.warc.gz", b"".join(indexed_records))
        package.writestr(
            "archive/unlisted.warc.gz",
            make_resource_record(large_payload) + make_resource_record(b"scanned"),
        )
        package.writestr(
            "plain.warc",
            gzip.decompress(
                make_resource_record(large_payload) + make_resource_record(b"")
            ),
        )
    index = web_archives.index_packages(
        web_archives.find_packages(spark, str(tmp_path))
    )
    payloads = [b"listed", b"in parts", large_payload, b"scanned", large_payload, b""]
    assert_same_rows(web_archives.read_records(index).select("payload"), zip(payloads))


def test_rejects_archive_that_does_not_support_range_reads(spark, tmp_path):
    with zipfile.ZipFile(
        tmp_path / "packed.wacz", "w", zipfile.ZIP_DEFLATED
    ) as package:
        package.writestr("archive/a.warc.gz", make_resource_record(b"out of reach"))
    with pytest.raises(
        PythonException, match="packed.wacz cannot be indexed.*is compressed"
    ):
        web_archives.index_packages(web_archives.find_packages(spark, str(tmp_path)))


def test_empty_input_returns_no_rows(spark, tmp_path):
    spark.createDataFrame([], PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.archived_pages(spark, str(tmp_path)).collect() == []


def test_archived_pages_matches_expected_report_on_sample_pages(spark, larger_dir):
    actual = collect_by_id(queries.archived_pages(spark, larger_dir), *REPORT_COLUMNS)
    assert actual == expected_report(read_texts(larger_dir, "pages"))
