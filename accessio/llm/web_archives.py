"""Read and write web archives packaged as ZIP files with the WACZ layout.

A package stores WARC files under ``archive/`` without recompressing them, and CDXJ indexes of
their records under ``indexes/``. The ZIP central directory gives each member's offset, and the
indexes give each record's offset within a member, so records can be fetched by byte range without
extraction. List records with ``index_packages``, select them with any filter or join, then fetch
them with ``read_records``, which scales the number of tasks per package with the bytes to read.
"""

from __future__ import annotations

import hashlib
import json
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from posixpath import basename
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    replace,
    sha2,
    struct,
    url_decode,
)
from pyspark.sql.pandas.types import from_arrow_schema

from accessio.llm import storage, warc, zip_directory
from accessio.llm.batches import Batches, iter_blocks
from accessio.llm.corpus import deduplicate_by_id
from accessio.operators.frames import aggregate_by_key, repartition_small_input
from accessio.runtime.filesystem import Folder
from accessio.runtime.scratch import materialize

PACKAGE_BYTES = 2**30
PACKAGE_RECORDS = 100_000
# Records that start within the same extent of a package are fetched by one task.
EXTENT_BYTES = 2**20
# Reading through a gap up to this size is cheaper than making another request.
GAP_BYTES = 2**14
ARCHIVE_NAME = "data.warc.gz"
# Format identifiers for the package descriptor and page list.
PACKAGE_PROFILE = {"profile": "data-package", "wacz_version": "1.1.1"}
PAGE_LIST_HEADER = {"format": "json-pages-1.0", "id": "pages", "title": "All Pages"}
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html;charset=utf-8\r\nContent-Length: {}\r\n\r\n"

LOCATION_FIELDS = [("package", pa.string()), ("offset", pa.int64())]
INDEX_SCHEMA = pa.schema(
    [*LOCATION_FIELDS, ("length", pa.int64()), ("url", pa.string())]
)
RECORD_SCHEMA = pa.schema(
    [
        *LOCATION_FIELDS,
        ("headers", pa.map_(pa.string(), pa.string())),
        ("payload", pa.binary()),
    ]
)


def write_packages(
    pages_df: DataFrame,
    folder: str,
    crawled_at: datetime,
    min_revisit_bytes: int = 1000,
) -> DataFrame:
    """Write each page's ``html`` as a WARC record and return a manifest of ``package`` paths.

    Identical payloads of at least ``min_revisit_bytes`` bytes are deduplicated: the page with the
    largest ``page_id`` gets a response record and the others get revisit records referring to it.
    A null ``html`` becomes an empty payload, a null ``url`` is derived from the ID, and empty input
    produces no packages. See ``corpus`` for how IDs and extra columns are handled. An existing
    manifest is never overwritten.
    """
    target = Folder(pages_df.sparkSession, folder)
    if target.holds("manifest"):
        raise FileExistsError(f"{target.path} holds packages already")
    pages_df = pages_df.select(
        col("page_id").cast("long"), col("url").cast("string"), "html"
    )
    payload = coalesce(col("html").cast("binary"), lit(b""))
    pages_df = repartition_small_input(
        deduplicate_by_id(pages_df, "page_id", "html", "url")
    )
    pages_df = pages_df.select("page_id", "url", payload.alias("payload"))

    candidates_df = pages_df.filter(F.length("payload") >= min_revisit_bytes)
    candidates_df = materialize(
        candidates_df.select("page_id", "url", sha2("payload", 256).alias("content"))
    )
    originals_df = aggregate_by_key(
        candidates_df, ["content"], F.max(struct("page_id", "url")).alias("original")
    )
    revisits_df = candidates_df.join(originals_df, "content").filter(
        "page_id != original.page_id"
    )
    records_df = pages_df.join(
        materialize(revisits_df.select("page_id", "original")), "page_id", "left"
    )

    write_partition = partial(
        _write_partition, target.path, crawled_at.astimezone(timezone.utc)
    )
    return materialize(
        records_df.mapInArrow(write_partition, "package string"),
        f"{target.path}/manifest",
    )


def find_packages(spark: SparkSession, folder: str) -> DataFrame:
    """List the packages in a folder's manifest, falling back to its ``.wacz`` and ``.zip`` files."""
    if Folder(spark, folder).holds("manifest"):
        return spark.read.parquet(f"{folder}/manifest")
    files_df = spark.read.load(folder, "binaryFile", pathGlobFilter="*.{wacz,zip}")
    return files_df.select(
        url_decode(replace("path", lit("+"), lit("%2B"))).alias("package")
    )


def index_packages(packages_df: DataFrame) -> DataFrame:
    """Return the ``package``, ``offset``, ``length`` and ``url`` of each indexed record.

    Unindexed archives are scanned instead, and their records have a null ``url``. Null and
    duplicate paths are ignored. A corrupt package or a ZIP-compressed archive member fails the job.
    """
    paths_df = materialize(packages_df.select("package").dropna().distinct())
    n_partitions = max(
        paths_df.count() // 8, paths_df.sparkSession.sparkContext.defaultParallelism
    )
    return materialize(
        paths_df.repartition(n_partitions).mapInArrow(
            _index_partition, from_arrow_schema(INDEX_SCHEMA)
        )
    )


def read_records(index_df: DataFrame) -> DataFrame:
    """Read distinct records as ``package``, ``offset``, lowercase ``headers`` and ``payload``."""
    extent = floor(col("offset") / EXTENT_BYTES).alias("extent")
    locations_df = index_df.select("package", extent, "offset", "length").repartition(
        "package", "extent"
    )
    sorted_df = locations_df.distinct().sortWithinPartitions("package", "offset")
    return sorted_df.mapInArrow(_fetch_records, from_arrow_schema(RECORD_SCHEMA))


def resolve_revisits(records_df: DataFrame, *columns: str) -> DataFrame:
    """Populate each revisit's ``columns`` from its original record, or with null if it is missing.

    ``records_df`` must contain ``record_id`` and ``refers_to_record``, and is read multiple times.
    """
    is_revisit = col("refers_to_record").isNotNull()
    originals_df = records_df.filter(~is_revisit)
    lookup_df = originals_df.select(
        col("record_id").alias("refers_to_record"), *columns
    )
    revisits_df = (
        records_df.filter(is_revisit)
        .drop(*columns)
        .join(lookup_df, "refers_to_record", "left")
    )
    return originals_df.unionByName(revisits_df)


def _write_partition(
    folder: str, moment: datetime, batches: Batches
) -> Iterator[pa.RecordBatch]:
    pages = chain.from_iterable(
        block.to_pylist() for block in iter_blocks(batches, "payload")
    )
    for first_page in pages:
        filename = storage.unique_attempt_filename(".wacz")
        with storage.create(folder, filename) as file, zipfile.ZipFile(
            file, "w"
        ) as package:
            _write_package_contents(
                package, chain([first_page], islice(pages, PACKAGE_RECORDS - 1)), moment
            )
        yield pa.record_batch({"package": [f"{folder}/{filename}"]})


def _write_package_contents(
    package: zipfile.ZipFile, pages: Iterable[dict], moment: datetime
) -> None:
    date = f"{moment:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{moment:%Y%m%d%H%M%S}"
    index_lines = []
    page_lines = [json.dumps(PAGE_LIST_HEADER)]
    offset = 0
    archive_hash = hashlib.sha256()
    with package.open(f"archive/{ARCHIVE_NAME}", "w", force_zip64=True) as archive:
        for page in pages:
            url, digest = (
                _escape_page_url(page),
                f"sha1:{hashlib.sha1(page['payload']).hexdigest()}",
            )
            archive.write(record := _format_page_record(page, url, date, digest))
            archive_hash.update(record)
            mime = "warc/revisit" if page["original"] else "text/html"
            entry = {"url": url, "mime": mime, "status": 200, "digest": digest}
            entry |= {"offset": offset, "length": len(record), "filename": ARCHIVE_NAME}
            index_lines.append(f"{_surt_key(url)} {timestamp} {json.dumps(entry)}")
            page_lines.append(
                json.dumps({"id": str(page["page_id"]), "url": url, "ts": date})
            )
            if (offset := offset + len(record)) >= PACKAGE_BYTES:
                break
    hashes = [archive_hash.hexdigest()]
    for path, lines in (
        ("indexes/index.cdxj", sorted(index_lines)),
        ("pages/pages.jsonl", page_lines),
    ):
        package.writestr(
            path, data := "\n".join([*lines, ""]).encode(), zipfile.ZIP_DEFLATED
        )
        hashes.append(hashlib.sha256(data).hexdigest())
    package.writestr(
        "datapackage.json", json.dumps(_build_package_descriptor(package, hashes, date))
    )


def _build_package_descriptor(
    package: zipfile.ZipFile, hashes: list[str], date: str
) -> dict:
    """Build the descriptor used to verify the members written so far, given their SHA-256 hashes."""
    resources = [
        {
            "name": basename(member.filename),
            "path": member.filename,
            "hash": f"sha256:{digest}",
            "bytes": member.file_size,
        }
        for member, digest in zip(package.infolist(), hashes, strict=True)
    ]
    return {**PACKAGE_PROFILE, "created": date, "resources": resources}


def _format_page_record(page: dict, url: str, date: str, digest: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, date),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(original, date),
            "WARC-Refers-To-Target-URI": _escape_page_url(original),
            "WARC-Refers-To-Date": date,
        }
    http_headers = HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
    return warc.format_record(
        headers, http_headers if original else http_headers + payload
    )


def _record_id(page: dict, date: str) -> str:
    record_key = f"{date} {page['page_id']} {page['url']}"
    return f"<{uuid5(NAMESPACE_URL, record_key).urn}>"


def _escape_page_url(page: dict) -> str:
    """Percent-encode the page's URL so it is safe to use in a header or index line."""
    return quote(
        page["url"] or f"urn:page:{page['page_id']}", safe="!#$%&'()*+,/:;=?@[]"
    )


def _surt_key(url: str) -> str:
    """Return the URL's SURT key, reversing the host labels so each site's URLs sort together."""
    host, _, path = re.sub(r"^\w+://(www\.)?", "", url.lower()).partition("/")
    return f"{','.join(reversed(host.split('.')))})/{path}"


def _index_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
    for path in chain.from_iterable(batch["package"].to_pylist() for batch in batches):
        try:
            with storage.open_for_reading(path) as file:
                rows = (
                    dict(zip(INDEX_SCHEMA.names, (path, *location)))
                    for location in _locate_records(file)
                )
                while batch_rows := list(islice(rows, 10_000)):
                    yield pa.RecordBatch.from_pylist(batch_rows, INDEX_SCHEMA)
        except (ValueError, KeyError, zlib.error) as error:
            raise ValueError(f"{path} cannot be indexed: {error!r}") from error


def _locate_records(file: pa.NativeFile) -> Iterator[tuple[int, int, str | None]]:
    members = zip_directory.list_members(file)
    archives = {
        member.name.removeprefix("archive/"): member
        for member in members
        if member.name.endswith((".warc", ".warc.gz"))
    }
    for member in archives.values():
        if member.method != zip_directory.STORED:
            raise ValueError(
                f"{member.name} is compressed, so its records have no byte ranges"
            )
    data_offsets = {
        name: zip_directory.data_offset(file, member)
        for name, member in archives.items()
    }
    unindexed_archives = dict(archives)
    for index in (
        member for member in members if re.search(r"\.cdxj?(\.gz)?$", member.name)
    ):
        for entry in _iter_index_entries(file, index):
            name, offset, length = (
                entry["filename"],
                int(entry["offset"]),
                int(entry["length"]),
            )
            if not 0 <= offset <= archives[name].packed_size - length:
                raise ValueError(f"{index.name} points outside {name}")
            unindexed_archives.pop(name, None)
            yield data_offsets[name] + offset, length, entry.get("url")
    for name, member in unindexed_archives.items():
        offset = data_offsets[name]
        for length in warc.record_lengths(zip_directory.stream_member(file, member)):
            yield offset, length, None
            offset += length


def _iter_index_entries(
    file: pa.NativeFile, index: zip_directory.Member
) -> Iterator[dict]:
    chunks = zip_directory.stream_member(file, index)
    partial_line = b""
    for chunk in chain(
        _gunzip(chunks) if index.name.endswith(".gz") else chunks, [b"\n"]
    ):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        for line in lines:
            if line.strip() and not line.startswith(b"!"):
                _, _, entry = line.split(b" ", 2)
                yield json.loads(entry)


def _gunzip(chunks: Iterable[bytes]) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(warc.GZIP_BITS)
    for chunk in chunks:
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(warc.GZIP_BITS)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data


def _fetch_records(batches: Batches) -> Iterator[pa.RecordBatch]:
    locations = chain.from_iterable(batch.to_pylist() for batch in batches)
    for path, package_locations in groupby(locations, itemgetter("package")):
        with storage.open_for_reading(path) as file:
            for spans in _coalesce_read_ranges(package_locations):
                read_start, read_end = spans[0][0], max(end for _, end in spans)
                try:
                    data = storage.read_range(file, read_start, read_end - read_start)
                    records = [
                        warc.parse_record(data[start - read_start : end - read_start])
                        for start, end in spans
                    ]
                except (ValueError, zlib.error) as error:
                    raise ValueError(
                        f"{path} is damaged after offset {read_start}: {error}"
                    ) from error
                columns = [
                    [path] * len(spans),
                    [start for start, _ in spans],
                    *zip(*records),
                ]
                yield pa.record_batch(list(map(list, columns)), schema=RECORD_SCHEMA)


def _coalesce_read_ranges(places: Iterable[dict]) -> Iterator[list[tuple[int, int]]]:
    """Group offset-sorted record locations into lists of (start, end) spans, one list per read."""
    spans: list[tuple[int, int]] = []
    for location in places:
        start = location["offset"]
        if spans and (
            start - spans[-1][1] > GAP_BYTES or start - spans[0][0] > EXTENT_BYTES
        ):
            yield spans
            spans = []
        spans.append((start, start + location["length"]))
    yield spans
