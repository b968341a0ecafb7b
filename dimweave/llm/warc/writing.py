"""Write pages to ZIP packages, each with a WARC file (``ZIP_STORED``) and its CDXJ index."""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    make_valid_utf8,
    octet_length,
    sha1,
    when,
)

from dimweave.llm.expressions import sanitize_text, text_digest
from dimweave.llm.frames import join_on_digest
from dimweave.llm.warc import files
from dimweave.llm.warc.records import REVISIT_MIME, Record, escape_url, serialise
from dimweave.llm.workers import prepare_workers
from dimweave.runtime import ScratchSpace
from dimweave.sources.folders import Folder

MANIFEST = "manifest"
MANIFEST_SCHEMA = "package string, records bigint"

_WARC_NAME = "data.warc.gz"
_WARC_PATH = f"archive/{_WARC_NAME}"
_INDEX_PATH = "indexes/index.cdxj"


@dataclass(frozen=True)
class PackagingConfig:
    """Minimum payload size for deduplication, package size limits, and compression level."""

    min_revisit_bytes: int = 1_000
    package_bytes: int = 1 << 30
    package_records: int = 200_000
    gzip_level: int = 3


def write_packages(
    pages_df: DataFrame, folder: str, config: PackagingConfig = PackagingConfig()
) -> DataFrame:
    """Write a record for each ``(page_id, url, html)`` row and return the package manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    largest id is written as a response and the others as revisits of it. Rows tied for that id
    are all responses, and null ids sort lowest. Null html becomes an empty payload, a null id or
    URL is omitted from the record, and pages are never truncated. Other columns are ignored, and
    empty input produces no packages.

    ``folder`` must be a new path on shared storage. Each task attempt writes uniquely named files,
    and the manifest, in the ``manifest`` subfolder, lists only those from committed attempts.
    """
    spark = pages_df.sparkSession
    prepare_workers(spark)
    output_folder = Folder(spark, folder)
    output_folder.create()
    uri = output_folder.uri
    created_at = datetime.now(UTC)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        records = (Record(*[value.as_py() for value in row]) for row in rows)
        for first_record in records:
            package_uri = f"{uri}/{uuid.uuid4().hex}.wacz"
            n_records = _write_package(
                package_uri, chain([first_record], records), created_at, config
            )
            yield pa.record_batch({"package": [package_uri], "records": [n_records]})

    with ScratchSpace(spark) as scratch:
        records_df = _plan_records(pages_df, config, scratch)
        records_df.mapInArrow(write_partition, MANIFEST_SCHEMA).write.parquet(
            f"{uri}/{MANIFEST}"
        )
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{uri}/{MANIFEST}")


def _plan_records(
    pages_df: DataFrame, config: PackagingConfig, scratch: ScratchSpace
) -> DataFrame:
    """Build the record fields for each page. Only pages with duplicate payloads are shuffled."""
    duplicates_df = scratch.store(
        pages_df.filter(octet_length(sanitize_text("html")) >= config.min_revisit_bytes)
        .groupBy(text_digest("html"))
        .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    payload = sanitize_text("row.html").cast("binary")
    is_revisit = expr("original IS NOT NULL AND NOT original <=> row.page_id")
    return join_on_digest(
        pages_df.select("page_id", "url", "html"), duplicates_df, "html"
    ).select(
        "row.page_id",
        make_valid_utf8("row.url").alias("url"),
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        when(is_revisit, col("original")).alias("refers_to"),
        F.length(payload).alias("payload_bytes"),
        sha1(payload).alias("payload_digest"),
        when(~is_revisit, payload).alias("payload"),
    )


def _write_package(
    package_uri: str,
    records: Iterator[Record],
    created_at: datetime,
    config: PackagingConfig,
) -> int:
    """Write ``records`` until they run out or the package is full; return the number written."""
    warc_date = f"{created_at:%Y-%m-%dT%H:%M:%SZ}"
    index_date = f"{created_at:%Y%m%d%H%M%S}"
    index_lines = []
    warc_size = 0
    checksum = hashlib.sha256()
    with files.create(package_uri) as file, zipfile.ZipFile(file, "w") as archive:
        with archive.open(_WARC_PATH, "w", force_zip64=True) as warc:
            for record in records:
                # Compress each record separately to allow random access.
                compressed = gzip.compress(
                    serialise(record, warc_date), config.gzip_level, mtime=0
                )
                index_lines.append(
                    _format_index_line(record, index_date, warc_size, len(compressed))
                )
                warc_size += warc.write(compressed)
                checksum.update(compressed)
                if (
                    warc_size >= config.package_bytes
                    or len(index_lines) >= config.package_records
                ):
                    break
        index = b"".join(sorted(index_lines))
        archive.writestr(_INDEX_PATH, index)
        resources = [
            _build_resource_entry(_WARC_PATH, warc_size, checksum.hexdigest()),
            _build_resource_entry(
                _INDEX_PATH, len(index), hashlib.sha256(index).hexdigest()
            ),
        ]
        descriptor = {
            "profile": "data-package",
            "created": warc_date,
            "resources": resources,
        }
        archive.writestr("datapackage.json", json.dumps(descriptor))
    return len(index_lines)


def _format_index_line(record: Record, date: str, offset: int, length: int) -> bytes:
    """Format a CDXJ line. The key reverses the host labels so a site's pages sort together."""
    url = record.url and escape_url(record.url)
    host, _, path = (url or "").lower().split("://", 1)[-1].partition("/")
    entry = {
        "url": url,
        "mime": REVISIT_MIME if record.record_type == "revisit" else "text/html",
        "status": "200",
        "digest": f"sha1:{record.payload_digest}",
        "filename": _WARC_NAME,
        "offset": offset,
        "length": length,
    }
    return f"{','.join(reversed(host.split('.')))})/{path} {date} {json.dumps(entry)}\n".encode()


def _build_resource_entry(path: str, size: int, sha256: str) -> dict:
    return {
        "name": path.split("/")[-1],
        "path": path,
        "bytes": size,
        "hash": f"sha256:{sha256}",
    }
