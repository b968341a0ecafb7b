"""Read WARC records from ZIP packages by byte range, without extracting the archives.

Each step returns a DataFrame, so many tasks can read one large package in parallel, and a few
pages can be selected from the index without reading the rest::

    packages -> list_members -> read_index -> (any filter or join) -> fetch_records

Use ``fetch_resolved_records`` as the last step instead to also resolve the payloads of revisits.

If a package is corrupt, has no index, or contains a ZIP-compressed WARC file, the job fails with
an error naming it. Empty input produces no rows, and a package listed twice is read once.
"""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    from_json,
    get,
    length,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from dimweave.llm.warc import files, zip_directory
from dimweave.llm.warc.records import RECORD_SCHEMA, REVISIT_MIME, Record, parse
from dimweave.llm.warc.zip_directory import DEFLATED, STORED
from dimweave.llm.workers import prepare_workers
from dimweave.operators.skew import salted_join
from dimweave.runtime import cut_lineage, get_shuffle_partitions

# Size of a member's input split, read by one task, and of a single read request.
SPLIT_BYTES = 32 << 20
REQUEST_BYTES = 4 << 20
# Records further apart than this are fetched by separate requests.
MAX_GAP_BYTES = 64 << 10

_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_WARC_SUFFIXES = (".warc", ".warc.gz")
_ROWS_PER_BATCH = 256
_GZIP_MAGIC = b"\x1f\x8b"
_RAW_DEFLATE = -zlib.MAX_WBITS
_GZIP = zlib.MAX_WBITS | 16


def read_records(packages_df: DataFrame) -> DataFrame:
    """Read all indexed records of the ZIP files in the ``package`` column; see :class:`Record`."""
    return fetch_records(read_index(list_members(packages_df)))


def list_members(packages_df: DataFrame) -> DataFrame:
    """List the WARC files and indexes in each package.

    Returns a materialized DataFrame of ``(package, name, is_index, method, start, size)``.
    """

    def read_members(file: pa.NativeFile, _: Iterable[dict]) -> Iterator[tuple]:
        members = list(zip_directory.iter_members(file))
        if not any(member.name.endswith(_INDEX_SUFFIXES) for member in members):
            raise ValueError("the package has no index")
        for member in members:
            is_index = member.name.endswith(_INDEX_SUFFIXES)
            if is_index or member.name.endswith(_WARC_SUFFIXES):
                if member.method not in ((STORED, DEFLATED) if is_index else (STORED,)):
                    raise ValueError(
                        f"{member.name} is compressed, and cannot be read by ranges"
                    )
                start = zip_directory.read_data_offset(file, member)
                yield member.name, is_index, member.method, start, member.size

    paths_df = _repartition_for_reads(
        packages_df.select("package").dropna(), "package"
    ).distinct()
    schema = "name string, is_index boolean, method int, start bigint, size bigint"
    return cut_lineage(_read_per_package(paths_df, read_members, schema))


def read_index(members_df: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Return ``(package, url, mime, digest, start, length)`` for each indexed record.

    ``start`` is a byte offset into the ZIP file.
    """

    def read_lines(file: pa.NativeFile, splits: Iterable[dict]) -> Iterator[tuple]:
        lines = (
            line
            for split in splits
            for line in _read_index_lines(file, split, split_bytes)
        )
        return ((line.decode(errors="replace"),) for line in lines)

    is_uncompressed = (col("method") == STORED) & ~col("name").endswith(".gz")
    max_split_offset = when(is_uncompressed, col("size")).otherwise(0)
    splits_df = members_df.where("is_index").withColumns(
        {
            "is_plain": is_uncompressed,
            "split": sequence(lit(0), max_split_offset, lit(split_bytes)),
        }
    )
    repartitioned_df = _repartition_for_reads(
        splits_df.withColumn("split", explode("split")), "package", "name", "split"
    )
    entry_schema = "url string, mime string, digest string, filename string, offset string, length string"
    entries_df = cut_lineage(
        _read_per_package(repartitioned_df, read_lines, "line string")
        .where("trim(line) != '' AND NOT startswith(line, '!')")
        .select(
            "package",
            from_json(get(F.split("line", " ", 3), 2), entry_schema).alias("entry"),
        )
        .select("package", "entry.*")
    )
    warcs_df = members_df.where("NOT is_index").selectExpr(
        "package", "regexp_replace(name, '^archive/', '') AS filename", "start"
    )
    error_expr = "raise_error(concat('an index line names no record in ', package))"
    return salted_join(
        entries_df, warcs_df, ["package", "filename"], "left"
    ).selectExpr(
        "package",
        "url",
        "mime",
        "digest",
        f"coalesce(start + bigint(offset), {error_expr}) AS start",
        f"coalesce(bigint(length), {error_expr}) AS length",
    )


def fetch_records(entries_df: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Fetch the record for each index entry in ``entries_df``, along with its ``package``."""

    def read_entries(file: pa.NativeFile, entries: Iterable[dict]) -> Iterator[Record]:
        for ranges in _coalesce_ranges(
            (entry["start"], entry["start"] + entry["length"]) for entry in entries
        ):
            block_start = ranges[0][0]
            block = file.read_at(
                max(end for _, end in ranges) - block_start, block_start
            )
            for start, end in ranges:
                data = block[start - block_start : end - block_start]
                yield parse(
                    gzip.decompress(data) if data.startswith(_GZIP_MAGIC) else data
                )

    ranges_df = entries_df.selectExpr(
        "package", "start", "length", f"start div {split_bytes} AS split"
    )
    sorted_df = _repartition_for_reads(
        ranges_df, "package", "split"
    ).sortWithinPartitions("package", "start")
    return _read_per_package(sorted_df, read_entries, RECORD_SCHEMA)


def fetch_resolved_records(entries_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Like :func:`fetch_records`, but fill revisit payloads from records with the same digest.

    The original record may be anywhere in ``index_df`` and is read once, however many revisits
    refer to it. If there is none, the payload stays null. Payloads of non-revisit entries are not
    shuffled.
    """
    is_revisit = col("mime").eqNullSafe(REVISIT_MIME)
    revisits_df = entries_df.where(is_revisit)
    originals_df = (
        index_df.where(~is_revisit)
        .groupBy("digest")
        .agg(F.min(struct("package", "start", "length")).alias("place"))
        .join(revisits_df.select("digest").distinct(), "digest", "semi")
    )
    payloads_df = fetch_records(originals_df.select("place.*")).select(
        "payload_digest", "payload"
    )
    unresolved_df = cut_lineage(fetch_records(revisits_df).drop("payload"))
    # Indexes use different digest encodings, so two index digests may refer to the same payload.
    joined_df = salted_join(
        unresolved_df, payloads_df.distinct(), ["payload_digest"], "left"
    )
    resolved_df = joined_df.withColumn(
        "payload_bytes", coalesce(length("payload"), "payload_bytes")
    )
    return fetch_records(entries_df.where(~is_revisit)).unionByName(resolved_df)


def _repartition_for_reads(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into a fixed number of partitions.

    The rows are small but trigger heavy I/O, so Spark must not coalesce their partitions.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def _read_per_package(
    df: DataFrame,
    reader: Callable[[pa.NativeFile, Iterable[dict]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``reader`` to each group of consecutive rows with the same package.

    The file is opened once per group, and ``package`` is prepended to each output row.
    """
    prepare_workers(df.sparkSession)
    output_schema = StructType.fromDDL(f"package string, {schema}")
    row_type = to_arrow_type(output_schema)

    def read_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        input_rows = (row for batch in batches for row in batch.to_pylist())
        for package, package_rows in groupby(input_rows, itemgetter("package")):
            try:
                with files.open_random_access(package) as file:
                    yield from (
                        (package, *values) for values in reader(file, package_rows)
                    )
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                raise ValueError(f"{package}: {error}") from error

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for output_rows in batched(read_rows(batches), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    return df.mapInArrow(read_batches, output_schema)


def _read_index_lines(
    file: pa.NativeFile, split: dict, split_bytes: int
) -> Iterator[bytes]:
    """Yield the index lines that start within ``split``, or all lines of a compressed index."""
    start = split["start"]
    end = split["start"] + split["size"]
    if not split["is_plain"]:
        blocks = files.iter_blocks(file, start, end)
        if split["method"] == DEFLATED:
            blocks = _decompress_blocks(blocks, _RAW_DEFLATE)
        yield from _iter_lines(
            _decompress_blocks(blocks, _GZIP)
            if split["name"].endswith(".gz")
            else blocks
        )
        return
    # Start one byte early to detect a line that begins exactly at the split boundary.
    split_start = start + split["split"]
    offset = max(split_start - 1, start)
    for line in _iter_lines(files.iter_blocks(file, offset, end)):
        if offset >= split_start + split_bytes:
            return
        if offset >= split_start:
            yield line
        offset += len(line) + 1


def _iter_lines(blocks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for block in blocks:
        *lines, partial_line = (partial_line + block).split(b"\n")
        yield from lines
    yield partial_line


def _decompress_blocks(blocks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Incrementally decompress one or more concatenated streams."""
    decompressor = None
    for block in blocks:
        while block:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(block)
            block = decompressor.unused_data
    if decompressor is not None and not decompressor.eof:
        raise ValueError("an index was cut off")


def _coalesce_ranges(
    ranges: Iterable[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Group ascending byte ranges so that each group can be fetched in one request."""
    group: list[tuple[int, int]] = []
    for start, end in ranges:
        if group and (
            start - group[-1][1] > MAX_GAP_BYTES or end - group[0][0] > REQUEST_BYTES
        ):
            yield group
            group = []
        group.append((start, end))
    if group:
        yield group
