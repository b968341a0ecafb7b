"""The landing zone, where producers deliver change events as JSON Lines files.

Calling ``save(folder)`` on either writer appends files with new names, which is how a stream
detects new data.

Seeding logically replaces a folder's contents without deleting files that may be a producer's only
copy. The new feed is written to a numbered subfolder, which becomes the active location.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from dimweave.sources.folders import Folder
from dimweave.sources.json_lines import RAW_LINE

# Seed folders are named seed-<number>-<attempt>.
_SEED_GLOB = f"seed-{'[0-9]' * 8}-*"

# By default, Spark omits null fields and truncates timestamps to milliseconds.
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# By default, a stream skips files more than a week older than the newest file it has seen.
_READ_ALL_FILES_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


class LandingZone:
    """A landing folder, which need not exist yet."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Folder(spark, folder)

    def current(self) -> str:
        """Return the URI of the active folder, which holds the current data and receives new files.

        Raises ``ValueError`` if files have since landed next to the latest seed folder, where
        they would never be read.
        """
        seed = self._newest_seed()
        if seed is None:
            return self._folder.uri
        seeded_at = min(self._folder.modified(f"{seed}/*").values())
        non_seed_entries = (
            self._folder.modified("[^._]*").items()
            - self._folder.modified(_SEED_GLOB).items()
        )
        if misplaced := sorted(
            name for name, modified_at in non_seed_entries if modified_at > seeded_at
        ):
            raise ValueError(
                f"move {misplaced} into the seeded folder {self._folder.uri}/{seed}"
            )
        return f"{self._folder.uri}/{seed}"

    def seed(self, writer: DataFrameWriter) -> str:
        """Atomically replace the active data with ``writer``'s output and return its URI."""
        latest_seed = self._newest_seed()
        seed_number = int(latest_seed.split("-")[1]) + 1 if latest_seed else 1
        folder = f"{self._folder.uri}/seed-{seed_number:08d}-{uuid.uuid4().hex[:8]}"
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            folder
        )
        return folder

    def expired(self) -> list[str]:
        """List the files and folders superseded by seeding, for the owner to clean up."""
        if self._newest_seed() is None:
            return []
        paths = {f"{self._folder.uri}/{name}" for name in self._folder.names("[^._]*")}
        return sorted(paths - {self.current()})

    def _newest_seed(self) -> str | None:
        return max(self._folder.finished(_SEED_GLOB), default=None)


def build_json_writer(events: DataFrame) -> DataFrameWriter:
    """Return a writer that appends one UTF-8 JSON object per row, including null fields."""
    return events.write.format("json").options(**_LOSSLESS_JSON_OPTIONS).mode("append")


def build_text_writer(lines: DataFrame, line_col: str = RAW_LINE) -> DataFrameWriter:
    """Return a writer that appends raw lines unchanged, including malformed ones."""
    return lines.select(line_col).write.format("text").mode("append")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all lines from the active landing folder, including subfolders."""
    return (
        spark.read.options(**_READ_ALL_FILES_OPTIONS)
        .text(LandingZone(spark, folder).current())
        .toDF(RAW_LINE)
    )


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from the active landing folder, reading each file once."""
    return (
        spark.readStream.options(**_READ_ALL_FILES_OPTIONS)
        .text(LandingZone(spark, folder).current())
        .toDF(RAW_LINE)
    )
