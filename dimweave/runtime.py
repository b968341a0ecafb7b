"""Spark session utilities for shared scratch storage and parallelism."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

# Session parallelism is tuned for full-width rows and would produce tiny files for ID-only rows.
NARROW_ROWS_PER_TASK = 1_000_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count_for_narrow_rows(spark: SparkSession, rows: int) -> int:
    """Return the task count for the given number of ID-only rows, with at least one per core."""
    return max(rows // NARROW_ROWS_PER_TASK, spark.sparkContext.defaultParallelism)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave it unset and get a temporary folder.
    """
    context = spark.sparkContext
    if (
        folder := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return folder
    if not re.fullmatch(r"local(\[.*])?", context.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="dimweave-"))
    return context.getCheckpointDir()


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/dimweave-{uuid.uuid4().hex}"


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared folder, where they survive executor loss, and reload them.

    Unlike a checkpoint, Parquet supports column pruning and gives Spark accurate size statistics.
    """
    return _stored(rows, new_scratch_folder(rows.sparkSession))


class ScratchSpace:
    """Context manager that stores intermediate tables and deletes them on exit.

    Each instance uses its own private folder. Any result needed after the ``with`` block must be
    materialized before the block exits, e.g. with :func:`cut_lineage`.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_folder(spark)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` like :func:`cut_lineage`, but only until the block exits."""
        return _stored(rows, self.new_folder())

    def new_folder(self) -> str:
        """Return a unique scratch path for non-table files."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently to improve cluster utilization."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        # Each thread needs its own copy of the local properties, which Spark uses to track jobs.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _stored(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
