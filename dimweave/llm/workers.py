"""Run this package's Python code on the executors."""

from __future__ import annotations

import gc
import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import batched
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from dimweave.runtime import new_scratch_folder
from dimweave.sources.folders import Folder

# Keep output batches small, since a result can be several times larger than its input text.
RESULTS_PER_BATCH = 256
# Keep input batches small, since each is copied off-heap several times before reaching a worker.
BYTES_PER_BATCH = 4 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_PACKAGE = Path(__file__).parents[1]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_builders: list[Callable] = []


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the workers, and set a small Arrow batch size if none is configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BYTES_PER_BATCH)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Make the library importable on executors that do not have it installed."""
    sc = spark.sparkContext
    # If the package is not a directory, it came from an archive that Spark already distributed.
    if sc in _shipped_contexts or not _PACKAGE.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in _PACKAGE.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
            )
    archive_uri = f"{Folder(spark, new_scratch_folder(spark)).uri}.zip"
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(archive_uri)
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path, False)
    stream.write(zip_buffer.getvalue())
    stream.close()
    sc.addPyFile(archive_uri)
    _shipped_contexts.add(sc)


def per_worker(build: Callable) -> Callable:
    """Cache the result of ``build`` per Python worker until it runs another :func:`map_rows`."""
    _builders.append(lru_cache(maxsize=1)(build))
    return _builders[-1]


def map_rows(func: Callable[..., object], return_type: str, *cols: Column) -> Column:
    """Apply ``func`` to each row's ``cols`` values using an Arrow UDF.

    ``return_type`` is a DDL type string. For a struct type, ``func`` returns a tuple.
    """
    prepare_workers(SparkSession.active())
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)
    step = uuid.uuid4()

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        _release_memory_on_new_step(step)
        for batch in batches:
            rows = zip(*batch) if isinstance(batch, tuple) else zip(batch)
            results = (func(*[value.as_py() for value in row]) for row in rows)
            yield from (
                pa.array(chunk, arrow_type)
                for chunk in batched(results, RESULTS_PER_BATCH)
            )

    return arrow_udf(apply, data_type)(*cols)


@lru_cache(maxsize=1)
def _release_memory_on_new_step(step: uuid.UUID) -> None:
    """Release memory a reused worker still holds from the previous step. Runs once per step."""
    for builder in _builders:
        builder.cache_clear()
    gc.collect()
    pa.default_memory_pool().release_unused()
