"""Tests for the size limit on Arrow batches sent to Python workers."""

import pyarrow as pa

from dimweave.llm.workers import BATCH_BYTES_SETTING, BYTES_PER_BATCH, prepare_workers


def measure_batch_sizes(session, rows, text_bytes):
    """Return the text size in bytes of each batch a worker receives."""

    def measure(batches):
        for batch in batches:
            yield pa.record_batch({"size": [sum(map(len, batch["text"].to_pylist()))]})

    prepare_workers(session)
    texts = session.range(rows, numPartitions=1).selectExpr(
        f"lpad(id, {text_bytes}) AS text"
    )
    return [row.size for row in texts.mapInArrow(measure, "size bigint").collect()]


def test_batch_size_is_bounded_for_long_texts(spark):
    sizes = measure_batch_sizes(spark.newSession(), rows=200, text_bytes=100_000)
    assert sum(sizes) == 200 * 100_000
    assert max(sizes) <= BYTES_PER_BATCH + 100_000


def test_text_exceeding_batch_limit_is_not_split(spark):
    size = 2 * BYTES_PER_BATCH
    assert measure_batch_sizes(spark.newSession(), rows=2, text_bytes=size) == [
        size,
        size,
    ]


def test_session_batch_limit_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "32m")
    assert measure_batch_sizes(session, rows=200, text_bytes=100_000) == [200 * 100_000]
