"""Tests that excerpts index by code point like Python slices, regardless of block boundaries."""

import random

import pytest
from pyspark.sql.functions import col

from dimweave.llm.spans import BLOCK_CHARS, with_excerpts
from dimweave.sources.catalog import create_local_df
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("without_python")


def test_excerpts_match_slices_across_blocks_and_out_of_bounds(spark):
    long_text = "".join(
        random.Random(0).choices("ab \r\n\x00\x85é漢🙂", k=3 * BLOCK_CHARS + 5)
    )
    offsets = [
        block * BLOCK_CHARS + delta for block in range(5) for delta in (-1, 0, 1)
    ]
    rows = [
        (text, start, end)
        for text in (long_text, "")
        for start in offsets
        for end in offsets
    ]
    spans_df = create_local_df(spark, rows, "text string, start int, end int")
    excerpt_col = with_excerpts(
        col("text"), lambda excerpt: excerpt(col("start"), col("end"))
    )
    expected = [
        (text, start, end, text[max(start, 0) : max(end, 0)])
        for text, start, end in rows
    ]
    assert_same_rows(spans_df.withColumn("excerpt", excerpt_col), expected)
