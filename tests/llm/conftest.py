"""Fixtures for the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def tables(data_root: str) -> str:
    """Return the directory of the 1,000-document test corpus."""
    return f"{data_root}/sf0.01"


@pytest.fixture
def without_python(spark: SparkSession) -> Iterator[None]:
    """Disable Python workers so that any Python function sent to the executors fails."""
    sc = spark.sparkContext
    original_python_exec, sc.pythonExec = sc.pythonExec, "no-python-on-executors"
    yield
    sc.pythonExec = original_python_exec
