"""Run a corpus job over a folder of Parquet tables, and write its result to a new folder."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from dimweave.llm import jobs

Job = Callable[[SparkSession, str], DataFrame]

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None, job: Job | None = None) -> None:
    """Run ``job``, or the job named in ``argv``. Spark configuration comes from spark-submit."""
    parser = argparse.ArgumentParser(
        description=inspect.getdoc(job) if job else __doc__
    )
    if job is None:
        parser.add_argument("job", choices=JOBS)
    parser.add_argument("--data", required=True, help="the folder of the input tables")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    (job or JOBS[args.job])(spark, args.data).write.parquet(args.output)
