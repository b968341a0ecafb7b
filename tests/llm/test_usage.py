"""Smoke tests for the subpackage's README example and CLI."""

import re
from pathlib import Path

from dimweave import llm
from dimweave.llm import cli
from tests.llm import corpus


def test_readme_example_runs(spark, tmp_path):
    readme = Path(llm.__file__).with_name("README.md").read_text(encoding="utf-8")
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    exec(
        example,
        {
            "spark": spark,
            "root": tmp_path,
            "tokenizer_path": corpus.get_tokenizer_path(),
        },
    )


def test_cli_runs_job_by_name(spark, tables, tmp_path):
    output = str(tmp_path / "result")
    cli.main(["licence_scan", "--data", tables, "--output", output])
    assert spark.read.parquet(output).count() == len(corpus.read_input_rows(tables))
