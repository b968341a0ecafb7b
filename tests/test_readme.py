"""Tests that the Python examples in the README run as written."""

import re
from pathlib import Path

README = Path(__file__).parents[1] / "README.md"


def test_readme_python_examples_run(spark, tmp_path):
    examples = re.findall(
        r"```python\n(.*?)```", README.read_text(encoding="utf-8"), re.DOTALL
    )
    assert examples
    exec("\n".join(examples), {"spark": spark, "root": str(tmp_path)})
