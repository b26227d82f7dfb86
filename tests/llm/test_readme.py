"""Test that the example in the llm subpackage's README runs."""

import re
from pathlib import Path

from chainwright import llm
from tests.llm.corpus import documents, prose


def test_readme_example_runs(spark):
    readme = Path(llm.__file__).with_name("README.md").read_text(encoding="utf-8")
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    namespace = {
        "spark": spark,
        "docs": documents(spark, [prose(0, 60), "short"], odd=False),
    }
    exec(example, namespace)
    (row,) = namespace["tokens"].collect()
    assert len(row.ids) > 60
