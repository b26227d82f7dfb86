"""Test that the README lists every job and that its example runs."""

import re
from pathlib import Path

from chainwright.catalog import JOBS, get_job_description
from chainwright.sources.tables import read_quotes

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_readme_documents_every_job():
    assert [
        name
        for name in JOBS
        if f"| `{name}` | {get_job_description(name)} |" not in README
    ] == []


def test_readme_example_runs(spark, awkward_dir):
    (example,) = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    namespace = {"spark": spark, "raw": read_quotes(spark, awkward_dir)}
    exec(example, namespace)
    assert len(namespace["report"].collect()) == 5
    assert not namespace["surface"].isEmpty()
    assert namespace["solved"].first()[0] == 0.156618
