"""Reference implementations of the jobs in DuckDB SQL.

The queries live in the ``sql`` directories next to the jobs, and the tests compare each job with
its query. They favor clarity, using joins and windows that would not scale, and expect a view for
each input table. A ``$name`` placeholder expands to the contents of ``name.sql``.
"""

from pathlib import Path
from string import Template

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def render_sql(name: str) -> str:
    """Render the named SQL template, recursively inlining its dependencies as subqueries."""
    template = Template(SQL_FILES[name].read_text(encoding="utf-8"))
    subqueries = {ref: f"(\n{render_sql(ref)})" for ref in template.get_identifiers()}
    return template.substitute(subqueries)
