"""Reference SQL queries that define the expected output of the jobs.

Each package stores its queries in its ``sql`` folder, in DuckDB's dialect. They favor readability,
using explicit windows and recursive queries, and the tests compare the Spark jobs against them.
A query includes another by using ``{{its_name}}`` in place of a table.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def list_statement_names() -> list[str]:
    """Return the sorted names of the available SQL statements."""
    return sorted(_files())


def expand_includes(sql: str) -> str:
    """Replace each include placeholder with the corresponding subquery."""
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{plain_sql(match[1])})", sql)


def plain_sql(name: str) -> str:
    """Load and expand a statement, ready to run against views named after the source tables."""
    return expand_includes(_files()[name].read_text(encoding="utf-8"))
