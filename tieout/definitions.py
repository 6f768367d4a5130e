"""Reference definitions of the jobs, written as plain DuckDB SQL over the input tables.

The queries live in the ``sql`` directories next to the jobs, and the tests compare each job with
its reference query. They favour clarity over speed: they enumerate all pairs and sort whole groups.

A query may select from others by declaring them in a ``-- uses:`` line. The macro ``@name(x)``
expands to the expression in ``functions/sql/name.sql``, with ``x`` substituted for ``$text``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _SQL_FILES


def build_definition_sql(name: str) -> str:
    """Build a single query for the named definition, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _read_sql(cte_name)
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, re.sub(r"@(\w+)\(([^()]*)\)", _expand_macro, sql))

    add_cte(name)
    clauses = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"


def _expand_macro(call: re.Match) -> str:
    return f"({_read_sql(call[1]).replace('$text', call[2])})"


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")
