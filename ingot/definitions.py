"""Load the reference SQL stored alongside the jobs, which defines each job's expected output in DuckDB.

The tests compare the Spark jobs against these queries. Each dataset must be registered as a view of the same name.
A file declares its dependencies on a line starting with `-- uses:`. To run a definition against different
input tables, use `{name}` as a subquery under a WITH clause that shadows the dataset views.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_SUBQUERY_PATTERN = re.compile(r"\{([a-z_]+)\}")


def load_sql_definition(name: str, *extra_roots: Path) -> str:
    """Build a self-contained query from `<package>/sql/<name>.sql`, searching this package and `extra_roots`."""
    roots = (Path(__file__).parent, *extra_roots)
    sql_files = {path.stem: path for root in roots for path in root.glob("*/sql/*.sql")}
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(
            cte_name,
            _SUBQUERY_PATTERN.sub(
                lambda match: load_sql_definition(match[1], *extra_roots), sql
            ),
        )

    add_cte(name)
    clauses = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"
