"""Reference SQL definitions of job outputs, written for DuckDB over the input tables.

A definition is a ``.sql`` file stored next to its job under the same name. It specifies the
expected result without optimizing for scale, and the tests compare the job's output against it.
A ``-- uses: a, b`` line makes definitions ``a`` and ``b`` available as CTEs. The ``{{a}}``
placeholder inlines the full query for ``a``, so it can run against other tables with the same
names.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"-- uses: (.*)\n")
_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_definition(name: str) -> bool:
    """Return whether a SQL definition exists for ``name``."""
    return name in _find_sql_files()


def load_definition(name: str) -> str:
    """Build a self-contained query for the named definition, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _find_sql_files()[cte_name].read_text(encoding="utf-8")
        for dependencies in _USES_PATTERN.findall(sql):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(
            cte_name, _PLACEHOLDER_PATTERN.sub(lambda m: load_definition(m[1]), sql)
        )

    add_cte(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{body})" for cte_name, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
