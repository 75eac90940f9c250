"""Reference implementations of the jobs in plain DuckDB SQL.

Each ``.sql`` file alongside the jobs defines one expected result as simply as possible, without
optimizing for scale. A query may select from the input tables and from other files by name. The
tests compare each job's output with its reference query.
"""

import re
from functools import cache
from pathlib import Path

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def inline_dependencies(statement: str) -> str:
    """Make a statement self-contained by inlining the named queries it depends on as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _RELATION_PATTERN.findall(sql):
            if name in _load_statements() and name not in ctes:
                collect_dependencies(_load_statements()[name])
                ctes[name] = _load_statements()[name]

    collect_dependencies(statement)
    ctes["stated"] = statement
    definitions = [f"{name} AS (\n{sql})" for name, sql in ctes.items()]
    return "WITH " + ",\n".join(definitions) + "\nSELECT * FROM stated"


def has_plain_sql(name: str) -> bool:
    """Return whether a job has a reference query. SQL cannot reproduce estimates or ML results."""
    return name in _load_statements()


def get_plain_sql(name: str) -> str:
    """Return a job's reference query with its dependencies inlined."""
    return inline_dependencies(_load_statements()[name])
