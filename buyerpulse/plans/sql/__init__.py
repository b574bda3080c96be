"""Reference implementations of the jobs in plain DuckDB SQL. The tests compare each job's output with its query.

Each file is named after its result and can reference other files by name as tables. The `{white_space}` placeholder
expands to a string of all whitespace characters, and `{space}` to the same set for use in a regex character class.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

from buyerpulse.functions.text import WHITE_SPACE

_SQL_DIR = Path(__file__).parent
_PLACEHOLDERS = {
    "{white_space}": " || ".join(f"chr({ord(character)})" for character in WHITE_SPACE),
    "{space}": r"\s\p{Z}\x0B\x1C-\x1F\x85",
}


def names() -> list[str]:
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def _text(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def load_query(name: str) -> str:
    """Build a self-contained query over the input tables, inlining its dependencies as CTEs."""
    query_names = set(names())
    dependencies = {}
    pending = [name]
    while pending:
        cte = pending.pop()
        dependencies[cte] = sorted(
            query_names.intersection(re.findall(r"(?:FROM|JOIN) (\w+)", _text(cte)))
        )
        pending += [
            dependency
            for dependency in dependencies[cte]
            if dependency not in dependencies
        ]
    ctes = ",\n".join(
        f"{cte} AS (\n{_text(cte)})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    query = f"WITH {ctes}\nSELECT * FROM {name}"
    for placeholder, value in _PLACEHOLDERS.items():
        query = query.replace(placeholder, value)
    return query
