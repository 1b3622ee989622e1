"""Plain DuckDB SQL that states what a query returns, with no regard for scale. The tests compare the two.

A query's SQL lies beside its module as `<query>.sql`. Besides the datasets it may select from the views
in `operators/*.sql`, and call the one-argument expressions in `functions/*.sql`.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path


def plain_sql(query: Callable) -> str | None:
    """One self-contained statement for `query`, or None if SQL cannot state its result."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    if not path.exists():
        return None
    return expand_snippets(path.read_text(encoding="utf-8"))


def expand_snippets(sql: str) -> str:
    """Write out the shared views and expressions that a statement uses."""
    views = ",\n".join(
        f"{name} AS (\n{view})"
        for name, view in _resolve_view_dependencies(sql).items()
    )
    if views:
        sql = f"WITH {views}\nSELECT * FROM (\n{sql})"
    for name, body in _load_snippets("functions").items():
        for argument in set(re.findall(rf"\b{name}\(([^()]*)\)", sql)):
            sql = sql.replace(
                f"{name}({argument})", f"({body.strip().replace('$1', argument)})"
            )
    return sql


def _resolve_view_dependencies(sql: str) -> dict[str, str]:
    """The shared views that `sql` needs, each after those that it needs itself."""
    needed = {}
    for name, view in _load_snippets("operators").items():
        if re.search(rf"\b(FROM|JOIN) {name}\b", sql):
            needed |= _resolve_view_dependencies(view) | {name: view}
    return needed


def _load_snippets(package: str) -> dict[str, str]:
    paths = sorted((Path(__file__).parent / package).glob("*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}
