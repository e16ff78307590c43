"""Loader for the DuckDB SQL that defines each query's expected result."""

import re
from collections.abc import Callable
from importlib.resources import files

_FRAGMENT_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_expected_sql(query: Callable) -> str | None:
    """Load a query's SQL file from its package, if any, inlining ``{{fragment}}`` subqueries."""
    if not (package := query.__module__.rpartition(".")[0]):
        return None
    path = files(package) / f"{query.__name__}.sql"
    return _expand_fragments(path.read_text()) if path.is_file() else None


def _expand_fragments(statement: str) -> str:
    def render_subquery(match: re.Match) -> str:
        return f"(\n{_expand_fragments((files(__package__) / 'fragments' / f'{match[1]}.sql').read_text())})"

    return _FRAGMENT_PATTERN.sub(render_subquery, statement)
