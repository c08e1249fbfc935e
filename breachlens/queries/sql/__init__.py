"""Reference implementations of the queries in plain DuckDB SQL.

Each ``<query>.sql`` references the dataset's tables by name and favours readability over
performance. The tests compare each query's output with that of its reference SQL.

``${name}`` includes the contents of another file, wrapped in parentheses. ``${name(a, b)}`` also
substitutes the arguments for that file's ``$1`` and ``$2`` placeholders.
"""

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)(?:\(([^()]*)\))?\}")


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL file."""
    names = (entry.name for entry in files(__name__).iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def render_sql(name: str, *arguments: str) -> str:
    """Render a query or ``shared`` SQL fragment, substituting arguments and expanding includes."""
    path = files(__name__) / f"{name}.sql"
    sql = (
        path if path.is_file() else files(__name__) / "shared" / path.name
    ).read_text("utf-8")
    for position, argument in enumerate(arguments, start=1):
        sql = sql.replace(f"${position}", argument)
    return _INCLUDE_PATTERN.sub(
        lambda match: f"({render_sql(match[1], *(match[2] or '').split(', '))})", sql
    )
