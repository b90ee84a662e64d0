"""DuckDB reference implementations of the queries, written for clarity rather than scale.

A file may use `{{name}}` to include the statement in `name.sql` or in `parts/name.sql`.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__name__)
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def has_sql_file(name: str) -> bool:
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def statement(name: str) -> str:
    """Return a query's SQL with all includes expanded.

    The SQL expects views named after the standard tables.
    """
    sql_dir = _SQL_FOLDER if has_sql_file(name) else _SQL_FOLDER / "parts"
    template = (sql_dir / f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"\n{statement(match[1])}", template)
