"""Load the reference SQL stored alongside the queries.

Each `<package>/sql/<name>.sql` file defines the expected result of the query of that name in plain DuckDB SQL,
without regard for scale. The tests compare each query against it. `{{name}}` includes another such file.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def sql_text(name: str) -> str:
    """Return the named SQL statement with all includes expanded as subqueries."""
    template = _FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"({sql_text(match[1])})", template)


def has_sql(name: str) -> bool:
    """Return whether a SQL file exists for `name`."""
    return name in _FILES
