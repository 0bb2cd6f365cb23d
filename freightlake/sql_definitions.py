"""Reference DuckDB SQL for validating query results independently of Spark.

Each query's SQL is in ``sql/<query name>.sql`` next to its module and reads the input datasets as
views. Within a statement, ``${name}`` expands to ``name.sql`` as a subquery.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PACKAGE_ROOT = Path(__file__).parent


def get_query_sql(query: Callable) -> str | None:
    """Return a query's reference SQL, or None if it has none (its result is non-deterministic)."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return expand_sql_references(path.read_text()) if path.exists() else None


def load_sql(name: str) -> str:
    """Load the named SQL statement from any subpackage and expand its references."""
    (path,) = _PACKAGE_ROOT.glob(f"*/sql/{name}.sql")
    return expand_sql_references(path.read_text())


def expand_sql_references(sql: str) -> str:
    """Replace each ``${name}`` with the named statement in parentheses."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_sql(match[1])})", sql)
