"""Reference SQL implementations of the queries.

Where a query can be expressed in SQL, ``sql/<function name>.sql`` in its package contains a straightforward
DuckDB equivalent. The statements document the business rules, and the tests compare the Spark results against them.
"""

from collections.abc import Callable
from importlib.resources import files


def get_plain_sql(query: Callable) -> str | None:
    """Return the reference SQL for ``query`` with its default parameters, or None if it has none."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
