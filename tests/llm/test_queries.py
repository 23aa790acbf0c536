"""Test invariants shared by all corpus queries."""

from pathlib import Path

from tillroll.llm import queries
from tillroll.plain_sql import get_plain_sql


def test_every_sql_file_has_matching_query():
    sql_files = list(Path(queries.__file__).parent.glob("sql/*.sql"))
    assert sql_files and all(
        get_plain_sql(getattr(queries, path.stem)) for path in sql_files
    )
