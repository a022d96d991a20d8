"""Predefined reports and jobs over a folder of plant classification tables.

Each query takes ``(spark, folder)`` and returns a DataFrame. The input folder is read-only: jobs
write to a new schema in the session's checkpoint directory. Queries that can be expressed in SQL
have a DuckDB reference implementation in ``sql/<function name>.sql``, which the tests compare
against.
"""

from importlib.resources import files

_INCLUDE = "-- include "


def expected_sql(name: str) -> str:
    """Return a query's reference SQL, recursively expanding ``-- include <name>`` directives."""
    lines = (
        (files(__name__) / "sql" / f"{name}.sql")
        .read_text(encoding="utf-8")
        .splitlines()
    )
    return "\n".join(
        expected_sql(line.removeprefix(_INCLUDE)) if line.startswith(_INCLUDE) else line
        for line in lines
    )
