"""Column expressions that safely handle arbitrary user-supplied column names."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a SQL identifier that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a top-level column by its literal name."""
    return F.col(quoted(name))


def numeric_sql(name: str) -> str:
    """Return SQL that casts a feature to double, mapping booleans to 0/1 and NaN to null."""
    return f"nanvl(CAST({quoted(name)} AS DOUBLE), NULL)"


def numeric_feature(name: str) -> Column:
    """Cast a feature to double, with null for missing values."""
    return F.expr(numeric_sql(name))


def is_complete(features: Sequence[str]) -> Column:
    """Return true for rows where no feature is null or NaN."""
    return F.expr(
        " AND ".join(f"{numeric_sql(name)} IS NOT NULL" for name in features) or "true"
    )


def conjunction_without_codegen(conditions: Iterable[str]) -> str:
    """Return a SQL conjunction that excludes its projection from whole-stage codegen.

    With whole-stage codegen, long arithmetic in the same projection would produce a method too
    large to JIT-compile and run ten times slower. A standalone projection is split into small
    methods.
    """
    return f"forall(array({', '.join(conditions)}), _holds -> _holds)"


def format_month(timestamp_col: str) -> Column:
    """Format a timestamp column as ``yyyy-MM``."""
    return F.expr(f"date_format(CAST({quoted(timestamp_col)} AS DATE), 'yyyy-MM')")
