"""Column histograms for computing quantiles without sorting the rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.functions.columns import column, numeric_sql, quoted
from classmill.operators.features import is_numeric
from classmill.operators.lookups import join_lookup
from classmill.operators.ordering import with_running_aggregates
from classmill.operators.partitioning import union_all
from classmill.sources.scratch import checkpoint_with_metric
from classmill.sources.tables import literal_frame

# Values in the same histogram cell differ by less than about 0.07%.
CELLS_PER_DOUBLING = 1_024


def compute_histogram(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), *, must_be_exact: str
) -> DataFrame:
    """Compute a histogram per group and ``_column`` index, with one row per cell (bucket).

    Each cell spans ``_low`` to ``_high`` and holds ``_count`` rows whose values total ``_sum``.
    ``_below`` counts the rows in lower cells. The column has ``_present`` non-missing values in
    ``_n_cells`` cells. Missing values go in an extra cell with null bounds. Non-null values in
    columns that are neither numeric nor boolean are treated as 0.

    The first pass buckets values on a log scale, which keeps the shuffle small regardless of
    cardinality. A second pass, if needed, splits cells matching the SQL predicate
    ``must_be_exact`` into one cell per distinct value.
    """
    cell_key = [*map(column, by), "_column", "_cell"]
    counts = _aggregate_cells(_values(df, dict(enumerate(columns)), by), cell_key)
    if not by:
        # Add zero-count rows so every column appears even when the input is empty.
        zero_counts = [(index, 0) for index, _ in enumerate(columns)]
        placeholders = literal_frame(
            df.sparkSession, zero_counts, "_column int, _count bigint"
        )
        counts = counts.unionByName(placeholders, allowMissingColumns=True)

    is_coarse = f"coalesce(_low < _high AND ({must_be_exact}), false)"
    cells, coarse_columns = checkpoint_with_metric(
        _with_cumulative_counts(counts, by),
        f"collect_set(IF({is_coarse}, _column, NULL))",
    )
    if not coarse_columns:
        return cells

    # Wrap the join key in a struct so that null group values also match.
    join_key = F.struct(*cell_key).alias("_address")
    values_df = _values(df, {index: columns[index] for index in coarse_columns}, by)
    coarse_keys = cells.where(is_coarse).select(join_key)
    matched_df = join_lookup(
        values_df.select("*", join_key), coarse_keys, ["_address"], "left_semi"
    )
    parts = [
        cells.where(f"NOT {is_coarse}"),
        _aggregate_cells(matched_df, [*cell_key, "_value"]),
    ]
    return _with_cumulative_counts(
        union_all(part.select(*map(column, counts.columns)) for part in parts), by
    )


def _values(df: DataFrame, columns: Mapping[int, str], by: Sequence[str]) -> DataFrame:
    def build_value_sql(name: str) -> str:
        if is_numeric(df.schema[name].dataType):
            return numeric_sql(name)
        return f"IF({quoted(name)} IS NULL, NULL, 0D)"

    values = ", ".join(map(build_value_sql, columns.values()))
    # log2 of a positive double is at least -1074, so the offset keeps cell ids distinct by sign.
    magnitude = f"coalesce(floor((log2(abs(_value)) + 1075) * {CELLS_PER_DOUBLING}), 0)"
    unpivoted = df.selectExpr(
        *map(quoted, by), f"posexplode(array({values})) AS (_at, _value)"
    )
    return unpivoted.selectExpr(
        "*",
        f"array({', '.join(map(str, columns))})[_at] AS _column",
        f"bigint(sign(_value)) * {magnitude} AS _cell",
    )


def _aggregate_cells(values_df: DataFrame, key: Sequence[Column | str]) -> DataFrame:
    return values_df.groupBy(*key).agg(
        F.expr("count(1) AS _count"),
        F.expr("min(_value) AS _low"),
        F.expr("max(_value) AS _high"),
        F.expr("sum(_value) AS _sum"),
    )


def _with_cumulative_counts(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    non_null_count = F.expr("IF(_high IS NULL, 0, _count)")
    totals = {"_present": non_null_count, "_n_cells": F.expr("int(_high IS NOT NULL)")}
    return with_running_aggregates(
        cells,
        [*by, "_column"],
        ["_high"],
        sums={"_below": non_null_count},
        totals=totals,
    )
