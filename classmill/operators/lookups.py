"""Joins between a large, possibly skewed table and a lookup table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classmill.functions.columns import column
from classmill.limits import Limits
from classmill.operators.ordering import with_running_aggregates
from classmill.operators.partitioning import row_hash
from classmill.sources.scratch import checkpoint_with_metric

PAGE_SIZE = 256


class KeySalter:
    """Salts hot join keys (those with more than ``task_rows`` rows), found with a single count.

    There is at most one hot key per ``task_rows`` input rows, which bounds the broadcast size.

    Attributes:
        n_rows: the total number of input rows.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        task_rows = Limits.of(rows.sparkSession).task_rows
        # Non-hot keys collapse into a single null-key row, used only for the total row count.
        hot_key = F.when(F.col("_n") > task_rows, F.struct(*map(column, keys))).alias(
            "_key"
        )
        key_counts = rows.groupBy(*map(column, keys)).agg(F.count("*").alias("_n"))
        collapsed_counts, self.n_rows = checkpoint_with_metric(
            key_counts.groupBy(hot_key).agg(F.sum("_n").alias("_n")),
            "coalesce(sum(_n), 0)",
        )
        hot_keys = collapsed_counts.where("_key IS NOT NULL")
        self._hot_keys = F.broadcast(
            hot_keys.selectExpr("_key.*", f"ceil(_n / {task_rows}) AS _n")
        )

    def salted(self, rows: DataFrame) -> DataFrame:
        """Assign each row one of its key's ``_salt`` values."""
        # Null join keys never match, so those rows can go to any partition.
        has_null_key = F.array_max(
            F.array(*(column(key).isNull() for key in self._keys))
        )
        key_salt = F.pmod(row_hash(rows), F.expr("coalesce(_n, 1)"))
        salt = F.when(has_null_key, row_hash(rows)).otherwise(key_salt)
        return (
            rows.join(self._hot_keys, self._keys, "left")
            .withColumn("_salt", salt)
            .drop("_n")
        )

    def copied(self, table: DataFrame) -> DataFrame:
        """Replicate each row once per ``_salt`` value of its key."""
        salts = F.expr("explode(sequence(0, coalesce(_n, 1) - 1))")
        return (
            table.join(self._hot_keys, self._keys, "left")
            .withColumn("_salt", salts)
            .drop("_n")
        )


class LookupTable:
    """A reusable lookup table that is checkpointed and sized once.

    Small tables use a broadcast join. Otherwise both sides are shuffled, and hot keys are salted
    to avoid skew.

    Attributes:
        frame: the checkpointed DataFrame.
        measure: the value of the requested SQL aggregate, computed along with the size.
        is_small: whether the table is small enough to broadcast.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], metric_sql: str = "count(1)"
    ):
        self._keys = list(keys)
        self.frame, (n_bytes, self.measure) = checkpoint_with_metric(
            table,
            f"struct(coalesce(sum(octet_length(to_json(struct(*)))), 0), {metric_sql})",
        )
        self.is_small = n_bytes <= Limits.of(table.sparkSession).broadcast_bytes

    def attach(
        self, rows: DataFrame, how: str = "left", like: DataFrame | None = None
    ) -> DataFrame:
        """Join ``rows`` with the lookup table; ``how`` is left, inner, left_semi or left_anti.

        If given, ``like`` is used to detect hot keys. It should be cheaper to compute than ``rows``
        and contain each key at least as often, e.g. the same rows before deduplication.
        """
        if self.is_small:
            return rows.join(F.broadcast(self.frame), self._keys, how)
        salter = KeySalter(rows if like is None else like, self._keys)
        joined_df = salter.salted(rows).join(
            salter.copied(self.frame), [*self._keys, "_salt"], how
        )
        return joined_df.drop("_salt")


def join_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` with a single-use :class:`LookupTable`."""
    return LookupTable(table, keys).attach(rows, how)


def greatest_as_of(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    row_time: str,
    event_time: str,
    value: str,
) -> DataFrame:
    """Add the maximum ``value`` among events with the same key at or before each row's time.

    A range join would pair every row of a hot key with all of that key's events. This as-of join
    instead splits each key's running maximum into pages of bounded size, and builds a multi-level
    page index for longer histories. The lookup takes one join per level, so short histories need
    only one.
    """
    history_df = (
        events.where(f"{event_time} IS NOT NULL AND {value} IS NOT NULL")
        .groupBy(key, F.col(event_time).alias("since"))
        .agg(F.max(value).alias("answer"))
    )
    history_df = with_running_aggregates(
        history_df,
        [key],
        ["since"],
        sums={"position": F.lit(1)},
        maxima={"earlier": F.col("answer")},
    ).selectExpr(key, "position", "since", "greatest(answer, earlier) AS answer")
    history_df, max_position = checkpoint_with_metric(
        history_df, "coalesce(max(position), 0)"
    )

    index_levels = [_build_pages(history_df, key)]
    while PAGE_SIZE ** len(index_levels) <= max_position:
        pointers = index_levels[-1].selectExpr(
            key, "_page AS position", "_since[0] AS since", "_page AS answer"
        )
        index_levels.append(_build_pages(pointers, key))

    as_of_value = F.expr(
        f"get(_answers, array_size(filter(_since, since -> since <= {row_time})) - 1)"
    )
    rows = rows.withColumn("_page", F.lit(0).cast("bigint"))
    for pages in reversed(index_levels):
        rows = join_lookup(rows, pages, [key, "_page"]).withColumn("_page", as_of_value)
        rows = rows.drop("_since", "_answers")
    return rows.withColumnRenamed("_page", value)


def _build_pages(entries_df: DataFrame, key: str) -> DataFrame:
    return (
        entries_df.groupBy(key, F.expr(f"position DIV {PAGE_SIZE} AS _page"))
        .agg(F.expr("sort_array(collect_list(struct(since, answer))) AS entries"))
        .selectExpr(
            key, "_page", "entries.since AS _since", "entries.answer AS _answers"
        )
    )
