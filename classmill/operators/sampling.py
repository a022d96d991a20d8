"""Exact-size random splits, determined only by the seed and the keys in the data.

Rows are ordered by a hash of their key, and a split is a threshold in that order. The boundary row
is found by counting hash prefixes, so the table is neither sorted nor shuffled, and the split
itself is a plain predicate.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from classmill.functions.columns import column
from classmill.limits import Limits
from classmill.operators.features import Roles
from classmill.operators.ordering import with_running_aggregates

TRAIN_FRACTION = 0.75
SEED = 123

HASH_BITS = 64
BITS_PER_PASS = 12


class _RankPosition(NamedTuple):
    """A boundary row's hash prefix, its rank within that prefix, and the prefix's row count."""

    prefix: int
    rank: int
    n_rows: int


def split(
    df: DataFrame,
    key: Sequence[str],
    fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``is_train``, true for ``floor(fraction * n)`` rows sampled without replacement."""
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"The training fraction must lie between 0 and 1, unlike {fraction}"
        )
    (is_train,) = _build_fraction_predicates(df, key, [Fraction(str(fraction))], seed)
    return df.withColumn("is_train", is_train)


def train_sample(
    df: DataFrame,
    key: Sequence[str],
    fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Return the training rows from :func:`split`."""
    return split(df, key, fraction, seed).where("is_train").drop("is_train")


def holdout(
    df: DataFrame,
    key: Sequence[str],
    fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Return the rows not selected by :func:`train_sample`."""
    return split(df, key, fraction, seed).where("NOT is_train").drop("is_train")


def split_per_group(
    df: DataFrame,
    group: str,
    key: Sequence[str],
    fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``is_train`` as if :func:`split` were applied to each group independently."""
    ratio = Fraction(str(fraction))
    order = [F.xxhash64(F.lit(seed), *map(column, key))]
    ranked = with_running_aggregates(
        df,
        [group],
        [*order, *map(column, key)],
        sums={"_rank": F.lit(1)},
        totals={"_n": F.lit(1)},
    )
    is_train = F.expr(f"_rank < _n * {ratio.numerator} DIV {ratio.denominator}")
    return ranked.withColumn("is_train", is_train).drop("_rank", "_n")


def assign_folds(
    df: DataFrame, key: Sequence[str], n_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a random ``fold`` from 1 to ``n_folds``; fold sizes differ by at most one."""
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {n_folds}")
    fractions = [Fraction(fold, n_folds) for fold in range(1, n_folds)]
    n_matches = sum(
        predicate.cast("int")
        for predicate in _build_fraction_predicates(df, key, fractions, seed)
    )
    return df.withColumn("fold", n_folds - n_matches)


def side_sizes(split_df: DataFrame) -> tuple[int, int]:
    """Return the training and holdout row counts."""
    return tuple(
        split_df.selectExpr("count_if(is_train)", "count_if(NOT is_train)").first()
    )


def split_counts(split_df: DataFrame, roles: Roles) -> DataFrame:
    """Count the total, labelled, and complete labelled rows in the training and holdout sets."""
    split_filters = {"train": F.col("is_train"), "holdout": ~F.col("is_train")}
    counts = [
        F.struct(
            F.lit(split_name).alias("side"),
            F.count_if(in_split).alias("n_rows"),
            F.count_if(in_split & roles.is_labelled).alias("n_labelled"),
            F.count_if(in_split & roles.is_labelled_and_complete).alias("n_complete"),
        )
        for split_name, in_split in split_filters.items()
    ]
    return split_df.agg(F.array(*counts).alias("sides")).select(F.inline("sides"))


def _build_fraction_predicates(
    df: DataFrame, key: Sequence[str], fractions: Sequence[Fraction], seed: int
) -> list[Column]:
    """Build one predicate per fraction for the first ``floor(fraction * n)`` rows in hash order."""
    key_hash = F.xxhash64(F.lit(seed), *map(column, key))
    key_struct = F.struct(*map(column, key))
    hashed = df.select(key_hash.alias("draw"), key_struct.alias("identity"))
    task_rows = Limits.of(df.sparkSession).task_rows

    shift = HASH_BITS - BITS_PER_PASS
    counts = _prefix_counts(hashed, shift)
    n_rows = sum(counts.values())
    ranks = [math.floor(fraction * n_rows) for fraction in fractions]
    positions = {rank: _locate_rank(counts, rank) for rank in ranks if rank > 0}
    while shift >= BITS_PER_PASS and any(
        pos.n_rows > task_rows for pos in positions.values()
    ):
        candidates = hashed.where(
            _hash_prefix(shift).isin({pos.prefix for pos in positions.values()})
        )
        shift -= BITS_PER_PASS
        counts = _prefix_counts(candidates, shift)
        positions = {
            rank: _refine_position(counts, pos) for rank, pos in positions.items()
        }

    def build_predicate(boundary: Row) -> Column:
        if not boundary.is_tied:
            return key_hash <= boundary.draw
        max_key = F.struct(*map(F.lit, boundary.identity)).cast(
            hashed.schema["identity"].dataType
        )
        return (key_hash < boundary.draw) | (
            (key_hash == boundary.draw) & (key_struct <= max_key)
        )

    boundaries = (
        _collect_boundary_rows(hashed, shift, set(positions.values()))
        if positions
        else {}
    )
    return [
        build_predicate(boundaries[positions[rank]]) if rank > 0 else F.lit(False)
        for rank in ranks
    ]


def _hash_prefix(shift: int) -> Column:
    return F.shiftright("draw", shift)


def _prefix_counts(hashed: DataFrame, shift: int) -> dict[int, int]:
    return dict(hashed.groupBy(_hash_prefix(shift)).count().collect())


def _locate_rank(counts: dict[int, int], rank: int) -> _RankPosition:
    for prefix, n_rows in sorted(counts.items()):
        if rank <= n_rows:
            return _RankPosition(prefix, rank, n_rows)
        rank -= n_rows
    raise RuntimeError("The table changed while it was being split")


def _refine_position(counts: dict[int, int], pos: _RankPosition) -> _RankPosition:
    child_counts = {
        prefix: n
        for prefix, n in counts.items()
        if prefix >> BITS_PER_PASS == pos.prefix
    }
    return _locate_rank(child_counts, pos.rank)


def _collect_boundary_rows(
    hashed: DataFrame, shift: int, positions: set[_RankPosition]
) -> dict[_RankPosition, Row]:
    """Collect the row at each position, sorting only the hash prefixes that contain one.

    ``is_tied`` is true if the next row has the same hash.
    """
    positions_by_id = {f"{pos.prefix}:{pos.rank}": pos for pos in positions}
    window = Window.partitionBy("prefix").orderBy("draw", "identity")
    boundaries = (
        hashed.withColumn("prefix", _hash_prefix(shift))
        .where(F.col("prefix").isin({pos.prefix for pos in positions}))
        .withColumns(
            {
                "address": F.concat_ws(":", "prefix", F.row_number().over(window)),
                "is_tied": F.lead("draw").over(window) == F.col("draw"),
            }
        )
        .where(F.col("address").isin(set(positions_by_id)))
    )
    return {positions_by_id[row.address]: row for row in boundaries.collect()}
