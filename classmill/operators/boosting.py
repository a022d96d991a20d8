"""Distributed training of multiclass gradient-boosted trees, which MLlib does not support."""

import json
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.functions.arrays import Block, arrow_to_block, matrix
from classmill.functions.columns import column
from classmill.functions.gradients import HOLDOUT, TRAIN
from classmill.functions.signatures import input_types
from classmill.functions.splits import TOP_BIN, to_bins
from classmill.limits import Limits
from classmill.operators.blocks import Blocks, ClusterBlocks, BlockLayout
from classmill.operators.distributions import compute_histogram
from classmill.operators.features import Roles, prepare_training_rows
from classmill.operators.groups import GroupMethod, fit_groups
from classmill.operators.growth import Grower, GrownRound, grow_rounds
from classmill.operators.labels import training_classes
from classmill.operators.models import BoostedModel
from classmill.operators.settings import BoostingSettings
from classmill.session import run_concurrently
from classmill.sources.schemas import NODES_DDL
from classmill.sources.scratch import RowBuffer

MAX_QUANTILE_CUTS = 255

# Training row columns that are copied into a block unchanged.
PLAIN_COLUMNS = ("label", "group", "draw", "is_train")

_GROUP_MODEL_SCHEMA = (
    f"n_rows bigint, train_loss double, nodes array<struct<{NODES_DDL}>>"
)


class RoundScore(NamedTuple):
    """Log loss and accuracy (in percent) after a boosting round; None for an empty dataset."""

    round_no: int
    train_loss: float | None
    holdout_loss: float | None
    holdout_accuracy: float | None

    @classmethod
    def of(cls, result: GrownRound) -> "RoundScore":
        """Compute the metrics for a round that trained a single model."""

        def mean(dataset: int, field: str, scale: int = 1) -> float | None:
            sums = result.fit[0, dataset]
            return float(scale * sums[field] / sums["n"]) if sums["n"] else None

        return cls(
            result.round_no,
            mean(TRAIN, "loss"),
            mean(HOLDOUT, "loss"),
            mean(HOLDOUT, "right", 100),
        )


@dataclass(frozen=True)
class BoostedFit:
    """A training result. ``best`` is the last round unless early stopping selected another."""

    settings: BoostingSettings
    all_rounds: BoostedModel
    history: tuple[RoundScore, ...]
    best: RoundScore

    @property
    def model(self) -> BoostedModel:
        """The model to use for scoring, truncated at the best round."""
        return self.all_rounds.up_to(self.best.round_no)


class RoundLog:
    """A log of completed boosting rounds. Training resumes after any rounds already logged."""

    def __init__(self, spark: SparkSession):
        self.history: list[RoundScore] = []
        self._nodes = RowBuffer(spark, NODES_DDL)

    def add(self, result: GrownRound) -> None:
        """Record a completed round's metrics and tree nodes."""
        self.history.append(RoundScore.of(result))
        self._nodes.append(result.nodes)

    def nodes(self) -> DataFrame:
        """Return the tree nodes of all rounds in ``history``."""
        return self._nodes.frame()


Trial = tuple[BoostingSettings, RoundLog]


@dataclass(frozen=True)
class BinnedTable:
    """A table's labelled rows, binned and cached, with separate margins for each trial."""

    blocks: ClusterBlocks
    features: tuple[str, ...]
    input_types: dict[str, str]
    classes: tuple[str, ...]
    cuts: np.ndarray
    next_round: int
    limits: Limits

    def fit(self, trials: Sequence[Trial]) -> list[BoostedFit]:
        """Train each trial until it reaches its round limit or stops early on holdout loss."""
        active_trials = [
            (replace(settings, rounds=settings.rounds - len(log.history)), log)
            for settings, log in trials
            if len(log.history) < settings.rounds
            and not _should_stop_early(settings, log)
        ]
        if active_trials:
            growers = [
                Grower(
                    settings, self.features, self.cuts, len(self.classes), self.limits
                )
                for settings, _ in active_trials
            ]
            rounds = grow_rounds(
                growers,
                self.blocks,
                self.next_round,
                lambda i: _should_stop_early(*active_trials[i]),
            )
            for trial_index, result in rounds:
                active_trials[trial_index][1].add(result)
        return [self._result(*trial) for trial in trials]

    def _result(self, settings: BoostingSettings, log: RoundLog) -> BoostedFit:
        model = BoostedModel(
            self.features, self.classes, log.nodes(), input_types=self.input_types
        )
        best = _find_best_round(log.history, settings.patience)
        return BoostedFit(settings, model, tuple(log.history), best)


@contextmanager
def binned_table(
    df: DataFrame,
    roles: Roles,
    is_train: Column | None,
    thresholds: Sequence[float] | None,
    start: BoostedModel | None,
    n_settings: int = 1,
) -> Iterator[BinnedTable]:
    """Bin and cache a table for boosting; see :func:`fit_boosted` for the arguments."""
    df = df.withColumn("_is_train", F.lit(True) if is_train is None else is_train)
    extra_cols = [F.col("_is_train").alias("is_train")]
    df = df.where(
        roles.is_labelled if start is None else roles.class_name.isin(*start.classes)
    )
    class_counts, cuts = run_concurrently(
        df.sparkSession,
        [
            partial(
                training_classes, df, roles.label, at_least=2 if start is None else 0
            ),
            partial(_resolve_cuts, df.where("_is_train"), roles.features, thresholds),
        ],
    )
    classes = tuple(class_counts)
    n_rows = sum(class_counts.values())
    next_round = 1
    if start is not None:
        df = start.with_margins(df)
        extra_cols = [*extra_cols, F.col("margins")]
        classes = start.classes
        next_round = start.last_round() + 1

    rows = prepare_training_rows(df, roles, classes, *extra_cols)
    types = input_types(df.schema, roles.features)
    limits = Limits.of(df.sparkSession)
    with ClusterBlocks.pack(
        rows, _build_layout(cuts, len(classes), n_settings), n_rows
    ) as blocks:
        yield BinnedTable(
            blocks, roles.features, types, classes, cuts, next_round, limits
        )


def fit_boosted(
    df: DataFrame,
    roles: Roles,
    settings: BoostingSettings = BoostingSettings(),
    is_train: Column | None = None,
    thresholds: Sequence[float] | None = None,
    start: BoostedModel | None = None,
    log: RoundLog | None = None,
) -> BoostedFit:
    """Fit one model on a table's labelled rows, including rows with missing feature values.

    Args:
        is_train: marks the training rows; the rest are only evaluated. Defaults to all rows.
        thresholds: candidate split thresholds for all features. Defaults to per-feature quantiles.
        start: a model to warm-start from. Rows with classes unknown to it are dropped, and the
            result contains only the new rounds.
        log: records completed rounds. Pass the log of an interrupted fit to resume it.
    """
    log = log or RoundLog(df.sparkSession)
    if log.history and start is None:
        start = BoostedModel(
            roles.features, tuple(training_classes(df, roles.label)), log.nodes()
        )
    elif log.history:
        start = start.with_rounds(log.nodes())
    with binned_table(df, roles, is_train, thresholds, start) as table:
        return table.fit([(settings, log)])[0]


def fit_boosted_sweep(
    df: DataFrame,
    roles: Roles,
    settings: Sequence[BoostingSettings],
    is_train: Column | None = None,
    logs: Sequence[RoundLog] | None = None,
) -> list[BoostedFit]:
    """Fit one model per entry of ``settings``, sharing each pass over the cached rows."""
    spark = df.sparkSession
    trials = list(
        zip(settings, logs or [RoundLog(spark) for _ in settings], strict=True)
    )
    if any(log.history for _, log in trials):
        # Each interrupted fit resumes from its own margins, so they cannot share a cache.
        resume = partial(fit_boosted, df, roles, is_train=is_train)
        return run_concurrently(
            spark, [partial(resume, config, log=log) for config, log in trials]
        )
    with binned_table(df, roles, is_train, None, None, n_settings=len(trials)) as table:
        return table.fit(trials)


def fit_boosted_per_group(
    df: DataFrame,
    roles: Roles,
    group: str,
    settings: BoostingSettings,
    thresholds: Sequence[float] | None = None,
) -> DataFrame:
    """Fit a separate model for each non-null group, using the whole table's classes.

    Returns one row per group: ``n_rows``, ``train_loss``, ``classes`` and an array of ``nodes``.
    """
    classes = tuple(training_classes(df, roles.label))
    df = df.where(roles.is_labelled & column(group).isNotNull())
    cuts = _resolve_cuts(df, roles.features, thresholds)
    limits = Limits.of(df.sparkSession)
    method = _build_group_method(
        Grower(settings, roles.features, cuts, len(classes), limits)
    )
    extra_cols = [F.lit(True).alias("is_train"), column(group).alias("group_key")]
    max_nodes = (settings.rounds * len(classes)) << (settings.max_depth + 1)
    models = fit_groups(
        prepare_training_rows(df, roles, classes, *extra_cols),
        lambda _: method,
        _GROUP_MODEL_SCHEMA,
        most_at_once=limits.model_nodes // max_nodes,
    )
    return models.withColumnRenamed("group_key", group).withColumn(
        "classes", F.lit(list(classes))
    )


def fit_boosted_with_group_settings(
    df: DataFrame,
    roles: Roles,
    group: str,
    classes: Column,
    settings: Column,
    thresholds: Sequence[float],
) -> DataFrame:
    """Fit a model on each group's labelled rows, using per-group classes and settings.

    ``settings`` is a struct with fields of :class:`BoostingSettings`; it and ``classes`` must be
    constant within a group. Returns ``n_rows``, ``train_loss`` and an array of ``nodes`` per group.
    """
    cuts = _resolve_cuts(df, roles.features, thresholds)
    limits = Limits.of(df.sparkSession)

    def build_method(config_json: str) -> GroupMethod:
        group_settings, n_classes = json.loads(config_json).values()
        return _build_group_method(
            Grower(
                BoostingSettings(**group_settings),
                roles.features,
                cuts,
                n_classes,
                limits,
            )
        )

    extra_cols = [
        F.lit(True).alias("is_train"),
        column(group).alias("group_key"),
        F.to_json(F.struct(settings, F.size(classes))).alias("recipe"),
    ]
    models = fit_groups(
        prepare_training_rows(df, roles, classes, *extra_cols),
        build_method,
        _GROUP_MODEL_SCHEMA,
    )
    return models.withColumnRenamed("group_key", group)


def compute_quantile_cuts(df: DataFrame, features: Sequence[str]) -> np.ndarray:
    """Compute evenly spaced quantiles per feature, or use every value if cardinality is low.

    Returns a (feature, cut) matrix in which shorter rows are padded with their last cut.
    """
    histogram = compute_histogram(
        df, features, must_be_exact=f"_count * {MAX_QUANTILE_CUTS} > _present"
    )
    step = f"{MAX_QUANTILE_CUTS} DIV greatest(_present, 1)"
    is_cut = f"_n_cells <= {MAX_QUANTILE_CUTS} OR (_below + _count) * {step} > _below * {step}"
    cuts_df = histogram.where(f"_high IS NOT NULL AND ({is_cut})").select(
        "_column", "_high"
    )
    feature_indices, cut_values = (array.to_numpy() for array in cuts_df.toArrow())
    per_feature = [
        np.sort(cut_values[feature_indices == index]) for index in range(len(features))
    ]
    cuts = np.zeros((len(features), max(1, *map(len, per_feature))))
    for row, feature_cuts in zip(cuts, per_feature):
        row[:] = feature_cuts.max(initial=-math.inf)
        row[: len(feature_cuts)] = feature_cuts
    return cuts


def _find_best_round(history: Sequence[RoundScore], patience: int | None) -> RoundScore:
    """Return the earliest round with the lowest holdout loss.

    Falls back to the last round if early stopping is disabled or there is no holdout set.
    """
    if patience is None or history[-1].holdout_loss is None:
        return history[-1]
    return min(history, key=lambda score: score.holdout_loss)


def _should_stop_early(settings: BoostingSettings, log: RoundLog) -> bool:
    history, patience = log.history, settings.patience
    if not history or patience is None:
        return False
    return (
        history[-1].round_no - _find_best_round(history, patience).round_no >= patience
    )


def _resolve_cuts(
    df: DataFrame, features: Sequence[str], thresholds: Sequence[float] | None
) -> np.ndarray:
    if thresholds is None:
        return compute_quantile_cuts(df, features)
    shared = np.unique(np.array(thresholds, float))
    if not 0 < len(shared) < TOP_BIN - 1:
        raise ValueError(
            f"Give between 1 and {TOP_BIN - 2} thresholds, not {len(shared)}"
        )
    return np.tile(shared, (len(features), 1))


def _build_layout(cuts: np.ndarray, n_classes: int, n_settings: int = 1) -> BlockLayout:
    return BlockLayout(
        partial(_to_block, cuts, n_classes, n_settings),
        (*PLAIN_COLUMNS, "bins", "margins"),
        row_bytes=24 + 2 * len(cuts) + 8 * n_classes * n_settings,
    )


def _build_group_method(grower: Grower) -> GroupMethod:
    return GroupMethod(
        _build_layout(grower.cuts, grower.n_classes), partial(_boost_groups, grower)
    )


def _to_block(
    cuts: np.ndarray, n_classes: int, n_settings: int, batch: pa.RecordBatch
) -> Block:
    block = arrow_to_block(batch.select(PLAIN_COLUMNS))
    margins = np.zeros((n_settings, n_classes, len(batch)))
    if "margins" in batch.column_names:
        margins += batch["margins"].flatten().to_numpy().reshape(-1, n_classes).T
    bins = to_bins(matrix(batch["values"].flatten()), cuts)
    return block | {"bins": bins, "margins": margins}


def _boost_groups(grower: Grower, blocks: Blocks, n_groups: int) -> pa.Table:
    rounds = [
        result
        for _, result in grow_rounds([replace(grower, n_groups=n_groups)], blocks)
    ]
    group_ids = np.concatenate([result.group for result in rounds])
    order = np.argsort(group_ids, kind="stable")
    nodes = pa.concat_tables(result.nodes for result in rounds).take(order)
    offsets = np.searchsorted(group_ids[order], np.arange(n_groups + 1))
    train_stats = rounds[-1].fit[:, TRAIN]
    return pa.table(
        {
            "n_rows": train_stats["n"].astype(np.int64),
            "train_loss": train_stats["loss"] / train_stats["n"],
            "nodes": pa.ListArray.from_arrays(
                offsets, nodes.to_struct_array().combine_chunks()
            ),
        }
    )
