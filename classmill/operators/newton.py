"""Fit multinomial logit models with Newton's method, aggregating the derivatives in Spark.

Newton's method needs about eight passes where a gradient method needs hundreds, and models trained
on the same data share each pass. A block holds ``values`` with shape (feature, row), plus each
row's ``label`` code and ``group``, and is sorted by ``group``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np

from classmill.functions.arrays import Block
from classmill.functions.likelihood import (
    NewtonSearch,
    QuasiNewtonSearch,
    Search,
    add_derivatives,
)
from classmill.functions.metrics import logit_aic
from classmill.operators.blocks import Blocks, aggregate_blocks
from classmill.operators.models import LogitModel

UNWEIGHTED = "none"
INVERSE_FREQUENCY = "inverse_number_of_samples"
WEIGHTINGS = (UNWEIGHTED, INVERSE_FREQUENCY)

# Each pass aggregates one Hessian per model, with a combined size of at most MAX_PARAMS squared.
# A model with more coefficients uses a quasi-Newton method instead, with the same tolerance.
MAX_PARAMS = 2_000


@dataclass(frozen=True)
class LogitFit:
    """A fitted logit model with its training row count and weighted log-likelihood."""

    model: LogitModel
    weighting: str
    n_rows: int
    log_likelihood: float
    has_converged: bool

    @property
    def aic(self) -> float:
        """Akaike's information criterion of the fit."""
        return logit_aic(self.log_likelihood, self.model.n_params)


class Variant(NamedTuple):
    """The feature subset and row filter for one of several models trained on the same table.

    Rows are filtered by an integer group id, such as a cross-validation fold.
    """

    features: tuple[str, ...]
    only_group: int | None = None
    without_group: int | None = None


class _Selection(NamedTuple):
    """The features and rows of a block that one model trains on."""

    features: list[int]
    only_group: int | None
    without_group: int | None

    def take(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Select values and labels. Blocks are sorted by group, so each group is contiguous."""
        rows = slice(None)
        if self.only_group is not None:
            rows = slice(
                *block["group"].searchsorted([self.only_group, self.only_group + 1])
            )
        elif self.without_group is not None:
            rows = np.flatnonzero(block["group"] != self.without_group)
        return block["values"][:, rows][self.features], block["label"][rows]


class _Problem(NamedTuple):
    """One model's optimization problem, with standardized features and only observed classes."""

    selection: _Selection
    class_sizes: np.ndarray
    class_weights: np.ndarray
    center: np.ndarray
    scale: np.ndarray

    @classmethod
    def of(
        cls, selection: _Selection, moments: np.ndarray, weighting: str
    ) -> "_Problem":
        n_features = len(selection.features)
        sums, sum_squares, class_sizes = np.split(moments, [n_features, 2 * n_features])
        n_rows = class_sizes.sum()
        if n_rows == 0:
            raise ValueError("A logit has no rows to learn from")
        weights = np.ones(len(class_sizes))
        if weighting == INVERSE_FREQUENCY:
            weights = (
                n_rows / np.count_nonzero(class_sizes) / np.maximum(class_sizes, 1)
            )
        center = sums / n_rows
        # Floor the variance so that scaling does not amplify rounding error in a constant feature.
        scale = np.sqrt(np.maximum(sum_squares / n_rows - center**2, 1e-14 * center**2))
        return cls(
            selection, class_sizes, weights, center, np.where(scale > 0, scale, 1)
        )

    def start(self) -> Search:
        """Create a solver initialized at the optimal intercept-only model."""
        weights = (self.class_sizes * self.class_weights)[self.class_sizes > 0]
        estimates = np.zeros((len(weights) - 1, len(self.center) + 1))
        estimates[:, 0] = np.log(weights[:-1] / weights[-1])
        solver_cls = NewtonSearch if estimates.size <= MAX_PARAMS else QuasiNewtonSearch
        return solver_cls(estimates, weights.sum())

    def add_block(self, estimates: np.ndarray, sums: np.ndarray, block: Block) -> None:
        values, labels = self.selection.take(block)
        if len(labels):
            design = np.ones((len(values) + 1, len(labels)))
            design[1:] = (values - self.center[:, None]) / self.scale[:, None]
            code_map = (self.class_sizes > 0).cumsum() - 1
            add_derivatives(
                sums, design, code_map[labels], self.class_weights[labels], estimates
            )

    def in_table_units(self, estimates: np.ndarray) -> np.ndarray:
        slopes = estimates[:, 1:] / self.scale
        return np.column_stack([estimates[:, 0] - slopes @ self.center, slopes])


def fit_variants(
    blocks: Blocks,
    features: tuple[str, ...],
    classes: tuple[str, ...],
    variants: Sequence[Variant],
    weighting: str,
) -> list[LogitFit]:
    """Fit a logit model for each variant.

    The first pass computes class counts and feature scaling; later passes run solver iterations.
    """
    selections = [
        _Selection(
            [features.index(name) for name in feature_subset], only_group, without_group
        )
        for feature_subset, only_group, without_group in variants
    ]
    moments = aggregate_blocks(
        blocks,
        [partial(_add_moments, selection) for selection in selections],
        [2 * len(selection.features) + len(classes) for selection in selections],
    )
    problems = [_Problem.of(*pair, weighting) for pair in zip(selections, moments)]
    solvers = [problem.start() for problem in problems]

    while active := [pair for pair in zip(problems, solvers) if not pair[1].is_done]:
        cumulative_sizes = np.cumsum([solver.n_sums for _, solver in active])
        active = active[: max(cumulative_sizes.searchsorted(MAX_PARAMS**2), 1)]
        derivatives = aggregate_blocks(
            blocks,
            [partial(problem.add_block, solver.trial) for problem, solver in active],
            [solver.n_sums for _, solver in active],
        )
        for (_, solver), sums in zip(active, derivatives):
            solver.observe(sums)

    fits = []
    for variant, problem, solver in zip(variants, problems, solvers):
        seen_classes = tuple(
            classes[code] for code in np.flatnonzero(problem.class_sizes)
        )
        model = LogitModel(
            variant.features, seen_classes, problem.in_table_units(solver.estimates)
        )
        n_rows = int(problem.class_sizes.sum())
        fits.append(
            LogitFit(
                model, weighting, n_rows, solver.log_likelihood, solver.has_converged
            )
        )
    return fits


def _add_moments(selection: _Selection, sums: np.ndarray, block: Block) -> None:
    values, labels = selection.take(block)
    class_sizes = np.bincount(labels, minlength=len(sums) - 2 * len(values))
    sums += np.concatenate([values.sum(axis=1), (values**2).sum(axis=1), class_sizes])
