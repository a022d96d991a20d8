"""Gradient boosting computations on a single block of rows.

A block holds ``bins`` (feature, row), ``margins`` (member, class, row), and the per-row ``label``
code, ``group`` code, ``draw`` sampling hash and ``is_train`` flag. A member is one of several
hyperparameter configurations trained on the same blocks. Each (member, group) pair has one tree
per class per round.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from classmill.functions.arrays import (
    Block,
    hash_sample_mask,
    evaluate_predictions,
    softmax,
)
from classmill.functions.forests import Router, build_routing_matrix
from classmill.functions.splits import MISSING_BIN, TOP_BIN

HOLDOUT, TRAIN = 0, 1

# Row count, total loss and correct predictions per group and train/holdout split after a round.
FIT_STATS_DTYPE = np.dtype([("n", float), ("loss", float), ("right", float)])


class RoundSample(NamedTuple):
    """Subsampling for one round: the row fraction (``share``) and per-class salts and features."""

    member: int
    share: float
    salts: np.ndarray
    features: np.ndarray


def tree_rows(
    router: Router, depth: int, places: np.ndarray, sample: RoundSample, block: Block
) -> Iterator[Block]:
    """Yield each class's sampled rows in frontier nodes, with softmax loss gradients and hessians.

    ``places`` maps each node to its frontier index, or -1. A task may iterate over all its blocks
    in lockstep, so only two values per row are kept in memory between classes.
    """
    margins = block["margins"][sample.member]
    max_margin = margins.max(axis=0)
    sum_exp = np.exp(margins - max_margin).sum(axis=0)

    def compute_class_gradients(code: int, salt: int, features: np.ndarray) -> Block:
        rows = np.flatnonzero(
            block["is_train"] & hash_sample_mask(block["draw"], salt, sample.share)
        )
        roots = block["group"].take(rows) * len(sample.salts) + code
        nodes = (
            router.descend(_build_routing_bins(block), rows, roots, depth)
            if depth
            else roots
        )
        frontier_idx = places.take(nodes)
        rows = rows[frontier_idx >= 0]
        frontier_idx = frontier_idx[frontier_idx >= 0]
        p = np.exp(margins[code].take(rows) - max_margin.take(rows)) / sum_exp.take(
            rows
        )
        return {
            "node": frontier_idx,
            "bins": block["bins"][features].take(rows, axis=1),
            "gradient": p - (block["label"].take(rows) == code),
            "hessian": 2 * p * (1 - p),
        }

    return map(
        compute_class_gradients, range(len(sample.salts)), sample.salts, sample.features
    )


class RoundLeaves(NamedTuple):
    """The trees and leaf values from one member's completed boosting round."""

    member: int
    router: Router
    depth: int
    values: np.ndarray


def with_leaves_added(rounds: Sequence[RoundLeaves], block: Block) -> Block:
    """Add each round's leaf values to its member's margins for all rows, including unsampled ones."""
    margins = block["margins"].copy()
    routing_bins = _build_routing_bins(block)
    _, n_classes, n_rows = margins.shape
    rows = np.arange(n_rows)
    first_root = block["group"] * n_classes
    for member, router, depth, leaf_values in rounds:
        for code, class_margins in enumerate(margins[member]):
            class_margins += leaf_values.take(
                router.descend(routing_bins, rows, first_root + code, depth)
            )
    return block | {"margins": margins}


def add_fit(members: Sequence[int], sums: np.ndarray, block: Block) -> None:
    """Accumulate ``FIT_STATS_DTYPE`` totals into ``sums`` by member, group and train/holdout split."""
    stats_idx = 2 * block["group"] + block["is_train"]
    for member, stats in zip(
        members, sums.view(FIT_STATS_DTYPE).reshape(len(members), -1)
    ):
        losses, is_correct = evaluate_predictions(
            softmax(block["margins"][member]), block["label"]
        )
        for field, weights in (("n", None), ("loss", losses), ("right", is_correct)):
            stats[field] += np.bincount(stats_idx, weights, len(stats))


def _build_routing_bins(block: Block) -> np.ndarray:
    return build_routing_matrix(
        block["bins"], block["bins"] == MISSING_BIN, TOP_BIN, MISSING_BIN
    )
