"""Train softmax boosted trees round by round, batching all configurations, classes and groups."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from classmill.functions import gradients
from classmill.functions.arrays import Block, concat_blocks, filter_rows, take_rows
from classmill.functions.forests import Router
from classmill.functions.splits import DERIVATIVES, TOP_BIN, SplitRules, children
from classmill.limits import Limits
from classmill.operators.blocks import Blocks, ClusterBlocks
from classmill.operators.settings import BoostingSettings
from classmill.operators.split_search import (
    Frontier,
    Rider,
    split_in_task,
    split_level,
    split_subtrees,
)

MIN_GAIN = 1e-6
ROUNDING_ERROR = 1e-12

# Default split fields for a leaf. The cut is above every bin, so routed rows stay in the leaf.
LEAF = {"feature": -1, "cut": np.int16(TOP_BIN), "missing_left": False, "gain": 0.0}


class GrownRound(NamedTuple):
    """A completed boosting round.

    Attributes:
        nodes: the round's trees, in the ``tree_nodes`` schema without the run id.
        group: the group that each node belongs to.
        fit: ``FIT_STATS_DTYPE`` sums after the round, indexed by group and by ``HOLDOUT`` or
            ``TRAIN``.
    """

    round_no: int
    nodes: pa.Table
    group: np.ndarray
    fit: np.ndarray


@dataclass(frozen=True)
class _Trees:
    """The partially grown trees of one boosting round.

    Attributes:
        nodes: sorted by address. ``feature`` indexes the features sampled for the node's class.
        open_nodes: the ``address`` of each splittable node, and an upper bound on its ``n_rows``.
    """

    n_trees: int
    sample: gradients.RoundSample
    rules: SplitRules
    nodes: Block
    open_nodes: Block

    @property
    def is_open(self) -> bool:
        return len(self.open_nodes["address"]) > 0

    @property
    def depth(self) -> int:
        return int(self.nodes["address"][-1] // self.n_trees).bit_length() - 1

    def numbering(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's tree index and its node number within that tree (the root is 1)."""
        address = self.nodes["address"]
        depth = np.log2(address // self.n_trees).astype(np.int64)
        root = address >> depth
        return root - self.n_trees, address - ((root - 1) << depth)

    def table_features(self) -> np.ndarray:
        """Map each split's sampled feature index to its index in the full feature list."""
        tree_idx, _ = self.numbering()
        return self.sample.features[
            tree_idx % len(self.sample.features), self.nodes["feature"]
        ]

    def router(self) -> Router:
        address = self.nodes["address"]
        left = address.searchsorted(
            np.where(self.nodes["feature"] < 0, address, 2 * address)
        )
        return Router.of(
            self.table_features(), self.nodes["missing_left"], self.nodes["cut"], left
        )

    def frontier(self) -> Frontier:
        addresses = self.open_nodes["address"]
        frontier_idx = np.full(len(self.nodes["address"]), -1, np.int32)
        frontier_idx[self.nodes["address"].searchsorted(addresses)] = np.arange(
            len(addresses)
        )
        reader = partial(
            gradients.tree_rows, self.router(), self.depth, frontier_idx, self.sample
        )
        # A tree row has a node number, a bin per feature and two derivatives.
        n_features = self.sample.features.shape[1]
        n_bytes = self.open_nodes["n_rows"] * (4 + 2 * n_features + 16)
        return Frontier(addresses, n_bytes, reader, n_features, self.rules)

    def split(self, candidates: Sequence[Block]) -> "_Trees":
        """Apply the splits that satisfy the rules. Unevaluated splittable children stay open."""
        if not candidates:
            return replace(self, open_nodes=take_rows(self.open_nodes, np.arange(0)))
        splits = concat_blocks(candidates)
        child_nodes = children(splits, self.rules)
        nodes = concat_blocks(
            [self.nodes, _to_leaves(filter_rows(child_nodes, child_nodes["is_made"]))]
        )
        nodes = take_rows(nodes, np.argsort(nodes["address"]))
        accepted_splits = filter_rows(splits, child_nodes["is_made"][::2])
        for source, fields in ((splits, DERIVATIVES), (accepted_splits, LEAF)):
            positions = nodes["address"].searchsorted(source["address"])
            for field in fields:
                nodes[field][positions] = source[field]
        is_pending = child_nodes["is_open"] & ~np.isin(
            child_nodes["address"], splits["address"]
        )
        return replace(
            self, nodes=nodes, open_nodes=filter_rows(child_nodes, is_pending)
        )


@dataclass(frozen=True)
class Grower:
    """Initializes and finalizes boosting rounds for one configuration, with a model per group."""

    settings: BoostingSettings
    features: tuple[str, ...]
    cuts: np.ndarray
    n_classes: int
    limits: Limits
    n_groups: int = 1

    def roots(self, grower_idx: int, round_no: int, n_rows: int) -> _Trees:
        """Initialize a round's trees as unsplit root nodes."""
        rng = np.random.default_rng([self.settings.seed, round_no])
        n_trees = self.n_groups * self.n_classes
        n_features = len(self.features)
        n_sampled = max(1, int(n_features * self.settings.colsample_bytree))
        salts = rng.integers(2**63, size=self.n_classes)
        sampled_features = np.sort(
            [rng.permutation(n_features)[:n_sampled] for _ in salts]
        )
        roots = {name: np.zeros(n_trees) for name in DERIVATIVES} | {
            "address": np.arange(n_trees, 2 * n_trees),
            "n_rows": np.full(n_trees, max(n_rows, 1)),
        }
        sample = gradients.RoundSample(
            grower_idx, self.settings.subsample, salts, sampled_features
        )
        return _Trees(n_trees, sample, self._rules(), _to_leaves(roots), roots)

    def _rules(self) -> SplitRules:
        return SplitRules(
            n_cuts=self.cuts.shape[1],
            end_address=(self.n_groups * self.n_classes) << self.settings.max_depth,
            min_gain=max(self.settings.gamma - ROUNDING_ERROR, MIN_GAIN),
            l2=float(self.settings.l2),
            min_child_cover=float(self.settings.min_child_cover),
            histogram_bytes=self.limits.histogram_bytes,
        )

    def leaf_values(self, nodes: Block) -> np.ndarray:
        """Compute the value each node would add to its class's margin as a leaf."""
        values = (
            -self.settings.eta
            * nodes["gradient"]
            / (nodes["hessian"] + self.settings.l2)
        )
        return np.where(np.abs(values) < ROUNDING_ERROR, 0.0, values)

    def finished(
        self, round_no: int, trees: _Trees, fit_stats: np.ndarray
    ) -> GrownRound:
        """Convert a completed round to its storage format."""
        nodes, features, (tree_idx, node_no) = (
            trees.nodes,
            trees.table_features(),
            trees.numbering(),
        )
        is_leaf = nodes["feature"] < 0
        thresholds = self.cuts[features, np.where(is_leaf, 0, nodes["cut"] - 1)]
        table = pa.table(
            {
                "round_no": np.full(len(tree_idx), round_no, np.int32),
                "class_code": (tree_idx % self.n_classes).astype(np.int32),
                "node_no": node_no,
                "feature": pa.array(self.features).take(
                    pa.array(features, mask=is_leaf)
                ),
                "threshold": pa.array(thresholds, mask=is_leaf),
                "missing_left": pa.array(nodes["missing_left"], mask=is_leaf),
                "gain": pa.array(nodes["gain"], mask=is_leaf),
                "cover": nodes["hessian"],
                "leaf_value": pa.array(self.leaf_values(nodes), mask=~is_leaf),
            }
        )
        stats_by_group = fit_stats.view(gradients.FIT_STATS_DTYPE).reshape(
            self.n_groups, 2
        )
        return GrownRound(round_no, table, tree_idx // self.n_classes, stats_by_group)


def grow_rounds(
    growers: Sequence[Grower],
    blocks: Blocks,
    first_round: int = 1,
    should_stop: Callable[[int], bool] = lambda idx: False,
) -> Iterator[tuple[int, GrownRound]]:
    """Yield ``(grower index, completed round)`` pairs, updating ``blocks`` after each round.

    All growers train in lockstep and share each pass over the data. A grower stops after its last
    round or on early stopping. A round's fit statistics are aggregated during the first pass of
    the next round.
    """
    n_rows = blocks.n_rows if isinstance(blocks, ClusterBlocks) else 0
    n_stats = growers[0].n_groups * 2 * len(gradients.FIT_STATS_DTYPE)

    def run_pass(
        active_trees: dict[int, _Trees], eval_indices: Sequence[int] = ()
    ) -> np.ndarray:
        side_agg = Rider(
            partial(gradients.add_fit, eval_indices), len(eval_indices) * n_stats
        )
        return _grow_step(
            blocks, active_trees, side_agg, growers[0].limits.subtree_bytes
        )

    active_trees = {
        idx: grower.roots(idx, first_round, n_rows)
        for idx, grower in enumerate(growers)
    }
    for round_no in count(first_round):
        while any(trees.is_open for trees in active_trees.values()):
            run_pass(active_trees)
        leaves = [
            gradients.RoundLeaves(
                idx, trees.router(), trees.depth, growers[idx].leaf_values(trees.nodes)
            )
            for idx, trees in active_trees.items()
        ]
        blocks.update(partial(gradients.with_leaves_added, leaves))
        next_trees = {
            idx: growers[idx].roots(idx, round_no + 1, n_rows)
            for idx in active_trees
            if round_no + 1 < first_round + growers[idx].settings.rounds
        }
        round_stats = run_pass(next_trees, list(active_trees)).reshape(
            len(active_trees), n_stats
        )
        for (idx, trees), fit_stats in zip(active_trees.items(), round_stats):
            yield idx, growers[idx].finished(round_no, trees, fit_stats)
        active_trees = {
            idx: trees for idx, trees in next_trees.items() if not should_stop(idx)
        }
        if not active_trees:
            return


def _grow_step(
    blocks: Blocks, active_trees: dict[int, _Trees], side_agg: Rider, task_bytes: int
) -> np.ndarray:
    """Grow the trees in place, by one level or to completion, and return the ``side_agg`` sums.

    Trees whose nodes each fit in a task are deferred until the rest do, so all share one shuffle.
    """
    frontiers = {
        idx: trees.frontier() for idx, trees in active_trees.items() if trees.is_open
    }
    oversized = {
        idx: frontier
        for idx, frontier in frontiers.items()
        if frontier.n_bytes.max() >= task_bytes
    }
    if not isinstance(blocks, ClusterBlocks):
        find_splits = split_in_task
    elif oversized or not frontiers:
        find_splits, frontiers = split_level, oversized
    else:
        find_splits = partial(split_subtrees, task_bytes=task_bytes)
    candidates, sums = find_splits(blocks, list(frontiers.values()), side_agg)
    for idx, splits in zip(frontiers, candidates):
        active_trees[idx] = active_trees[idx].split(splits)
    return sums


def _to_leaves(nodes: Block) -> Block:
    leaf_fields = {
        field: np.full(len(nodes["address"]), value) for field, value in LEAF.items()
    }
    return {field: nodes[field] for field in ("address", *DERIVATIVES)} | leaf_fields
