"""Vectorized decision tree inference for batches of rows."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Models with at least this many rows in a batch are evaluated column-wise, one split at a time.
MIN_COLUMNWISE_ROWS = 1_000
MAX_COLUMNWISE_NODES = np.iinfo(np.int8).max
MAX_PAIRS = 1 << 16


@dataclass(frozen=True)
class Router:
    """Per-node split rules for tree traversal. Leaf nodes point to themselves.

    The input is a *routing matrix* with two copies of each feature: missing values are above every
    threshold in the first and below every threshold in the second. ``line`` selects the copy that
    matches a node's default direction for missing values, so routing is a single comparison.
    """

    line: np.ndarray
    threshold: np.ndarray
    left: np.ndarray

    @classmethod
    def of(
        cls,
        feature: np.ndarray,
        missing_left: np.ndarray,
        threshold: np.ndarray,
        left: np.ndarray,
    ) -> "Router":
        """Build from node arrays. Leaves have a negative feature index and the maximum threshold."""
        routing_idx = 2 * np.maximum(feature, 0).astype(np.int64) + missing_left
        return cls(
            routing_idx, np.ascontiguousarray(threshold), np.ascontiguousarray(left)
        )

    def descend(
        self,
        routing_matrix: np.ndarray,
        rows: np.ndarray,
        nodes: np.ndarray,
        steps: int,
    ) -> np.ndarray:
        """Traverse ``steps`` levels down from ``nodes`` and return the node each row reaches."""
        for _ in range(steps):
            values = routing_matrix.take(
                self.line.take(nodes) * routing_matrix.shape[1] + rows
            )
            nodes = self.left.take(nodes) + (values > self.threshold.take(nodes))
        return nodes


def build_routing_matrix(
    values: np.ndarray,
    is_missing: np.ndarray,
    high_fill: float = np.inf,
    low_fill: float = -np.inf,
) -> np.ndarray:
    """Convert a (feature, row) matrix to the routing matrix used by :class:`Router`."""
    routing_matrix = values.repeat(2, axis=0)
    routing_matrix[0::2][is_missing] = high_fill
    routing_matrix[1::2][is_missing] = low_fill
    return routing_matrix


@dataclass(frozen=True)
class Forest:
    """Trees from one or more runs, stored as flat arrays ordered by run, round and class."""

    run_ids: pa.Array
    first_tree: np.ndarray
    first_node: np.ndarray
    round_no: np.ndarray
    class_code: np.ndarray
    depth: np.ndarray
    router: Router
    leaf_value: np.ndarray

    @classmethod
    def from_nodes(cls, nodes: pa.Table, features: list[str]) -> "Forest":
        """Build a forest from rows with the ``tree_nodes`` schema."""
        sort_keys = ("run_id", "round_no", "class_code", "node_no")
        nodes = nodes.sort_by([(name, "ascending") for name in sort_keys])
        node_no = nodes["node_no"].to_numpy()
        is_split = nodes["feature"].is_valid().to_numpy()
        feature = (
            pc.index_in(nodes["feature"], pa.array(features)).fill_null(-1).to_numpy()
        )
        if (feature[is_split] < 0).any():
            raise ValueError(
                f"A stored tree splits on a feature that is not among {features}"
            )

        roots = np.flatnonzero(node_no == 1)
        first_node = np.append(roots, len(node_no))
        runs = nodes["run_id"].take(roots).combine_chunks().dictionary_encode()
        threshold = np.where(
            is_split, nodes["threshold"].fill_null(-np.inf).to_numpy(), np.inf
        )
        missing_left = nodes["missing_left"].fill_null(False).to_numpy()
        return cls(
            run_ids=runs.dictionary,
            first_tree=np.searchsorted(
                runs.indices.to_numpy(), np.arange(len(runs.dictionary) + 1)
            ),
            first_node=first_node,
            round_no=nodes["round_no"].to_numpy()[roots],
            class_code=nodes["class_code"].to_numpy()[roots],
            depth=np.log2(node_no[first_node[1:] - 1]).astype(np.int64),
            router=Router.of(
                feature, missing_left, threshold, _left_child_indices(node_no, is_split)
            ),
            leaf_value=nodes["leaf_value"].fill_null(0.0).to_numpy(),
        )

    def add_leaves(
        self, run_ids: pa.Array, values: np.ndarray, margins: pa.ListArray
    ) -> pa.ListArray:
        """Score each row with its run's trees and add the leaf values to its margins."""
        model_indices = pc.index_in(run_ids, self.run_ids).fill_null(-1).to_numpy()
        rows = np.flatnonzero(
            (model_indices >= 0) & margins.is_valid().to_numpy(zero_copy_only=False)
        )
        routing_matrix = build_routing_matrix(values, np.isnan(values))
        offsets = margins.offsets.to_numpy()
        sums = margins.values.to_numpy(zero_copy_only=False).copy()

        is_columnwise = np.bincount(model_indices[rows]) >= MIN_COLUMNWISE_ROWS
        for model_idx in np.flatnonzero(is_columnwise):
            model_rows = rows[model_indices[rows] == model_idx]
            for code, leaves in self._sum_by_class(
                model_idx, routing_matrix.take(model_rows, axis=1)
            ).items():
                sums[offsets[model_rows] + code] += leaves
        for row, tree in self._pairs(
            rows[~is_columnwise[model_indices[rows]]], model_indices
        ):
            steps = self.depth[tree].max(initial=0)
            leaves = self.router.descend(
                routing_matrix, row, self.first_node[tree], steps
            )
            flat_indices = offsets[row] + self.class_code[tree]
            sums += np.bincount(flat_indices, self.leaf_value[leaves], len(sums))
        return pa.ListArray.from_arrays(offsets, sums, mask=margins.is_null())

    def leaves_reached(self, tree: int, routing_matrix: np.ndarray) -> np.ndarray:
        """Return each row's leaf value for a single tree."""
        root, end = self.first_node[tree : tree + 2]
        if end - root <= MAX_COLUMNWISE_NODES:
            return self.leaf_value[root:end].take(
                self._leaf_offsets(root, root, routing_matrix)
            )
        rows = np.arange(routing_matrix.shape[1])
        return self.leaf_value[
            self.router.descend(routing_matrix, rows, root, self.depth[tree])
        ]

    def _pairs(
        self, rows: np.ndarray, model_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield bounded batches of (row, tree) pairs, covering every tree in each row's model."""
        end_tree = self.first_tree[model_indices[rows] + 1]
        n_trees = end_tree - self.first_tree[model_indices[rows]]
        boundaries = np.flatnonzero(np.diff(n_trees.cumsum() // MAX_PAIRS)) + 1
        for batch in np.split(np.arange(len(rows)), boundaries):
            counts = n_trees[batch]
            trees = np.arange(counts.sum()) + (
                end_tree[batch] - counts.cumsum()
            ).repeat(counts)
            yield rows[batch].repeat(counts), trees

    def _sum_by_class(
        self, model_idx: int, routing_matrix: np.ndarray
    ) -> dict[int, np.ndarray]:
        sums = {}
        for tree in range(*self.first_tree[model_idx : model_idx + 2]):
            code = self.class_code[tree]
            sums[code] = sums.get(code, 0.0) + self.leaves_reached(tree, routing_matrix)
        return sums

    def _leaf_offsets(
        self, root: int, node: int, routing_matrix: np.ndarray
    ) -> np.ndarray:
        """Compute leaf offsets column-wise, which is faster than row traversal for small trees."""
        child = self.router.left[node]
        if child == node:
            return np.int8(node - root)
        left, right = (
            self._leaf_offsets(root, child + side, routing_matrix) for side in (0, 1)
        )
        goes_right = (
            routing_matrix[self.router.line[node]] > self.router.threshold[node]
        )
        return left + goes_right.view(np.int8) * (right - left)


def _left_child_indices(node_no: np.ndarray, is_split: np.ndarray) -> np.ndarray:
    """Return each node's left child index, or its own index for a leaf. Nodes must be sorted."""
    unique_node_nos, rank = np.unique(node_no, return_inverse=True)
    tree_base = np.cumsum(node_no == 1) * (len(unique_node_nos) + 1)
    left = np.searchsorted(
        tree_base + rank, tree_base + np.searchsorted(unique_node_nos, 2 * node_no)
    )
    if (node_no.take(left + 1, mode="clip") != 2 * node_no + 1)[is_split].any():
        raise ValueError("A split of a stored tree lacks a child")
    return np.where(is_split, left, np.arange(len(node_no)))
