"""Test scoring with stored trees against a brute-force traversal of every tree for every row."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from classmill.functions.forests import MIN_COLUMNWISE_ROWS, Forest
from tests import brute_force

FEATURES = ["a", "b"]
SCHEMA = pa.schema(
    {
        "run_id": pa.string(),
        "round_no": pa.int32(),
        "class_code": pa.int32(),
        "node_no": pa.int64(),
        "feature": pa.string(),
        "threshold": pa.float64(),
        "missing_left": pa.bool_(),
        "leaf_value": pa.float64(),
    }
)


def make_forest(nodes_by_run: dict[str, list[tuple]]) -> Forest:
    rows = [
        dict(zip(SCHEMA.names, (run_id, *node)))
        for run_id, nodes in nodes_by_run.items()
        for node in nodes
    ]
    return Forest.from_nodes(pa.Table.from_pylist(rows[::-1], SCHEMA), FEATURES)


def random_tree(
    rng: np.random.Generator, split_probability: float, node_no: int = 1
) -> list[tuple]:
    if node_no >= 2**8 or rng.random() > split_probability:
        return [(node_no, None, None, None, rng.normal())]
    split_node = (
        node_no,
        FEATURES[rng.integers(2)],
        float(rng.integers(4)),
        rng.random() < 0.5,
        None,
    )
    return [
        split_node,
        *(
            node
            for child_offset in (0, 1)
            for node in random_tree(rng, split_probability, 2 * node_no + child_offset)
        ),
    ]


@settings(max_examples=25, deadline=None, database=None)
@given(
    st.integers(0, 2**32),
    st.floats(0, 0.95),
    st.sampled_from([1, 40, 4 * MIN_COLUMNWISE_ROWS]),
)
def test_margins_match_brute_force_for_each_run(seed, split_probability, n_rows):
    rng = np.random.default_rng(seed)
    n_classes = {"busy": 2, "quiet": 3, "treeless": 2}
    nodes_by_run = {
        run_id: [
            (round_no, class_code, *node)
            for round_no in (1, 2)
            for class_code in range(n_classes[run_id])
            for node in random_tree(rng, split_probability)
        ]
        for run_id in ("busy", "quiet")
    }
    run_ids = rng.choice(list(n_classes), n_rows, p=[0.8, 0.1, 0.1])
    feature_values = rng.choice([math.nan, -1, 0, 1, 2, 2.5, 9], (n_rows, 2))
    base_margins = pa.array([n_classes[run_id] * [1.0] for run_id in run_ids])
    margins = make_forest(nodes_by_run).add_leaves(
        pa.array(run_ids), feature_values.T, base_margins
    )

    for run_id in set(run_ids):
        leaf_sums = brute_force.tree_margins(
            nodes_by_run.get(run_id, []),
            feature_values[run_ids == run_id],
            FEATURES,
            n_classes[run_id],
        )
        np.testing.assert_allclose(
            margins.filter(run_ids == run_id).to_pylist(), 1 + leaf_sums, atol=1e-12
        )


def test_traversal_reaches_leaf_at_max_depth():
    nodes = [(1, 0, 2**depth, "a", 1.0, True, None) for depth in range(62)]
    nodes += [(1, 0, 2**depth + 1, None, None, None, 0.0) for depth in range(1, 63)]
    nodes.append((1, 0, 2**62, None, None, None, 7.0))
    margins = make_forest({"r": nodes}).add_leaves(
        pa.array(["r"]), np.zeros((2, 1)), pa.array([[0.0]])
    )
    assert margins.to_pylist() == [[7.0]]


def test_rejects_trees_with_missing_child_or_unknown_feature():
    leaves = [(1, 0, node_no, None, None, None, 0.0) for node_no in (2, 3)]
    with pytest.raises(ValueError, match="lacks a child"):
        make_forest({"r": [(1, 0, 1, "a", 1.0, True, None), leaves[0]]})
    with pytest.raises(ValueError, match="not among"):
        make_forest({"r": [(1, 0, 1, "c", 1.0, True, None), *leaves]})
