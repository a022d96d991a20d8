"""Tests for Spark SQL versus task-local split search, and for training data partitioning."""

import numpy as np
import pyarrow as pa
import pytest

from classmill.functions.arrays import concat_blocks
from classmill.operators import blocks, growth
from classmill.operators.boosting import binned_table, fit_boosted, fit_boosted_sweep
from classmill.operators.features import Roles
from classmill.operators.settings import BoostingSettings
from tests.support import assert_same_rows

N_NODES = 60
FRONTIER = np.arange(N_NODES, 2 * N_NODES)
ROLES = Roles(("id",), "label", ("x",))


def test_tree_level_takes_one_pass_regardless_of_histogram_size(
    spark, set_limits, monkeypatch
):
    widths = []
    original_split_level = growth.split_level

    def spy_split_level(table, frontiers, side_task):
        widths.extend(len(frontier.addresses) for frontier in frontiers)
        return original_split_level(table, frontiers, side_task)

    monkeypatch.setattr(growth, "split_level", spy_split_level)
    set_limits(subtree_bytes=0, histogram_bytes=1)
    df = spark.range(400).selectExpr("id", "id AS x", "id DIV 100 % 2 AS label")
    fit = fit_boosted(df, ROLES, BoostingSettings(rounds=1, max_depth=3, subsample=1))
    assert len(widths) == 3 and widths[0] == 2
    assert fit.model.nodes.where("node_no >= 8").count() > 0


@pytest.mark.parametrize(
    ("limits", "n_passes"),
    [
        ({}, 3),
        ({"subtree_bytes": 0}, 6),
        ({"subtree_bytes": 0, "histogram_bytes": 1}, 6),
    ],
    ids=["subtrees", "narrow levels", "wide levels"],
)
def test_sweep_shares_passes_and_only_final_loss_needs_extra_pass(
    spark, set_limits, monkeypatch, limits, n_passes
):
    df = spark.range(400).selectExpr("id", "id AS x", "id DIV 100 % 2 AS label")
    param_grid = [
        BoostingSettings(eta=0.3, rounds=1, max_depth=3, gamma=0.5),
        BoostingSettings(eta=0.1, rounds=2, max_depth=2, l2=3),
    ]
    separate_fits = [fit_boosted(df, ROLES, settings) for settings in param_grid]
    passes = []
    original_map = blocks.ClusterBlocks.map

    def spy_map(self, transform, ddl):
        passes.append(transform is not iter)
        return original_map(self, transform, ddl)

    monkeypatch.setattr(blocks.ClusterBlocks, "map", spy_map)
    set_limits(**limits)
    for fit, expected in zip(
        fit_boosted_sweep(df, ROLES, param_grid), separate_fits, strict=True
    ):
        assert_same_rows(fit.model.nodes.collect(), expected.model.nodes.collect())
        assert_same_rows(fit.history, expected.history)
    assert sum(passes) == n_passes


def test_partitioning_spreads_identical_rows_and_colocates_similar_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(
        blocks, "PARTITION_BYTES", 100_000 // spark.sparkContext.defaultParallelism
    )
    df = spark.range(24_000).selectExpr(
        "id", "IF(id % 2 = 0, 7, pmod(hash(id), 200)) AS x", "id % 3 AS label"
    )

    def summarize_partition(partition):
        bins = np.concatenate([block["bins"][0] for block in partition])
        yield {"n_rows": len(bins), "n_bins": len(set(bins))}

    with binned_table(
        df, ROLES, is_train=None, thresholds=range(200), start=None
    ) as binned:
        partitions = binned.blocks.map(
            summarize_partition, "n_rows int, n_bins int"
        ).toPandas()
    assert partitions.n_rows.sum() == 24_000
    assert partitions.n_rows.max() < 2 * partitions.n_rows.mean()
    assert partitions.n_bins.sum() < 200 + len(partitions)
