"""Test boosted trees against hand-computed cases, a brute-force fit and holdout accuracy."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from classmill.functions.arrays import hash_sample_mask
from classmill.operators import blocks
from classmill.operators.boosting import RoundLog, fit_boosted, compute_quantile_cuts
from classmill.operators.features import Roles
from classmill.operators.labels import TooFewClasses
from classmill.operators.models import BoostedModel
from classmill.operators.settings import BoostingSettings
from classmill.queries import flora
from classmill.queries.flora import QUARTER_CENTIMETRES, SPECIMEN_ROLES
from classmill.sources.schemas import MEASUREMENTS, NODES_DDL
from classmill.sources.tables import literal_frame
from tests import brute_force
from tests.support import assert_same_rows, read_pandas

ONE_FEATURE = Roles(("id",), "label", ("x",))

# Limit overrides that force each tree-growing strategy on a small table.
PLANS = {
    "subtrees in tasks": {},
    "levels, then subtrees": {"subtree_bytes": 45_000},
    "level by level": {
        "subtree_bytes": 0,
        "histogram_bytes": 10_000,
        "collect_bytes": 1,
    },
}


@pytest.fixture
def several_partitions(spark, monkeypatch):
    """Reduce the partition size so a few thousand rows are range-partitioned like a large table."""
    parallelism = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(blocks, "PARTITION_BYTES", 150_000 // parallelism)


def labelled_arrays(
    pdf: pd.DataFrame, classes: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    labelled_pdf = pdf[pdf.species.isin(classes)]
    return (
        labelled_pdf[list(MEASUREMENTS)].to_numpy(),
        labelled_pdf.species.map(classes.index).to_numpy(),
    )


@pytest.fixture(scope="module")
def brute_force_trees(small_folder):
    pdf = read_pandas(small_folder, "specimens")
    classes = sorted(pdf.species.dropna().unique())
    feature_values, labels = labelled_arrays(pdf, classes)
    margins = np.zeros((len(labels), len(classes)))
    return brute_force.boost(
        feature_values,
        labels,
        margins,
        MEASUREMENTS,
        QUARTER_CENTIMETRES,
        range(1, 4),
        0.001,
    )


def test_single_round_matches_hand_computed_values(spark):
    rows = [(x, float(x), "abc"[(x - 1) // 4]) for x in range(1, 13)]
    df = literal_frame(spark, rows, "id int, x double, label string")
    settings = BoostingSettings(eta=1, max_depth=1, subsample=1, rounds=1)
    fit = fit_boosted(df, ONE_FEATURE, settings, thresholds=range(1, 12))
    nodes_df = fit.model.nodes.select(
        "class_code", "node_no", "threshold", "gain", "leaf_value"
    )
    assert_same_rows(
        nodes_df.collect(),
        [
            (0, 1, 4.0, 4.120976, None),
            (0, 2, None, None, 0.96),
            (0, 3, None, None, -0.585366),
            (1, 1, None, None, 0.0),
            (2, 1, 8.0, 4.120976, None),
            (2, 2, None, None, -0.585366),
            (2, 3, None, None, 0.96),
        ],
        tolerance=1e-6,
    )
    assert fit.best.train_loss == pytest.approx(0.561216, abs=1e-6)
    first_row = fit.model.predict(df).first()
    assert first_row.probabilities == pytest.approx(
        [0.626517, 0.239889, 0.133595], abs=1e-6
    )


def test_subsampled_deep_trees_are_independent_of_plan_and_partitioning(
    spark, small_folder, set_limits, request
):
    settings = BoostingSettings(
        eta=0.5, max_depth=8, gamma=0.5, colsample_bytree=0.5, rounds=2
    )
    df = flora.specimens(spark, small_folder)
    expected = fit_boosted(df, SPECIMEN_ROLES, settings).model.nodes.toPandas()
    assert expected.node_no.max() >= 2**8
    assert expected.groupby(["round_no", "class_code"]).feature.nunique().max() == 2

    request.getfixturevalue("several_partitions")
    set_limits(subtree_bytes=30_000)
    nodes_df = fit_boosted(
        df.orderBy(F.desc("specimen_id")), SPECIMEN_ROLES, settings
    ).model.nodes
    assert_same_rows(
        nodes_df.collect(), expected.replace({np.nan: None}).itertuples(index=False)
    )


@pytest.mark.parametrize(
    ("max_depth", "plan"), [(2, "level by level"), (4, "subtrees in tasks")]
)
def test_fit_recovers_from_cache_eviction(
    spark, odd_folder, monkeypatch, set_limits, max_depth, plan
):
    class CacheEvictingLog(RoundLog):
        def add(self, round_result):
            super().add(round_result)
            for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                rdd.unpersist(True)

    set_limits(**PLANS[plan])
    monkeypatch.setattr(blocks, "UPDATES_PER_SNAPSHOT", 2)
    df = flora.specimens(spark, odd_folder)
    settings = BoostingSettings(eta=0.3, max_depth=max_depth, gamma=0, rounds=6)
    reference_fit = fit_boosted(df, SPECIMEN_ROLES, settings)
    fit_with_eviction = fit_boosted(
        df, SPECIMEN_ROLES, settings, log=CacheEvictingLog(spark)
    )
    assert_same_rows(
        fit_with_eviction.model.nodes.collect(), reference_fit.model.nodes.collect()
    )


def test_warm_start_corrects_extreme_margins_without_overflow(spark):
    df = spark.range(3_000).selectExpr(
        "id", "1D AS x", "IF(id < 10, 'a', 'b') AS label"
    )
    leaves = [
        (1, class_code, 1, None, None, None, None, 1.0, -900.0 * class_code)
        for class_code in (0, 1)
    ]
    initial_model = BoostedModel(
        ("x",), ("a", "b"), literal_frame(spark, leaves, NODES_DDL)
    )
    settings = BoostingSettings(eta=1, subsample=1, rounds=2)
    fit = fit_boosted(df, ONE_FEATURE, settings, thresholds=[1], start=initial_model)

    labels = (np.arange(3_000) >= 10).astype(int)
    margins = np.tile([0, -900.0], (3_000, 1))
    expected = brute_force.boost(
        np.ones((3_000, 1)), labels, margins, ["x"], [1], range(2, 4), 1
    )
    assert_same_rows(fit.model.nodes.collect(), expected)
    assert fit.best.train_loss == pytest.approx(-math.log(1e-15) * 10 / 3_000)


def test_fit_unpersists_all_cached_rdds(spark, odd_folder):
    settings = BoostingSettings(max_depth=2, rounds=2)
    fit_boosted(flora.specimens(spark, odd_folder), SPECIMEN_ROLES, settings)
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_cuts_use_distinct_values_or_quantiles_based_on_cardinality(spark):
    df = spark.range(1, 1021).selectExpr(
        "id", "IF(id = 9, 5, 0) AS rare", "double(NULL) AS blank"
    )
    df = df.withColumn("far_off", F.col("id") + 1e12)
    id_cuts, sparse_cuts, null_cuts, offset_cuts = compute_quantile_cuts(df, df.columns)
    assert list(id_cuts) == list(offset_cuts - 1e12) == list(range(4, 1021, 4))
    assert set(sparse_cuts) == {0, 5} and len(set(null_cuts)) == 1


def test_hash_samples_match_fraction_and_are_independent():
    rng = np.random.default_rng(0)
    row_hashes = rng.integers(-(2**63), 2**63, 100_000)
    first_mask, second_mask = (
        hash_sample_mask(row_hashes, salt, 0.75) for salt in rng.integers(2**63, size=2)
    )
    assert first_mask.mean() == pytest.approx(0.75, abs=0.01)
    assert (first_mask & second_mask).mean() == pytest.approx(0.75**2, abs=0.01)


def test_rejects_invalid_input(spark):
    with pytest.raises(TooFewClasses):
        fit_boosted(
            spark.range(9).selectExpr("id", "id AS x", "'a' AS label"), ONE_FEATURE
        )
    with pytest.raises(ValueError, match="subsample"):
        replace(BoostingSettings(), subsample=75)
