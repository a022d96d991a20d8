"""Check that retraining all served models together matches training each one separately."""

import json
import random

import pytest
from pyspark.sql import functions as F

from classmill.operators.boosting import fit_boosted
from classmill.operators.sampling import split
from classmill.operators.settings import BoostingSettings
from classmill.plans.retraining import retrain_served_models
from classmill.queries import flora
from classmill.queries.flora import QUARTER_CENTIMETRES, REQUEST_ROLES
from classmill.sources.schemas import MEASUREMENTS, SCHEMAS
from tests.odd_tables import write_folder
from tests.support import assert_same_rows
from tests.typed_rows import request, run, stump, version

EXPECTED_SETTINGS = {
    "large": BoostingSettings(eta=0.5, max_depth=2, gamma=0, rounds=2, patience=None),
    "small": BoostingSettings(rounds=1, patience=None),
}


@pytest.fixture
def folder(spark, tmp_path):
    rng = random.Random(5)
    labels = {
        "large": 40 * "abc",
        "small": 15 * "xY",
        "one class": "aaa",
        "purged": "ab",
    }
    model_labels = [
        (name, label) for name, values in labels.items() for label in [*values, None]
    ]
    requests = [
        request(
            index,
            name,
            label,
            (ord(label or "a") % 4 + rng.random() * 2, None, 1.0, 1.0),
        )
        for index, (name, label) in enumerate(model_labels)
    ]
    served_models = zip(labels, ["tuned", "plain", "plain", "purged"])
    tables = {
        "training_runs": [
            run("tuned", params={"eta": "5e-1", "max_depth": "2.0", "gamma": "0"}),
            run("plain", params={"eta": "NA"}),
            run("purged"),
        ],
        "tree_nodes": stump("tuned") + stump("tuned", round_no=2) + stump("plain"),
        "model_versions": [version(4, run_id, name) for name, run_id in served_models],
        "scoring_requests": requests + requests[:5],
    }
    return write_folder(tmp_path, dict.fromkeys(SCHEMAS, []) | tables)


def test_retraining_is_idempotent_and_matches_individual_fits(
    spark, folder, set_limits
):
    set_limits(task_rows=50)
    store = flora.create_scratch_store(spark, folder)
    requests = flora.requests(spark, folder)
    baselines = f"{store.schema}.baselines"
    for _ in range(2):
        retrain_served_models(
            store, requests, REQUEST_ROLES, QUARTER_CENTIMETRES, baselines, "nightly"
        )

    new_versions = store.read("model_versions").where("model_version > 4")
    run_metrics = store.read("training_runs").join(store.read("run_metrics"), "run_id")
    runs = {
        row.registered_name: row
        for row in new_versions.join(run_metrics, "run_id").collect()
    }
    assert new_versions.count() == 2 and runs.keys() == EXPECTED_SETTINGS.keys()
    for name, settings in EXPECTED_SETTINGS.items():
        labelled_df = requests.where(
            (F.col("registered_name") == name) & REQUEST_ROLES.is_labelled
        )
        df = split(labelled_df, REQUEST_ROLES.key)
        expected = fit_boosted(
            df, REQUEST_ROLES, settings, F.col("is_train"), QUARTER_CENTIMETRES
        )
        nodes = (
            store.read("tree_nodes")
            .where(F.col("run_id") == runs[name].run_id)
            .drop("run_id")
        )
        assert_same_rows(nodes.collect(), expected.model.nodes.collect())
        assert runs[name].metric_value == pytest.approx(expected.best.holdout_accuracy)
        assert json.loads(runs[name].signature) == json.loads(
            expected.model.signature()
        )
        assert (runs[name].model_version, expected.model.features) == (5, MEASUREMENTS)
    row_counts = spark.table(baselines).groupBy("registered_name").count()
    assert dict(row_counts.collect()) == {"large": 30, "small": 8}


@pytest.mark.parametrize(
    "limits", [{}, {"broadcast_bytes": 0}], ids=["few names", "many names"]
)
def test_holdout_scores_are_unchanged_when_trees_exceed_node_limit(
    spark, folder, set_limits, limits
):
    store = flora.create_scratch_store(spark, folder)
    requests = flora.requests(spark, folder)

    def retrain_and_collect_baselines(table):
        retrain_served_models(
            store, requests, REQUEST_ROLES, QUARTER_CENTIMETRES, table, "nightly"
        )
        return spark.table(table).collect()

    expected = retrain_and_collect_baselines(f"{store.schema}.whole")
    set_limits(
        model_nodes=store.read_batch("tree_nodes", "nightly").count() - 1, **limits
    )
    assert len(expected) == 38
    assert_same_rows(
        retrain_and_collect_baselines(f"{store.schema}.shuffled"), expected
    )
