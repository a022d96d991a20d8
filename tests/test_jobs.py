"""Test batch job outputs and how the jobs handle interruptions and reruns."""

import json
import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from classmill.operators.features import Roles
from classmill.operators.labels import TooFewClasses
from classmill.operators.runs import best_runs
from classmill.operators.settings import BoostingSettings
from classmill.plans.experiments import Experiment
from classmill.sources.tables import (
    ColumnMismatch,
    append_batch,
    literal_frame,
    overwrite_table,
)

ROLES = Roles(("id",), "kind", ("x", "weight"))
FAST_SETTINGS = (
    BoostingSettings(eta=0.1, rounds=1),
    BoostingSettings(eta=0.2, rounds=1),
)


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


@pytest.fixture
def experiment(schema):
    return Experiment(
        "/trial", *schema.split("."), "plant-model", "baseline", "Enabled"
    )


@pytest.fixture
def table(spark, schema):
    """Create a table with three classes perfectly separable by x and a few unlabelled rows."""
    df = spark.range(200).selectExpr(
        "id",
        "double(id % 3) AS x",
        "IF(id % 11 = 0, NULL, id % 7) AS weight",
        "IF(id % 25 = 0, NULL, array('a b', 'c.d', 'é')[int(id % 3)]) AS kind",
    )
    overwrite_table(df, f"{schema}.plants")
    return f"{schema}.plants"


@pytest.mark.parametrize(("ascending", "winner"), [(False, "r2"), (True, "r1")])
def test_best_runs_ignores_missing_metrics_and_breaks_ties_by_lowest_id(
    spark, ascending, winner
):
    scores_by_run = {"r1": 90.0, "r3": 95.0, "r2": 95.0, "r4": None, "r5": math.nan}
    runs_df = literal_frame(spark, scores_by_run.items(), "run_id string, score double")
    best_df = best_runs(
        runs_df.withColumn("experiment_id", F.lit(1)), "score", ascending
    )
    assert best_df.select("run_id", "n_competing").collect() == [(winner, 3)]
