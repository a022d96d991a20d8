"""Helpers for the plant classification project's main model, input tables and scratch stores."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from classmill.operators.features import Roles
from classmill.operators.models import Model
from classmill.operators.partitioning import ensure_parallelism
from classmill.operators.serving import deduplicate_requests
from classmill.operators.stored_models import StoredRun, latest_stored_run, load_model
from classmill.plans.experiments import Experiment, find_experiment
from classmill.plans.recording import Execution
from classmill.sources.schemas import MEASUREMENTS
from classmill.sources.scratch import create_scratch_schema
from classmill.sources.tables import read_folder_table
from classmill.sources.tracking import TrackingStore

MAIN_EXPERIMENT = Experiment("/flora/species", "prod", "flora", "species_model")
SPECIMEN_ROLES = Roles(("specimen_id",), "species", MEASUREMENTS)
REQUEST_ROLES = Roles(("request_id",), "confirmed_species", MEASUREMENTS)

# Candidate thresholds for fits that must not depend on the table's quantiles: 0.25 to 12 cm.
QUARTER_CENTIMETRES = tuple(step / 4 for step in range(1, 49))


def specimens(spark: SparkSession, folder: str) -> DataFrame:
    """Read the main training table."""
    return read_folder_table(spark, folder, "specimens")


def read_specimens_for_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Read the main training table, partitioned so even a single file is scored on all cores."""
    return ensure_parallelism(specimens(spark, folder))


def leaf_scans(spark: SparkSession, folder: str) -> tuple[DataFrame, Roles]:
    """Read the wide training table, treating all columns except the key and label as features."""
    scans = read_folder_table(spark, folder, "leaf_scans")
    return scans, Roles.from_schema(scans, ["scan_id"], "cultivar")


def requests(spark: SparkSession, folder: str) -> DataFrame:
    """Read and deduplicate the scoring requests."""
    return deduplicate_requests(read_folder_table(spark, folder, "scoring_requests"))


def holdout_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw predictions of previous runs on their labelled holdout rows."""
    return read_folder_table(spark, folder, "holdout_scores")


def history(spark: SparkSession, folder: str) -> TrackingStore:
    """Return a read-only tracking store over the folder's runs and registry."""
    return TrackingStore(spark, history=folder)


def create_scratch_store(spark: SparkSession, folder: str) -> TrackingStore:
    """Create a store over the folder's runs and registry that writes to a scratch schema."""
    return TrackingStore(spark, create_scratch_schema(spark), folder)


def load_main_experiment(
    store: TrackingStore, monitoring_mode: str
) -> Experiment | None:
    """Load the main experiment, redirecting its baseline table to the store's scratch schema."""
    experiment = find_experiment(store, MAIN_EXPERIMENT.experiment_name)
    if experiment is None:
        return None
    return replace(
        experiment,
        baseline_table=f"{store.schema}.baseline",
        monitoring_mode=monitoring_mode,
    )


def trial(spark: SparkSession) -> Execution:
    """Create an execution of the main experiment in an empty scratch store."""
    return Execution(
        TrackingStore(spark, create_scratch_schema(spark)), MAIN_EXPERIMENT
    )


def load_main_model(
    spark: SparkSession, folder: str, model_type: str
) -> tuple[StoredRun, Model] | tuple[None, None]:
    """Return the run and model for the main model's latest loadable version of the given type."""
    store = history(spark, folder)
    run = latest_stored_run(store, MAIN_EXPERIMENT.registered_name, model_type)
    return (run, load_model(store, run, MEASUREMENTS)) if run else (None, None)
