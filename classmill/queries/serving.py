"""Queries that score and validate requests sent to registered models."""

from pyspark.sql import DataFrame, SparkSession

from classmill.operators import serving
from classmill.plans.serving import score_requests, quarantine_invalid_requests
from classmill.queries.flora import history, requests
from classmill.sources.schemas import MEASUREMENTS
from classmill.sources.scratch import create_scratch_schema
from classmill.sources.tables import read_folder_table, read_table


def batch_scoring_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score each request with its model's latest version, then write and return the predictions."""
    predictions_table = f"{create_scratch_schema(spark)}.predictions"
    raw_df = read_folder_table(spark, folder, "scoring_requests")
    score_requests(history(spark, folder), raw_df, MEASUREMENTS, predictions_table)
    return read_table(spark, predictions_table)


def score_requests_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Score historical requests with the model version that was active at request time."""
    scored_df = serving.predict_as_of(
        history(spark, folder), requests(spark, folder), MEASUREMENTS
    )
    return scored_df.select(*serving.PREDICTION_COLUMNS)


def validate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each request against its model's input signature and quarantine failures."""
    quarantine_table = f"{create_scratch_schema(spark)}.quarantine"
    raw_df = read_folder_table(spark, folder, "scoring_requests")
    validated_df = quarantine_invalid_requests(
        history(spark, folder), raw_df, MEASUREMENTS, quarantine_table
    )
    return validated_df.select("request_id", "verdict", "bad_input")


def unseen_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Find confirmed labels that a model's latest version cannot encode, a signal to retrain."""
    return serving.find_unseen_labels(history(spark, folder), requests(spark, folder))


def champion_challenger(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each model's two latest stored versions on the same labelled requests."""
    return serving.compare_latest_versions(
        history(spark, folder), requests(spark, folder), MEASUREMENTS
    )
