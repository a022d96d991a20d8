"""Batch jobs for scoring and validating requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from classmill.operators.serving import (
    PREDICTION_COLUMNS,
    LatestVersionScorer,
    deduplicate_requests,
    validate_requests,
)
from classmill.sources.tables import overwrite_table
from classmill.sources.tracking import TrackingStore


def score_requests(
    store: TrackingStore,
    requests: DataFrame,
    features: Sequence[str],
    predictions_table: str,
) -> None:
    """Create or replace the predictions table, keeping unscored requests with the reason."""
    scored_df = LatestVersionScorer(store, features).predict(
        deduplicate_requests(requests), requests
    )
    overwrite_table(scored_df.select(*PREDICTION_COLUMNS), predictions_table)


def quarantine_invalid_requests(
    store: TrackingStore,
    requests: DataFrame,
    features: Sequence[str],
    quarantine_table: str,
) -> DataFrame:
    """Quarantine requests that fail validation against their model's signature.

    Returns all deduplicated requests, with the validation result in ``verdict``.
    """
    validated_df = validate_requests(store, deduplicate_requests(requests), features)
    overwrite_table(validated_df.where("verdict <> 'ok'"), quarantine_table)
    return validated_df
