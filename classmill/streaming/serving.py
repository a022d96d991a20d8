"""Score streaming requests with the latest version of their model at processing time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from classmill.functions.metrics import percent
from classmill.operators.lookups import LookupTable
from classmill.operators.serving import PREDICTION_COLUMNS, LatestVersionScorer
from classmill.sources.tables import append_batch
from classmill.sources.tracking import TrackingStore
from classmill.sources.upserts import KeyedTable
from classmill.streaming.copies import deduplicate_stream

DAILY_KEY = ("registered_name", "request_date")
DAILY_COUNTS = {
    "n_requests": "true",
    "n_late": "received_at > requested_at + INTERVAL 24 HOURS",
    "n_scored": "prediction IS NOT NULL",
    "n_judged": "prediction IS NOT NULL AND confirmed_species IS NOT NULL",
    "n_right": "prediction = confirmed_species",
}


class _ReloadingScorer:
    """Caches the latest models and reloads them when a new version is registered."""

    def __init__(self, store: TrackingStore, features: Sequence[str]):
        self._store, self._features = store, features
        self._n_versions: int | None = None
        self._scorer: LatestVersionScorer | None = None

    def predict(self, requests_df: DataFrame) -> DataFrame:
        n_versions = self._store.read("model_versions").count()
        if n_versions != self._n_versions:
            self._scorer = LatestVersionScorer(self._store, self._features)
            self._n_versions = n_versions
        return self._scorer.predict(requests_df)


def score_requests(
    requests_df: DataFrame,
    store: TrackingStore,
    features: Sequence[str],
    predictions_table: str,
) -> DataStreamWriter:
    """Append exactly one prediction per request, tagged with the model version."""
    scorer = _ReloadingScorer(store, features)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(
            scorer.predict(batch_df).select(*PREDICTION_COLUMNS),
            predictions_table,
            batch_id,
        )

    return deduplicate_stream(requests_df, "request_id").writeStream.foreachBatch(
        write_batch
    )


def daily_accuracy_table(name: str) -> KeyedTable:
    """Return the sink table for :func:`track_daily_accuracy`."""
    return KeyedTable(name, DAILY_KEY)


def track_daily_accuracy(
    requests_df: DataFrame,
    store: TrackingStore,
    features: Sequence[str],
    table: KeyedTable,
) -> DataStreamWriter:
    """Upsert counts and accuracy per model and day. Late requests update their event date."""
    scorer = _ReloadingScorer(store, features)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_counts_df = (
            scorer.predict(batch_df)
            .groupBy("registered_name", F.expr("date(requested_at) AS request_date"))
            .agg(
                *(
                    F.expr(f"count_if({condition}) AS {name}")
                    for name, condition in DAILY_COUNTS.items()
                )
            )
        )
        if batch_id > 0:
            # Add to the totals as of the previous batch so that retries are idempotent.
            batch_lookup = LookupTable(daily_counts_df, DAILY_KEY)
            previous_df = batch_lookup.attach(
                table.read(batch_df.sparkSession, batch_id - 1), "left_semi"
            )
            grouped = batch_lookup.frame.unionByName(
                previous_df.drop("accuracy")
            ).groupBy(*DAILY_KEY)
            daily_counts_df = grouped.agg(
                *(F.sum(name).alias(name) for name in DAILY_COUNTS)
            )
        table.upsert(
            daily_counts_df.withColumn(
                "accuracy", percent(F.col("n_right"), F.col("n_judged"))
            ),
            batch_id,
        )

    valid_df = requests_df.where("registered_name IS NOT NULL")
    return deduplicate_stream(valid_df, "request_id").writeStream.foreachBatch(
        write_batch
    )
