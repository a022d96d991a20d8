"""Scoring and validating requests against registered models.

Except for :func:`deduplicate_requests`, everything here expects deduplicated requests.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classmill.functions.columns import numeric_feature
from classmill.functions.signatures import parse_signature_inputs
from classmill.operators.lookups import LookupTable, greatest_as_of, join_lookup
from classmill.operators.model_sets import ModelSet
from classmill.operators.ordering import top_per_group, with_running_aggregates
from classmill.operators.registry import latest_runs, latest_versions
from classmill.operators.stored_models import stored_runs
from classmill.session import run_concurrently
from classmill.sources.tracking import TrackingStore

PREDICTION_COLUMNS = (
    "request_id",
    "model_version",
    "outcome",
    "prediction",
    "confidence",
)

_OUTCOME = """
    CASE WHEN model_version IS NULL THEN 'unknown_model'
         WHEN classes IS NULL THEN 'no_stored_model'
         WHEN prediction IS NULL THEN 'missing_input'
         ELSE 'scored' END
"""


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Drop duplicates caused by redelivery from a batch of requests."""
    # Duplicates match in every column. Including the string columns in the key lets Spark use
    # hash aggregation instead of sort aggregation.
    string_cols = [name for name, dtype in requests.dtypes if dtype == "string"]
    return requests.dropDuplicates(["request_id", *string_cols])


class LatestVersionScorer:
    """Scores requests with their model's latest version as of when the scorer was created."""

    def __init__(self, store: TrackingStore, features: Sequence[str]):
        latest = latest_versions(store.read("model_versions"))
        self._models = ModelSet.of_versions(store, latest, features)

    def predict(
        self, requests: DataFrame, raw_requests: DataFrame | None = None
    ) -> DataFrame:
        """Add the ``model_version`` and ``run_id`` used, the prediction, and its ``outcome``.

        If given, ``raw_requests`` (before deduplication) is used to detect skewed model keys.
        """
        scored = self._models.predict(requests, F.col("registered_name"), raw_requests)
        return scored.withColumn("outcome", F.expr(_OUTCOME))


def predict_as_of(
    store: TrackingStore, requests: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Score each request with the highest model version registered as of the request time."""
    versions = store.read("model_versions")
    resolve_versions = partial(
        greatest_as_of,
        requests,
        versions.withColumn("version", F.struct("model_version", "run_id")),
        key="registered_name",
        row_time="requested_at",
        event_time="registered_at",
        value="version",
    )
    versioned, models = run_concurrently(
        store.spark,
        [resolve_versions, partial(ModelSet.of_runs, store, versions, features)],
    )
    scored = models.predict(
        versioned.select("*", "version.*").drop("version"), F.col("run_id")
    )
    return scored.withColumn("outcome", F.expr(_OUTCOME))


def compare_latest_versions(
    store: TrackingStore, requests: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compare each model's two latest loadable versions on the labelled requests both can score."""
    loadable = join_lookup(
        store.read("model_versions"),
        stored_runs(store).select("run_id"),
        ["run_id"],
        "left_semi",
    )
    pairs = LookupTable(
        top_per_group(loadable, ["registered_name"], [F.desc("model_version")], 2)
        .groupBy("registered_name")
        .agg(
            F.expr("max(model_version) AS new_version"),
            F.expr("min(model_version) AS old_version"),
            F.expr("max_by(run_id, model_version) AS new_run"),
            F.expr("min_by(run_id, model_version) AS old_run"),
        )
        .where("new_version > old_version"),
        ["registered_name"],
    )
    scorer = ModelSet.of_runs(
        store,
        pairs.frame.selectExpr("explode(array(new_run, old_run)) AS run_id"),
        features,
    )
    df = pairs.attach(requests.where("confirmed_species IS NOT NULL"), "inner")
    for prefix in ("new", "old"):
        scored = scorer.predict(df, F.col(f"{prefix}_run"))
        df = scored.select(
            *df.columns, F.col("prediction").alias(f"{prefix}_prediction")
        )

    conditions = {
        "n": "true",
        "n_disagree": "new_prediction <> old_prediction",
        "new_right": "new_prediction = confirmed_species",
        "old_right": "old_prediction = confirmed_species",
    }
    counts = (
        df.where("new_prediction IS NOT NULL AND old_prediction IS NOT NULL")
        .groupBy("registered_name")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in conditions.items()
            )
        )
    )
    return (
        pairs.frame.select("registered_name", "new_version", "old_version")
        .join(counts, "registered_name", "left")
        .fillna(0, list(conditions))
    )


def validate_requests(
    store: TrackingStore, requests: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Validate requests against the latest version's signature.

    Adds a ``verdict`` and the first invalid input as ``bad_input``.
    """
    signatures = latest_runs(
        store, parse_signature_inputs("signature").alias("inputs")
    ).drop("run_id")
    unknown = F.get(F.array_except("inputs", F.lit(list(features))), 0)
    missing = F.array(
        *(F.when(numeric_feature(name).isNull(), name) for name in features)
    )
    joined = join_lookup(
        requests, signatures.withColumn("unknown", unknown), ["registered_name"]
    )
    return joined.withColumn(
        "missing", F.get(F.array_intersect("inputs", missing), 0)
    ).selectExpr(
        *requests.columns,
        """CASE WHEN model_version IS NULL THEN 'unknown_model'
                WHEN inputs IS NULL THEN 'no_signature'
                WHEN `unknown` IS NOT NULL THEN 'unknown_input'
                WHEN missing IS NOT NULL THEN 'missing_input'
                ELSE 'ok' END AS verdict""",
        "coalesce(`unknown`, missing) AS bad_input",
    )


def find_unseen_labels(store: TrackingStore, requests: DataFrame) -> DataFrame:
    """Return confirmed labels missing from the latest model version's classes, with their share."""
    classes = (
        latest_runs(store, "classes").select("registered_name", "classes").dropna()
    )
    labelled = join_lookup(
        requests.where("confirmed_species IS NOT NULL"),
        classes,
        ["registered_name"],
        "inner",
    )
    # Group known labels into one null-label row per model, used only to compute the model's total.
    unseen_label = F.expr(
        "IF(array_contains(classes, confirmed_species), NULL, confirmed_species) AS label"
    )
    counts = labelled.groupBy("registered_name", unseen_label).agg(
        F.expr("count(1) AS n"), F.expr("date(min(requested_at)) AS first_requested_on")
    )
    return (
        with_running_aggregates(
            counts, ["registered_name"], ["label"], totals={"total": F.col("n")}
        )
        .where("label IS NOT NULL")
        .selectExpr(
            "registered_name", "label", "n", "n / total AS share", "first_requested_on"
        )
    )
