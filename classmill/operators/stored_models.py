"""Finding and loading models from the tracking store."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.operators.models import BoostedModel, Coefficient, LogitModel, Model
from classmill.operators.partitioning import union_all
from classmill.sources.tracking import TrackingStore

MODEL_TABLES = {
    BoostedModel.model_type: "tree_nodes",
    LogitModel.model_type: "logit_coefficients",
}
MAX_LISTED_RUNS = 200


class StoredRun(NamedTuple):
    """A run whose model can be reloaded."""

    run_id: str
    model_type: str
    classes: Sequence[str]


def run_filter(candidates: DataFrame) -> Column:
    """Build a pushdown predicate on the candidates' run ids, so scans can skip other runs' models.

    Matches all rows above ``MAX_LISTED_RUNS`` ids, as that many would span nearly every file.
    """
    run_ids = candidates.select("run_id").distinct().take(MAX_LISTED_RUNS + 1)
    if len(run_ids) > MAX_LISTED_RUNS:
        return F.lit(True)
    return F.col("run_id").isin([run_id for (run_id,) in run_ids if run_id is not None])


def stored_runs(
    store: TrackingStore,
    model_type: str | None = None,
    predicate: Column | str = "true",
) -> DataFrame:
    """Return runs that have classes and a stored model, with its row count as ``model_size``.

    ``predicate`` is a filter on ``run_id``, such as one built by :func:`run_filter`.
    """
    model_dfs = [
        store.read(table)
        .where(predicate)
        .select("run_id", F.lit(type_name).alias("model_type"))
        for type_name, table in MODEL_TABLES.items()
        if model_type in (None, type_name)
    ]
    runs = store.read("training_runs").where("classes IS NOT NULL")
    keys = ["run_id", "model_type"]
    return runs.join(
        union_all(model_dfs).groupBy(keys).agg(F.expr("count(1) AS model_size")), keys
    )


def latest_stored_run(
    store: TrackingStore, registered_name: str, model_type: str
) -> StoredRun | None:
    """Return the run of the highest version that has a stored model of this type, or None."""
    versions = store.read("model_versions").where(
        F.col("registered_name") == registered_name
    )
    max_versions = versions.groupBy("run_id").agg(
        F.expr("max(model_version) AS model_version")
    )
    loadable = max_versions.join(
        stored_runs(store, model_type, run_filter(versions)), "run_id"
    )
    row = loadable.orderBy(F.desc("model_version")).select(*StoredRun._fields).first()
    return StoredRun(*row) if row else None


def load_model(store: TrackingStore, run: StoredRun, features: Sequence[str]) -> Model:
    """Load a run's model for scoring DataFrames with the given feature columns."""
    df = store.read(MODEL_TABLES[run.model_type]).where(F.col("run_id") == run.run_id)
    if run.model_type == BoostedModel.model_type:
        return BoostedModel(tuple(features), tuple(run.classes), df.drop("run_id"))
    return LogitModel.from_coefficients(
        run.classes, df.select(*Coefficient._fields).collect()
    )
