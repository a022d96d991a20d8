"""Experiments, which define the names a training job uses to log, register and monitor models."""

import hashlib
import uuid
from dataclasses import astuple, dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classmill.functions.columns import quoted
from classmill.sources.schemas import SCHEMAS
from classmill.sources.tables import literal_frame
from classmill.sources.tracking import TrackingStore

MONITORING_ENABLED = "enabled"


@dataclass(frozen=True)
class Experiment:
    """The parameters of a training job, as stored in the ``experiments`` table.

    Attributes:
        baseline_table: used as is if qualified, otherwise resolved in the experiment's schema.
        monitoring_mode: if ``enabled`` (case-insensitive), each promotion appends a baseline.
    """

    experiment_name: str
    catalog_name: str
    schema_name: str
    model_name: str
    baseline_table: str = "baseline_table"
    monitoring_mode: str | None = MONITORING_ENABLED

    @property
    def registered_name(self) -> str:
        """The fully qualified name under which model versions are registered."""
        return f"{self.catalog_name}.{self.schema_name}.{self.model_name}"

    @property
    def qualified_baseline_table(self) -> str:
        """The table to which baselines are appended."""
        if "." in self.baseline_table:
            return self.baseline_table
        return ".".join(
            map(quoted, (self.catalog_name, self.schema_name, self.baseline_table))
        )

    @property
    def is_monitored(self) -> bool:
        """Whether promotions append a baseline."""
        return (self.monitoring_mode or "").lower() == MONITORING_ENABLED


def new_execution_id() -> str:
    """Generate a job execution id. Reuse the id to restart an interrupted execution."""
    return uuid.uuid4().hex


def find_experiment(store: TrackingStore, name: str) -> Experiment | None:
    """Return the stored experiment with the given name, or None if it does not exist."""
    row = (
        _read_experiment_rows(store, name)
        .select(*(field.name for field in fields(Experiment)))
        .first()
    )
    return Experiment(*row) if row else None


def open_experiment(store: TrackingStore, experiment: Experiment) -> int:
    """Get or create the experiment and return its id. New ids are a hash of the name."""
    row = (
        _read_experiment_rows(store, experiment.experiment_name)
        .select("experiment_id")
        .first()
    )
    if row:
        return row.experiment_id
    digest = hashlib.sha256(experiment.experiment_name.encode()).hexdigest()[:15]
    experiment_df = literal_frame(
        store.spark, [(int(digest, 16), *astuple(experiment))], SCHEMAS["experiments"]
    )
    store.append("experiments", experiment_df, digest)
    return int(digest, 16)


def filter_experiment_runs(
    store: TrackingStore, name: str, runs: DataFrame
) -> DataFrame:
    """Filter ``runs`` to those that belong to the named experiment."""
    return runs.join(
        F.broadcast(_read_experiment_rows(store, name).limit(1)),
        "experiment_id",
        "left_semi",
    )


def _read_experiment_rows(store: TrackingStore, name: str) -> DataFrame:
    return store.read("experiments").where(F.col("experiment_name") == name)
