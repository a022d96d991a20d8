"""Log finished runs and their models to the tracking store."""

import hashlib
import time
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.operators.boosting import BoostedFit, RoundScore
from classmill.operators.importance import feature_importance
from classmill.operators.models import BoostedModel, LogitModel, Model
from classmill.operators.newton import LogitFit
from classmill.operators.partitioning import union_all
from classmill.operators.runs import (
    ACCURACY,
    AIC,
    BEST_ROUND,
    HAS_CONVERGED,
    LOG_LOSS,
    WEIGHTING_PARAM,
)
from classmill.operators.stored_models import StoredRun
from classmill.plans.experiments import Experiment, new_execution_id, open_experiment
from classmill.session import run_concurrently
from classmill.sources.schemas import HOLDOUT_DATASET, SCHEMAS, TRAIN_DATASET
from classmill.sources.tables import literal_frame
from classmill.sources.tracking import TrackingStore


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as used by the tracking store."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Run:
    """A fitted model with its parameters, metrics and loss history.

    Metrics whose value is None are not logged.
    """

    model: Model
    params: Mapping[str, object]
    metrics: Mapping[str, float | None]
    history: Sequence[RoundScore] = ()

    @classmethod
    def of_boosted(
        cls, fit: BoostedFit, metrics: Mapping[str, float] | None = None
    ) -> "Run":
        """Create a run from a boosted fit. Only trees up to the best round are kept for scoring."""
        fit_metrics = {
            ACCURACY: fit.best.holdout_accuracy,
            LOG_LOSS: fit.best.holdout_loss,
            BEST_ROUND: fit.best.round_no,
        }
        return cls(
            fit.model,
            asdict(fit.settings),
            fit_metrics | dict(metrics or {}),
            fit.history,
        )

    @classmethod
    def of_logit(
        cls, fit: LogitFit, metrics: Mapping[str, float] | None = None
    ) -> "Run":
        """Create a run from a logit fit, with its weighting, AIC and convergence flag (1 or 0)."""
        fit_metrics = {AIC: fit.aic, HAS_CONVERGED: float(fit.has_converged)}
        return cls(
            fit.model,
            {WEIGHTING_PARAM: fit.weighting},
            fit_metrics | dict(metrics or {}),
        )


class Execution:
    """A single execution of a job within an experiment.

    Writes are keyed by the execution ID and are idempotent, so restarting with the same ID
    completes the remaining work without creating duplicates.
    """

    def __init__(
        self,
        store: TrackingStore,
        experiment: Experiment,
        execution_id: str | None = None,
    ):
        self.store = store
        self.experiment = experiment
        self.id = execution_id or new_execution_id()
        self.started_at = utc_now()
        # Different experiments may share an execution ID (e.g. a date), so add a hash of the name.
        name_digest = hashlib.sha256(experiment.experiment_name.encode()).hexdigest()
        self.batch_id = f"{self.id}-{name_digest[:12]}"

    def run_id(self, run_no: int) -> str:
        """Return a 32-digit hex ID that increases with ``run_no``, so earlier runs win ties."""
        return f"{hashlib.sha256(self.batch_id.encode()).hexdigest()[:28]}{run_no:04x}"

    def has_recorded(self) -> bool:
        """Return whether a previous attempt already logged this execution's runs."""
        return not self.store.read_batch("training_runs", self.batch_id).isEmpty()

    def record(self, runs: Sequence[Run]) -> list[StoredRun]:
        """Log the runs with their models, feature importance, losses, metrics and parameters.

        ``training_runs`` is written last, so readers never see a run with an incomplete model.
        """
        spark = self.store.spark
        runs_by_id = {self.run_id(i): run for i, run in enumerate(runs, 1)}
        writes = [
            partial(self.store.append, table, df, self.batch_id)
            for table, df in _build_detail_tables(spark, runs_by_id).items()
        ]
        experiment_id, *_ = run_concurrently(
            spark, [partial(open_experiment, self.store, self.experiment), *writes]
        )
        rows = [
            self._run_row(experiment_id, run_id, run)
            for run_id, run in runs_by_id.items()
        ]
        self.store.append(
            "training_runs",
            literal_frame(spark, rows, SCHEMAS["training_runs"]),
            self.batch_id,
        )
        return [
            StoredRun(run_id, run.model.model_type, run.model.classes)
            for run_id, run in runs_by_id.items()
        ]

    def _run_row(self, experiment_id: int, run_id: str, run: Run) -> tuple:
        return (
            run_id,
            experiment_id,
            run.model.model_type,
            "FINISHED",
            self.started_at,
            utc_now(),
            f"tables:/{self.store.schema}/{run_id}",
            [(name, str(value)) for name, value in run.params.items()],
            list(run.model.classes),
            run.model.signature(),
        )


def _loss_rows(run_id: str, history: Sequence[RoundScore]) -> list[tuple]:
    """Convert a run's loss history to ``eval_log`` rows."""
    now = utc_now()
    return [
        (run_id, score.round_no, dataset, loss, now)
        for score in history
        for dataset, loss in (
            (TRAIN_DATASET, score.train_loss),
            (HOLDOUT_DATASET, score.holdout_loss),
        )
        if loss is not None
    ]


def _build_detail_tables(
    spark: SparkSession, runs: Mapping[str, Run]
) -> dict[str, DataFrame]:
    """Build the DataFrames to append, keyed by table name and excluding ``training_runs``."""
    now, trees, metrics, losses, coefficients = utc_now(), [], [], [], []
    for run_id, run in runs.items():
        metrics += [
            (run_id, name, value, now)
            for name, value in run.metrics.items()
            if value is not None
        ]
        losses += _loss_rows(run_id, run.history)
        if isinstance(run.model, LogitModel):
            coefficients += [(run_id, *row) for row in run.model.coefficients()]
        elif isinstance(run.model, BoostedModel):
            trees.append(run.model.nodes.select(F.lit(run_id).alias("run_id"), "*"))

    table_rows = {
        "run_metrics": [
            (entry_id, *row) for entry_id, row in enumerate(metrics, time.time_ns())
        ],
        "eval_log": losses,
        "logit_coefficients": coefficients,
    }
    detail_dfs = {
        table: literal_frame(spark, rows, SCHEMAS[table])
        for table, rows in table_rows.items()
        if rows
    }
    if trees:
        detail_dfs["tree_nodes"] = union_all(trees)
        detail_dfs["feature_importance"] = feature_importance(detail_dfs["tree_nodes"])
    return detail_dfs
