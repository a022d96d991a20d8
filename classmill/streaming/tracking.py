"""Incrementally maintained tables derived from tracking store rows, which may arrive out of order.

Each job aggregates in update mode, so a batch receives and upserts only the affected keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from classmill.operators.early_stopping import (
    PATIENCE,
    get_logged_losses,
    find_stopping_rounds,
)
from classmill.operators.lookups import LookupTable
from classmill.operators.registry import latest_versions
from classmill.operators.runs import ACCURACY, best_runs, current_metrics
from classmill.sources.tables import BATCH_COLUMN
from classmill.sources.upserts import DELETED_COLUMN, KeyedTable


def latest_version_table(name: str) -> KeyedTable:
    """Return the sink table for :func:`track_latest_versions`."""
    return KeyedTable(name, ("registered_name",))


def track_latest_versions(
    versions_df: DataFrame, table: KeyedTable
) -> DataStreamWriter:
    """Upsert each model's highest version. A late-arriving lower version only updates the count."""
    return (
        latest_versions(versions_df)
        .writeStream.outputMode("update")
        .foreachBatch(table.upsert)
    )


def best_run_table(name: str) -> KeyedTable:
    """Return the sink table for :func:`track_best_runs`."""
    return KeyedTable(name, ("experiment_id",))


def track_best_runs(
    metrics_df: DataFrame, runs_df: DataFrame, table: KeyedTable
) -> DataStreamWriter:
    """Upsert each experiment's most accurate run, ignoring metrics for unknown runs.

    A corrected metric can demote the best run, so a second table stores every run's current
    accuracy and is used to re-rank the experiments affected by each batch.
    """
    accuracy_table = KeyedTable(
        f"{table.name}_runs", ("experiment_id", "run_id"), table.snapshot_every
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        accuracy_table.upsert(
            batch_df.join(runs_df.select("run_id", "experiment_id"), "run_id"), batch_id
        )
        changes_df = spark.table(accuracy_table.name).where(
            F.col(BATCH_COLUMN) == batch_id
        )
        affected_experiments = LookupTable(
            changes_df.select("experiment_id").distinct(), ["experiment_id"]
        )
        best_runs_df = best_runs(
            affected_experiments.attach(
                accuracy_table.read(spark, batch_id), "left_semi"
            )
        )
        updates_df = affected_experiments.frame.join(
            best_runs_df.drop("worst_run_id"), "experiment_id", "left"
        )
        table.upsert(
            updates_df.withColumn(DELETED_COLUMN, F.col("run_id").isNull()), batch_id
        )

    current_accuracy_df = current_metrics(metrics_df, {"accuracy": ACCURACY})
    return current_accuracy_df.writeStream.outputMode("update").foreachBatch(
        write_batch
    )


def stop_signal_table(name: str) -> KeyedTable:
    """Return the sink table for :func:`signal_early_stops`."""
    return KeyedTable(name, ("run_id",))


def signal_early_stops(
    eval_log_df: DataFrame, table: KeyedTable, patience: int = PATIENCE
) -> DataStreamWriter:
    """Upsert an early stopping signal for each run whose holdout loss has stopped improving.

    A late-arriving round can update or retract a signal, so each run's losses stay in state. The
    state size per run is bounded by its maximum number of rounds.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        rounds_df = find_stopping_rounds(
            batch_df.selectExpr("run_id", "inline(losses)"), patience
        )
        signals_df = rounds_df.select("run_id", "stop_round", "best_round", "best_loss")
        table.upsert(
            signals_df.withColumn(DELETED_COLUMN, F.col("stop_round").isNull()),
            batch_id,
        )

    losses_expr = F.expr("collect_set(struct(round_no, loss)) AS losses")
    run_losses_df = get_logged_losses(eval_log_df).groupBy("run_id").agg(losses_expr)
    return run_losses_df.writeStream.outputMode("update").foreachBatch(write_batch)
