"""Streaming ingestion of measurement files, with retraining on the accumulated data."""

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from classmill.operators.features import Roles
from classmill.operators.labels import TooFewClasses, normalize_labels
from classmill.operators.sampling import split
from classmill.operators.settings import BoostingSettings
from classmill.plans.experiments import Experiment
from classmill.plans.promotion import loadable_runs, promote
from classmill.plans.recording import Execution
from classmill.plans.training import PRODUCTION_SETTINGS, record_sweep
from classmill.session import cached, run_concurrently
from classmill.sources.intake import accepted_lines, parse_files, rejected_lines
from classmill.sources.schemas import MEASUREMENTS
from classmill.sources.tables import BATCH_COLUMN, append_batch
from classmill.sources.tracking import TrackingStore
from classmill.streaming.copies import deduplicate_stream

log = logging.getLogger(__name__)

LINE_ROLES = Roles(("file_id", "line_no"), "species", MEASUREMENTS)


def load_files(
    files: DataFrame, training_table: str, quarantine_table: str
) -> DataStreamWriter:
    """Append each file's accepted and rejected lines exactly once."""
    write_batch = partial(_append_lines, training_table, quarantine_table)
    return deduplicate_stream(files, "file_id").writeStream.foreachBatch(write_batch)


def retrain_and_promote(
    files: DataFrame,
    training_table: str,
    quarantine_table: str,
    store: TrackingStore,
    experiment: Experiment,
    settings: Sequence[BoostingSettings] = PRODUCTION_SETTINGS,
    unify_labels: bool = False,
) -> DataStreamWriter:
    """Load files and, after each batch that adds labelled lines, retrain and promote the best run.

    Each batch maps to one execution, so replaying it after a restart does not duplicate lines,
    runs, versions or baselines. A new class adds a column to the baseline table. Labels are matched
    exactly unless ``unify_labels`` is set, which merges labels that differ only in case or padding.
    """
    stream_id = hashlib.sha256(training_table.encode()).hexdigest()[:12]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        _append_lines(training_table, quarantine_table, batch_df, batch_id)
        lines_df = spark.table(training_table)
        if lines_df.where(
            (F.col(BATCH_COLUMN) == batch_id) & LINE_ROLES.is_labelled
        ).isEmpty():
            return
        execution = Execution(
            replace(store, spark=spark), experiment, f"{stream_id}-{batch_id}"
        )
        split_df = split(lines_df, LINE_ROLES.key)
        if unify_labels:
            split_df = normalize_labels(split_df, LINE_ROLES.label)
        try:
            record_sweep(execution, split_df, LINE_ROLES, settings)
        except TooFewClasses as exc:
            log.warning("Batch %d is loaded but not trained on: %s", batch_id, exc)
            return
        candidates = loadable_runs(execution.store, experiment)
        holdout_df = split_df.where("NOT is_train")
        promote(execution, candidates, holdout_df, LINE_ROLES, allow_new_classes=True)

    return deduplicate_stream(files, "file_id").writeStream.foreachBatch(process_batch)


def _append_lines(
    training_table: str, quarantine_table: str, files: DataFrame, batch_id: int
) -> None:
    with cached(parse_files(files)) as parsed_df:
        run_concurrently(
            files.sparkSession,
            [
                partial(
                    append_batch, accepted_lines(parsed_df), training_table, batch_id
                ),
                partial(
                    append_batch, rejected_lines(parsed_df), quarantine_table, batch_id
                ),
            ],
        )
