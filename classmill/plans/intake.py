"""Ingesting raw measurement files into the training table."""

from functools import partial

from pyspark.sql import DataFrame

from classmill.session import cached, run_concurrently
from classmill.sources.intake import (
    accepted_lines,
    parse_files,
    rejected_lines,
    deduplicate_files,
)
from classmill.sources.tables import overwrite_table


def create_training_table(
    files: DataFrame, training_table: str, quarantine_table: str
) -> None:
    """Create or replace the training table and the quarantine table of rejected records."""
    with cached(parse_files(deduplicate_files(files))) as parsed:
        run_concurrently(
            files.sparkSession,
            [
                partial(overwrite_table, accepted_lines(parsed), training_table),
                partial(overwrite_table, rejected_lines(parsed), quarantine_table),
            ],
        )


def quarantine_rejects(files: DataFrame, quarantine_table: str) -> None:
    """Create or replace only the quarantine table, to inspect rejected records before loading."""
    overwrite_table(
        rejected_lines(parse_files(deduplicate_files(files))), quarantine_table
    )
