"""Size thresholds at which operators switch from small-data to large-data execution plans."""

from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

MEBIBYTE = 1 << 20
SETTING_PREFIX = "spark.classmill."


@dataclass(frozen=True)
class Limits:
    """Execution limits that never affect results. Override them with ``spark.classmill.<name>``.

    Attributes:
        broadcast_bytes: maximum size of a broadcast lookup table.
        task_rows: row count above which a single key, group or sort is split across tasks.
        model_nodes: maximum tree nodes in memory per process; a larger tree is loaded on its own.
        models_per_pass: maximum number of models trained or evaluated in one table scan.
        histogram_bytes: maximum size of the split histograms that a task builds at once.
        subtree_bytes: maximum size of a node's rows for growing its subtree in a single task.
        collect_bytes: maximum size of partial sums collected without merging them first.
    """

    broadcast_bytes: int = 64 * MEBIBYTE
    task_rows: int = 250_000
    model_nodes: int = 1_000_000
    models_per_pass: int = 256
    histogram_bytes: int = 32 * MEBIBYTE
    subtree_bytes: int = 64 * MEBIBYTE
    collect_bytes: int = 64 * MEBIBYTE

    @classmethod
    def of(cls, spark: SparkSession) -> "Limits":
        """Read the limits from the session config, falling back to the defaults."""
        return cls(
            **{
                field.name: int(
                    spark.conf.get(SETTING_PREFIX + field.name, str(field.default))
                )
                for field in fields(cls)
            }
        )
