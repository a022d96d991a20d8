"""Simulate early stopping from logged losses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classmill.functions.columns import numeric_feature
from classmill.sources.schemas import HOLDOUT_DATASET, TRAIN_DATASET

PATIENCE = 10


def get_logged_losses(eval_log: DataFrame, dataset: str = HOLDOUT_DATASET) -> DataFrame:
    """Return a dataset's ``loss`` per run and round, with null for missing values."""
    dataset_log = eval_log.where(F.col("dataset") == dataset)
    return dataset_log.select(
        "run_id", "round_no", numeric_feature("mlogloss").alias("loss")
    )


def find_stopping_rounds(losses: DataFrame, patience: int = PATIENCE) -> DataFrame:
    """Find each run's early stopping round and the best round before it.

    A round improves if its loss is strictly lower than all previous losses. Training stops after
    ``patience`` consecutive rounds without improvement. Rounds that were never logged are not
    counted. After deduplication, each window partition is bounded by the run's round limit.
    """
    run_window = Window.partitionBy("run_id").orderBy("round_no")
    prior_window = run_window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_window = run_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_improvement = F.expr("max(IF(improves, position, 0))").over(cumulative_window)
    rounds = (
        losses.distinct()
        .withColumns(
            {
                "position": F.row_number().over(run_window),
                "lowest": F.min("loss").over(prior_window),
            }
        )
        .withColumn("improves", F.expr("coalesce(loss < lowest, loss IS NOT NULL)"))
        .withColumn("is_stop", F.col("position") - last_improvement == patience)
        .withColumn(
            "stop_round", F.expr("min(IF(is_stop, round_no, NULL))").over(full_window)
        )
    )
    is_candidate = "improves AND (stop_round IS NULL OR round_no < stop_round)"
    return rounds.groupBy("run_id").agg(
        F.expr("count(1) AS n_logged"),
        F.expr(f"max(round_no) FILTER (WHERE {is_candidate}) AS best_round"),
        F.expr(f"min(loss) FILTER (WHERE {is_candidate}) AS best_loss"),
        F.expr("max(stop_round) AS stop_round"),
    )


def compute_overfitting_gap(eval_log: DataFrame, patience: int = PATIENCE) -> DataFrame:
    """Compute holdout loss minus training loss at the best round, for each run that has one."""
    best_rounds = find_stopping_rounds(get_logged_losses(eval_log), patience).where(
        "best_round IS NOT NULL"
    )
    train_losses = get_logged_losses(eval_log, TRAIN_DATASET).withColumnRenamed(
        "round_no", "best_round"
    )
    join_key = ["run_id", "best_round"]
    return best_rounds.join(
        train_losses.dropDuplicates(join_key), join_key, "left"
    ).selectExpr(
        "run_id",
        "best_round",
        "loss AS train_loss",
        "best_loss AS holdout_loss",
        "best_loss - loss AS gap",
    )
