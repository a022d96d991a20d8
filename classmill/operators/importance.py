"""Feature importance for stored boosted models."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classmill.operators.lookups import join_lookup
from classmill.operators.ordering import with_running_aggregates

RANKING_DECIMALS = 9


def feature_importance(nodes: DataFrame) -> DataFrame:
    """Compute each feature's share of gain, cover and split count per run, ranked by gain."""
    feature_totals = (
        nodes.where("feature IS NOT NULL")
        .groupBy("run_id", "feature")
        .agg(
            F.expr("coalesce(sum(gain), 0) AS gain"),
            F.expr("coalesce(sum(cover), 0) AS cover"),
            F.expr("count(1) AS frequency"),
        )
    )
    run_window = Window.partitionBy("run_id")
    share_cols = [
        F.try_divide(name, F.sum(name).over(run_window)).alias(f"{name}_share")
        for name in ("gain", "cover", "frequency")
    ]
    gain_window = run_window.orderBy(
        F.round("gain_share", RANKING_DECIMALS).desc(), "feature"
    )
    rank = F.row_number().over(gain_window)
    return feature_totals.select("run_id", "feature", *share_cols).withColumn(
        "place", rank
    )


def describe_inputs(runs: DataFrame, nodes: DataFrame) -> DataFrame:
    """List each run's signature inputs, including unused ones, with split count and gain share."""
    inputs_sql = "from_json(signature, 'inputs array<struct<type: string, name: string>>').inputs"
    inputs_df = runs.selectExpr(
        "run_id", f"posexplode({inputs_sql}) AS (position, input)"
    )
    feature_totals = nodes.groupBy("run_id", "feature").agg(
        F.count("*").alias("n"), F.sum("gain").alias("gain")
    )
    return (
        inputs_df.withColumn("feature", F.col("input.name"))
        .join(feature_totals, ["run_id", "feature"], "left")
        .selectExpr(
            "run_id",
            "feature AS input_name",
            "position + 1 AS input_no",
            "input.type AS input_type",
            "coalesce(n, 0) AS n_splits",
            "coalesce(try_divide(gain, sum(gain) OVER (PARTITION BY run_id)), 0) AS gain_share",
        )
    )


def compute_importance_shift(versions: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each feature's gain share in a model version and in the previous version.

    Versions without splits are skipped.
    """
    shares_df = (
        feature_importance(nodes)
        .groupBy("run_id")
        .agg(F.expr("collect_list(struct(feature, gain_share)) AS shares"))
    )
    version_pairs = with_running_aggregates(
        join_lookup(versions.drop("registered_at"), shares_df, ["run_id"], "inner"),
        ["registered_name"],
        ["model_version"],
        maxima={"previous": F.struct("model_version", "shares")},
    )

    def build_share_sql(shares_col: str) -> str:
        is_used = f"array_contains({shares_col}.feature, feature)"
        return f"IF({is_used}, map_from_entries({shares_col})[feature], 0)"

    features = F.expr("explode(array_union(shares.feature, previous.shares.feature))")
    return version_pairs.withColumn("feature", features).selectExpr(
        "registered_name",
        "model_version",
        "feature",
        "previous.model_version AS previous_version",
        f"{build_share_sql('shares')} AS gain_share",
        f"{build_share_sql('previous.shares')} AS previous_share",
    )
