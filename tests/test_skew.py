"""Tests for operators that mitigate data skew by spreading hot keys across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from classmill.operators import lookups
from classmill.operators.lookups import KeySalter, greatest_as_of, join_lookup
from classmill.operators.ordering import with_running_aggregates
from classmill.sources.tables import literal_frame
from tests.support import assert_same_rows

N_ROWS = 6_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half of the rows have key 0 and a quarter have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN id % 97 END AS key"
    return spark.range(N_ROWS).selectExpr(
        "id", key_expr, "nullif(hash(id) % 50, 7) AS amount"
    )


@pytest.fixture
def plain_shuffles(spark):
    """Disable automatic broadcast joins and partition coalescing to simulate large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def largest_task_share(df):
    pdf = df.withColumn("task", F.spark_partition_id()).toPandas()
    return pdf.task.value_counts(normalize=True).max()


def test_sliced_running_aggregates_match_window_functions(
    skewed, set_limits, plain_shuffles
):
    set_limits(task_rows=100)
    amount = F.col("amount")
    order_by = [F.desc_nulls_last("amount"), "id"]
    result = with_running_aggregates(
        skewed,
        ["key"],
        order_by,
        sums={"sum": amount},
        maxima={"max": F.col("id")},
        totals={"all": amount},
    )
    key_window = Window.partitionBy("key")
    preceding_window = key_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected = skewed.select(
        "*",
        F.zeroifnull(F.sum(amount).over(preceding_window)),
        F.max("id").over(preceding_window),
        F.sum(amount).over(key_window),
    )
    assert_same_rows(result.collect(), expected.collect())
    assert largest_task_share(result) < 0.25


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(
    spark, skewed, set_limits, plain_shuffles, how
):
    set_limits(broadcast_bytes=0, task_rows=30)
    lookup_df = spark.range(80).selectExpr("nullif(id % 60, 5) AS key", "id AS detail")
    result = join_lookup(skewed, lookup_df, ["key"], how)
    assert_same_rows(result.collect(), skewed.join(lookup_df, "key", how).collect())
    assert largest_task_share(result) < 0.25


def test_all_hot_keys_are_salted_at_high_cardinality(spark, set_limits):
    set_limits(task_rows=10)
    df = spark.range(45_005).selectExpr("id", "id DIV 30 AS key")
    salter = KeySalter(df, ["key"])
    replica_counts = salter.copied(df.select("key").distinct()).groupBy("key").count()
    assert dict(replica_counts.groupBy("count").count().collect()) == {3: 1_500, 1: 1}
    assert salter.n_rows == 45_005


@pytest.mark.parametrize("page_size", [3, lookups.PAGE_SIZE])
def test_as_of_lookup_matches_brute_force(spark, monkeypatch, page_size):
    monkeypatch.setattr(lookups, "PAGE_SIZE", page_size)
    rng = random.Random(1)
    keys = ["busy", "busy", "busy", "quiet", None]
    events = [
        (
            rng.choice(keys),
            rng.choice([None, *5 * [time]]),
            rng.choice([None, time, time - 9]),
        )
        for time in rng.choices(range(5, 40), k=90)
    ]
    rows = [
        (key, time)
        for key in ("busy", "quiet", "unknown", None)
        for time in (None, *range(45))
    ]

    def look_up(key, time):
        valid_events = [event for event in events if None not in (*event, time)]
        return max(
            (value for name, ts, value in valid_events if name == key and ts <= time),
            default=None,
        )

    result = greatest_as_of(
        literal_frame(spark, rows, "name string, asked int"),
        literal_frame(spark, events, "name string, made int, version int"),
        key="name",
        row_time="asked",
        event_time="made",
        value="version",
    )
    assert_same_rows(
        result.select("name", "asked", "version").collect(),
        [(*row, look_up(*row)) for row in rows],
    )
