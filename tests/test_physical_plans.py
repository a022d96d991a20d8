"""Test physical plan properties that only affect performance on large tables."""

import re

import pytest
from classmill.operators.sampling import split
from classmill.operators.serving import (
    PREDICTION_COLUMNS,
    LatestVersionScorer,
    deduplicate_requests,
)
from classmill.queries import expected_sql, flora, monitoring, serving, tracking
from classmill.sources.schemas import MEASUREMENTS
from classmill.sources.tables import read_folder_table
from tests.support import assert_same_rows, connect_duckdb, read_pandas


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_operators(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def count_shuffles_after_scans(df, scan_substring: str) -> list[int]:
    """Count the shuffles downstream of each scan whose description contains ``scan_substring``."""
    shuffle_counts, stack = [], []
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        node = line.lstrip(" :+-")
        stack = [entry for entry in stack if entry[0] < len(line) - len(node)]
        stack.append((len(line) - len(node), node.startswith("Exchange")))
        if node.startswith("FileScan") and scan_substring in node:
            shuffle_counts.append(sum(is_shuffle for _, is_shuffle in stack))
    return shuffle_counts


@pytest.mark.parametrize("exceeded", ["broadcast_bytes", "model_nodes", "both"])
def test_requests_are_scanned_once_and_shuffled_once_after_deduplication(
    spark, odd_folder, set_limits, exceeded
):
    max_node_count = read_pandas(odd_folder, "tree_nodes").run_id.value_counts().max()
    limits = {"broadcast_bytes": 0, "model_nodes": int(max_node_count)}
    set_limits(
        task_rows=20, **(limits if exceeded == "both" else {exceeded: limits[exceeded]})
    )
    raw_requests_df = read_folder_table(spark, odd_folder, "scoring_requests")
    scorer = LatestVersionScorer(flora.history(spark, odd_folder), MEASUREMENTS)
    scored_df = scorer.predict(
        deduplicate_requests(raw_requests_df), raw_requests_df
    ).select(*PREDICTION_COLUMNS)
    assert count_shuffles_after_scans(scored_df, "request_id") == [2]
    expected = connect_duckdb(odd_folder).sql(expected_sql("batch_scoring_job"))
    assert_same_rows(scored_df.collect(), expected.fetchall())


def test_split_reads_only_key_column_without_shuffle_or_sort(
    spark, small_folder, plan_of
):
    split_df = split(flora.specimens(spark, small_folder), ["specimen_id"])
    plan = plan_of(split_df.select("specimen_id", "is_train"))
    assert count_operators(plan, "Exchange") == count_operators(plan, "Sort") == 0
    assert "ReadSchema: struct<specimen_id:bigint>" in plan


@pytest.mark.parametrize(
    ("model_type", "n_python_steps"), [("logit", 0), ("boosted", 1)]
)
def test_single_model_scores_rows_once_without_shuffle(
    spark, small_folder, plan_of, model_type, n_python_steps
):
    _, model = flora.load_main_model(spark, small_folder, model_type)
    scored_df = model.predict(flora.specimens(spark, small_folder))
    plan = plan_of(
        scored_df.where("confidence > 0.5").select("specimen_id", "prediction")
    )
    assert count_operators(plan, "ArrowEvalPython") == n_python_steps
    assert count_operators(plan, "Exchange") == 0
    assert "field_note" not in plan


@pytest.mark.parametrize(
    "query", [serving.score_requests_as_of, monitoring.prediction_frame]
)
def test_large_table_is_shuffled_only_for_deduplication(
    spark, small_folder, plan_of, query
):
    plan = plan_of(query(spark, small_folder))
    assert count_operators(plan, "Exchange") == 1
    assert (
        count_operators(plan, "SortAggregate")
        == count_operators(plan, "BroadcastNestedLoopJoin")
        == 0
    )


def test_top_runs_push_down_filters_and_apply_group_limit_before_shuffle(
    spark, small_folder, plan_of
):
    plan = plan_of(tracking.best_logit_runs(spark, small_folder))
    assert "EqualTo(model_type,logit)" in plan and "In(metric, [AIC,ResSS])" in plan
    assert count_operators(plan, "WindowGroupLimit") == 2
