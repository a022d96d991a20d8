"""Tests for exact deduplication, covering parity with reference SQL and skew handling."""

import random

import duckdb
import pytest
from pyspark.sql import functions as F

from classmill.llm import exact_dedup, queries
from classmill.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.corpus import documents, edge_case_texts, generate_text
from tests.support import assert_same_rows, connect_duckdb


@pytest.fixture
def skewed(spark):
    """Build a corpus where a third of the rows share one text and many others have it as a prefix."""
    rng = random.Random(2)
    common_text = generate_text(rng, 20)
    texts = [
        common_text if i % 3 == 0 else f"{common_text} {i % 200}" for i in range(900)
    ]
    return documents(spark, [*edge_case_texts(), *enumerate(texts, 100)])


def test_report_matches_reference_sql(spark, small_folder):
    expected = connect_duckdb(small_folder).sql(queries.EXACT_DUPLICATES_SQL)
    actual_df = queries.exact_duplicates(spark, small_folder)
    assert actual_df.columns == expected.columns
    assert_same_rows(actual_df.collect(), expected.fetchall())


def test_handles_edge_cases_and_groups_spanning_range_partitions(skewed):
    conn = duckdb.connect()
    conn.register("documents", skewed.select("doc_id", "text").toArrow())
    actual_df = mark_exact_duplicates(skewed, keep="largest")
    assert_same_rows(
        actual_df.collect(), conn.sql(queries.EXACT_DUPLICATES_SQL).fetchall()
    )


def test_keeps_one_full_row_per_text_without_python_udfs(skewed):
    deduped_df = drop_exact_duplicates(skewed)
    expected_df = skewed.groupBy(F.coalesce("text", F.lit(""))).agg(F.min("doc_id"))
    assert deduped_df.dtypes == skewed.dtypes
    assert_same_rows(
        [(row.text or "", row.doc_id) for row in deduped_df.collect()],
        expected_df.collect(),
    )
    assert "Python" not in deduped_df._jdf.queryExecution().executedPlan().toString()


def test_splits_large_duplicate_group_across_range_partitions(skewed):
    sorted_df = exact_dedup._sort_duplicate_groups(
        skewed, "doc_id", "text", exact_dedup.unchanged, "smallest"
    )
    assert (
        max(count for _, count in sorted_df.groupBy("range").count().collect())
        < 0.25 * 900
    )


def test_marks_duplicates_by_normalized_text(spark):
    docs_df = documents(spark, [(3, "A  b\n"), (2, " a B"), (1, "ab")])
    docs_df = docs_df.withColumnsRenamed({"doc_id": "id", "text": "the.body"})
    marked_df = mark_exact_duplicates(
        docs_df, "id", "the.body", exact_dedup.fold_case_and_space
    )
    expected = [(3, 2, 2, False), (2, 2, 2, True), (1, 1, 1, True)]
    assert_same_rows(marked_df.drop("text_sha256").collect(), expected)


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert (
        mark_exact_duplicates(empty_df).isEmpty()
        and drop_exact_duplicates(empty_df).isEmpty()
    )
