"""Tests for near-duplicate detection against brute force, sketches and connected components."""

import random
from itertools import combinations

import numpy as np
import pytest

from classmill.llm import near_dedup, queries
from classmill.llm.components import connected_components
from classmill.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from classmill.llm.sketches import EMPTY_BIN, SimilarityConfig, similarity_sketches
from classmill.sources.tables import literal_frame
from tests.llm.corpus import (
    documents,
    split_lowercase_words,
    edge_case_texts,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, read_pandas


def brute_force_near_dedup(rows: list[tuple], threshold_pct: int) -> list[tuple]:
    shingle_sets = [
        {
            tuple(words[i : i + 5])
            for i in range(max(len(words) - 4, min(len(words), 1)))
        }
        for words in (split_lowercase_words(text) for _, text in rows)
    ]
    components = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if n_shared and 100 * n_shared >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        ):
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    min_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for (doc_id, _), shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


def apply_random_edits(
    rng: random.Random, text: str, n_edits: int, positions: range
) -> str:
    words = split_words(text)
    for position in rng.sample(positions, n_edits):
        words[position] = "edit"
    return " ".join(words)


def test_report_matches_brute_force(spark, small_folder):
    rows = list(
        read_pandas(small_folder, "documents")[["doc_id", "text"]].itertuples(
            index=False
        )
    )
    assert_same_rows(
        queries.near_duplicates(spark, small_folder).collect(),
        brute_force_near_dedup(rows, 85),
    )


def test_finds_all_duplicates_in_edge_case_rows_and_near_threshold(spark, monkeypatch):
    rng = random.Random(3)
    visit_counts = []
    original_visits = near_dedup._visits
    base_text = generate_text(rng, 100)
    shared_prefix = generate_text(rng, 80)
    texts = [
        apply_random_edits(rng, base_text, rng.randint(2, 3), range(5, 95, 5))
        for _ in range(70)
    ]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(1, 30))}" for _ in range(40)
    ]
    texts += [" ".join(map(str, range(n_shingles + 4))) for n_shingles in (20, 17, 14)]
    rows = [*edge_case_texts(), (9, "ONE"), *enumerate(texts, 100)]

    def spy_on_visits(candidates_df):
        visit_counts.append((visits_df := original_visits(candidates_df)).count())
        return visits_df

    monkeypatch.setattr(near_dedup, "_visits", spy_on_visits)
    result_df = mark_near_duplicates(
        documents(spark, rows), SimilarityConfig(85), cell_nodes=4
    )
    assert_same_rows(result_df.collect(), brute_force_near_dedup(rows, 85))
    assert visit_counts[0] > 0


def test_deduplication_keeps_one_full_row_per_component(spark):
    docs_df = documents(spark, edge_case_texts())
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = {
        row
        for row, result in zip(
            edge_case_texts(), brute_force_near_dedup(edge_case_texts(), 80)
        )
        if result[-1]
    }
    assert_same_rows(deduped_df.select("doc_id", "text").collect(), expected)


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("size", [1, 10, 1_000])
def test_sketches_are_dense_unbiased_and_no_noisier_than_independent_hashes(size):
    elements = np.random.default_rng(0).integers(
        2**63, size=(200, 3 * size), dtype=np.uint64
    )
    left, right = (
        similarity_sketches(subset.ravel(), np.full(200, 2 * size), 64)
        for subset in (elements[:, : 2 * size], elements[:, size:])
    )
    estimates = (left == right).mean(axis=1)
    assert (left != EMPTY_BIN).all() and estimates.mean() == pytest.approx(
        1 / 3, abs=0.015
    )
    assert estimates.var() < 1.3 * (1 / 3) * (2 / 3) / 64


def test_connected_components_of_shuffled_path_and_star_graph(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (500, 500),
    ]
    roots_df = connected_components(literal_frame(spark, edges, "a bigint, b bigint"))
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 400), 999], 100
    )
    assert_same_rows(roots_df.collect(), expected.items())
