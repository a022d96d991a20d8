"""Near-duplicate detection: similarity sketches, LSH, exact verification and connected components.

Identical texts are collapsed into one node. Nodes that share a band of their sketches share a
bucket, and every pair of nodes in a bucket is either compared on full shingle sets or already known
to be connected. Candidate pairs are never materialised. Instead, nodes are compared in groups of
bounded size, called cells, which return only a spanning forest of their verified edges:

1. Each node is assigned to a cell of its home (largest) bucket, along with the pivot (smallest node
   ID) of each of its buckets. This takes linear time and connects a near-duplicate cluster of any size.
2. A bucket is unresolved if it spans multiple components and multiple cells. Counting the shingles
   unique to each node prunes, exactly and in linear time, texts that only share a passage or that
   differ too much from a cluster.
3. The remaining nodes outside a bucket's largest component are compared against its other cells.
   Only this step can be superlinear, when many texts are similar but fall below the threshold.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.functions.columns import column
from classmill.llm.batches import (
    SLICE_BYTES,
    byte_lengths,
    counts_to_offsets,
    segment_sums,
    sliced_udf,
)
from classmill.llm.components import connected_components
from classmill.llm.frames import (
    select_id_and_text,
    text_or_empty,
    row_struct,
    with_group_aggregates,
)
from classmill.llm.sketches import SimilarityConfig, label_components
from classmill.operators.lookups import LookupTable, join_lookup
from classmill.operators.partitioning import ensure_parallelism
from classmill.sources.scratch import checkpoint, checkpoint_with_metric

CELL_NODES = 256
SHINGLES_PER_NODE = 1024

_IS_UNRESOLVED_SQL = "min(root) != max(root) AND min(cell) != max(cell) AS is_open"


def mark_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
    cell_nodes: int = CELL_NODES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest key in the row's connected component, and the row with that key
    is kept. Null, empty and blank texts never match; very long texts are compared in full.
    Duplicate rows get the same result, and a null key represents a component only if the component
    has no other key. Other columns are ignored, and empty input produces empty output.

    ``cell_nodes`` sets the cell size and does not affect results; a long text counts as several nodes.
    """
    return _assign_components(docs, similarity, key, text, cell_nodes).drop("digest")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows kept by :func:`mark_near_duplicates`, deduplicated by key and text."""
    keep_flags = (
        _assign_components(docs, similarity, key, text, CELL_NODES)
        .groupBy(_row_identity(F.col("doc_id"), F.col("digest")))
        .agg(F.expr("bool_and(kept) AS kept"), F.count("*").alias("n_rows"))
    )
    duplicate_lookup = LookupTable(
        keep_flags.where("NOT kept OR n_rows > 1"), ["identity"], "count_if(kept)"
    )
    rows = docs.select(
        row_struct(), _row_identity(column(key), _hash_text(text_or_empty(text)))
    )
    unique_rows = duplicate_lookup.attach(rows, "left_anti").select("row.*")
    if not duplicate_lookup.measure:
        return unique_rows
    exact_duplicates = duplicate_lookup.attach(rows, "inner").where("kept")
    return unique_rows.union(
        exact_duplicates.dropDuplicates(["identity"]).select("row.*")
    )


def _hash_text(text: Column) -> Column:
    return F.unhex(F.left(F.sha2(text, 256), F.lit(32)))


def _row_identity(key: Column, digest: Column) -> Column:
    return F.concat(digest, F.to_json(F.array(key)).cast("binary")).alias("identity")


def _assign_components(
    docs: DataFrame, similarity: SimilarityConfig, key: str, text: str, cell_nodes: int
) -> DataFrame:
    texts = ensure_parallelism(select_id_and_text(docs, key, text)).withColumn(
        "digest", _hash_text(F.col("text"))
    )
    sketch_udf = sliced_udf(
        similarity.band_keys, "n_shingles bigint, buckets array<bigint>"
    )
    sketches = checkpoint(
        texts.withColumn("sketch", sketch_udf("text")).select(
            "doc_id", "digest", "sketch.*"
        )
    )
    nodes = checkpoint(
        sketches.where("n_shingles > 0")
        .groupBy("digest", "n_shingles", "buckets")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows"))
        .selectExpr(
            "*",
            "monotonically_increasing_id() AS node",
            f"greatest(n_shingles / {SHINGLES_PER_NODE}, 1) / {cell_nodes} AS load",
        )
    )
    nodes_with_roots = _with_roots(
        nodes.drop("buckets"), _find_component_roots(nodes, texts, similarity)
    )
    components = with_group_aggregates(
        nodes_with_roots,
        "root",
        "node",
        ["min(first_id) AS component_id", "sum(n_rows) AS n"],
        "n > 1",
    )
    return (
        join_lookup(
            sketches.drop("buckets"),
            components.select("digest", "component_id"),
            ["digest"],
        )
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _find_component_roots(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute connected components over the verified edges between nodes."""
    members = checkpoint(
        with_group_aggregates(
            nodes.selectExpr(
                "explode(buckets) AS bucket", "node", "load", "n_shingles"
            ),
            "bucket",
            "node",
            ["count(1) AS size", "min(node) AS pivot", "ceil(sum(load)) AS n_cells"],
            having="size > 1",
        )
    )
    home_cells = checkpoint(
        members.groupBy("node")
        .agg(
            F.expr("max(struct(size, bucket, n_cells)) AS home"),
            F.collect_set("pivot").alias("pivots"),
        )
        .selectExpr(
            "node",
            "pivots",
            "xxhash64(home.bucket, pmod(xxhash64(node), home.n_cells)) AS cell",
        )
    )
    candidate_nodes = nodes.join(home_cells, "node", "left_semi").select(
        _row_identity(F.col("first_id"), F.col("digest")), "node"
    )
    keyed_texts = texts.select(_row_identity(F.col("doc_id"), F.col("digest")), "text")
    node_texts = checkpoint(
        join_lookup(keyed_texts, candidate_nodes, ["identity"], "inner")
        .select("node", "text")
        .distinct()
    )

    cell_members = home_cells.selectExpr(
        "cell", "node AS host", "explode(array_append(pivots, node)) AS node"
    )
    assignments = cell_members.selectExpr("cell", "node", "node = host AS is_probe")
    roots = connected_components(
        _verify_candidate_links(assignments, node_texts, similarity)
    )

    unresolved, n_unresolved = checkpoint_with_metric(
        _find_unresolved_buckets(members, home_cells, roots), "count(1)"
    )
    if n_unresolved:
        viable = _prune_candidates(unresolved, node_texts, similarity)
        unresolved, n_unresolved = checkpoint_with_metric(viable, "count(1)")
    if not n_unresolved:
        return roots
    edges = _verify_candidate_links(_visits(unresolved), node_texts, similarity)
    return connected_components(roots.union(edges))


def _find_unresolved_buckets(
    members: DataFrame, home_cells: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return the members of buckets that may contain a pair not yet compared or connected."""
    non_pivots = members.where("node != pivot AND size > 2").drop(
        "size", "pivot", "n_cells"
    )
    assigned = non_pivots.join(
        _with_roots(home_cells.select("node", "cell"), roots), "node"
    )
    agg_exprs = [_IS_UNRESOLVED_SQL, "min(n_shingles) AS least_shingles"]
    return with_group_aggregates(
        assigned, "bucket", "node", agg_exprs, having="is_open"
    ).drop("is_open")


def _prune_candidates(
    unresolved: DataFrame, node_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop candidates that would miss the threshold even if all their non-unique shingles matched."""
    shingle_udf = sliced_udf(similarity.shingle_lists, "array<bigint>")
    unique_shingle_counts = (
        node_texts.join(unresolved, "node", "left_semi")
        .select("node", shingle_udf("text").alias("shingles"))
        .selectExpr("node", "explode(shingles) AS shingle")
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("n"))
        .where("n = 1")
        .groupBy("node")
        .agg(F.count("*").alias("n_private"))
    )
    min_union_sql = "n_shingles + greatest(least_shingles - most_shared, 0)"
    return (
        unresolved.join(unique_shingle_counts, "node", "left")
        .withColumn("most_shared", F.expr("n_shingles - coalesce(n_private, 0)"))
        .where(f"100 * most_shared >= {similarity.percent} * ({min_union_sql})")
        .selectExpr(
            "bucket", "node", "load", "cell", "root", "xxhash64(bucket, root) AS party"
        )
    )


def _visits(viable: DataFrame) -> DataFrame:
    """Assign nodes outside a bucket's largest component to its other cells, in cell-sized batches."""
    component_sizes = with_group_aggregates(
        viable, "party", "node", ["count(1) AS party_size"]
    )
    agg_exprs = [
        _IS_UNRESOLVED_SQL,
        "max_by(root, struct(party_size, root)) AS main_root",
    ]
    members = checkpoint(
        with_group_aggregates(
            component_sizes, "bucket", "node", agg_exprs, having="is_open"
        )
    )
    probe_targets = (
        members.where("root != main_root")
        .selectExpr("bucket", "node", "load", "cell AS own_cell")
        .join(members.select("bucket", "cell").distinct(), "bucket")
        .where("cell != own_cell")
        .select("cell", "node", "load")
        .distinct()
    )
    probes = with_group_aggregates(
        probe_targets, "cell", "node", ["ceil(sum(load)) AS n_turns"]
    ).selectExpr(
        "cell", "xxhash64(cell, pmod(xxhash64(node), n_turns)) AS turn", "node"
    )
    probes = checkpoint(probes)
    cell_members = (
        probes.drop("node")
        .distinct()
        .join(members.select("cell", "node").distinct(), "cell")
    )
    return probes.selectExpr("turn AS cell", "node", "true AS is_probe").union(
        cell_members.selectExpr("turn", "node", "false")
    )


def _verify_candidate_links(
    assignments: DataFrame, node_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each cell's probes with all of its nodes and return a spanning forest of the matches."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch["seats"]
            n_bytes = byte_lengths(cells.flatten().field("text"))
            cumulative_bytes = np.cumsum(
                segment_sums(n_bytes, cells.value_lengths().to_numpy())
            )
            _, starts, counts = np.unique(
                cumulative_bytes // SLICE_BYTES, return_index=True, return_counts=True
            )
            for start, count in zip(starts, counts):
                yield _build_spanning_forests(cells.slice(start, count), similarity)

    return (
        assignments.groupBy("cell", "node")
        .agg(F.expr("bool_or(is_probe) AS is_probe"))
        .join(node_texts, "node")
        .groupBy("cell")
        .agg(F.expr("collect_list(struct(node, is_probe, text)) AS seats"))
        .mapInArrow(verify_batches, "node bigint, root bigint")
    )


def _build_spanning_forests(
    cells: pa.ListArray, similarity: SimilarityConfig
) -> pa.RecordBatch:
    members = cells.flatten()
    nodes = members.field("node").to_numpy()
    is_probe = members.field("is_probe").to_numpy(zero_copy_only=False)
    shingles, sizes = similarity.shingle_sets(members.field("text"))
    cell_bounds = counts_to_offsets(cells.value_lengths().to_numpy())
    offsets = counts_to_offsets(sizes)
    labels = np.arange(len(nodes))
    for start, end in zip(cell_bounds, cell_bounds[1:]):
        probes = np.flatnonzero(is_probe[start:end])
        adjacency = similarity.links(
            shingles[offsets[start] : offsets[end]], sizes[start:end], probes
        )
        left, right = np.nonzero(adjacency)
        labels[start:end] = start + label_components(end - start, probes[left], right)
    roots = nodes.copy()
    np.minimum.at(roots, labels, nodes)
    is_child = roots[labels] != nodes
    return pa.record_batch({"node": nodes[is_child], "root": roots[labels][is_child]})
