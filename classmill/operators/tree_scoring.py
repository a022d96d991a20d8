"""Scoring with stored trees by adding leaf values to margins, for any number and size of models."""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from classmill.functions.arrays import matrix
from classmill.functions.forests import Forest
from classmill.limits import Limits
from classmill.operators.features import feature_struct
from classmill.operators.lookups import KeySalter
from classmill.operators.partitioning import group_by_bucket
from classmill.sources.scratch import checkpoint


class TreeScorer:
    """Scores each row with the trees of its run.

    Trees that fit in one process are broadcast to every task, which avoids a shuffle. If there are
    too many models for that, rows and trees are shuffled and cogrouped instead. If a single model
    is too large, its trees are applied in batches, which is exact because margins are additive.

    Args:
        n_nodes: total node count, if known; avoids trying to collect too many nodes.
        largest: node count of the largest model, if also known; avoids counting nodes per tree.
    """

    def __init__(
        self,
        nodes: DataFrame,
        features: Sequence[str],
        n_nodes: int = 0,
        largest: float = math.inf,
    ):
        self._n_nodes, self._largest = n_nodes, largest
        self._nodes = nodes.drop("gain", "cover")
        self._features = list(features)
        self._limits = Limits.of(nodes.sparkSession)
        self._whole = None
        if n_nodes <= self._limits.model_nodes:
            table = self._nodes.limit(self._limits.model_nodes + 1).toArrow()
            if len(table) <= self._limits.model_nodes:
                self._whole = Forest.from_nodes(table, self._features)

    @property
    def is_small(self) -> bool:
        """Whether the whole forest is small enough to broadcast to every task."""
        return self._whole is not None

    def add_leaves(
        self,
        df: DataFrame,
        run_id: Column,
        sizing_df: DataFrame | None = None,
        runs: DataFrame | None = None,
    ) -> DataFrame:
        """Add leaf values to ``margins``. Null margins and runs without trees are left unchanged.

        Args:
            sizing_df: a cheaper DataFrame used to count rows per run, as in a lookup join.
            runs: a per-run table too large to broadcast, used only when ``is_small`` is false. Its
                columns, including ``margins``, are joined on before scoring, in the same shuffle.
        """
        if self._whole is not None:
            return self.add_forest(df, run_id, self._whole)
        for nodes, n_nodes, is_single_run in self._tree_ranges():
            if runs is None and (n_nodes <= self._limits.model_nodes or is_single_run):
                df = checkpoint(self.add_forest(df, run_id, self._collect(nodes)))
                continue
            if sizing_df is None:
                sizing_df = df = checkpoint(df)
            df = self._add_by_shuffle(df, run_id, sizing_df, runs, nodes, n_nodes)
            runs = None
        return df

    def forests(self) -> Iterator[Forest]:
        """Yield a single model's trees by round and class, in batches that fit in one process."""
        if self._whole is not None:
            yield self._whole
        else:
            yield from (self._collect(nodes) for nodes, *_ in self._tree_ranges())

    def add_forest(self, df: DataFrame, run_id: Column, forest: Forest) -> DataFrame:
        """Update the ``margins`` column using a forest that is sent to every task."""

        @F.arrow_udf("array<double>")
        def add_leaves(
            run_ids: pa.Array, values: pa.Array, margins: pa.Array
        ) -> pa.Array:
            return forest.add_leaves(run_ids, matrix(values.flatten()), margins)

        # Nondeterministic so the optimiser does not inline the UDF into a filter and score twice.
        udf = add_leaves.asNondeterministic()
        return df.withColumn(
            "margins", udf(run_id, feature_struct(self._features), "margins")
        )

    def _collect(self, nodes: DataFrame) -> Forest:
        return Forest.from_nodes(nodes.toArrow(), self._features)

    def _tree_ranges(self) -> Iterator[tuple[DataFrame, int, bool]]:
        """Yield batches of consecutive trees in which no run exceeds the node limit.

        An oversized tree gets its own batch. Each batch is yielded with its node count, and whether
        each of its (round, class) positions belongs to a single run.
        """
        if self._largest <= self._limits.model_nodes:
            yield self._nodes, self._n_nodes, False
            return
        tree_key = F.shiftleft(F.col("round_no").cast("bigint"), 32) + F.col(
            "class_code"
        )
        tree_sizes = (
            self._nodes.groupBy(tree_key.alias("place"), "run_id")
            .count()
            .groupBy("place")
            .agg(F.max("count"), F.sum("count"))
        )
        start, max_nodes, total = None, 0, 0
        for key, tree_max, tree_total in tree_sizes.orderBy("place").toLocalIterator():
            if start is not None and max_nodes + tree_max > self._limits.model_nodes:
                yield self._nodes.where(
                    tree_key.between(start, key - 1)
                ), total, total == max_nodes
                start, max_nodes, total = None, 0, 0
            start = key if start is None else start
            max_nodes = max_nodes + tree_max
            total = total + tree_total
        yield self._nodes.where(tree_key >= start), total, total == max_nodes

    def _add_by_shuffle(
        self,
        df: DataFrame,
        run_id: Column,
        sizing_df: DataFrame,
        runs: DataFrame | None,
        nodes: DataFrame,
        n_nodes: int,
    ) -> DataFrame:
        """Score by salting each run's rows into bounded groups and replicating its trees to each."""
        features, input_cols = self._features, df.columns
        run_fields = [] if runs is None else runs.drop("run_id").schema.fields
        schema = StructType([*df.schema, *run_fields]).toNullable()
        arrow_schema = to_arrow_schema(schema)
        models = (
            nodes if runs is None else nodes.unionByName(runs, allowMissingColumns=True)
        )
        salter = KeySalter(sizing_df.select(run_id.alias("_run")), ["_run"])
        sides = [
            salter.salted(
                df.withColumns({"_run": run_id, "_values": feature_struct(features)})
            ),
            salter.copied(models.withColumn("_run", F.col("run_id"))),
        ]

        def score_bucket(bucket: pa.Table, model_rows: pa.Table) -> pa.Table:
            run_rows = model_rows.filter(model_rows["node_no"].is_null())
            run_indices = pc.index_in(bucket["_run"], run_rows["_run"], skip_nulls=True)
            columns = {name: bucket[name] for name in input_cols}
            columns |= {
                field.name: run_rows[field.name].take(run_indices)
                for field in run_fields
            }
            tree_nodes = model_rows.filter(model_rows["node_no"].is_valid())
            margins = Forest.from_nodes(tree_nodes, features).add_leaves(
                bucket["_run"].combine_chunks(),
                matrix(bucket["_values"].flatten()),
                columns["margins"].combine_chunks(),
            )
            # Spark requires an exact schema match, including time zones and nested nullability.
            return pa.table(columns | {"margins": margins}).cast(arrow_schema)

        # No run has more salts than there are buckets, so no bucket gets duplicate trees.
        n_buckets = max(
            math.ceil((salter.n_rows + n_nodes) / self._limits.task_rows),
            df.sparkSession.sparkContext.defaultParallelism,
        )
        bucket_key = F.hash("_run") + F.col("_salt") % n_buckets
        row_bytes = 16 * len(schema)
        left, right = (
            group_by_bucket(side, bucket_key, n_buckets, row_bytes) for side in sides
        )
        return left.cogroup(right).applyInArrow(score_bucket, schema)
