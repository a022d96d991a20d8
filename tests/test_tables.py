"""Tests for catalog tables, batch retries, upserts and scratch storage."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from classmill.session import run_concurrently
from classmill.sources import tables
from classmill.sources.scratch import RowBuffer, ScratchFolder, shared_folder
from classmill.sources.tables import literal_frame, read_table
from classmill.sources.tracking import TrackingStore
from classmill.sources.upserts import KeyedTable
from tests.support import assert_same_rows


def test_overwrite_replaces_rows_and_sanitizes_dotted_column_names(spark, schema):
    for length in (1.0, 2.0):
        tables.overwrite_table(
            literal_frame(spark, [(length,)], "`Sepal.Length` double"), f"{schema}.t"
        )
    assert read_table(spark, f"{schema}.t").toArrow().to_pylist() == [
        {"Sepal_Length": 2.0}
    ]


def test_append_matches_columns_by_name_and_rejects_mismatches(spark, schema):
    name = f"{schema}.t"
    tables.append_table(literal_frame(spark, [(1, 2)], "`a b` int, `c.d` int"), name)
    tables.append_table(literal_frame(spark, [(2, 1)], "`c.d` int, `a b` int"), name)
    with pytest.raises(tables.ColumnMismatch):
        tables.append_table(
            literal_frame(spark, [(2, 1)], "`c.d` int, `A B` int"), name
        )
    assert read_table(spark, name).collect() == [(1, 2), (1, 2)]


def test_retried_batch_overwrites_only_its_previous_attempt(spark, schema):
    name = f"{schema}.t"
    for batch_id, values in [("first", [1]), ("second", [2]), ("second", [2, 3])]:
        tables.append_batch(literal_frame(spark, zip(values), "x int"), name, batch_id)
    assert_same_rows(
        read_table(spark, name).collect(), [(1, "first"), (2, "second"), (3, "second")]
    )
    with pytest.raises(ValueError, match="batch id"):
        tables.append_batch(literal_frame(spark, [], "x int"), name, "it's")


def test_batches_can_be_appended_concurrently(spark, schema):
    name = f"{schema}.t"
    run_concurrently(
        spark,
        [partial(tables.append_batch, spark.range(99), name, n) for n in range(12)],
    )
    row_counts = read_table(spark, name).groupBy(tables.BATCH_COLUMN).count()
    assert_same_rows(row_counts.collect(), [(batch_id, 99) for batch_id in range(12)])


def test_append_batch_handles_special_characters_in_path(spark, tmp_path):
    spark.sql(
        "CREATE SCHEMA awkward LOCATION {path}", path=str(tmp_path / "it's 100% é")
    )
    tables.append_batch(spark.range(3), "awkward.t", 0)
    assert read_table(spark, "awkward.t").count() == 3
    assert list((tmp_path / "it's 100% é" / "t").glob("batch-0-*/*.parquet"))


def test_failed_retry_preserves_existing_batch(spark, schema):
    name = f"{schema}.t"
    tables.append_batch(spark.range(5), name, "only")
    failing_df = spark.range(9).selectExpr(
        "IF(id = 8, raise_error('disk full'), id) AS id"
    )
    with pytest.raises(PySparkException, match="disk full"):
        tables.append_batch(failing_df, name, "only")
    assert read_table(spark, name).count() == 5


def test_snapshot_excludes_later_batches(spark, schema):
    name = f"{schema}.t"
    tables.append_batch(spark.range(3), name, 0)
    snapshot = tables.read_snapshot(spark, name)
    tables.append_batch(spark.range(4), name, 1)
    assert (snapshot.count(), tables.read_snapshot(spark, name).count()) == (3, 7)

    snapshot.createOrReplaceTempView("first_batch")
    assert tables.read_snapshot(spark, "first_batch").count() == 3


def test_schema_evolution_preserves_existing_rows(spark, schema):
    name = f"{schema}.t"
    for batch_id, ddl in enumerate(["a int, b int", "`{c.d}` int, a int"]):
        df = literal_frame(spark, [(1, 2)], ddl)
        tables.append_batch(tables.evolve_and_align_schema(df, name), name, batch_id)
    evolved_df = read_table(spark, name).select("a", "b", "`{c.d}`")
    assert_same_rows(evolved_df.collect(), [(1, 2, None), (2, None, 1)])


def test_upsert_handles_retries_deletes_and_snapshots(spark, schema):
    table, expected = KeyedTable(f"{schema}.t", ["key"], snapshot_every=2), {}
    batches = [
        {"a": 1, "b": 1, None: 1},
        {"a": 2, "c": 2},
        {"b": None, None: 3},
        {},
        {"b": 5, "a": None},
    ]
    for batch_id, changes in enumerate(batches):
        rows = [(key, value, value is None) for key, value in changes.items()]
        for _ in range(2):
            table.upsert(
                literal_frame(spark, rows, "key string, value int, is_deleted boolean"),
                batch_id,
            )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert_same_rows(table.read(spark).collect(), expected.items())


def test_store_append_does_not_modify_read_only_history(spark, schema, odd_folder):
    history = TrackingStore(spark, history=odd_folder)
    writable_store = TrackingStore(spark, schema, odd_folder)
    n_versions = history.read("model_versions").count()
    writable_store.append(
        "model_versions", history.read("model_versions").limit(1), "one"
    )
    assert writable_store.read("model_versions").count() == n_versions + 1
    assert history.read("model_versions").count() == n_versions
    with pytest.raises(ValueError, match="read-only"):
        history.append("model_versions", history.read("model_versions"), "two")


def test_buffer_spills_to_disk_without_losing_rows(spark, set_limits):
    set_limits(collect_bytes=100)
    buffer = RowBuffer(spark, "x bigint")
    for value in range(5):
        buffer.append(pa.table({"x": [value]}))
    assert buffer.frame().inputFiles()
    assert sorted(row.x for row in buffer.frame().collect()) == list(range(5))


def test_discarding_scratch_folder_preserves_other_folders(spark):
    retained = ScratchFolder(spark)
    discarded = ScratchFolder(spark)
    for folder in (retained, discarded):
        assert folder.path.startswith(shared_folder(spark).rstrip("/"))
        spark.range(1).write.parquet(folder.path)
    discarded.discard()
    assert Path(urlparse(retained.path).path).exists()
    assert not Path(urlparse(discarded.path).path).exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
