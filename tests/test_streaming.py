"""Streaming tests for late corrections and recovery from a crash between write and commit."""

from datetime import datetime
from functools import partial
from pathlib import Path
from threading import Barrier

from pyspark.sql import SparkSession

from classmill.operators.settings import BoostingSettings
from classmill.plans.experiments import Experiment
from classmill.session import run_concurrently
from classmill.sources.schemas import MEASUREMENTS, SCHEMAS
from classmill.sources.tables import BATCH_COLUMN, literal_frame, read_folder_table
from classmill.sources.tracking import TrackingStore
from classmill.streaming import intake, serving, tracking
from classmill.streaming.copies import deduplicate_stream
from classmill.streaming.replay import replay
from tests.odd_tables import HEADER, MAIN_MODEL_NAME
from tests.support import assert_same_rows

EARLY = datetime(2025, 1, 1)
LATE = datetime(2025, 1, 2)


class ReplayingSource:
    """Test source that runs each micro-batch twice to simulate a crash just before its commit."""

    def __init__(self, spark: SparkSession, folder: Path, table: str, job):
        self._spark = spark
        self._schema = SCHEMAS[table]
        self._job = job
        self._inbox = str(folder / "inbox")
        self._checkpoints = folder / "checkpoints"

    def deliver(self, rows) -> None:
        literal_frame(self._spark, rows, self._schema).write.mode("append").parquet(
            self._inbox
        )
        batch_id = self._run()
        for filename in (f"{batch_id}", f".{batch_id}.crc"):
            (self._checkpoints / "commits" / filename).unlink()
        assert self._run() == batch_id

    def _run(self) -> int:
        writer = self._job(
            self._spark.readStream.schema(self._schema).parquet(self._inbox)
        )
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=str(self._checkpoints)
        )
        query.awaitTermination()
        return query.lastProgress["batchId"]


def csv_file(file_id: int, *species: str) -> tuple:
    lines = [f"{len(name.strip())},1,1,1,{name}" for name in species]
    return (file_id, None, EARLY, "\n".join([HEADER, *lines, "cut,off"]))


def test_hot_key_duplicates_are_dropped_before_shuffle(spark, tmp_path):
    input_dir, counts = str(tmp_path / "inbox"), []
    spark.range(0, 30_000, 1, 4).selectExpr(
        "IF(id % 3 = 0, 0, id) AS id"
    ).write.parquet(input_dir)
    deduped_df = deduplicate_stream(
        spark.readStream.schema("id bigint").parquet(input_dir), "id"
    )
    writer = deduped_df.writeStream.foreachBatch(
        lambda batch, _: counts.append(batch.count())
    )
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "state")
    )
    query.awaitTermination()
    assert counts == [20_001]
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_running_stream_picks_up_new_model_version(spark, schema, odd_folder, tmp_path):
    store = TrackingStore(spark, schema, odd_folder)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    requests = spark.readStream.schema(SCHEMAS["scoring_requests"]).parquet(
        str(input_dir)
    )
    writer = serving.score_requests(requests, store, MEASUREMENTS, f"{schema}.scores")
    query = writer.start(checkpointLocation=str(tmp_path / "checkpoints"))

    def send_request(request_id):
        request = (
            request_id,
            MAIN_MODEL_NAME,
            None,
            EARLY,
            EARLY,
            1.0,
            1.0,
            1.0,
            1.0,
            None,
        )
        request_df = literal_frame(spark, [request], SCHEMAS["scoring_requests"])
        request_df.write.parquet(str(input_dir), "append")
        query.processAllAvailable()

    try:
        send_request(1)
        version = literal_frame(
            spark, [(MAIN_MODEL_NAME, 11, None, LATE)], SCHEMAS["model_versions"]
        )
        store.append("model_versions", version, "new")
        send_request(2)
    finally:
        query.stop()
    scores = spark.table(f"{schema}.scores").select(
        "request_id", "model_version", "outcome"
    )
    assert_same_rows(scores.collect(), [(1, 10, "scored"), (2, 11, "no_stored_model")])


def test_metric_corrections_replace_then_delete_best_run(spark, schema, tmp_path):
    runs = literal_frame(
        spark, [("a", 1), ("b", 1)], "run_id string, experiment_id bigint"
    )
    best_runs = tracking.best_run_table(f"{schema}.leaders")
    source = ReplayingSource(
        spark,
        tmp_path,
        "run_metrics",
        lambda df: tracking.track_best_runs(df, runs, best_runs),
    )

    source.deliver(
        [(1, "a", "accuracy", 95.0, EARLY), (2, "b", "accuracy", 90.0, LATE)]
    )
    assert best_runs.read(spark).collect() == [(1, 2, "a", 95.0)]
    source.deliver(
        [(3, "a", "accuracy", None, EARLY), (4, "b", "accuracy", 99.0, EARLY)]
    )
    assert best_runs.read(spark).collect() == [(1, 1, "b", 90.0)]
    source.deliver(
        [
            (5, "b", "accuracy", float("nan"), LATE),
            (6, "unknown", "accuracy", 1.0, LATE),
        ]
    )
    assert best_runs.read(spark).isEmpty()


def test_late_arriving_round_retracts_early_stop_signal(spark, schema, tmp_path):
    signals = tracking.stop_signal_table(f"{schema}.signals")
    source = ReplayingSource(
        spark,
        tmp_path,
        "eval_log",
        lambda df: tracking.signal_early_stops(df, signals, 2),
    )

    source.deliver([("r", round_no, "val2", 0.5, EARLY) for round_no in (1, 2, 2, 4)])
    assert signals.read(spark).collect() == [("r", 4, 1, 0.5)]
    source.deliver([("r", 3, "val2", 0.4, LATE)])
    assert signals.read(spark).isEmpty()


def test_retraining_adds_one_version_per_batch_of_new_trainable_data(
    spark, schema, store, tmp_path
):
    experiment = Experiment("/stream", *schema.split("."), "model")
    lines = f"{schema}.lines"
    rejects = f"{schema}.rejects"
    settings = [BoostingSettings(rounds=1)]
    source = ReplayingSource(
        spark,
        tmp_path,
        "intake_files",
        lambda files: intake.retrain_and_promote(
            files, lines, rejects, store, experiment, settings, unify_labels=True
        ),
    )
    single_class = csv_file(1, *30 * ["fern"], "FERN", "fern ")
    # The first two classes have identical features; the third is separable, so its run scores best.
    inseparable = csv_file(2, *30 * ["moss"])
    separable = csv_file(3, *200 * ["liverwort"])
    for files in (
        [single_class],
        [inseparable, single_class],
        [inseparable],
        [separable],
    ):
        source.deliver(files)

    assert (spark.table(lines).count(), spark.table(rejects).count()) == (262, 3)
    assert sorted(run.classes for run in store.read("training_runs").collect()) == [
        ["fern", "liverwort", "moss"],
        ["fern", "moss"],
    ]
    assert store.read("model_versions").count() == 2
    baseline = experiment.qualified_baseline_table
    counts_sql = (
        f"SELECT model_version, count(*), count(liverwort) FROM {baseline} GROUP BY 1"
    )
    assert_same_rows(spark.sql(counts_sql).collect(), [(1, 16, 0), (2, 66, 66)])


def test_labels_are_not_normalized_by_default(spark, schema, store, tmp_path):
    experiment = Experiment("/stream", *schema.split("."), "model")
    args = (
        f"{schema}.lines",
        f"{schema}.rejects",
        store,
        experiment,
        [BoostingSettings(rounds=1)],
    )
    source = ReplayingSource(
        spark,
        tmp_path,
        "intake_files",
        lambda files: intake.retrain_and_promote(files, *args),
    )
    source.deliver([csv_file(1, *9 * ["fern"], "FERN", "fern ")])
    assert store.read("training_runs").first().classes == ["FERN", "fern", "fern "]


def test_concurrent_replays_do_not_modify_session_config(spark, odd_folder):
    original_conf = spark.conf.getAll
    barrier = Barrier(2, timeout=120)
    observed_confs = []

    def record_conf(batch, _):
        batch.count()
        barrier.wait()
        observed_confs.append(
            (
                spark.conf.getAll,
                batch.sparkSession.conf.get("spark.sql.shuffle.partitions"),
            )
        )

    versions = read_folder_table(spark, odd_folder, "model_versions")
    job = partial(
        replay, versions, lambda df: df.writeStream.foreachBatch(record_conf), [1]
    )
    run_concurrently(spark, [job, job])
    assert (
        observed_confs == 2 * [(original_conf, "2")]
        and spark.conf.getAll == original_conf
    )
