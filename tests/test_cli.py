"""Test the CLI end to end, from file ingestion to scoring and monitoring."""

import json
import shutil

import pytest

from classmill.cli import main
from classmill.queries import expected_sql
from classmill.sources.tables import BATCH_COLUMN
from tests.support import assert_same_rows, connect_duckdb


def test_load_train_promote_score_and_monitor(spark, schema, small_folder, capsys):
    tracking_args = f"--tracking-schema {schema}"
    model_args = (
        f"{tracking_args} --table {schema}.plants --key file_id line_no --label species --experiment /cli "
        f"--catalog prod --schema flora --model-name species_model "
        f"--baseline-table {schema}.baseline"
    )
    commands = [
        f"load --files {small_folder}/intake_files.parquet --training-table {schema}.plants "
        f"--quarantine-table {schema}.rejects",
        f"train-logit {model_args}",
        f"train-boosted {model_args} --rounds 1 --monitoring-mode disabled",
        f"promote {model_args}",
        f"score {tracking_args} --requests {small_folder}/scoring_requests.parquet "
        f"--predictions-table {schema}.scores",
    ]
    for command in commands:
        main(command.split())

    _, logit_version, trained_uri, promoted_uri, _ = (
        capsys.readouterr().out.splitlines()
    )
    assert logit_version == "prod.flora.species_model/1"
    assert trained_uri == promoted_uri and trained_uri.endswith("/species_model")
    version_counts_df = (
        spark.table(f"{schema}.baseline").groupBy("model_version").count()
    )
    assert version_counts_df.collect() == [(3, spark.table(f"{schema}.plants").count())]
    outcomes_df = (
        spark.table(f"{schema}.scores").select("outcome", "model_version").distinct()
    )
    assert set(outcomes_df.collect()) == {("scored", 3), ("unknown_model", None)}

    requests_path = f"{small_folder}/scoring_requests.parquet"
    main(
        f"monitor {model_args} --requests {requests_path} --report-schema {schema}".split()
    )
    n_scored = spark.table(f"{schema}.scores").where("outcome = 'scored'").count()
    monthly_drift_pdf = spark.table(f"{schema}.prediction_drift").toPandas()
    assert monthly_drift_pdf.n_requests.sum() == n_scored and set(
        monthly_drift_pdf.n_baseline
    ) == {version_counts_df.first()[1]}
    assert spark.table(f"{schema}.feature_drift").count() == 4 * len(monthly_drift_pdf)
    baseline_metrics_sql = "count(label), 100 * avg(int(prediction = label))"
    live_accuracy_df = spark.table(f"{schema}.live_accuracy").where("model_version = 3")
    assert_same_rows(
        live_accuracy_df.select("n_baseline", "baseline_accuracy").collect(),
        spark.sql(f"SELECT {baseline_metrics_sql} FROM {schema}.baseline").collect(),
    )


@pytest.mark.parametrize(
    ("source", "command", "query"),
    [
        (
            "intake_files",
            "stream-load --training-table {schema}.result --quarantine-table {schema}.rejects",
            "create_training_table",
        ),
        (
            "scoring_requests",
            "stream-score --predictions-table {schema}.result --tracking-schema {schema} "
            "--history {folder}",
            "batch_scoring_job",
        ),
    ],
)
def test_stream_deduplicates_redelivered_records(
    spark, schema, small_folder, tmp_path, source, command, query
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    command = command.format(schema=schema, folder=small_folder)
    for file_stem in ("first", "again"):
        shutil.copy(f"{small_folder}/{source}.parquet", inbox / f"{file_stem}.parquet")
        main(f"{command} --inbox {inbox} --checkpoint {tmp_path}/state".split())
    assert_same_rows(
        spark.table(f"{schema}.result").drop(BATCH_COLUMN).collect(),
        connect_duckdb(small_folder).sql(expected_sql(query)).fetchall(),
    )


def test_run_records_param_overrides_and_column_types(spark, schema):
    columns = (
        "id",
        "id / 7 AS size",
        "int(id % 5) AS veins",
        "id % 2 = 0 AS waxy",
        "id % 3 AS kind",
    )
    spark.range(60).selectExpr(*columns).write.saveAsTable(f"{schema}.plants")
    main(
        f"train-boosted --tracking-schema {schema} --table {schema}.plants --key id --label kind "
        "--experiment /cli --model-name plants --monitoring-mode disabled "
        "--rounds 1 --eta 0.5 --max-depth 2 --gamma 0".split()
    )
    (run,) = spark.table(f"{schema}.training_runs").collect()
    assert {("eta", "0.5"), ("max_depth", "2"), ("gamma", "0.0")} <= set(
        map(tuple, run.params)
    )
    inputs = [
        (entry["name"], entry["type"]) for entry in json.loads(run.signature)["inputs"]
    ]
    assert inputs == [("size", "double"), ("veins", "integer"), ("waxy", "logical")]


def test_report_writes_output_table_and_rejects_unknown_query(
    spark, schema, small_folder, capsys
):
    options = f"--folder {small_folder} --output-table {schema}.latest".split()
    main(["report", "tracking.latest_version", *options])
    assert_same_rows(
        spark.table(f"{schema}.latest").collect(),
        connect_duckdb(small_folder).sql(expected_sql("latest_version")).fetchall(),
    )
    with pytest.raises(SystemExit):
        main(["report", "tracking.nothing", *options])
    assert "there is no query tracking.nothing" in capsys.readouterr().err
