"""Check reports against hand-computed results for ties, nulls, duplicates and rejected input."""

import json
from datetime import date

import pytest
from classmill.plans.baselines import append_version_baselines
from classmill.queries import flora, monitoring, preparation, serving, tracking
from classmill.sources.schemas import SCHEMAS
from tests.odd_tables import HEADER, MAIN_MODEL_NAME, write_folder
from tests.support import assert_same_rows
from tests.typed_rows import accuracy, day, request, run, stump, version

NAN = float("nan")


@pytest.fixture
def folder_of(spark, tmp_path):
    return lambda **tables: write_folder(tmp_path, dict.fromkeys(SCHEMAS, []) | tables)


def test_signature_requires_valid_json_with_named_inputs(spark, folder_of):
    valid = '{"inputs":[{"name":"petal_width"}]}'
    verdicts = {
        valid: "ok",
        f" {valid}\n": "ok",
        '{"note":1,"note":2,"inputs":[{"type":1,"type":2,"name":"petal_width"}]}': "ok",
        f"{valid}]": "no_signature",
        f"{valid}] junk": "no_signature",
        f"{valid},{valid}": "no_signature",
        f"[{valid}]": "no_signature",
        valid[:-1]: "no_signature",
        valid.replace('"', "'"): "no_signature",
        '{"inputs":[{"name":"petal_width"},{"type":"double"}]}': "no_signature",
        '{"inputs":[{"name":7}]}': "no_signature",
        '{"inputs":["petal_width"]}': "no_signature",
        '{"inputs":{"name":"petal_width"}}': "no_signature",
        '{"inputs":[{"name":"petal_width"}],"note":NaN}': "no_signature",
        "": "no_signature",
        None: "no_signature",
    }
    names = [str(index) for index in range(len(verdicts))]
    folder = folder_of(
        training_runs=[
            run(name, signature=text) for name, text in zip(names, verdicts)
        ],
        model_versions=[version(1, name, name) for name in names],
        scoring_requests=[request(int(name), name) for name in names],
    )
    actual = serving.validate_requests(spark, folder).orderBy("request_id").collect()
    assert dict(zip(verdicts, (row.verdict for row in actual))) == verdicts


def test_validation_reports_first_failing_input_of_latest_signature(spark, folder_of):
    def make_run_with_inputs(run_id, *names):
        return run(
            run_id, signature=json.dumps({"inputs": [{"name": name} for name in names]})
        )

    folder = folder_of(
        training_runs=[
            make_run_with_inputs("r", "petal_width", "sepal_width"),
            make_run_with_inputs("s", "sepal_width", "x", "y"),
        ],
        model_versions=[
            version(10, "r"),
            version(9, "s"),
            version(1, "s", "odd"),
            version(1, None, "no"),
        ],
        scoring_requests=[
            *2 * [request(1, values=(None, 1.0, NAN, 1.0))],
            request(2, values=(1.0, None, 1.0, NAN)),
            request(3, "odd", values=(None, None, None, None)),
            request(4, "no"),
            request(5, MAIN_MODEL_NAME.upper()),
            request(6, None),
        ],
    )
    assert_same_rows(
        serving.validate_requests(spark, folder).collect(),
        [
            (1, "ok", None),
            (2, "missing_input", "petal_width"),
            (3, "unknown_input", "x"),
            (4, "no_signature", None),
            (5, "unknown_model", None),
            (6, "unknown_model", None),
        ],
    )


def test_intake_rejects_malformed_files_and_lines(spark, folder_of):
    lines = f"{HEADER}\r\n1,NA,,-4.5,fern\r\n\r\n1,2,3\r\n"
    lines += "1cm,2,3,4,fern\n1,5,2,3,4,fern\n1e3,2,3,4,"
    files = [
        (1, None),
        (2, ""),
        (3, "1,2,3,4,fern\nbroken"),
        (4, lines),
        (4, lines),
        (5, HEADER),
    ]
    folder = folder_of(
        intake_files=[(file_id, None, day(1), text) for file_id, text in files]
    )
    assert_same_rows(
        preparation.intake_rejects(spark, folder).collect(),
        [
            (1, 0, "empty_file", None),
            (2, 0, "empty_file", None),
            (3, 1, "bad_header", "1,2,3,4,fern"),
            (4, 4, "field_count", "1,2,3"),
            (4, 5, "bad_number", "1cm,2,3,4,fern"),
            (4, 6, "field_count", "1,5,2,3,4,fern"),
            (4, 7, "bad_number", "1e3,2,3,4,"),
        ],
    )


def test_baselines_align_by_class_name_and_reject_mismatched_classes(
    spark, folder_of, schema
):
    folder = folder_of(
        training_runs=[
            run("none", None),
            run("ab"),
            run("ba", ("b", "a")),
            run("ac", ("a", "c")),
        ],
        model_versions=[
            version(index, run_id)
            for index, run_id in enumerate(["none", "ab", "ac", "ba"])
        ],
        holdout_scores=[
            *2 * [(1, "ab", [0.5, 0.5], 1)],
            (2, "ba", [0.9, NAN], 7),
            (3, "ac", [0.1, 0.9], 0),
            (4, "none", [1.0], 0),
        ],
    )
    assert_same_rows(
        monitoring.append_baseline_table(spark, folder).collect(),
        [
            (1, 1, "a", 0.5, "a", "b"),
            (1, 1, "b", 0.5, "a", "b"),
            (3, 2, "a", None, "b", None),
            (3, 2, "b", 0.9, "b", None),
        ],
    )
    store = flora.history(spark, folder)
    scores = flora.holdout_scores(spark, folder)
    _, rejected_df = append_version_baselines(
        store, scores, MAIN_MODEL_NAME, f"{schema}.baseline"
    )
    assert rejected_df.collect() == [("ac", 2, ["a", "c"])]


def test_registry_audit_reports_findings_by_precedence(spark, folder_of):
    folder = folder_of(
        training_runs=[
            run("early", ended=2),
            run("tied", ended=3),
            run("best", ended=5),
            run("open", status="RUNNING", ended=None),
            run("purged", ended=2),
        ],
        tree_nodes=[
            node for run_id in ("early", "tied", "best") for node in stump(run_id)
        ],
        run_metrics=[
            accuracy(1, "early", 80.0),
            accuracy(2, "tied", 80.0),
            accuracy(3, "best", 90.0),
            accuracy(4, "open", 99.0),
            accuracy(5, "purged", 95.0),
            accuracy(6, "purged", NAN),
        ],
        model_versions=[
            version(1, "tied", registered=4),
            version(2, "tied", registered=5),
            version(3, "open"),
            version(4, "purged", registered=1),
            version(5, None),
        ],
    )
    assert_same_rows(
        tracking.registry_audit(spark, folder).drop("registered_name").collect(),
        [
            (1, 1, 80.0, 80.0, "ok"),
            (2, 1, 80.0, 90.0, "not_best"),
            (3, 1, 99.0, 90.0, "unfinished"),
            (4, 1, None, None, "no_stored_model"),
            (5, None, None, None, "unknown_run"),
        ],
    )


def test_hyperparameters_group_numerically_and_best_run_can_be_logit(spark, folder_of):
    folder = folder_of(
        training_runs=[
            run("a", params={"eta": "1e-04", "max_depth": "3", "gamma": "3.0"}),
            run("b", params={"eta": " 1", "max_depth": "NA", "gamma": "-1"}),
            run(
                "c",
                experiment=2,
                params={"eta": "0.0001", "max_depth": "3.0", "gamma": "3"},
            ),
            run("d", experiment=2, kind="logit"),
            run("e", experiment=2),
        ],
        run_metrics=[
            accuracy(1, "a", 90.0),
            accuracy(2, "b", 90.0),
            accuracy(3, "c", 70.0, logged=2),
            accuracy(4, "c", 99.0),
            accuracy(5, "d", 80.0),
        ],
    )
    assert_same_rows(
        tracking.hyperparameter_summary(spark, folder).collect(),
        [
            (1e-4, 3.0, 3.0, 2, 2, 80.0, 90.0, 1),
            (None, None, None, 2, 1, 90.0, 90.0, 0),
        ],
    )


def test_two_latest_loadable_versions_are_compared_on_labelled_requests(
    spark, folder_of
):
    def make_request(request_id, sepal_length, label):
        return request(request_id, label=label, values=(sepal_length, 1.0, 1.0, 1.0))

    folder = folder_of(
        training_runs=[run("five"), run("seven"), run("purged")],
        tree_nodes=stump("five") + stump("seven", threshold=7.0),
        model_versions=[
            *(
                version(*pair)
                for pair in enumerate(["seven", "five", "seven", "purged"])
            ),
            *(version(model_version, "five", "twice") for model_version in (1, 2)),
            version(1, "five", "single"),
        ],
        scoring_requests=[
            *2 * [make_request(1, 6.0, "a")],
            make_request(2, 5.0, "a"),
            make_request(3, 9.0, "B"),
            make_request(4, 6.0, None),
        ],
    )
    assert_same_rows(
        serving.champion_challenger(spark, folder).collect(),
        [(MAIN_MODEL_NAME, 2, 1, 3, 1, 2, 1), ("twice", 2, 1, 0, 0, 0, 0)],
    )


def test_importance_is_compared_with_previous_version_that_has_splits(spark, folder_of):
    folder = folder_of(
        tree_nodes=[
            *stump("old", gain=3.0),
            *stump("old", "sepal_width", round_no=2),
            *stump("new", "petal_width"),
            *stump("leaf")[-1:],
        ],
        model_versions=[version(1, "old"), version(2, "leaf"), version(10, "new")],
    )
    assert_same_rows(
        tracking.importance_shift(spark, folder).drop("registered_name").collect(),
        [
            (10, "sepal_length", 1, 0.0, 0.75),
            (10, "sepal_width", 1, 0.0, 0.25),
            (10, "petal_width", 1, 1.0, 0.0),
        ],
    )


def test_class_report_includes_empty_classes_and_skips_invalid_scores(spark, folder_of):
    folder = folder_of(
        training_runs=[run("r", ("a", "b", "c"))],
        model_versions=[
            version(1, "r"),
            version(1, "r", "lost"),
            version(2, None, "lost"),
        ],
        holdout_scores=[
            *2 * [(1, "r", [0.4, 0.4, 0.2], 0)],
            (2, "r", [0.3, NAN, None], 1),
            (3, "r", [], 0),
            (4, "r", [0.0, 1.0, 0.0], 3),
        ],
    )
    assert_same_rows(
        monitoring.baseline_class_report(spark, folder).collect(),
        [
            (MAIN_MODEL_NAME, "a", 1, 2, 1, 0.5, 1.0, 2 / 3),
            (MAIN_MODEL_NAME, "b", 1, 0, 0, None, 0.0, 0.0),
            (MAIN_MODEL_NAME, "c", 0, 0, 0, None, None, None),
        ],
    )


def test_labels_without_exact_class_match_are_unseen(spark, folder_of):
    folder = folder_of(
        training_runs=[run("r"), run("open", None)],
        model_versions=[version(1, "r"), version(1, "open", "other")],
        scoring_requests=[
            request(1, label="a"),
            *2 * [request(2, label="A", asked=7)],
            request(3, label="A", asked=3),
            request(4, label=""),
            request(5),
            request(6, "other", "z"),
        ],
    )
    assert_same_rows(
        serving.unseen_labels(spark, folder).collect(),
        [
            (MAIN_MODEL_NAME, "A", 2, 0.5, date(2025, 7, 3)),
            (MAIN_MODEL_NAME, "", 1, 0.25, date(2025, 7, 20)),
        ],
    )


def test_overfitting_gap_uses_earliest_best_round(spark, folder_of):
    losses = [
        *(
            ("r", round_no, "val2", loss)
            for round_no, loss in enumerate([0.9, 0.5, 0.5], 1)
        ),
        *2 * [("r", 2, "val1", 0.25)],
        ("r", 3, "val1", 0.125),
        ("s", 1, "val2", 0.5),
        ("s", 1, "val1", NAN),
        ("t", 1, "val1", 0.5),
    ]
    folder = folder_of(eval_log=[(*row, day(1)) for row in losses])
    assert_same_rows(
        tracking.overfitting_by_run(spark, folder).collect(),
        [("r", 2, 0.25, 0.5, 0.25), ("s", 1, None, 0.5, None)],
    )
