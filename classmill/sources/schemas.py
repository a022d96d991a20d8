"""Schema definitions for the tables that the library reads and writes."""

MEASUREMENTS = ("sepal_length", "sepal_width", "petal_length", "petal_width")

_MEASUREMENTS_DDL = ", ".join(f"{name} double" for name in MEASUREMENTS)

NODES_DDL = (
    "round_no int, class_code int, node_no bigint, feature string, threshold double, "
    "missing_left boolean, gain double, cover double, leaf_value double"
)
COEFFICIENTS_DDL = "class_name string, term string, estimate double"

INTERCEPT = "(Intercept)"

# Values of eval_log.dataset that identify training and holdout losses.
TRAIN_DATASET = "val1"
HOLDOUT_DATASET = "val2"

SCHEMAS = {
    "specimens": (
        f"specimen_id bigint, site_id bigint, measured_at timestamp_ntz, {_MEASUREMENTS_DDL}, "
        "species string, field_note string"
    ),
    "intake_files": "file_id bigint, site_id bigint, exported_at timestamp_ntz, csv_text string",
    "scoring_requests": (
        "request_id bigint, registered_name string, site_id bigint, requested_at timestamp_ntz, "
        f"received_at timestamp_ntz, {_MEASUREMENTS_DDL}, confirmed_species string"
    ),
    "holdout_scores": "score_id bigint, run_id string, probabilities array<double>, label_code int",
    "experiments": (
        "experiment_id bigint, experiment_name string, catalog_name string, schema_name string, "
        "model_name string, baseline_table string, monitoring_mode string"
    ),
    "training_runs": (
        "run_id string, experiment_id bigint, model_type string, status string, "
        "started_at timestamp_ntz, ended_at timestamp_ntz, artifact_uri string, "
        "params array<struct<param_name: string, param_value: string>>, "
        "classes array<string>, signature string"
    ),
    "run_metrics": (
        "entry_id bigint, run_id string, metric string, metric_value double, "
        "logged_at timestamp_ntz"
    ),
    "eval_log": (
        "run_id string, round_no int, dataset string, mlogloss double, logged_at timestamp_ntz"
    ),
    "tree_nodes": f"run_id string, {NODES_DDL}",
    "saved_trees": f"run_id string, {NODES_DDL}",
    "saved_rounds": (
        "run_id string, round_no int, train_loss double, holdout_loss double, "
        "holdout_accuracy double"
    ),
    "logit_coefficients": f"run_id string, {COEFFICIENTS_DDL}",
    "feature_importance": (
        "run_id string, feature string, gain_share double, cover_share double, "
        "frequency_share double, place int"
    ),
    "model_versions": (
        "registered_name string, model_version bigint, run_id string, registered_at timestamp_ntz"
    ),
}
