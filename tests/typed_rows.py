"""Test row factories for the tracking tables and scoring requests."""

from datetime import datetime

from tests.odd_tables import MAIN_MODEL_NAME


def day(day_of_month: int) -> datetime:
    return datetime(2025, 7, day_of_month)


def run(run_id, classes=("a", "b"), experiment=1, status="FINISHED", ended=1, **fields):
    timestamps = (day(1), ended and day(ended))
    params = list(fields.get("params", {}).items())
    kind = fields.get("kind", "boosted")
    signature = fields.get("signature")
    return run_id, experiment, kind, status, *timestamps, "", params, classes, signature


def version(model_version, run_id, name=MAIN_MODEL_NAME, registered=9):
    return name, model_version, run_id, day(registered)


def request(
    request_id, name=MAIN_MODEL_NAME, label=None, values=(1.0, 1.0, 1.0, 1.0), asked=20
):
    return request_id, name, None, day(asked), day(asked), *values, label


def accuracy(entry_id, run_id, value, logged=1):
    return entry_id, run_id, "accuracy", value, day(logged)


def stump(run_id, feature="sepal_length", threshold=5.0, gain=1.0, round_no=1):
    """Build one round's tree nodes, predicting class 0 if feature <= threshold, else class 1."""
    leaves = [(0, 2, 1.0), (0, 3, -1.0), (1, 1, 0.0)]
    return [(run_id, round_no, 0, 1, feature, threshold, False, gain, 1.0, None)] + [
        (run_id, round_no, class_index, node_no, None, None, None, None, 1.0, value)
        for class_index, node_no, value in leaves
    ]
