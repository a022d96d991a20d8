"""Small synthetic versions of every table, deliberately filled with invalid and edge-case values."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from classmill.sources.schemas import INTERCEPT, MEASUREMENTS, SCHEMAS

NAN = math.nan
START = datetime(2025, 1, 30)

# Class names that differ only in case, need quoting, or collide with baseline table columns.
SPECIES = ["alba", "Alba", "b.e `ta", "label", "", "élan"]
MAIN_MODEL_NAME = "prod.flora.species_model"
MODEL_NAMES = [MAIN_MODEL_NAME, "dev.a.shared", "dev.a.other"]

UNDECLARED_SCHEMAS = {
    "leaf_scans": (
        "scan_id bigint, `band.1` double, blank double, veins int, is_waxy boolean, cultivar string"
    ),
    "documents": "doc_id bigint, text string, lang string",
}

HEADER = "Sepal.Length,Sepal.Width,Petal.Length,Petal.Width,Species"
CSV_TEXTS = [
    None,
    "",
    "\n",
    HEADER,
    f"\n{HEADER}\n1,2,3,4,alba",
    f"{HEADER},Extra\n1,2,3,4,alba,5",
    f"{HEADER.replace('Petal.Width', 'Species')}\n1,2,3,alba,alba",
    f"{HEADER}\r\n1,2.5,-3,04.50,alba\r\n\r\n,NA,,NA,\r\n1,2,3,4,NA\r\n1,2,3",
    f"{HEADER}\n1.,2,3,4,a\n.5,2,3,4,a\n1e1,2,3,4,a\n 1,2,3,4,a\n١,2,3,4,a\nna,2,3,4,a\n \n,,,,,\n",
    "Species,Petal.Width,Sepal.Length,Sepal.Width,Petal.Length\n"
    "alba ,1,2,3,4\nalba ,1,2,3,4\nb,1,2,3,4\r",
]


def _signature(*names: object) -> str:
    return json.dumps({"inputs": [{"type": "double", "name": name} for name in names]})


SIGNATURES = [
    _signature(*MEASUREMENTS),
    _signature("petal_width", "sepal_length"),
    _signature("petal_width", "Sepal_Length", "stem"),
    _signature("petal_width", None),
    _signature(5),
    _signature(),
    _signature("petal_width") + " trailing",
    _signature("petal_width").replace('"', "'"),
    '{"inputs": {"name": "petal_width"}}',
    '{"inputs": ["petal_width"]}',
    "[]",
    "",
    None,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every table, using low-cardinality values so that ties are common."""
    rng = random.Random(seed)
    runs = [_run(rng, index) for index in range(36)]
    return {
        "specimens": [_specimen(rng, 3 * index) for index in range(90)],
        "leaf_scans": [_scan(rng, index) for index in range(40)],
        "intake_files": _with_duplicates(
            rng, [(index, None, START, text) for index, text in enumerate(CSV_TEXTS)]
        ),
        "experiments": [
            (
                1,
                "/flora/species",
                "prod",
                "flora",
                "species_model",
                "base_1",
                "ENABLED",
            ),
            (2, "/shared/one", "dev", "a", "shared", "base_2", "enabled"),
            (3, "/shared/two", "dev", "a", "shared", "base_3", "Enabled"),
            (4, "/padded", "dev", "a", "other", "base_4", "enabled "),
            (5, "/unregistered", "dev", "a", "new", "base_5", None),
        ],
        "training_runs": runs,
        "run_metrics": _with_duplicates(
            rng, [_metric(rng, index) for index in range(220)]
        ),
        "eval_log": _with_duplicates(
            rng, [row for run in runs[:14] for row in _losses(rng, run[0])]
        ),
        "tree_nodes": [row for run in runs[:30] for row in _trees(rng, run)],
        "logit_coefficients": [
            row for run in runs[:30] for row in _coefficients(rng, run)
        ],
        "model_versions": _versions(rng),
        "holdout_scores": _with_duplicates(
            rng, [_score(rng, index) for index in range(400)]
        ),
        "scoring_requests": _with_duplicates(
            rng, [_request(rng, index) for index in range(240)]
        ),
    }


def generate_learnable_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate training tables with predictive features and about 5% missing values."""
    rng = random.Random(seed)

    def inject_missing(*values: object) -> list:
        missing_values = (
            rng.choice([None, NAN]) if isinstance(value, float) else None
            for value in values
        )
        return [
            missing if rng.random() < 0.05 else value
            for value, missing in zip(values, missing_values)
        ]

    tables = {
        "specimens": [],
        "leaf_scans": [],
        "documents": [(-1, "", "x"), (-2, "AEOT🌱", "x")],
    }
    for row_id in range(400):
        class_code = rng.randrange(4)
        label = SPECIES[class_code]
        measurements = [round(rng.gauss(2 + 2 * class_code, 0.5), 1) for _ in range(4)]
        text = "".join(rng.choices("aeot 🌱" + 6 * "aeot"[class_code], k=40))
        tables["specimens"].append(
            (row_id, *inject_missing(row_id % 3, START, *measurements, label), None)
        )
        tables["leaf_scans"].append(
            (
                row_id,
                *inject_missing(
                    measurements[0], 1.0, class_code // 2, class_code % 2 == 0, label
                ),
            )
        )
        tables["documents"].append((row_id, *inject_missing(text, label)))
    return tables


def write_folder(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write one Parquet file per table. Requires an active SparkSession to parse the schemas."""
    for name, rows in tables.items():
        schema = to_arrow_schema(
            StructType.fromDDL((SCHEMAS | UNDECLARED_SCHEMAS)[name])
        )
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def _run_id(run_index: int) -> str:
    return f"{run_index:032x}"


def _random_timestamp(rng: random.Random) -> datetime:
    return START + timedelta(hours=12 * rng.randrange(10))


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 3)
    return rng.sample(rows, len(rows))


def _measurements(rng: random.Random) -> list[float | None]:
    return rng.choices(
        [None, NAN, -0.0, 0.0, 9999.0, *3 * [0.5, 1.0, 2.0, 3.25, 5.0]], k=4
    )


def _specimen(rng: random.Random, specimen_id: int) -> tuple:
    site = rng.choice([None, 1, 1, 1, 2, 3])
    timestamp = rng.choice([None, _random_timestamp(rng), _random_timestamp(rng)])
    species = rng.choice([None, *SPECIES])
    note = rng.choice([None, "", "NaN"])
    return (specimen_id, site, timestamp, *_measurements(rng), species, note)


def _scan(rng: random.Random, scan_id: int) -> tuple:
    band = rng.choice([None, NAN, rng.random()])
    veins = rng.choice([None, 0, 0, 7])
    return (
        scan_id,
        band,
        None,
        veins,
        rng.choice([None, True, False]),
        rng.choice([None, *SPECIES]),
    )


def _run(rng: random.Random, run_index: int) -> tuple:
    """Generate a run. Runs 0-7 are in the main experiment; 0-5 share classes in varying order."""
    is_main = run_index < 8
    classes = (
        rng.sample(SPECIES[:5], 5)
        if run_index < 6
        else rng.sample(SPECIES, rng.randint(2, 6))
    )
    param_values = [
        "1e-04",
        "0.0001",
        "3",
        "3.0",
        "NA",
        " 3",
        "3\n",
        "-3",
        "3.",
        "1d",
        None,
    ]
    param_names = rng.sample(
        ["eta", "max_depth", "gamma", "sample_weighting", "Eta"], 3
    )
    return (
        _run_id(run_index),
        1 if is_main else rng.choice([2, 2, 2, 3, 4, 5, 99]),
        "logit" if run_index % 2 else "boosted",
        rng.choice(["FINISHED", "FINISHED", "FINISHED", "FAILED"]),
        START,
        rng.choice([None, _random_timestamp(rng), _random_timestamp(rng)]),
        f"store:/{run_index}",
        rng.choice(
            [None, *4 * [[(name, rng.choice(param_values)) for name in param_names]]]
        ),
        classes if is_main or rng.random() < 0.85 else None,
        SIGNATURES[run_index % len(SIGNATURES)],
    )


def _metric(rng: random.Random, row_id: int) -> tuple:
    metric = rng.choice(["accuracy", "accuracy", "Accuracy", "AIC", "ResSS"])
    value = rng.choice([None, NAN, 0.0, 80.0, 80.0, 90.0, 90.0, 95.5])
    return (row_id, _run_id(rng.randrange(38)), metric, value, _random_timestamp(rng))


def _losses(rng: random.Random, run_id: str) -> list[tuple]:
    values = rng.choice([[None, NAN], [None, NAN, 0.2, 0.3, *12 * [0.5, 0.6]]])
    return [
        (
            run_id,
            round_no,
            dataset,
            rng.choice(values) if round_no < 28 else 0.1,
            _random_timestamp(rng),
        )
        for round_no in range(1, rng.randint(2, 30))
        for dataset in ("val1", "val2")
        if rng.random() < 0.9
    ]


def _trees(rng: random.Random, run: tuple) -> list[tuple]:
    """Generate tree nodes for every boosted run and for a few logit runs, which must ignore them."""

    def build_subtree(node_no: int) -> list[tuple]:
        if node_no >= 8 or rng.random() < 0.5:
            return [
                (
                    node_no,
                    None,
                    None,
                    None,
                    None,
                    1.0,
                    rng.choice([None, -0.5, 0.25, 0.25, 1.0]),
                )
            ]
        split_rule = (
            rng.choice([None, 1.0, 2.0, 3.0]),
            rng.choice([None, True, False]),
        )
        split_node = (
            node_no,
            rng.choice(MEASUREMENTS),
            *split_rule,
            rng.choice([None, 2.0, 4.0]),
            3.0,
            None,
        )
        return [
            split_node,
            *build_subtree(2 * node_no),
            *build_subtree(2 * node_no + 1),
        ]

    if run[2] == "logit" and rng.random() < 0.8:
        return []
    return [
        (run[0], round_no, class_code, *node)
        for round_no in range(1, rng.randint(3, 4))
        for class_code, _ in enumerate(run[8] or SPECIES[:2])
        for node in build_subtree(1)
    ]


def _coefficients(rng: random.Random, run: tuple) -> list[tuple]:
    if run[2] == "boosted" and rng.random() < 0.8:
        return []
    terms = [INTERCEPT, *rng.sample(MEASUREMENTS, rng.randint(3, 4))]
    classes = run[8] or SPECIES[:2]
    return [
        (run[0], name, term, rng.uniform(-2, 2))
        for name in classes[:-1]
        for term in terms
    ]


def _versions(rng: random.Random) -> list[tuple]:
    main_versions = [
        (MAIN_MODEL_NAME, version, _run_id(run_index))
        for version, run_index in zip((2, 3, 5, 7, 9, 10), (0, 1, 6, 0, 3, 2))
    ]
    other_versions = [
        (
            name,
            version,
            rng.choice([None, *(_run_id(rng.randrange(8, 38)) for _ in range(7))]),
        )
        for name in MODEL_NAMES[1:]
        for version in rng.sample(range(1, 30), 12)
    ]
    single_version_models = [
        (f"dev.b.model_{run_index}", 1, _run_id(run_index))
        for run_index in range(8, 38)
    ]
    return [
        (*row, _random_timestamp(rng))
        for row in main_versions + other_versions + single_version_models
    ]


def _score(rng: random.Random, row_id: int) -> tuple:
    probabilities = rng.choices(
        [None, NAN, *5 * [0.0, 0.2, 0.4, 0.4, 0.7]], k=rng.randint(0, 6)
    )
    label_code = rng.choice([None, -1, 0, 0, 1, 1, 2, 3, 7])
    return (
        row_id,
        _run_id(rng.randrange(38)),
        rng.choice([None, *9 * [probabilities]]),
        label_code,
    )


def _request(rng: random.Random, request_id: int) -> tuple:
    model_name = rng.choice(
        [
            None,
            MAIN_MODEL_NAME.upper(),
            *MODEL_NAMES,
            *3 * [f"dev.b.model_{rng.randrange(8, 38)}"],
        ]
    )
    requested_at = _random_timestamp(rng)
    received_at = requested_at + timedelta(
        hours=24, microseconds=rng.choice([-1, 0, 1])
    )
    species = rng.choice([None, "élan", "alba ", *SPECIES])
    return (
        request_id,
        model_name,
        rng.choice([None, 1, 2]),
        requested_at,
        received_at,
        *_measurements(rng),
        species,
    )
