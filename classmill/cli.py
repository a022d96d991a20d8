"""Run classmill's jobs. Tables are given by their qualified name or as a Parquet path."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from classmill.operators.features import Roles
from classmill.operators.newton import UNWEIGHTED, WEIGHTINGS
from classmill.operators.runs import TUNED_PARAMS
from classmill.operators.settings import BoostingSettings
from classmill.plans.experiments import Experiment
from classmill.plans.intake import create_training_table
from classmill.plans.monitoring import monitor
from classmill.plans.promotion import Promotion, loadable_runs, promote
from classmill.plans.recording import Execution
from classmill.plans.serving import score_requests
from classmill.plans.training import PRODUCTION_SETTINGS, train_boosted, train_logit
from classmill.session import session_builder
from classmill.sources.schemas import MEASUREMENTS, SCHEMAS
from classmill.sources.tables import overwrite_table, read_table
from classmill.sources.tracking import TrackingStore
from classmill.streaming import intake, serving

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job and print its result."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("classmill").setLevel(logging.INFO)
    print(arguments.job(session_builder().getOrCreate(), arguments))


def _run_load(spark: SparkSession, arguments: argparse.Namespace) -> str:
    """Create or replace a training table from a table of delivered CSV files."""
    files_df = read_table(spark, arguments.files)
    create_training_table(
        files_df, arguments.training_table, arguments.quarantine_table
    )
    return arguments.training_table


def _run_train_boosted(spark: SparkSession, arguments: argparse.Namespace) -> str:
    """Train three boosted models, register the best run and append its baseline."""
    cli_params = {name: getattr(arguments, name) for name in ("rounds", *TUNED_PARAMS)}
    overrides = {name: value for name, value in cli_params.items() if value is not None}
    settings = list(
        dict.fromkeys(replace(preset, **overrides) for preset in PRODUCTION_SETTINGS)
    )
    execution = _build_execution(spark, arguments)
    roles = _infer_column_roles(spark, arguments)
    return _get_model_uri(
        train_boosted(execution, arguments.table, roles, settings).promotion
    )


def _run_train_logit(spark: SparkSession, arguments: argparse.Namespace) -> str:
    """Fit a multinomial logit, record its statistics and register it."""
    execution = _build_execution(spark, arguments)
    roles = _infer_column_roles(spark, arguments)
    result = train_logit(
        execution,
        arguments.table,
        roles,
        arguments.sample_weighting,
        arguments.train_rows_only,
    )
    return f"{execution.experiment.registered_name}/{result.model_version}"


def _run_promote(spark: SparkSession, arguments: argparse.Namespace) -> str:
    """Register the best stored run, with the whole table as the holdout of its baseline."""
    execution = _build_execution(spark, arguments)
    holdout_df = read_table(spark, arguments.table)
    candidates = loadable_runs(execution.store, execution.experiment)
    return _get_model_uri(
        promote(
            execution, candidates, holdout_df, _infer_column_roles(spark, arguments)
        )
    )


def _run_score(spark: SparkSession, arguments: argparse.Namespace) -> str:
    """Score a table of requests, each with the latest version of the model that it names."""
    store = _store(spark, arguments)
    requests_df = read_table(spark, arguments.requests)
    score_requests(store, requests_df, arguments.features, arguments.predictions_table)
    return arguments.predictions_table


def _run_monitor(spark: SparkSession, arguments: argparse.Namespace) -> str:
    """Report a model's drift and live accuracy against its training and baseline tables."""
    monitor(
        _store(spark, arguments),
        _build_experiment(arguments),
        read_table(spark, arguments.table),
        _infer_column_roles(spark, arguments),
        read_table(spark, arguments.requests),
        arguments.report_schema,
    )
    return arguments.report_schema


def _run_stream_load(spark: SparkSession, arguments: argparse.Namespace) -> str:
    """Append delivered CSV files to a training table as they arrive, each once."""
    files_df = _read_inbox_stream(spark, arguments, "intake_files")
    _run(
        intake.load_files(
            files_df, arguments.training_table, arguments.quarantine_table
        ),
        arguments,
    )
    return arguments.training_table


def _run_stream_score(spark: SparkSession, arguments: argparse.Namespace) -> str:
    """Score requests as they arrive, each once, and append the predictions."""
    requests_df = _read_inbox_stream(spark, arguments, "scoring_requests")
    table = arguments.predictions_table
    _run(
        serving.score_requests(
            requests_df, _store(spark, arguments), MEASUREMENTS, table
        ),
        arguments,
    )
    return table


def _run_report(spark: SparkSession, arguments: argparse.Namespace) -> str:
    """Run a ready-made query over a folder of tables, and store its result."""
    overwrite_table(arguments.query(spark, arguments.folder), arguments.output_table)
    return arguments.output_table


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    try:
        return resolve_name(f"classmill.queries.{name.replace('.', ':')}")
    except (AttributeError, ImportError) as error:
        raise argparse.ArgumentTypeError(f"there is no query {name}") from error


def _read_inbox_stream(
    spark: SparkSession, arguments: argparse.Namespace, table: str
) -> DataFrame:
    return spark.readStream.schema(SCHEMAS[table]).parquet(arguments.inbox)


def _run(writer: DataStreamWriter, arguments: argparse.Namespace) -> None:
    trigger = (
        {"processingTime": arguments.every}
        if arguments.every
        else {"availableNow": True}
    )
    writer.trigger(**trigger).start(
        checkpointLocation=arguments.checkpoint
    ).awaitTermination()


def _store(spark: SparkSession, arguments: argparse.Namespace) -> TrackingStore:
    return TrackingStore(spark, arguments.tracking_schema, arguments.history)


def _build_experiment(arguments: argparse.Namespace) -> Experiment:
    return Experiment(
        arguments.experiment,
        arguments.catalog,
        arguments.schema,
        arguments.model_name,
        arguments.baseline_table,
        arguments.monitoring_mode,
    )


def _build_execution(spark: SparkSession, arguments: argparse.Namespace) -> Execution:
    execution = Execution(
        _store(spark, arguments), _build_experiment(arguments), arguments.execution_id
    )
    log.info("If this job is stopped, restart it with --execution-id %s", execution.id)
    return execution


def _infer_column_roles(spark: SparkSession, arguments: argparse.Namespace) -> Roles:
    if arguments.features:
        return Roles(tuple(arguments.key), arguments.label, tuple(arguments.features))
    return Roles.from_schema(
        read_table(spark, arguments.table), arguments.key, arguments.label
    )


def _get_model_uri(promotion: Promotion | None) -> str:
    if promotion is None:
        raise SystemExit(
            "No run of the experiment has an accuracy, so none was registered"
        )
    return promotion.model_uri


def _build_parser() -> argparse.ArgumentParser:
    store_parser = argparse.ArgumentParser(add_help=False)
    store_parser.add_argument(
        "--tracking-schema", required=True, help="schema of runs and versions"
    )
    store_parser.add_argument(
        "--history", help="folder of earlier tracking tables, which is only read"
    )

    model_parser = argparse.ArgumentParser(add_help=False, parents=[store_parser])
    model_parser.add_argument("--table", required=True, help="the labelled table")
    model_parser.add_argument(
        "--key", required=True, nargs="+", help="columns that identify a row"
    )
    model_parser.add_argument(
        "--label", required=True, help="column that holds the class"
    )
    model_parser.add_argument(
        "--features", nargs="+", help="default: all other columns"
    )
    model_parser.add_argument("--experiment", required=True)
    model_parser.add_argument("--model-name", required=True)
    model_parser.add_argument("--catalog", default="spark_catalog")
    model_parser.add_argument("--schema", default="default")
    model_parser.add_argument("--baseline-table", default=Experiment.baseline_table)
    model_parser.add_argument("--monitoring-mode", default=Experiment.monitoring_mode)
    model_parser.add_argument(
        "--execution-id", help="id of a stopped execution to finish"
    )

    ingest_parser = argparse.ArgumentParser(add_help=False)
    ingest_parser.add_argument("--training-table", required=True)
    ingest_parser.add_argument("--quarantine-table", required=True)

    serving_parser = argparse.ArgumentParser(add_help=False, parents=[store_parser])
    serving_parser.add_argument("--predictions-table", required=True)

    stream_parser = argparse.ArgumentParser(add_help=False)
    stream_parser.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    stream_parser.add_argument(
        "--checkpoint", required=True, help="shared folder for the stream's state"
    )
    stream_parser.add_argument(
        "--every", help="such as '1 minute'; default: take what is there and end"
    )

    parser = argparse.ArgumentParser(prog="classmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(name: str, job: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(name, parents=parents, help=job.__doc__)
        subparser.set_defaults(job=job)
        return subparser

    add_command("load", _run_load, ingest_parser).add_argument("--files", required=True)

    boosted_parser = add_command("train-boosted", _run_train_boosted, model_parser)
    boosted_parser.add_argument(
        "--rounds", type=int, default=BoostingSettings.rounds, help="round limit"
    )
    for option, option_type in (
        ("--eta", float),
        ("--max-depth", int),
        ("--gamma", float),
    ):
        boosted_parser.add_argument(
            option,
            type=option_type,
            help="for all settings; equal ones are trained once",
        )

    logit_parser = add_command("train-logit", _run_train_logit, model_parser)
    logit_parser.add_argument(
        "--sample-weighting", choices=WEIGHTINGS, default=UNWEIGHTED
    )
    logit_parser.add_argument(
        "--train-rows-only", action="store_true", help="leave the holdout out"
    )

    add_command("promote", _run_promote, model_parser)

    score_parser = add_command("score", _run_score, serving_parser)
    score_parser.add_argument("--requests", required=True)
    score_parser.add_argument("--features", nargs="+", default=MEASUREMENTS)

    monitor_parser = add_command("monitor", _run_monitor, model_parser)
    monitor_parser.add_argument("--requests", required=True)
    monitor_parser.add_argument("--report-schema", required=True)

    add_command("stream-load", _run_stream_load, stream_parser, ingest_parser)
    add_command("stream-score", _run_stream_score, stream_parser, serving_parser)

    report_parser = add_command("report", _run_report)
    report_parser.add_argument(
        "query", type=_resolve_query, help="module and name, such as tracking.best_run"
    )
    report_parser.add_argument("--folder", required=True)
    report_parser.add_argument("--output-table", required=True)
    return parser
