"""Command-line interface: ``python -m holdfast <job> [--settings FILE] [--set NAME=VALUE ...]``."""

import inspect
import logging
import tomllib
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from holdfast.errors import JobError, SettingsError
from holdfast.operators.runs import summarize_run_states
from holdfast.plans.alert_retraining import retrain_on_alert
from holdfast.plans.daily_retraining import run_daily_job
from holdfast.plans.encoding import run_encoding_job
from holdfast.plans.evaluation import run_evaluation_job
from holdfast.plans.ingestion import run_delivery_load, run_request_load
from holdfast.plans.monitoring import run_backfill_job, run_monitor_job
from holdfast.plans.preparation import run_preparation_job
from holdfast.plans.registration import Registry
from holdfast.plans.scoring import run_explanation_job, run_scoring_job
from holdfast.plans.serving import run_serving_job
from holdfast.plans.tracking import read_run_events, read_runs
from holdfast.plans.training import run_training_job
from holdfast.plans.workspace import Workspace
from holdfast.queries.catalog import all_queries
from holdfast.session import session_builder
from holdfast.settings import Settings, load_settings
from holdfast.streaming.jobs import STREAM_JOBS, run_stream_job

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, show or write its result, and return the exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    args = build_parser().parse_args(argv)
    try:
        settings = load_settings(args.settings, _parse_overrides(args.set))
        result_df = args.job(
            session_builder().getOrCreate(), settings, **_job_options(args)
        )
    except JobError as error:
        logger.error("%s", error)
        return 1
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)
    return 0


def build_parser() -> ArgumentParser:
    common = ArgumentParser(add_help=False)
    common.add_argument(
        "--settings", metavar="FILE", help="a TOML file like settings.example.toml"
    )
    common.add_argument(
        "--set",
        metavar="NAME=VALUE",
        action="append",
        default=[],
        help="override one setting",
    )
    common.add_argument(
        "--output",
        metavar="PATH",
        help="write the result as Parquet instead of showing it",
    )

    parser = ArgumentParser(
        prog="holdfast",
        description="Train, gate, serve and monitor a churn model on Spark.",
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)

    def add_job(
        name: str, job: Callable[..., DataFrame], summary: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[common], help=summary, description=summary
        )
        subparser.set_defaults(job=job)
        return subparser

    add_job(
        "load-exports",
        run_delivery_load,
        "load delivered CSV files into the record table",
    )
    add_job(
        "load-requests",
        run_request_load,
        "unpack raw scoring calls into the instance table",
    )
    add_job(
        "encode-exports",
        run_encoding_job,
        "infer the delivered files' category columns and encode every record",
    )
    add_job("prepare", run_preparation_job, "split and encode the training export")
    add_job(
        "train",
        run_training_job,
        "prepare, train, evaluate, and register the model if it passes the gate",
    )
    evaluate = add_job(
        "evaluate",
        run_evaluation_job,
        "judge a registered model on the scoring export's labelled rows",
    )
    evaluate.add_argument("--model-id", type=int, required=True)
    deploy = add_job(
        "deploy", _deploy, "give each empty endpoint the latest version of its model"
    )
    deploy.add_argument(
        "--replace",
        metavar="ENDPOINT",
        help="also replace the model that this endpoint serves",
    )
    add_job(
        "score",
        run_scoring_job,
        "score the scoring export with the endpoint's model and log the payloads",
    )
    add_job(
        "answer-requests",
        run_serving_job,
        "score the vectors of raw scoring calls with their endpoints' models",
    )
    explain = add_job(
        "explain",
        run_explanation_job,
        "show what each column adds to each scoring export row's risk",
    )
    explain.add_argument("--model-id", type=int, required=True)
    monitor = add_job(
        "monitor",
        run_monitor_job,
        "compare each hour of traffic with the one before, and raise alerts",
    )
    monitor.add_argument(
        "--endpoint", dest="endpoint_name", help="watch this endpoint only"
    )
    add_job(
        "backfill", run_backfill_job, "correct stored drift results for late traffic"
    )
    daily = add_job(
        "retrain-daily",
        run_daily_job,
        "retrain on the files delivered by the end of a date",
    )
    daily.add_argument(
        "--date",
        dest="run_date",
        type=date.fromisoformat,
        help="default: every delivery date",
    )
    add_job(
        "retrain-on-alert",
        retrain_on_alert,
        "monitor, and replace the models of endpoints that have alerts",
    )
    add_job("runs", _list_runs, "show the status of the runs logged in the workspace")
    stream = add_job("stream", _stream, "start or resume a streaming job")
    stream.add_argument("name", choices=STREAM_JOBS)
    stream.add_argument(
        "--every",
        dest="interval",
        help='keep running, e.g. "5 minutes"; default: catch up and stop',
    )
    stream.add_argument("--files-per-batch", type=int)
    query = add_job("query", _query, "run a ready-made query over a folder of tables")
    query.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of the queries below"
    )
    query.add_argument(
        "--data-dir",
        required=True,
        help="the folder that holds <table>.parquet for each input table",
    )
    query.epilog = "\n".join(
        f"{name}\n    {query_fn.__doc__}" for name, query_fn in all_queries().items()
    )
    query.formatter_class = RawDescriptionHelpFormatter
    return parser


def _job_options(args: Namespace) -> dict[str, Any]:
    """Return the job's keyword arguments, excluding its leading session and settings parameters."""
    _, _, *param_names = inspect.signature(args.job).parameters
    return {name: getattr(args, name) for name in param_names}


def _parse_overrides(assignments: Sequence[str]) -> dict[str, Any]:
    """Parse overrides such as ``boosting.max_depth=4`` into ``{"boosting": {"max_depth": 4}}``.

    Values are parsed as TOML, falling back to plain strings.
    """
    overrides = {}
    for assignment in assignments:
        key, separator, raw_value = assignment.partition("=")
        if not separator:
            raise SettingsError(f"Expected NAME=VALUE, not {assignment!r}")
        try:
            value = tomllib.loads(f"value = {raw_value}")["value"]
        except tomllib.TOMLDecodeError:
            value = raw_value
        section, _, name = key.rpartition(".")
        (overrides.setdefault(section, {}) if section else overrides)[name] = value
    return overrides


def _deploy(spark: SparkSession, settings: Settings, replace: str | None) -> DataFrame:
    report_df = Registry(spark, settings).deploy_to_empty_endpoints(replace)
    return report_df.select(
        "endpoint_id", "endpoint_name", "action", "model_id", "version_no"
    )


def _list_runs(spark: SparkSession, settings: Settings) -> DataFrame:
    settings.require("workspace")
    workspace = Workspace(settings.workspace)
    return summarize_run_states(
        read_runs(spark, workspace), read_run_events(spark, workspace)
    ).sort("run_name", ascending=False)


def _stream(
    spark: SparkSession,
    settings: Settings,
    name: str,
    interval: str | None,
    files_per_batch: int | None,
) -> DataFrame:
    result_df = run_stream_job(spark, settings, name, interval, files_per_batch)
    if interval:
        spark.streams.awaitAnyTermination()
    return result_df


def _query(spark: SparkSession, _: Settings, name: str, data_dir: str) -> DataFrame:
    return all_queries()[name](spark, data_dir)
