"""Command-line interface for batch jobs, streams and predefined queries. Exits with a nonzero status on error."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial
from pathlib import Path
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from tallyglass.jobs import (
    alerts,
    business_days,
    end_to_end,
    experiments,
    forecast,
    loads,
    monitor,
    reports,
    rollups,
    upserts,
)
from tallyglass.periods import Period
from tallyglass.plans.registry import discover_queries
from tallyglass.session import build_session
from tallyglass.sources.database import Database
from tallyglass.sources.schemas import EVENT_LOGS
from tallyglass.sources.store import Store
from tallyglass.sources.warehouse import CatalogWarehouse, Warehouse
from tallyglass.streaming import running, verdicts
from tallyglass.streaming.event_time import EventTimeMonitor
from tallyglass.streaming.iqr_monitor import IqrMonitor
from tallyglass.streaming.monitor import MonitorStream
from tallyglass.streaming.replay import deliveries_by_load_time, replay
from tallyglass.zones import Zone

JOBS = {
    "feed-report": reports.run_feed_report,
    "app-report": reports.run_app_report,
    "export-report-history": reports.export_report_history,
    "retention-report": reports.run_retention_report,
    "business-days": business_days.report_business_days,
    "database-report": end_to_end.report_from_database,
    "analyse-feed-export": end_to_end.analyse_feed_export,
    "iqr-alerts": alerts.run_iqr_alerts,
    "day-ago-alert": alerts.run_day_ago_alert,
    "monitor": monitor.run_monitor,
    "monitor-catch-up": monitor.catch_up,
    "monitor-new-buckets": monitor.judge_new_buckets,
    "rebuild-alert-log": monitor.rebuild_log,
    "send-notifications": monitor.send_notifications,
    "incident-report": monitor.report_incidents,
    "aa-test": experiments.run_aa_test,
    "ab-test": experiments.run_ab_test,
    "linearized-test": experiments.run_linearized_test,
    "bootstrap": experiments.run_bootstrap,
    "ratio-bootstrap": experiments.bootstrap_session_ratio,
    "size-experiment": experiments.size_experiment,
    "forecast-likes": forecast.forecast_likes,
    "forecast-from-posts": forecast.forecast_likes_from_posts,
    "load-events": loads.load_event_stores,
    "load-feed-export": loads.load_feed_export,
    "load-database": loads.load_database_events,
    "update-daily-report": upserts.update_daily_report,
    "update-experiment-units": upserts.update_experiment_units,
    "write-rollup": rollups.write_rollup,
    "repair-rollup": rollups.repair_rollup,
    "update-audience-sketches": rollups.update_audience_sketches,
}

STREAMS = {
    "rollup": running.RollupStream,
    "baselines": running.BaselineStream,
    "audience-overlap": running.OverlapStream,
    "experiments": running.ExperimentStream,
    "closed-buckets": verdicts.ClosedBucketStream,
    "iqr": verdicts.IqrStream,
    "day-ago": verdicts.DayAgoStream,
    "monitor": MonitorStream.with_routing,
    "iqr-monitor": IqrMonitor,
    "plain-log": EventTimeMonitor,
}


def period(text: str) -> Period:
    first, last = map(date.fromisoformat, text.split(":"))
    return Period.of_dates(first, last)


def pair(text: str) -> tuple[int, int]:
    control, treatment = map(int, text.split(":"))
    return control, treatment


def hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def database(path: str) -> Database:
    return Database(**json.loads(Path(path).read_text()))


# Job parameters listed here are exposed as CLI options. Those without a default are required.
_OPTIONS = {
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "ISO time, UTC without a zone; default: now",
    },
    "days": {"type": int, "help": "number of reported days"},
    "metric": {"help": "catalogue metric to judge"},
    "threshold": {"type": float, "help": "deviation above which to alert"},
    "monitors": {
        "help": "'configured' for those of monitor_specs, or MODULE:NAME of your own list"
    },
    "recipient": {"help": "for whom the messages are"},
    "zone": {
        "type": Zone.named,
        "help": "in which days are counted, as UTC+03:00 or Europe/Berlin",
    },
    "cooldown": {
        "type": hours,
        "metavar": "HOURS",
        "help": "how long a series stays quiet after an alert",
    },
    "period": {
        "type": period,
        "metavar": "FIRST:LAST",
        "help": "ISO dates, both included",
    },
    "groups": {"type": pair, "metavar": "CONTROL:TREATMENT"},
    "pairs": {"type": pair, "metavar": "CONTROL:TREATMENT", "nargs": "+"},
    "last_date": {"type": date.fromisoformat, "help": "last date to plan by"},
    "durations": {"type": int, "metavar": "DAYS", "nargs": "+"},
    "all_groups": {"type": int, "metavar": "GROUP", "nargs": "+"},
    "n_iterations": {"type": int},
    "sample_size": {"type": int},
    "n_replicates": {"type": int},
    "numerator": {"help": "minutes, sessions, feed_rows, likes or views"},
    "denominator": {"help": "another of the same"},
    "session_gap": {
        "type": minutes,
        "metavar": "MINUTES",
        "help": "longest pause within a session",
    },
    "forecast_from": {
        "type": date.fromisoformat,
        "help": "first date to predict; all before it is history",
    },
    "n_features": {"type": int},
    "n_folds": {"type": int},
    "seed": {"type": int},
    "daily_from": {
        "type": date.fromisoformat,
        "help": "first date that is loaded on its own",
    },
    "loaded_since": {
        "type": datetime.fromisoformat,
        "help": "ignore late rows loaded earlier",
    },
    "database": {
        "type": database,
        "metavar": "FILE",
        "help": "JSON with url and properties",
    },
    "table": {"help": "name of the table in the database"},
    "log_name": {"choices": list(EVENT_LOGS), "help": "which log that table holds"},
    "feed_table": {"help": "name of the feed's table in the database"},
    "message_table": {"help": "name of the messages' table in the database"},
    "n_connections": {"type": int},
    "rows_per_range": {"type": int, "help": "most rows to ask for in one statement"},
}

_STREAM_OPTIONS = {
    "files_per_batch": {"type": int},
    **{
        name: _OPTIONS[name]
        for name in ("recipient", "zone", "monitors", "cooldown", "threshold")
    },
    "max_wait": {
        "type": hours,
        "metavar": "HOURS",
        "help": "how long a monitor waits for a silent log",
    },
    "lateness": {
        "type": minutes,
        "metavar": "MINUTES",
        "help": "how long after its end plain-log keeps a bucket open",
    },
    "metrics": {"nargs": "+", "help": "what iqr-monitor watches"},
    "slices": {
        "type": resolve_name,
        "metavar": "MODULE:NAME",
        "help": "your own list of slices for iqr-monitor",
    },
    "user_buckets": {
        "type": int,
        "help": "into how many parts audience-overlap and experiments divide their users",
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyglass", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=_job_help(job), description=inspect.getdoc(job)
        )
        job_parser.set_defaults(run=_run_job)
        parameters = inspect.signature(job).parameters
        _add_path_arguments(job_parser, reads_warehouse="warehouse" in parameters)
        for option in (parameter for parameter in parameters if parameter in _OPTIONS):
            required = (
                parameters[option].default is inspect.Parameter.empty
                and option != "as_of"
            )
            job_parser.add_argument(
                _flag(option), required=required, **_OPTIONS[option]
            )

    stream_parser = subparsers.add_parser(
        "stream", help="Start or resume a streaming job."
    )
    stream_parser.set_defaults(run=_run_stream)
    stream_parser.add_argument("name", choices=STREAMS)
    _add_path_arguments(stream_parser)
    for option, settings in _STREAM_OPTIONS.items():
        stream_parser.add_argument(_flag(option), **settings)
    mode_group = stream_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--every", help="keep running, with a batch every so often: '1 minute'"
    )
    mode_group.add_argument(
        "--to-end", action="store_true", help="the logs are complete: close all buckets"
    )
    mode_group.add_argument(
        "--replay",
        type=int,
        metavar="DAYS",
        help="backtest: deliver history so many days at a time",
    )

    queries = discover_queries()
    query_parser = subparsers.add_parser(
        "query",
        help="Run a ready-made query; its --help lists them.",
        epilog="\n".join(
            f"{name}\n    {_job_help(query_fn)}" for name, query_fn in queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.set_defaults(run=_run_query)
    query_parser.add_argument("name", choices=queries, metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    query_parser.add_argument(
        "--output", help="folder in which to store the result, under the query's name"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    arguments.run(spark or build_session(), arguments).show(truncate=40)


def _flag(parameter: str) -> str:
    return f"--{parameter.replace('_', '-')}"


def _job_help(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0].replace("%", "%%")


def _add_path_arguments(
    parser: argparse.ArgumentParser, reads_warehouse: bool = True
) -> None:
    if reads_warehouse:
        source_group = parser.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--data", help="folder of the input tables")
        source_group.add_argument(
            "--catalog", help="database in Spark's catalog that has the input tables"
        )
    parser.add_argument("--output", required=True, help="folder of the output tables")


def _warehouse(spark: SparkSession, arguments: argparse.Namespace) -> Warehouse:
    if arguments.catalog:
        return CatalogWarehouse(spark, arguments.catalog)
    return Warehouse(spark, arguments.data)


def _provided_options(arguments: argparse.Namespace, options: dict) -> dict:
    return {
        name: value
        for name, value in vars(arguments).items()
        if name in options and value is not None
    }


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    job = JOBS[arguments.command]
    parameters = inspect.signature(job).parameters
    kwargs = _provided_options(arguments, _OPTIONS)
    if "as_of" in parameters:
        kwargs.setdefault("as_of", datetime.now(UTC))
    if "warehouse" in parameters:
        kwargs["warehouse"] = _warehouse(spark, arguments)
    if "monitors" in kwargs:
        kwargs["monitors"] = _resolve_monitors(kwargs["monitors"], kwargs["warehouse"])
    return job(store=Store(spark, arguments.output), **kwargs)


def _resolve_monitors(name: str, warehouse: Warehouse) -> monitor.Monitors:
    return (
        monitor.configured_monitors(warehouse)
        if name == "configured"
        else resolve_name(name)
    )


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    warehouse = _warehouse(spark, arguments)
    kwargs = _provided_options(arguments, _STREAM_OPTIONS)
    if "monitors" in kwargs:
        kwargs["monitors"] = _resolve_monitors(kwargs["monitors"], warehouse)
    make_job = partial(
        STREAMS[arguments.name], store=Store(spark, arguments.output), **kwargs
    )
    if arguments.replay:
        return replay(
            deliveries_by_load_time(warehouse, timedelta(days=arguments.replay)),
            make_job,
        )
    job = make_job(warehouse)
    if arguments.every:
        job.start(processingTime=arguments.every).awaitTermination()
        return job.result()
    return job.run_to_end() if arguments.to_end else job.catch_up()


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    result = discover_queries()[arguments.name](spark, arguments.data)
    return (
        Store(spark, arguments.output).replace(arguments.name, result)
        if arguments.output
        else result
    )
