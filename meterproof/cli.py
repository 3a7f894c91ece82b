"""Command-line interface.

Exit codes: 0 on success, 1 if some days failed while the others were published, 2 if the arguments or
the source tables are invalid, and 3 if the run aborted with an unexpected error.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from pathlib import Path

from pyspark.sql import SparkSession

from meterproof.days import Days
from meterproof.folders import Folder
from meterproof.jobs import validation
from meterproof.jobs.backfill import BackfillProgress, backfill
from meterproof.jobs.incremental import CountStore
from meterproof.jobs.ledger import ExceptionLedger
from meterproof.jobs.loading import DeliveryStore, IntervalStore
from meterproof.jobs.nightly import run_nightly
from meterproof.plans.catalog import PLANS
from meterproof.rules import DEFAULT_RULES, Rules
from meterproof.session import build_session
from meterproof.sinks.buckets import get_or_init_bucket_count
from meterproof.sinks.jdbc import SlotDatabase
from meterproof.sinks.targets import DatedTables, SlotFolders, Target
from meterproof.sources import jdbc
from meterproof.sources.csv_files import read_deliveries
from meterproof.sources.schemas import CHANGES, FILES, HES, MDM, REGISTRY
from meterproof.sources.tables import Sources, read_table
from meterproof.streaming.alerts import (
    FailureRateJob,
    MeterSilenceJob,
    OverdueTransferJob,
)
from meterproof.streaming.counts import ExceptionListJob, HesDailyCountsJob
from meterproof.streaming.downstream_days import DayClosingJob, DayCompletionJob
from meterproof.streaming.intake import FileIngestionJob, CsvFileIngestionJob

log = logging.getLogger("meterproof")

_OUTPUT_LAYOUTS = {"dated": DatedTables, "slots": SlotFolders}
_METER_STREAMS = {
    "hes-counts": HesDailyCountsJob,
    "exceptions": ExceptionListJob,
    "day-closing": DayClosingJob,
    "day-completion": DayCompletionJob,
    "overdue-transfers": OverdueTransferJob,
    "silences": MeterSilenceJob,
    "failure-rates": FailureRateJob,
}
_FILE_STREAMS = {"file-intake": FileIngestionJob, "csv-intake": CsvFileIngestionJob}


def _build_rules(args: Namespace, defaults: Rules = DEFAULT_RULES) -> Rules:
    """Return ``defaults`` with the command-line overrides applied."""
    overrides = {
        "entry_type": args.entry_type,
        "complete_counts": args.complete_counts and tuple(args.complete_counts),
        "count_null_time": args.count_null_time,
    }
    return replace(
        defaults,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _parse_days(args: Namespace) -> Days:
    return Days.between(args.start, args.start if args.end is None else args.end)


def _validate_arguments(args: Namespace) -> None:
    """Reject invalid dates and rules before starting a Spark session."""
    if "start" in args and (args.start, args.end) != (None, None):
        _parse_days(args)
    if "entry_type" in args:
        _build_rules(args)
        # An entry type absent from the registry matches no meters, so publishing would wipe those days' results.
        is_read_only = args.command == "run" and not args.target
        if (
            args.entry_type is None
            and not is_read_only
            and getattr(args, "job", None) not in _FILE_STREAMS
        ):
            raise ValueError(
                f"{args.command} needs --entry-type, the registry's code for the meters to check"
            )


def _publish(
    args: Namespace, sources: Sources, target: Target, log_dir: str | None
) -> None:
    if args.keep_going:
        run_log = validation.RunLog(Folder(sources.spark, log_dir)) if log_dir else None
        validation.validate_each_day(
            sources, _parse_days(args), target, _build_rules(args), run_log
        )
    else:
        validation.validate_range(
            sources, _parse_days(args), target, _build_rules(args)
        )


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Validate a day or a range from Parquet tables and publish the three outputs."""
    target = _OUTPUT_LAYOUTS[args.layout](Folder(spark, args.target))
    _publish(args, Sources.from_folder(spark, args.source), target, args.target)


def _validate_database(spark: SparkSession, args: Namespace) -> None:
    """Validate a day or a range from a SQL database and publish to its existing slot tables."""
    options = {
        name: str(value)
        for name, value in json.loads(Path(args.connection).read_text()).items()
    }
    if "url" not in options:
        raise ValueError(f"{args.connection} has no url")
    database = jdbc.Database(options.pop("url"), options)
    tables = args.registry_table, args.hes_table, args.mdm_table
    read_options = args.pieces_per_day, args.distinct_in_database
    sources = jdbc.read_sources(
        spark, database, _parse_days(args), _build_rules(args), *tables, *read_options
    )
    _publish(
        args, sources, SlotDatabase(spark, database, args.slot_schema), args.log_dir
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Validate a long date range in batches; rerun the same command to resume after an interruption."""
    folder = Folder(spark, args.target)
    sources = Sources.from_folder(spark, args.source)
    backfill(
        sources,
        _parse_days(args),
        DatedTables(folder),
        BackfillProgress(folder),
        _build_rules(args),
        args.days_per_step,
    )


def _nightly(spark: SparkSession, args: Namespace) -> None:
    """Load delivered files, apply registry changes, then validate and publish a range."""
    folder = Folder(spark, args.target)
    sources = Sources.from_folder(spark, args.source)
    files = read_table(spark, args.source, FILES)
    changes = read_table(spark, args.source, CHANGES)
    run_nightly(
        sources,
        files,
        changes,
        _parse_days(args),
        folder,
        _OUTPUT_LAYOUTS[args.layout](folder),
        _build_rules(args),
    )


def _retry_failed_days(spark: SparkSession, args: Namespace) -> None:
    """Revalidate and publish the days marked as failed in the target's run log."""
    folder = Folder(spark, args.target)
    sources = Sources.from_folder(spark, args.source)
    validation.retry_failed_days(
        sources,
        _OUTPUT_LAYOUTS[args.layout](folder),
        _build_rules(args),
        validation.RunLog(folder),
    )


def _prepare_bucketed_target(spark: SparkSession, args: Namespace) -> Folder:
    folder = Folder(spark, args.target)
    if args.buckets is not None:
        get_or_init_bucket_count(folder, args.buckets)
    return folder


def _refresh_counts(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the stored daily counts with rows that arrived since the last refresh."""
    store = CountStore(_prepare_bucketed_target(spark, args))
    store.refresh(
        Sources.from_folder(spark, args.source), _build_rules(args), args.until
    )


def _morning_check(spark: SparkSession, args: Namespace) -> None:
    """Validate a range as of 06:00 on the given date and merge the results into the exception ledger."""
    sources = Sources.from_folder(spark, args.source)
    ExceptionLedger(Folder(spark, args.target)).record(
        sources, _parse_days(args), Days([args.on]), _build_rules(args)
    )


def _load_csv(spark: SparkSession, args: Namespace) -> None:
    """Load new CSV files from a folder and quarantine malformed lines."""
    DeliveryStore(Folder(spark, args.target)).load(
        read_deliveries(spark.read, args.landing)
    )


def _merge_load(spark: SparkSession, args: Namespace) -> None:
    """Merge one batch of downstream rows into the table of current intervals."""
    IntervalStore(_prepare_bucketed_target(spark, args)).merge(
        MDM.conform(spark.read.parquet(args.load))
    )


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job that reads from the given landing folders."""
    folder = _prepare_bucketed_target(spark, args)
    if args.job in _FILE_STREAMS:
        job = _FILE_STREAMS[args.job](folder, _build_rules(args))
    elif args.registry:
        registry = REGISTRY.conform(spark.read.parquet(args.registry))
        job = _METER_STREAMS[args.job](folder, registry, _build_rules(args))
    else:
        raise ValueError(f"{args.job} needs --registry")
    job.start(*args.landing, every=args.every).awaitTermination()
    if args.finish:
        job.finish()


def _run_plan(spark: SparkSession, args: Namespace) -> None:
    """Run a plan listed by the "plans" command, and show or save its result."""
    plan = PLANS[args.plan]
    plan_params = inspect.signature(plan).parameters
    options = {}
    if "rules" in plan_params:
        options["rules"] = _build_rules(args, plan_params["rules"].default)
    if args.start and "day" in plan_params and not args.end:
        options["day"] = args.start
    elif args.start or args.end:
        options["days"] = _parse_days(args)
    if args.target:
        options["out_dir"] = args.target
    if unsupported := options.keys() - plan_params.keys():
        raise ValueError(f"{args.plan} takes no {' or '.join(sorted(unsupported))}")
    result = plan(spark, args.source, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)


def _add_source_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--source",
        required=True,
        help="folder of NAME.parquet tables, or catalog:SCHEMA",
    )


def _add_target_arg(parser: ArgumentParser) -> None:
    parser.add_argument("--target", required=True, help="folder for the results")


def _add_date_range_args(parser: ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--start", required=required, metavar="yyyyMMdd", help="the first day"
    )
    parser.add_argument(
        "--end", metavar="yyyyMMdd", help="the last day; the default is the first"
    )


def _add_layout_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--layout",
        choices=_OUTPUT_LAYOUTS,
        default="dated",
        help="by date, or day-of-month slots",
    )


def _add_buckets_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--buckets",
        type=int,
        help="meter buckets of a new target; about one per 10,000 meters",
    )


def _add_keep_going_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--keep-going",
        action="store_true",
        help="publish day by day, past days that fail",
    )


def _add_rule_args(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("rules")
    group.add_argument(
        "--entry-type",
        help="registry code of the meters to check; needed to store results",
    )
    group.add_argument(
        "--complete-counts",
        type=int,
        nargs="+",
        metavar="N",
        help=f"readings in a full day {Rules.complete_counts}",
    )
    group.add_argument(
        "--count-null-time",
        action=argparse.BooleanOptionalAction,
        help="count a day's downstream rows without a time as one reading",
    )


def _add_database_args(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("database")
    group.add_argument(
        "--connection", required=True, help="JSON file with url and other JDBC options"
    )
    group.add_argument("--registry-table", default=REGISTRY.name)
    group.add_argument("--hes-table", default=HES.name)
    group.add_argument("--mdm-table", default=MDM.name)
    group.add_argument("--slot-schema", help="schema that holds the slot tables")
    group.add_argument(
        "--pieces-per-day", type=int, default=4, help="parallel reads per table and day"
    )
    group.add_argument(
        "--distinct-in-database",
        action="store_true",
        help="let it remove resends; it must compare text exactly",
    )
    parser.add_argument(
        "--log-dir",
        help="with --keep-going, folder for the table of each day's outcome",
    )


def _add_stream_args(parser: ArgumentParser) -> None:
    parser.add_argument("job", choices=[*_FILE_STREAMS, *_METER_STREAMS])
    parser.add_argument(
        "--landing",
        nargs="+",
        required=True,
        help="one folder per feed, upstream first",
    )
    parser.add_argument(
        "--registry", help="Parquet file or folder of the meter registry"
    )
    mode_group = parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--every", help='keep running at an interval such as "5 minutes"'
    )
    mode_group.add_argument(
        "--finish",
        action="store_true",
        help="the feeds have ended: settle what still waits",
    )


def _add_plan_args(parser: ArgumentParser) -> None:
    parser.add_argument("plan", choices=PLANS, metavar="PLAN")
    _add_date_range_args(parser, required=False)
    parser.add_argument("--target", help="folder for the tables that the plan stores")
    parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing it",
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="meterproof", description="Completeness checks for smart-meter data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, *argument_adders: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for add_arguments in argument_adders:
            add_arguments(subparser)
        return subparser

    range_job_args = (
        _add_source_arg,
        _add_target_arg,
        _add_date_range_args,
        _add_rule_args,
    )
    add_command(
        "validate", _validate, *range_job_args, _add_layout_arg, _add_keep_going_arg
    )
    add_command(
        "validate-database",
        _validate_database,
        _add_database_args,
        _add_date_range_args,
        _add_keep_going_arg,
        _add_rule_args,
    )
    add_command("nightly", _nightly, *range_job_args, _add_layout_arg)
    add_command(
        "retry",
        _retry_failed_days,
        _add_source_arg,
        _add_target_arg,
        _add_rule_args,
        _add_layout_arg,
    )
    backfill_parser = add_command("backfill", _backfill, *range_job_args)
    backfill_parser.add_argument(
        "--days-per-step",
        type=int,
        default=7,
        help="days between two records of progress",
    )
    check_parser = add_command("morning-check", _morning_check, *range_job_args)
    check_parser.add_argument(
        "--on", required=True, metavar="yyyyMMdd", help="date of the check"
    )
    refresh_parser = add_command(
        "refresh",
        _refresh_counts,
        _add_source_arg,
        _add_target_arg,
        _add_rule_args,
        _add_buckets_arg,
    )
    refresh_parser.add_argument(
        "--until",
        type=datetime.fromisoformat,
        help="leave rows that arrive from then on",
    )
    load_parser = add_command("load-csv", _load_csv, _add_target_arg)
    load_parser.add_argument(
        "--landing", required=True, help="folder into which head ends drop their files"
    )
    merge_parser = add_command(
        "merge-load", _merge_load, _add_target_arg, _add_buckets_arg
    )
    merge_parser.add_argument("--load", required=True, help="Parquet file or folder")
    add_command(
        "stream",
        _run_stream,
        _add_stream_args,
        _add_target_arg,
        _add_rule_args,
        _add_buckets_arg,
    )
    add_command("run", _run_plan, _add_plan_args, _add_source_arg, _add_rule_args)
    subparsers.add_parser("plans", help="List the plans and what each does.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "plans":
        for name, plan in PLANS.items():
            print(f"{name:34}{inspect.getdoc(plan).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        _validate_arguments(args)
        args.action(SparkSession.getActiveSession() or build_session(), args)
    except validation.DaysFailed as error:
        log.error("%s", error)
        return 1
    except ValueError as error:
        log.error("%s", error)
        return 2
    except Exception:
        log.exception("%s broke off", args.command)
        return 3
    return 0
