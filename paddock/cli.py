"""Build, check, export and query the racing analysis tables."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from paddock.exports.delivery import ExportFailed, export_changes
from paddock.exports.specs import EXPORTS
from paddock.jobs import discover_jobs, get_job_summary
from paddock.plans.marts import Build, register_marts
from paddock.plans.rebuild import RebuildFailed, rebuild_all_marts
from paddock.session import build_session, scratch_scope
from paddock.sources.feeds import Environment, Feeds
from paddock.sources.job_log import REBUILD_TRIGGERS, Watch
from paddock.sources.tables import SchemaError
from paddock.streaming.refresh import DEFAULT_EXPORTS, Refresher
from paddock.streaming.runner import Pace

log = logging.getLogger("paddock")


class UsageError(ValueError):
    """Raised when a job is given an option it does not support."""


def _build_environment(args: argparse.Namespace) -> Environment:
    return Environment(args.source, args.odds)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """rebuild all six tables"""
    rebuild_all_marts(
        spark,
        _build_environment(args),
        args.target,
        args.as_of,
        args.run_time,
        args.corrected,
    ).show()


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """export the new and changed rows of stored tables as CSV files"""
    for table_name in args.tables:
        result = export_changes(
            spark, EXPORTS[table_name], args.target, args.export_dir
        )
        print(f"{table_name}: {result.row_count} row(s) in {result.file_count} file(s)")


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """rebuild and export whenever the audit log shows a write to a watched feed"""
    environment = _build_environment(args)
    refresher = Refresher(
        partial(Build.of, spark, environment, args.target, corrected=args.corrected),
        args.export_dir,
        Watch(args.dataset, args.watched),
        [EXPORTS[table_name] for table_name in args.tables],
    )
    refresher.run(
        Feeds(spark, environment),
        f"{args.target}/progress/refresh",
        Pace(args.interval),
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """run one of the jobs listed by `paddock jobs`"""
    job = discover_jobs()[args.job]
    options = {
        "target_dir": args.target,
        "as_of": args.as_of,
        "pace": args.interval and Pace(args.interval),
    }
    job_kwargs = {name: value for name, value in options.items() if value}
    unsupported_options = job_kwargs.keys() - inspect.signature(job).parameters.keys()
    if unsupported_options:
        raise UsageError(
            f"{args.job} takes no {' or '.join(sorted(unsupported_options))}"
        )
    _write_or_show(job(spark, _build_environment(args), **job_kwargs), args.output)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """query the stored tables by name with Spark SQL"""
    query_session = spark.newSession()
    query_session.catalog.setCurrentDatabase(register_marts(query_session, args.target))
    _write_or_show(query_session.sql(args.query), args.output)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """register the current tables under a namespace in the Spark catalog"""
    register_marts(spark, args.target, args.namespace)


_OPTIONS = {
    "source": {"help": "folder of the feeds, each stored as NAME.parquet"},
    "odds": {"help": "folder of the odds feeds, if they are not beside the others"},
    "target": {"help": "folder of the stored tables"},
    "namespace": {"help": "namespace of the tables' names, one per environment"},
    "export-dir": {"help": "folder of the delivered files and the export state"},
    "output": {
        "help": "new folder for the result as Parquet; without it the first rows are shown"
    },
    "as-of": {
        "type": dt.date.fromisoformat,
        "help": "the scorecard covers the three years before this day's",
    },
    "run-time": {
        "type": dt.datetime.fromisoformat,
        "help": "value of the audit stamps; default: now",
    },
    "corrected": {
        "action": "store_true",
        "help": "repair the seven known flaws of the tables",
    },
    "interval": {
        "help": "keep running and look for new files this often, such as '30 seconds'"
    },
    "dataset": {
        "default": REBUILD_TRIGGERS.dataset,
        "help": "dataset of the watched feeds",
    },
    "watched": {
        "nargs": "+",
        "default": REBUILD_TRIGGERS.tables,
        "help": "feeds that trigger a rebuild",
    },
    "tables": {
        "nargs": "+",
        "choices": list(EXPORTS),
        "default": [export.mart.name for export in DEFAULT_EXPORTS],
        "help": "tables to deliver, in order",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="paddock", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, required: str, optional: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for option in (*required.split(), *optional.split()):
            subparser.add_argument(
                f"--{option}", required=option in required.split(), **_OPTIONS[option]
            )
        return subparser

    add_command("rebuild", _rebuild, "source target", "odds as-of run-time corrected")
    add_command("publish", _publish, "target namespace", "")
    add_command("export", _export, "target export-dir", "tables")
    add_command(
        "watch",
        _watch,
        "source target export-dir",
        "odds dataset watched tables interval corrected",
    )
    run_parser = add_command("run", _run, "source", "odds target as-of interval output")
    run_parser.add_argument("job", choices=list(discover_jobs()), metavar="JOB")
    add_command("sql", _sql, "target", "output").add_argument("query")
    subparsers.add_parser("jobs", help="list the jobs and what each does")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status: 0 on success, 1 on failure."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name}: {get_job_summary(job)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        with scratch_scope():
            args.action(SparkSession.getActiveSession() or build_session(), args)
    except (
        SchemaError,
        RebuildFailed,
        ExportFailed,
        UsageError,
        FileNotFoundError,
        AnalysisException,
    ) as error:
        log.error("%s", error, exc_info=error.__cause__)
        return 1
    return 0
