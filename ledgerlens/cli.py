"""Command-line interface for ``python -m ledgerlens``."""

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import jobs
from ledgerlens.constraints import BANK_CONSTRAINTS
from ledgerlens.errors import ChangedDeliveryError, IntegrityError, MissingTableError
from ledgerlens.operators.integrity_report import integrity_report
from ledgerlens.plans.constrained import publish_constrained_database
from ledgerlens.plans.refresh import refresh_from_folder
from ledgerlens.runtime.session import build_session
from ledgerlens.sources.database import Database
from ledgerlens.sources.store import RETAINED_VERSIONS, TableStore

# Exit codes in addition to 0 (success) and 2 (usage error).
FAILED, STALE = 1, 3

_OPTION_PARSERS = {
    datetime: datetime.fromisoformat,
    datetime | None: datetime.fromisoformat,
    date: date.fromisoformat,
    int: int,
    float: float,
    bool: {"true": True, "false": False}.__getitem__,
    str: str,
    str | None: str,
}


def get_public_functions(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``module``, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_job_functions() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in ``ledgerlens.jobs``, keyed by name."""
    modules = pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in get_public_functions(
            importlib.import_module(module.name)
        ).items()
        if "data_dir" in inspect.signature(function).parameters
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        for name, job in get_job_functions().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    if arguments.command == "run":
        try:
            arguments.options = _parse_job_options(
                get_job_functions()[arguments.job], arguments.options
            )
        except (KeyError, ValueError) as error:
            parser.error(f"unknown job, option or value: {error}")
    try:
        return arguments.action(spark or build_session(arguments.master), arguments)
    except (ChangedDeliveryError, IntegrityError, MissingTableError) as error:
        print(error, file=sys.stderr)
        return FAILED


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerlens")
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    load_options = argparse.ArgumentParser(add_help=False)
    load_options.add_argument("--manifest", required=True, help="the JSON manifest")
    load_options.add_argument(
        "--sources", required=True, help="the folder of CSV files"
    )
    load_options.add_argument(
        "--output", required=True, help="the folder of the table store"
    )
    load_options.add_argument(
        "--run-at",
        type=datetime.fromisoformat,
        default=datetime.now().replace(microsecond=0),
        help="the run's time; repeat that of a stopped run to resume it",
    )

    refresh = subparsers.add_parser(
        "refresh",
        parents=[load_options],
        help="load a CSV delivery and rebuild the rule tables",
    )
    refresh.add_argument(
        "--lenient", action="store_true", help="quarantine malformed records"
    )
    refresh.add_argument("--jdbc-url", help="also publish the tables to this database")
    refresh.add_argument(
        "--namespace", help="a catalog database for the tables and views"
    )
    refresh.set_defaults(action=_refresh)

    publish = subparsers.add_parser(
        "publish",
        parents=[load_options],
        help="load a delivery into a database that enforces all keys",
    )
    publish.add_argument("--jdbc-url", required=True, help="the database")
    publish.set_defaults(action=_publish)

    check = subparsers.add_parser(
        "check", help="fail if a stored table breaks a key constraint"
    )
    check.add_argument("--store", required=True, help="the folder of the table store")
    check.set_defaults(action=_check)

    run = subparsers.add_parser("run", help="run one job over a data folder")
    run.add_argument("job")
    run.add_argument(
        "options", nargs="*", metavar="name=value", help="the job's own options"
    )
    run.add_argument(
        "--data", required=True, help="a data folder, a store or a CSV delivery"
    )
    run.add_argument("--save", help="write the result as Parquet to this new folder")
    run.set_defaults(action=_run)

    superseded = subparsers.add_parser(
        "superseded", help="list the folders that may be removed"
    )
    superseded.add_argument("tables", nargs="+")
    superseded.add_argument(
        "--store", required=True, help="the folder of the table store"
    )
    superseded.add_argument(
        "--keep",
        type=int,
        default=RETAINED_VERSIONS,
        help="earlier versions that stay readable",
    )
    superseded.set_defaults(action=_superseded)

    subparsers.add_parser("list", help="list the jobs")
    return parser


def _parse_job_options(job: Callable, assignments: Sequence[str]) -> dict:
    parameters = inspect.signature(job).parameters
    raw_options = dict(assignment.split("=", 1) for assignment in assignments)
    return {
        name: _OPTION_PARSERS[parameters[name].annotation](raw_options[name])
        for name in raw_options
    }


def _refresh(spark: SparkSession, arguments: argparse.Namespace) -> int:
    print(f"Run time: {arguments.run_at.isoformat()}")
    result = refresh_from_folder(
        spark,
        arguments.manifest,
        arguments.sources,
        arguments.output,
        arguments.run_at,
        lenient=arguments.lenient,
        database=Database(arguments.jdbc_url) if arguments.jdbc_url else None,
        namespace=arguments.namespace,
    )
    for row in result.audit.orderBy("retrieve_id").collect():
        print(
            f"{row.source_file}: {row.notes} ({row.processed_rows} of {row.total_rows} rows)"
        )
    if result.stale:
        print(f"Stale tables: {', '.join(sorted(result.stale))}", file=sys.stderr)
    return STALE if result.stale else 0


def _publish(spark: SparkSession, arguments: argparse.Namespace) -> int:
    print(f"Run time: {arguments.run_at.isoformat()}")
    publish_args = (
        arguments.manifest,
        arguments.sources,
        arguments.output,
        Database(arguments.jdbc_url),
    )
    published_tables = publish_constrained_database(
        spark, *publish_args, arguments.run_at
    )
    for table, df in published_tables.items():
        print(f"{table}: {df.count()} rows")
    if not published_tables:
        print(
            "A source failed, so the database is unchanged. See the audit.",
            file=sys.stderr,
        )
    return 0 if published_tables else STALE


def _superseded(spark: SparkSession, arguments: argparse.Namespace) -> int:
    store = TableStore(spark, arguments.store)
    for table in arguments.tables:
        for folder in store.superseded(table, arguments.keep):
            print(folder)
    return 0


def _check(spark: SparkSession, arguments: argparse.Namespace) -> int:
    store = TableStore(spark, arguments.store)
    tables = {
        name: store.read(name)
        for name in BANK_CONSTRAINTS.primary_keys
        if store.exists(name)
    }
    if not tables:
        raise MissingTableError(f"{store.root} holds none of the bank's tables")
    report = integrity_report(tables, strict=True)
    print(f"All {report.count()} key checks pass on {', '.join(tables)}")
    return 0


def _run(spark: SparkSession, arguments: argparse.Namespace) -> int:
    result = get_job_functions()[arguments.job](
        spark, arguments.data, **arguments.options
    )
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(truncate=60)
    return 0
