"""Command-line interface for running jobs from a shell or ``spark-submit``: ``python -m loadgate --help``."""

from __future__ import annotations

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Sequence
from contextlib import ExitStack
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.checks.catalog import built_in_packages, packages_in
from loadgate.checks.model import MODES
from loadgate.checks.runner import RunOptions
from loadgate.plans import adhoc, load
from loadgate.plans.clone import SOURCES, clone_batch
from loadgate.plans.conform import select_load_types
from loadgate.plans.consolidate import Landscape, consolidate
from loadgate.plans.export import export_cleaned
from loadgate.plans.join_sheets import join_workbooks, build_joined_sheet
from loadgate.plans.report import report, summary
from loadgate.session import build_session
from loadgate.sinks.database import Database
from loadgate.sinks.results import TABLE_FORMATS
from loadgate.sinks.warehouse import Warehouse
from loadgate.sinks.workbooks import WorkbookExports
from loadgate.snapshots import create_snapshot
from loadgate.sources.folders import (
    WORKBOOK_EXTENSION,
    find_latest_workbook,
    read_files,
)
from loadgate.sources.master import MasterData
from loadgate.sources.sites import DEFAULT_SITE, build_replicated_sites
from loadgate.sources.tables import TableFolder
from loadgate.sources.workbooks import (
    ALL_SHEETS,
    DEFAULT_SHEET,
    SheetSelector,
    read_workbook_rows,
)


class Environment:
    """Sources and sinks configured by the global options. Table lookups check the store first."""

    def __init__(self, args: Namespace):
        self._args = args

    @cached_property
    def spark(self) -> SparkSession:
        return build_session()

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self._args.warehouse)

    @cached_property
    def exports(self) -> WorkbookExports:
        return WorkbookExports(self.spark, self._args.output)

    @cached_property
    def databases(self) -> dict[str, Database]:
        configs = (
            json.loads(self._args.databases.read_text()) if self._args.databases else {}
        )
        return {
            name: Database(self.spark, **config) for name, config in configs.items()
        }

    @cached_property
    def landscape(self) -> Landscape:
        stores = {"tables": self.warehouse, "workbooks": self.exports}
        return Landscape(
            build_replicated_sites(self) | self.databases, stores | self.databases
        )

    @cached_property
    def store(self) -> Warehouse | Database:
        """The warehouse or database that holds the staging tables."""
        return self.databases[self._args.store] if self._args.store else self.warehouse

    def read(self, name: str) -> DataFrame:
        if self._args.tables and not self.store.exists(name):
            return TableFolder(self.spark, self._args.tables).read(name)
        return self.store.read(name)

    def show(self, df: DataFrame) -> None:
        df.show(self._args.show, truncate=False)


def _load(env: Environment, args: Namespace) -> None:
    if args.csv and (args.export or args.join_on or args.newest):
        raise ValueError(
            "--export, --join-on and --newest are for workbooks and do not go with --csv"
        )
    path, table = args.path, args.table
    if args.newest:
        path, inferred_table = find_latest_workbook(env.spark, path)
        table = table or inferred_table
    if not table:
        raise ValueError("Name the table to load into, or use --newest")
    options = load.LoadOptions(keep_repeats=args.keep_repeats)
    if args.csv:
        env.show(load.load_csv_files(path, env.store, table, options))
    elif args.export:
        _export(env, args, path, table, options)
    elif args.join_on:
        env.show(
            join_workbooks(path, env.store, table, args.sheets, args.join_on, options)
        )
    else:
        env.show(load.load_workbooks(path, env.store, table, args.sheets, options))


def _export(
    env: Environment, args: Namespace, path: str, name: str, options: load.LoadOptions
) -> None:
    exports = Warehouse(env.spark, args.output)
    with ExitStack() as stack:
        snapshot = stack.enter_context(
            create_snapshot(
                read_workbook_rows(
                    read_files(env.spark, path, WORKBOOK_EXTENSION), args.sheets
                )
            )
        )
        if args.join_on:
            snapshot = stack.enter_context(
                build_joined_sheet(snapshot.rows, args.sheets, args.join_on, options)
            )
        folder = export_cleaned(snapshot.rows, exports, name, options)
    env.show(exports.read(load.report_table(name)))
    print(folder.path)


def _clone(env: Environment, args: Namespace) -> None:
    clone_batch(
        env, args.source, args.load_id, env.store, args.table, not args.no_clean
    )


def _describe(env: Environment, args: Namespace) -> None:
    env.show(adhoc.describe_table(env, args.table))


def _select(env: Environment, args: Namespace) -> None:
    select = adhoc.distinct_counts if args.distinct else adhoc.select
    env.show(select(env, args.table, args.expressions, args.where))


def _update(env: Environment, args: Namespace) -> None:
    env.show(
        adhoc.update(
            env.store, args.table, dict(args.assignments), args.where, args.commit
        ).preview
    )


def _report(env: Environment, args: Namespace) -> int:
    master_data = MasterData(env, args.site, env.landscape.sites)
    parameters = dict(args.set)
    if args.summary:
        summary_df = summary(env, args.table, args.package, master_data, parameters)
        env.show(summary_df.orderBy(F.isnotnull("label"), "check_no", F.desc("cnt")))
        return 0
    audit_store = env.databases[args.log_to] if args.log_to else env.warehouse
    options = RunOptions(
        args.output, None if args.no_log else audit_store, args.format, args.run_id
    )
    run = report(
        env, args.table, args.package, options, master_data, args.mode, parameters
    )
    env.show(run.scorecard())
    print(run.folder.path)
    return int(any(outcome.error for outcome in run.outcomes))


def _consolidate(env: Environment, args: Namespace) -> int:
    result = consolidate(
        env.landscape, args.query, args.target, args.table, args.sites or "all"
    )
    env.show(result.site_report())
    return int(any(extract.outcome != "ok" for extract in result.extracts))


def _packages(env: Environment, args: Namespace) -> None:
    print(
        "\n".join(
            packages_in(env.spark, args.folder) if args.folder else built_in_packages()
        )
    )


def _columns(env: Environment, args: Namespace) -> None:
    for name, columns in select_load_types(args.load_type).items():
        print(f"{name}: {', '.join(columns)}")


def _parse_sheet_selector(text: str) -> SheetSelector:
    if text.lower() == ALL_SHEETS:
        return ALL_SHEETS
    names = text.split(",")
    return (
        [int(name) for name in names]
        if all(name.isdigit() for name in names)
        else names
    )


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name.strip(), value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "loadgate", description="Stage, validate and reconcile master data."
    )
    parser.add_argument(
        "--tables", help="read-only folder of staging and master tables"
    )
    parser.add_argument(
        "--warehouse", default="warehouse", help="folder for the tables that jobs write"
    )
    parser.add_argument(
        "--output",
        default="output",
        help="folder for reports, loader files and exports",
    )
    parser.add_argument(
        "--databases", type=Path, help="JSON file of JDBC sites and targets"
    )
    parser.add_argument(
        "--store",
        metavar="DATABASE",
        help="keep staging tables in one of the databases",
    )
    parser.add_argument(
        "--show", type=int, default=100, metavar="ROWS", help="rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler, description: str):
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(action=handler)
        return subparser.add_argument

    add_arg = add_command(
        "load", _load, "load a workbook, or a folder of workbooks or CSV files"
    )
    add_arg("path")
    add_arg("table", nargs="?")
    add_arg("--newest", action="store_true", help="only the folder's newest workbook")
    add_arg("--csv", action="store_true", help="CSV files instead of workbooks")
    add_arg(
        "--sheets",
        type=_parse_sheet_selector,
        default=DEFAULT_SHEET,
        help="'all', names or positions from 0",
    )
    add_arg(
        "--join-on",
        nargs="+",
        metavar="KEY",
        help="put the sheets side by side instead of stacking",
    )
    add_arg("--keep-repeats", action="store_true")
    add_arg("--export", action="store_true", help="write workbooks instead of a table")

    add_arg = add_command("clone", _clone, "copy one load batch into a cleaned table")
    add_arg("source", choices=SOURCES)
    add_arg("load_id")
    add_arg("table")
    add_arg("--no-clean", action="store_true")

    add_arg = add_command("describe", _describe, "list a table's columns")
    add_arg("table")

    add_arg = add_command("select", _select, "show Spark SQL expressions over a table")
    add_arg("table")
    add_arg("expressions", nargs="+")
    add_arg("--where", default="true")
    add_arg(
        "--distinct", action="store_true", help="count the rows of each combination"
    )

    add_arg = add_command(
        "update", _update, "preview a patch of a stored table, or commit it"
    )
    add_arg("table")
    add_arg(
        "assignments", nargs="+", type=_parse_assignment, metavar="COLUMN=EXPRESSION"
    )
    add_arg("--where", default="true")
    add_arg("--commit", action="store_true")

    add_arg = add_command(
        "report", _report, "run a package of checks, or write its loader inputs"
    )
    add_arg("table")
    add_arg("package", help="a built-in package or a folder of SQL files")
    add_arg("--mode", choices=MODES, default="report")
    add_arg("--site", default=DEFAULT_SITE)
    add_arg(
        "--set",
        action="append",
        default=[],
        type=_parse_assignment,
        metavar="PARAMETER=VALUE",
    )
    add_arg("--summary", action="store_true", help="only show the counting checks")
    add_arg("--format", choices=TABLE_FORMATS, default="parquet")
    add_arg("--run-id", help="a name for the run; giving it again resumes the run")
    add_arg(
        "--log-to",
        metavar="DATABASE",
        help="keep the audit log in one of the databases",
    )
    add_arg("--no-log", action="store_true")

    add_arg = add_command(
        "consolidate", _consolidate, "stack the results of a query on several sites"
    )
    add_arg("query")
    add_arg("table")
    add_arg("--sites", nargs="+", help="by default all operating sites")
    add_arg(
        "--target", default="tables", help="'tables', 'workbooks' or a database's name"
    )

    add_arg = add_command(
        "packages", _packages, "list the built-in packages, or those in a folder"
    )
    add_arg("folder", nargs="?")

    add_arg = add_command(
        "columns", _columns, "list the columns that load types expect"
    )
    add_arg("load_type", nargs="?", default="all")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return 0 on success, or 1 if the job completed but a check or site failed."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("loadgate").setLevel(logging.INFO)
    try:
        return args.action(Environment(args), args) or 0
    except (ValueError, LookupError, FileNotFoundError) as error:
        parser.error(str(error))
