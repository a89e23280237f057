"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import fields, replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from grantbook.catalogue import batch_queries
from grantbook.options import OPTIONS_CONF_KEY, CleaningOptions
from grantbook.plans.clean import clean_raw_folder
from grantbook.plans.load import load_clean_tables
from grantbook.plans.publish import ReportFolder, publish_reports
from grantbook.plans.refresh import refresh
from grantbook.plans.update import update_from_revisions
from grantbook.reporting.console import format_summary
from grantbook.reporting.sql_script import run_sql, standard_queries
from grantbook.schemas import OPTIONAL_TABLES, RAW_SCHEMAS
from grantbook.session import build_session, unless_set
from grantbook.sources.link_store import LOOKUP_COLUMNS
from grantbook.sources.parquet import store_parquet
from grantbook.sources.warehouse import Warehouse
from grantbook.streaming.counts import CompanyLeaderboard, CountryCounts, WeeklyGrants
from grantbook.streaming.job import read_feed
from grantbook.streaming.tables import (
    PatentFileIngest,
    RelationshipLinker,
    RevisionApplier,
)
from grantbook.tables import PatentTables, open_tables

STREAM_JOBS = {
    "ingest": PatentFileIngest,
    "weekly-grants": WeeklyGrants,
    "country-counts": CountryCounts,
    "leaderboard": CompanyLeaderboard,
    "relationships": RelationshipLinker,
    "revisions": RevisionApplier,
}

_FOLDER_HELP = {
    "raw": "folder of raw tab-separated files or their Parquet copies",
    "clean": "folder of clean CSV tables",
    "tables": "folder of stored tables",
    "reports": "folder of published reports",
    "revisions": "Parquet file or folder of revisions",
    "data": "folder of raw or of stored tables",
}


def _get_option_overrides(args: argparse.Namespace) -> dict[str, object]:
    values = {
        option.name: getattr(args, option.name) for option in fields(CleaningOptions)
    }
    return {name: value for name, value in values.items() if value is not None}


def _build_cleaning_options(args: argparse.Namespace) -> CleaningOptions:
    return CleaningOptions(**_get_option_overrides(args))


def _tables(spark: SparkSession, args: argparse.Namespace) -> PatentTables:
    tables = open_tables(spark, args.data, _build_cleaning_options(args))
    if replace(tables.options, **_get_option_overrides(args)) != tables.options:
        raise SystemExit(
            f"The tables in {args.data} were cleaned with {tables.options}"
        )
    return tables


def _clean(args: argparse.Namespace) -> None:
    """Convert raw files into clean CSV tables."""
    clean_raw_folder(
        build_session(args.master),
        args.raw,
        args.clean,
        args.also,
        _build_cleaning_options(args),
    )


def _load(args: argparse.Namespace) -> None:
    """Overwrite the warehouse tables with the clean CSV tables."""
    spark = build_session(args.master)
    load_clean_tables(
        spark, args.clean, args.tables, args.also, _build_cleaning_options(args)
    )
    if args.database:
        Warehouse(spark, args.tables).register_in_catalog(args.database)


def _report(args: argparse.Namespace) -> None:
    """Publish reports from the warehouse tables and print the summary."""
    reports = publish_reports(build_session(args.master), args.tables, args.reports)
    print(format_summary(reports.summary_as_dict()))


def _refresh(args: argparse.Namespace) -> None:
    """Run the clean, load and report steps, resuming any interrupted run."""
    spark = build_session(args.master)
    refresh(
        spark,
        args.raw,
        args.clean,
        args.tables,
        args.reports,
        args.also,
        _build_cleaning_options(args),
    )
    print(format_summary(ReportFolder(spark, args.reports).summary_as_dict()))


def _update(args: argparse.Namespace) -> None:
    """Apply revisions to the warehouse tables and republish the reports."""
    spark = build_session(args.master)
    revisions_df = spark.read.schema(RAW_SCHEMAS["patent_revisions"]).parquet(
        args.revisions
    )
    rejected_df = update_from_revisions(
        spark, revisions_df, args.raw, args.tables, args.reports
    )
    print(format_summary(ReportFolder(spark, args.reports).summary_as_dict()))
    print(f"Revisions set aside since the load: {rejected_df.count():,}")


def _sql(args: argparse.Namespace) -> None:
    """Run SQL against the warehouse tables (default: the seven standard queries)."""
    script = args.execute or (
        args.file.read_text("utf-8") if args.file else standard_queries()
    )
    for name, df in run_sql(build_session(args.master), args.tables, script).items():
        _write_or_show(name, df, args)


def _query(args: argparse.Namespace) -> None:
    """Run one of the queries shown by the list command."""
    spark = build_session(args.master)
    query = batch_queries()[args.name]
    with unless_set(spark, {OPTIONS_CONF_KEY: _tables(spark, args).options.to_json()}):
        _write_or_show(args.name, query(spark, args.data, **dict(args.set)), args)


def _lookup(args: argparse.Namespace) -> None:
    """Look up links by patent, inventor or company, or inventors by location."""
    warehouse = Warehouse(build_session(args.master), args.tables)
    if args.by == "location":
        _write_or_show("inventors", warehouse.inventors_at(args.id), args)
    else:
        _write_or_show("links", warehouse.links_of(args.by, args.id), args)


def _list(_args: argparse.Namespace) -> None:
    """List the available queries and their descriptions."""
    for name, query in batch_queries().items():
        print(f"{name:<28}{inspect.getdoc(query).splitlines()[0]}")


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job that updates its output as Parquet files arrive."""
    job_class = STREAM_JOBS[args.job]
    if len(args.feed) != len(job_class.feeds):
        raise SystemExit(
            f"{args.job} needs one --feed folder for each of {', '.join(job_class.feeds)}"
        )
    spark = build_session(args.master)
    if args.data:
        job = job_class(spark, args.out, _tables(spark, args))
    else:
        job = job_class(
            spark,
            args.out,
            options=(
                _build_cleaning_options(args) if _get_option_overrides(args) else None
            ),
        )
    feeds = [
        read_feed(spark, folder, table)
        for folder, table in zip(args.feed, job_class.feeds)
    ]
    job.start(*feeds, every=args.every).awaitTermination()


def _write_or_show(name: str, df: DataFrame, args: argparse.Namespace) -> None:
    if args.out:
        store_parquet(df, f"{args.out}/{name}")
    else:
        print(name)
        df.show(args.show, truncate=60)


def _parse_parameter(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _add_cleaning_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--also",
        nargs="+",
        choices=OPTIONAL_TABLES,
        default=[],
        help="optional tables to include",
    )
    _add_option_arguments(parser)


def _add_option_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--min-grant-year", type=int, help="first year of the cohort")
    parser.add_argument(
        "--min-filing-year", type=int, help="first plausible year of a filing"
    )
    parser.add_argument(
        "--missing",
        dest="missing_spellings",
        nargs="+",
        help="the texts that read as missing",
    )


def _add_result_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--out", help="store whole results as Parquet below this folder"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print if there is no --out"
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="grantbook", description="Bulk patent data on Spark."
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler, *folders: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for folder in folders:
            subparser.add_argument(
                f"--{folder}", required=True, help=_FOLDER_HELP[folder]
            )
        return subparser

    _add_cleaning_arguments(
        add_command("refresh", _refresh, "raw", "clean", "tables", "reports")
    )
    _add_cleaning_arguments(add_command("clean", _clean, "raw", "clean"))

    load = add_command("load", _load, "clean", "tables")
    load.add_argument(
        "--database", help="also declare the tables in this catalog database"
    )
    _add_cleaning_arguments(load)

    add_command("report", _report, "tables", "reports")
    add_command("update", _update, "revisions", "raw", "tables", "reports")

    sql = add_command("sql", _sql, "tables")
    source_group = sql.add_mutually_exclusive_group()
    source_group.add_argument("--file", type=Path, help="a script of statements")
    source_group.add_argument("--execute", help="SQL text")
    _add_result_arguments(sql)

    query = add_command("query", _query, "data")
    query.add_argument("name", choices=batch_queries(), metavar="name")
    query.add_argument(
        "--set", type=_parse_parameter, nargs="+", default=[], metavar="PARAMETER=VALUE"
    )
    _add_option_arguments(query)
    _add_result_arguments(query)

    lookup = add_command("lookup", _lookup, "tables")
    lookup.add_argument("by", choices=[*LOOKUP_COLUMNS, "location"])
    lookup.add_argument("id")
    _add_result_arguments(lookup)

    add_command("list", _list)

    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument("--feed", nargs="+", required=True, help="the folders to watch")
    stream.add_argument(
        "--out", required=True, help="folder for the result and the checkpoint"
    )
    stream.add_argument(
        "--data", help=f"{_FOLDER_HELP['data']}, for a first run that needs the cohort"
    )
    stream.add_argument(
        "--every", help='interval such as "1 minute"; default: catch up and stop'
    )
    _add_option_arguments(stream)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("grantbook").setLevel(logging.INFO)
    args.run(args)
