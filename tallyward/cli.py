"""Command-line interface for the jobs and queries: ``python -m tallyward <command>``."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyward import schemas
from tallyward.errors import TallywardError
from tallyward.operators.selection import ALL_YEARS, Selection
from tallyward.plans import billing, cleaning, reports, star
from tallyward.plans.incremental import IncrementalCleaner
from tallyward.plans.refresh import STAGES, RefreshPipeline
from tallyward.queries.listing import get_all_queries
from tallyward.session import get_session
from tallyward.sources import storage, tables
from tallyward.sources.csv import read_csv, write_csv
from tallyward.streaming import balances, feeds, intake, kpis, unbilled

Arguments = argparse.Namespace

_WRITERS = {"parquet": tables.write_table, "csv": write_csv}


def _output_result(result_df: DataFrame, args: Arguments) -> None:
    if args.output is None:
        result_df.show(args.rows, truncate=60)
    else:
        _WRITERS[args.format](result_df, args.output)


def _list_queries(args: Arguments) -> None:
    """List the built-in queries."""
    for name, query in get_all_queries().items():
        print(f"{name:32}{query.__doc__}")


def _run_query(args: Arguments) -> None:
    """Run a built-in query on a folder of input tables."""
    _output_result(get_all_queries()[args.name](get_session(), args.tables), args)


def _load_stored_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    stored_tables = {
        name: tables.read_table(spark, folder, name)
        for name in schemas.TABLES
        if storage.exists(spark, tables.get_table_path(folder, name))
    }
    if tables.is_complete(spark, f"{folder}/{cleaning.CLEANED_TABLE}"):
        stored_tables["clinic_data"] = cleaning.load_cleaned(spark, folder)
    if tables.is_complete(spark, f"{folder}/{star.MASTER_TABLE}"):
        stored_tables["master"] = star.load_master(spark, folder)
    return stored_tables


def _run_sql(args: Arguments) -> None:
    """Run Spark SQL on a folder's input tables, clinic_data and master."""
    spark = get_session()
    tables.register_views(_load_stored_tables(spark, args.folder))
    try:
        result_df = spark.sql(args.statement)
    except AnalysisException as error:
        raise TallywardError(str(error).strip().splitlines()[0]) from error
    _output_result(result_df, args)


def _run_refresh(args: Arguments) -> None:
    """Build the cleaned table, audit, export, workbook and insights from uploaded CSV files."""
    pipeline = RefreshPipeline(get_session(), args.folder, args.strict)
    for result in pipeline.from_files(args.uploads, args.stage, args.force):
        counts = ", ".join(
            f"{table}={row_count}" for table, row_count in result.row_counts.items()
        )
        print(f"{result.stage:9}{result.status:8}{result.seconds:7.1f}s  {counts}")


def _read_raw_appointments(args: Arguments) -> DataFrame:
    spark = get_session()
    inferred_format = (
        "csv" if args.raw.rstrip("/").lower().endswith(".csv") else "parquet"
    )
    if (args.raw_format or inferred_format) == "parquet":
        return tables.read_parquet(spark, args.raw, "clinic_raw")
    # Parse once up front so that a malformed value fails the job before any table is overwritten.
    return storage.materialize(read_csv(spark, args.raw, schemas.CLINIC_RAW))


def _run_clean(args: Arguments) -> None:
    """Clean raw appointments (Parquet, or CSV with a header) and overwrite the cleaned table."""
    cleaned_df = cleaning.run_cleaning(
        _read_raw_appointments(args), args.folder, args.strict, with_csv=not args.no_csv
    )
    print(f"{cleaned_df.count()} cleaned appointments")


def _merge_delivery(args: Arguments) -> None:
    """Merge a delivery of raw appointments into the incrementally cleaned table."""
    cleaner = IncrementalCleaner(get_session(), args.folder)
    print(f"Months changed: {cleaner.apply(args.name, _read_raw_appointments(args))}")


def _write_reports(args: Arguments) -> None:
    """Write the workbook, insight facts and catalogue reports from the cleaned table."""
    spark = get_session()
    writer = _WRITERS[args.format]
    reports.management_workbook(spark, args.folder, write=writer)
    reports.write_catalogue_reports(
        cleaning.load_cleaned(spark, args.folder), args.folder, writer
    )
    reports.insight_report(spark, args.folder).show(vertical=True, truncate=False)


def _write_dashboard(args: Arguments) -> None:
    """Write the dashboard tables from the cleaned table, applying the selected filters."""
    cleaned_df = cleaning.load_cleaned(get_session(), args.folder)
    selection = Selection(args.years, args.cities, args.departments)
    dashboard = reports.refresh_dashboard(cleaned_df, args.folder, selection)
    note = "; no appointment matches the selection" if dashboard.is_empty else ""
    print(f"{len(dashboard.tables)} tables written{note}")


def _run_star_refresh(args: Arguments) -> None:
    """Build the checks, master table, exports and reports from the five star schema extracts."""
    star.refresh_star_schema(get_session(), args.extracts, args.folder).show()


def _issue_invoices(args: Arguments) -> None:
    """Issue invoices for completed appointments that have not been billed yet."""
    inputs = tables.read_tables(
        get_session(), args.tables, "appointments", "fee_adjustments"
    )
    print(
        f"{billing.run_billing(*inputs, args.folder, args.name).count()} invoices issued so far"
    )


def _merge_invoices(args: Arguments) -> None:
    """Merge a delivery of payments, corrections and voids into the invoice table."""
    spark = get_session()
    invoice_table = billing.InvoiceTable(spark, args.folder)
    invoice_table.open(tables.read_parquet(spark, args.billing, "billing"))
    invoice_table.merge(
        args.name, tables.read_parquet(spark, args.updates, "billing_updates")
    )
    print(f"{invoice_table.read().count()} current invoices")


def _run_stream(args: Arguments) -> None:
    """Run a streaming job on the files that arrive in a folder of input tables."""
    spark = get_session()

    def read_stream(table: str) -> DataFrame:
        return feeds.read_file_stream(
            spark, tables.get_table_path(args.tables, table), table
        )

    sink_args = (args.folder, args.interval)
    if args.job == "intake":
        query = intake.start_intake(read_stream("clinic_csv_lines"), *sink_args)
    elif args.job == "kpis":
        query = kpis.start_monthly_kpis(read_stream("clinic_raw"), *sink_args)
    elif args.job == "balances":
        opening_invoices_df = tables.read_table(spark, args.tables, "billing")
        query = balances.start_invoice_balances(
            opening_invoices_df, read_stream("billing_updates"), *sink_args
        )
    else:
        query = unbilled.start_unbilled_appointments(
            read_stream("appointments"), read_stream("billing"), *sink_args
        )
    query.awaitTermination()


def _validate_year(text: str) -> str:
    if text != ALL_YEARS and not text.isdecimal():
        raise argparse.ArgumentTypeError(
            f"{text!r} is neither a year nor {ALL_YEARS!r}"
        )
    return text


_REQUIRED_OPTIONS = {
    "folder": "the folder in which the jobs keep their tables",
    "tables": "a folder of input tables, each named <table>.parquet",
    "uploads": "a CSV file, a folder of them or a pattern",
    "extracts": "a folder with patients.csv, clinicians.csv and the other extracts",
    "raw": "Parquet or headed CSV files of raw appointments, with their columns in any order",
    "billing": "Parquet files of the opening invoices",
    "updates": "Parquet files of invoice changes",
    "name": "a name for this delivery or run; repeating a name changes nothing",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to its handler."""
    parser = argparse.ArgumentParser(
        prog="tallyward", description="Clinic analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Arguments], None], *required_options: str
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in required_options:
            subparser.add_argument(
                f"--{option}", required=True, help=_REQUIRED_OPTIONS[option]
            )
        return subparser

    add_command("list", _list_queries)
    query_parser = add_command("query", _run_query, "tables")
    query_parser.add_argument("name", choices=get_all_queries(), metavar="name")
    sql_parser = add_command("sql", _run_sql, "folder")
    sql_parser.add_argument("statement")
    for subparser in (query_parser, sql_parser):
        subparser.add_argument(
            "--output", help="write the whole result here instead of showing it"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
    for subparser in (
        query_parser,
        sql_parser,
        add_command("reports", _write_reports, "folder"),
    ):
        subparser.add_argument("--format", choices=_WRITERS, default="parquet")

    refresh_parser = add_command("refresh", _run_refresh, "uploads", "folder")
    refresh_parser.add_argument("--stage", choices=STAGES, help="run only this stage")
    refresh_parser.add_argument(
        "--force", action="store_true", help="also redo finished stages"
    )
    clean_parser = add_command("clean", _run_clean, "raw", "folder")
    clean_parser.add_argument(
        "--no-csv", action="store_true", help="skip the CSV copy of the table"
    )
    for subparser in (refresh_parser, clean_parser):
        subparser.add_argument(
            "--strict", action="store_true", help="fail on an unreadable date"
        )
    for subparser in (
        clean_parser,
        add_command("add-delivery", _merge_delivery, "raw", "name", "folder"),
    ):
        subparser.add_argument(
            "--raw-format", choices=_WRITERS, help="by default, as the path ends"
        )
    dashboard_parser = add_command("dashboard", _write_dashboard, "folder")
    for dimension, arg_type in {
        "years": _validate_year,
        "cities": str,
        "departments": str,
    }.items():
        dashboard_parser.add_argument(
            f"--{dimension}", nargs="*", type=arg_type, default=()
        )

    add_command("star-refresh", _run_star_refresh, "extracts", "folder")
    add_command("bill", _issue_invoices, "tables", "name", "folder")
    add_command(
        "merge-invoices", _merge_invoices, "billing", "updates", "name", "folder"
    )
    stream_parser = add_command("stream", _run_stream, "tables", "folder")
    stream_parser.add_argument(
        "job", choices=["intake", "kpis", "balances", "unbilled"]
    )
    stream_parser.add_argument(
        "--interval", help="keep running with this pause, such as '1 minute'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyward").setLevel(logging.INFO)
    try:
        args.run(args)
    except TallywardError as error:
        print(f"tallyward: {error}", file=sys.stderr)
        return 1
    return 0
