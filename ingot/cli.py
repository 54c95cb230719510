"""Command-line interface with one subcommand per schedulable job."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from ingot.models import queries as models
from ingot.operators.merge import DuplicateKeyError
from ingot.plans.archive import archive_processed
from ingot.plans.change_feed import consume_order_changes, record_silver_changes
from ingot.plans.common import MissingTableError, read_required
from ingot.plans.customers import load_customers
from ingot.plans.dashboard import refresh_dashboard_table
from ingot.plans.facts import consolidate_facts, copy_parent_facts, restate_facts
from ingot.plans.history import backfill_orders
from ingot.plans.imports import import_table
from ingot.plans.increments import load_landed_orders, report_schema_drift
from ingot.plans.layers import open_layers
from ingot.plans.masters import merge_customers
from ingot.plans.months import load_months
from ingot.plans.prices import load_prices
from ingot.plans.products import load_products
from ingot.plans.refresh import (
    Sources,
    catalog_contents,
    publish_warehouse,
    refresh_warehouse,
)
from ingot.plans.replay import load_repaired_orders, replay_rejected_orders
from ingot.plans.retraction import find_resent_files, retract_files
from ingot.quality import queries as quality
from ingot.quality.repairs import duplicate_customers
from ingot.reports import queries as reports
from ingot.runtime import scratch_scope
from ingot.schemas import TABLES
from ingot.session import build_session
from ingot.settings import DEFAULTS, Settings
from ingot.sources.warehouse import SEED_TABLES, Warehouse
from ingot.streaming import queries as streams
from ingot.streaming.landing import watch_landing


def discover_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the functions defined in a package's `queries` module, keyed by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: function
        for name, function in functions
        if function.__module__ == module.__name__
    }


EXPORT_LOADERS = {
    "customers": load_customers,
    "products": load_products,
    "prices": load_prices,
    "order-history": backfill_orders,
    "parent-facts": copy_parent_facts,
}
REPORTS = discover_jobs(reports) | discover_jobs(quality) | discover_jobs(models)
STREAMS = discover_jobs(streams)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ingot", description="Load and query a sales warehouse."
    )
    parser.add_argument(
        "warehouse", help="its folder; a report also takes a folder of Parquet extracts"
    )
    parser.add_argument(
        "--settings", type=Path, help="a JSON file that overrides business rules"
    )
    parser.add_argument(
        "--arrivals",
        help="a Parquet delivery log (file_name, landed_at) of the order files",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives one"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, help_text: str, *positionals: str, has_output: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for positional in positionals:
            subparser.add_argument(positional)
        if has_output:
            subparser.add_argument(
                "--output",
                help="a new Parquet folder for all rows; otherwise the first are shown",
            )
        return subparser

    add_command(
        "adopt",
        "start from the parent's tables and the dictionaries in Parquet",
        "data_dir",
    )
    import_parser = add_command(
        "import", "import one of the parent's tables or a dictionary from CSV"
    )
    import_parser.add_argument("table", choices=SEED_TABLES)
    import_parser.add_argument("source")

    add_command(
        "refresh",
        "run every load on the subfolders of a root, then publish the tables",
        "root",
    )
    load_parser = add_command("load", "load one CSV export")
    load_parser.add_argument("export", choices=EXPORT_LOADERS)
    load_parser.add_argument("source")
    add_command("months", "build the month dimension")
    add_command(
        "increment",
        "load newly landed order files and move them on",
        "landing",
        "processed",
    )
    watch_parser = add_command(
        "watch", "stream a landing folder into bronze and silver", "landing"
    )
    watch_parser.add_argument(
        "--interval",
        help="such as '5 minutes'; without it, stop when the present files are done",
    )
    stream_parser = add_command(
        "stream",
        "take up the Parquet files added to a folder of extracts since the last run",
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument("data_dir")
    add_command(
        "archive",
        "fingerprint processed files and move them to the archive",
        "processed",
        "archive",
    )
    add_command(
        "publish",
        "enter all tables and the dashboard view in the catalog",
        has_output=True,
    )
    add_command(
        "dashboard",
        "update the stored dashboard table and show how revenue has moved",
        has_output=True,
    )
    add_command(
        "summarise",
        "store the dashboard's subtotals and the list of missing cities and divisions",
    )

    add_command(
        "changes", "record the order change feed and apply it to the corrected totals"
    )
    add_command(
        "replay",
        "recover rejected order lines that pass the rules now",
        has_output=True,
    )
    add_command(
        "repair",
        "load rejected order lines with recommended customers and quantities",
        has_output=True,
    )
    withdraw_parser = add_command(
        "withdraw",
        "take landed files out of silver and the monthly totals",
        has_output=True,
    )
    withdraw_parser.add_argument(
        "files",
        nargs="*",
        help="their names; by default all that the archive shows as re-sent",
    )
    add_command(
        "merge-customers",
        "merge the shops that are registered several times",
        has_output=True,
    )
    add_command(
        "restate", "replace the acquired company's facts by its current monthly totals"
    )
    add_command(
        "consolidate", "fold the fact table to one row per month, product and customer"
    )

    report_parser = add_command(
        "report", "run a report, audit or model", has_output=True
    )
    report_parser.add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    add_command(
        "drift",
        "list the landed files with the verdict on their headers",
        has_output=True,
    )
    show_parser = add_command("show", "read a table", has_output=True)
    show_parser.add_argument(
        "table", choices=TABLES, metavar="table", help=", ".join(TABLES)
    )
    add_command(
        "sql", "run a query over the tables by their names", "query", has_output=True
    )
    return parser


def run_command(
    args: argparse.Namespace, warehouse: Warehouse, settings: Settings
) -> DataFrame | None:
    """Run a parsed command and return its result DataFrame, or None if it has no output."""
    spark = warehouse.spark
    location = warehouse.location
    arrivals = spark.read.parquet(args.arrivals) if args.arrivals else None
    match args.command:
        case "adopt":
            warehouse.adopt(args.data_dir)
        case "import":
            import_table(spark, args.source, location, args.table)
        case "refresh":
            refresh_warehouse(
                spark, Sources.under(args.root), location, settings, arrivals
            )
        case "load" if args.export == "order-history":
            backfill_orders(spark, args.source, location, settings, arrivals)
        case "load":
            EXPORT_LOADERS[args.export](spark, args.source, location, settings)
        case "months":
            load_months(spark, location, settings)
        case "increment":
            load_landed_orders(
                spark, args.landing, args.processed, location, settings, arrivals
            )
        case "watch":
            products = read_required(warehouse, "silver.products")
            watch_landing(
                warehouse, args.landing, products, settings, args.interval, arrivals
            ).awaitTermination()
        case "stream":
            STREAMS[args.name](spark, args.data_dir, location)
        case "archive":
            archive_processed(spark, args.processed, args.archive, location, arrivals)
        case "publish":
            publish_warehouse(warehouse, settings)
            return catalog_contents(spark, settings)
        case "dashboard":
            return refresh_dashboard_table(warehouse)
        case "summarise":
            for summary_job in (
                reports.dashboard_subtotals,
                quality.missing_attribute_review,
            ):
                summary_job(spark, open_layers(spark, location, settings), location)
        case "changes":
            record_silver_changes(warehouse)
            consume_order_changes(warehouse)
        case "replay":
            return replay_rejected_orders(
                warehouse, read_required(warehouse, "silver.products"), settings
            )
        case "repair":
            layers = open_layers(spark, location, settings)
            return load_repaired_orders(
                warehouse, layers["raw_orders"], layers.product_codes(), settings
            )
        case "withdraw":
            requested_files = spark.range(1).select(
                explode(lit(args.files)).alias("file_name")
            )
            return retract_files(
                warehouse,
                requested_files if args.files else find_resent_files(warehouse),
            )
        case "merge-customers":
            return merge_customers(
                warehouse,
                duplicate_customers(read_required(warehouse, "silver.customers")),
            )
        case "restate":
            restate_facts(warehouse)
        case "consolidate":
            consolidate_facts(warehouse)
        case "report":
            return REPORTS[args.name](spark, open_layers(spark, location, settings))
        case "drift":
            return report_schema_drift(warehouse)
        case "show":
            return warehouse.read(args.table)
        case "sql":
            publish_warehouse(warehouse, settings)
            return spark.sql(args.query)
    return None


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    settings = (
        Settings.from_json(args.settings.read_text(encoding="utf-8"))
        if args.settings
        else DEFAULTS
    )
    spark = build_session(args.master)
    with scratch_scope(spark):
        try:
            result = run_command(args, Warehouse(spark, args.warehouse), settings)
        except (MissingTableError, DuplicateKeyError, FileNotFoundError) as error:
            raise SystemExit(f"ingot: {error}") from error
        if result is not None and args.output:
            result.write.parquet(args.output)
        elif result is not None:
            result.show(truncate=False)
