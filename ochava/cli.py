"""Load a warehouse of property listings and query it."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame

from ochava.catalogue import get_named_queries
from ochava.plans import dashboard, refresh
from ochava.plans.bronze import load_bronze
from ochava.plans.gold import load_star
from ochava.plans.silver import load_silver
from ochava.quality.landing_audit import audit_files
from ochava.quality.quarantine import load_quarantine
from ochava.quality.reconciliation import star_integrity
from ochava.rules import CleaningRules
from ochava.session import build_session
from ochava.settings import LoadSettings
from ochava.sources.extracts import read_rules, write_extracts
from ochava.sources.landing import read_numbered_lines, skipped_files
from ochava.sources.tables import BRONZE, QUARANTINE, SILVER
from ochava.sources.warehouse import Warehouse
from ochava.streaming import arrivals


def _build_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), args.warehouse, args.prefix)


def _attach_warehouse(args: argparse.Namespace) -> Warehouse:
    warehouse = _build_warehouse(args)
    refresh.register_in_catalog(warehouse)
    warehouse.create([QUARANTINE])
    return warehouse


def _load_rules(args: argparse.Namespace) -> CleaningRules:
    return read_rules(build_session(), args.rules) if args.rules else CleaningRules()


def _build_settings(args: argparse.Namespace) -> LoadSettings:
    return LoadSettings(args.rate, args.run_date, windows_files=args.windows_files)


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=60)


def _setup(args: argparse.Namespace) -> None:
    """Declare the tables; silver and gold start empty."""
    refresh.initialize_warehouse(_build_warehouse(args))


def _refresh(args: argparse.Namespace) -> None:
    """Load the landed CSV files through every layer."""
    warehouse = _build_warehouse(args)
    load = refresh.merge_delivery if args.merge else refresh.refresh_warehouse
    rules = _load_rules(args)
    settings = _build_settings(args)
    load(warehouse, args.landing, rules, settings)
    if args.quarantine:
        warehouse.create([QUARANTINE])
        load_quarantine(warehouse, warehouse.read(BRONZE), rules, settings)
    refresh.layer_inventory(warehouse).show(truncate=False)


def _bronze(args: argparse.Namespace) -> None:
    """Replace only bronze with the landed CSV files."""
    load_bronze(_attach_warehouse(args), args.landing, args.windows_files)


def _silver(args: argparse.Namespace) -> None:
    """Rebuild only silver from the stored bronze."""
    warehouse = _attach_warehouse(args)
    rules = _load_rules(args)
    settings = _build_settings(args)
    load_silver(warehouse, warehouse.read(BRONZE), rules, settings)
    if args.quarantine:
        load_quarantine(warehouse, warehouse.read(BRONZE), rules, settings)


def _gold(args: argparse.Namespace) -> None:
    """Rebuild only the star from the stored silver."""
    warehouse = _attach_warehouse(args)
    load_star(warehouse, warehouse.read(SILVER))


def _dashboard(args: argparse.Namespace) -> None:
    """Show the count and the mean price, price per m2 and area of the chosen listings."""
    chosen = {
        field.name: getattr(args, field.name) for field in fields(dashboard.Selection)
    }
    listings = dashboard.selected_listings(
        _attach_warehouse(args), dashboard.Selection(**chosen)
    )
    figures = dashboard.market_kpis(listings, args.by)
    _write_or_show(figures.orderBy(*figures.columns), args)


def _watch(args: argparse.Namespace) -> None:
    """Load files as they arrive."""
    warehouse = _build_warehouse(args)
    if args.append:
        stream = arrivals.append_on_arrival(
            warehouse, args.landing, args.every, args.windows_files
        )
    else:
        stream = arrivals.refresh_on_arrival(
            warehouse,
            args.landing,
            _load_rules(args),
            _build_settings(args),
            args.every,
            args.delivery_unit,
        )
    stream.awaitTermination()


def _inspect(args: argparse.Namespace) -> None:
    """Check landed files for drift, malformed lines and copies, without loading them."""
    spark = build_session()
    lines = read_numbered_lines(spark, args.landing, args.windows_files)
    _write_or_show(audit_files(lines).orderBy("file_name"), args)
    if (skipped := skipped_files(spark, args.landing)) is not None:
        print("Hidden by their names:", *(row.source_file for row in skipped.collect()))


def _audit(args: argparse.Namespace) -> None:
    """Check the stored star's counts, hashes and keys."""
    warehouse = _attach_warehouse(args)
    _write_or_show(star_integrity(warehouse, warehouse.read(SILVER)), args)


def _sql(args: argparse.Namespace) -> None:
    """Run a SQL statement over the tables and views."""
    _write_or_show(_attach_warehouse(args).spark.sql(args.statement), args)


def _extract(args: argparse.Namespace) -> None:
    """Write the folder of extracts that the named queries read."""
    write_extracts(_attach_warehouse(args), _load_rules(args), args.extracts)


def _query(args: argparse.Namespace) -> None:
    """Run a named query over a folder of extracts."""
    _write_or_show(get_named_queries()[args.name](build_session(), args.extracts), args)


def _list(args: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in get_named_queries().items():
        print(f"{name:35}{query.__doc__}")


def _add_filter_arguments(command: argparse.ArgumentParser) -> None:
    for name in ("regions", "operations", "conditions", "rooms"):
        command.add_argument(
            f"--{name}", nargs="+", help="only listings with one of these"
        )
    command.add_argument("--parking", action=argparse.BooleanOptionalAction)
    for name in ("first-day", "last-day"):
        command.add_argument(
            f"--{name}", type=date.fromisoformat, help="of publication, inclusive"
        )
    groups = ("partido", "anio_mes", *dashboard.FILTER_COLUMNS)
    command.add_argument(
        "--by", nargs="+", choices=groups, default=[], help="a row for each"
    )


def _build_parser() -> argparse.ArgumentParser:
    warehouse, rules, landing, load, quarantine, result = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="folder that holds the tables"
    )
    warehouse.add_argument(
        "--prefix", default="", help="put before each layer's database name"
    )
    rules.add_argument(
        "--rules", help="folder of extracts with rules to use instead of built-in"
    )
    landing.add_argument(
        "--landing", required=True, help="folder that the CSV files land in"
    )
    landing.add_argument(
        "--windows-files",
        action="store_true",
        help="allow a byte order mark and CRLF line ends",
    )
    quarantine.add_argument(
        "--quarantine", action="store_true", help="keep what silver drops"
    )
    load.add_argument(
        "--rate", type=Decimal, default=LoadSettings.ars_per_usd, help="ARS per USD"
    )
    load.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="for undated listings",
    )
    result.add_argument("--output", help="write the result to this new Parquet folder")
    result.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )

    parser = argparse.ArgumentParser(prog="ochava", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, parents=shared
        )
        added.set_defaults(run=run)
        return added

    command(_setup, warehouse)
    command(_bronze, warehouse, landing)
    command(_silver, warehouse, rules, load, quarantine).set_defaults(
        windows_files=False
    )
    command(_gold, warehouse)
    batch = command(_refresh, warehouse, rules, landing, load, quarantine)
    batch.add_argument(
        "--merge", action="store_true", help="add to silver and gold, not replace"
    )
    watch = command(_watch, warehouse, rules, landing, load)
    watch.add_argument(
        "--every", help="keep running at an interval such as '5 minutes'"
    )
    mode = watch.add_mutually_exclusive_group(required=True)
    mode.add_argument(
        "--append", action="store_true", help="only append the files to bronze"
    )
    mode.add_argument(
        "--delivery-unit",
        choices=arrivals.DELIVERY_UNITS,
        help="refresh all layers; files that land in the same such unit are one snapshot",
    )
    _add_filter_arguments(command(_dashboard, warehouse, result))
    command(_inspect, landing, result)
    command(_audit, warehouse, result)
    command(_sql, warehouse, result).add_argument("statement")
    command(_extract, warehouse, rules).add_argument("--extracts", required=True)
    query = command(_query, result)
    query.add_argument("name", choices=get_named_queries(), metavar="name")
    query.add_argument("--extracts", required=True)
    command(_list)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ochava").setLevel(logging.INFO)
    args.run(args)
