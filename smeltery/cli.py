"""Run the jobs of a warehouse from a shell or a scheduler."""

from __future__ import annotations

import datetime as dt
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from smeltery.incremental.changes import apply_changes
from smeltery.incremental.facts import refresh_fact_months
from smeltery.plans.analyses import CHECKS, REPORTS, publish_report, run_check
from smeltery.plans.audits import inventory
from smeltery.plans.bronze import (
    MalformedRecordError,
    MissingFeedError,
    SecondReaderError,
    adopt_bronze,
    find_feed_path,
    load_bronze,
)
from smeltery.plans.build import build_warehouse, refresh, scheduled_refresh
from smeltery.plans.freshness import is_fresh
from smeltery.plans.gold import create_gold_views, load_gold
from smeltery.plans.silver import (
    UnreadableValueError,
    create_silver_tables,
    load_silver,
)
from smeltery.plans.upkeep import compact, find_obsolete_folders
from smeltery.session import build_session, scratch_scope
from smeltery.silver.settings import Cleansing
from smeltery.sources.feeds import (
    CUSTOMER_CHANGES,
    CUSTOMERS,
    FEEDS,
    LANDING,
    SALES,
    SALES_CHANGES,
    read_feed,
)
from smeltery.sources.warehouse import ConflictError, MissingTableError, Warehouse
from smeltery.streaming.jobs import STREAMS, start_stream

log = logging.getLogger(__name__)

_DATA_ERRORS = MalformedRecordError, MissingFeedError, UnreadableValueError
_STATE_ERRORS = MissingTableError, ConflictError, SecondReaderError


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status: 1 if the data or the warehouse's state made it fail."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("smeltery").setLevel(logging.INFO)
    settings = dict(setting.split("=", 1) for setting in options.conf)
    spark = build_session(options.master, {"spark.log.level": "ERROR"} | settings)
    in_catalog = options.catalog or options.run in (_sql, _create_views)
    try:
        with scratch_scope(spark):
            result = options.run(
                Warehouse(spark, options.root, options.prefix if in_catalog else None),
                options,
            )
            if result is not None:
                result.show(options.rows, truncate=False)
    except (*_DATA_ERRORS, *_STATE_ERRORS) as error:
        log.error("%s", error)
        return 1
    return 0


def _build_cleansing_config(options: Namespace) -> Cleansing:
    return Cleansing(options.load_time, options.strict, options.loose_dates)


def _resolve_csv_paths(warehouse: Warehouse, options: Namespace) -> dict[str, str]:
    given = vars(options)
    return {
        feed.name: given[feed.name]
        or find_feed_path(warehouse.spark, options.csv_dir, feed)
        for feed in FEEDS
    }


def _build(warehouse: Warehouse, options: Namespace) -> None:
    """Build bronze, silver and gold from the six CSV feeds."""
    build_warehouse(
        warehouse,
        _resolve_csv_paths(warehouse, options),
        _build_cleansing_config(options),
    )


def _load_bronze(warehouse: Warehouse, options: Namespace) -> None:
    """Load the six CSV feeds into the raw tables."""
    load_bronze(
        warehouse,
        _resolve_csv_paths(warehouse, options),
        append=options.append,
        strict=options.strict,
    )


def _adopt_bronze(warehouse: Warehouse, options: Namespace) -> None:
    """Use six Parquet feeds as the raw tables, without copying them."""
    adopt_bronze(warehouse, options.data_dir)


def _create_silver(warehouse: Warehouse, options: Namespace) -> None:
    """Drop and recreate the cleansed tables, empty. The gold views go with them."""
    create_silver_tables(warehouse)


def _load_silver(warehouse: Warehouse, options: Namespace) -> None:
    """Refresh the six cleansed tables from bronze."""
    load_silver(warehouse, _build_cleansing_config(options))


def _load_gold(warehouse: Warehouse, options: Namespace) -> None:
    """Store the star as tables."""
    load_gold(warehouse)


def _create_views(warehouse: Warehouse, options: Namespace) -> None:
    """Define the star as views on silver."""
    create_gold_views(warehouse)


def _refresh(warehouse: Warehouse, options: Namespace) -> None:
    """Bring silver and gold up to date. This also finishes a build that stopped."""
    if options.deliveries:
        landing = read_feed(warehouse.spark, options.deliveries, LANDING)
        scheduled_refresh(
            warehouse,
            landing,
            _build_cleansing_config(options),
            incremental=options.incremental,
        )
    else:
        refresh(
            warehouse, _build_cleansing_config(options), incremental=options.incremental
        )


def _apply_changes(warehouse: Warehouse, options: Namespace) -> None:
    """Keep a change log in bronze and merge it into silver. Sales changes also reach an up-to-date stored fact."""
    feed, change_log = (
        (SALES, SALES_CHANGES)
        if options.log == "sales"
        else (CUSTOMERS, CUSTOMER_CHANGES)
    )
    changes = read_feed(warehouse.spark, options.data_dir, change_log)
    cleansing = Cleansing(options.load_time, loose_dates=options.loose_dates)
    with warehouse.release() as release:
        if feed is SALES and is_fresh(release, "gold"):
            refresh_fact_months(release, changes, cleansing)
        else:
            apply_changes(release, feed, changes, cleansing)


def _stream(warehouse: Warehouse, options: Namespace) -> None:
    """Run a stream, resuming where it last stopped."""
    start_stream(
        warehouse,
        options.name,
        options.data_dir,
        _build_cleansing_config(options),
        options.every,
    ).awaitTermination()


def _check(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Show the findings of a data quality check."""
    return run_check(warehouse, options.name)


def _report(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Publish a report as a gold table, and show it."""
    return publish_report(warehouse, options.name, options.today)


def _sql(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Query the bronze, silver and gold schemas."""
    return warehouse.spark.sql(options.statement)


def _show(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Show rows of any stored table, such as a quarantine, as it is now or was in an earlier snapshot."""
    return warehouse.snapshot(options.version).read(options.table)


def _tables(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """List the published tables with their rows and sizes."""
    return inventory(warehouse.snapshot()).orderBy("layer", "table_name")


def _compact(warehouse: Warehouse, options: Namespace) -> None:
    """Combine the small files of a table."""
    compact(warehouse, options.table)


def _obsolete(warehouse: Warehouse, options: Namespace) -> None:
    """Print the folders that only old snapshots read."""
    for folder in find_obsolete_folders(warehouse, options.keep):
        print(folder)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="smeltery", description=__doc__)
    parser.add_argument(
        "--master", help="such as local[*]; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--catalog",
        action="store_true",
        help="keep the session's catalog in step with the warehouse",
    )
    parser.add_argument(
        "--prefix", default="", help="put before the schema names in the catalog"
    )
    parser.add_argument("--rows", type=int, default=50, help="rows of a result to show")
    parser.add_argument("root", help="the warehouse's folder")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[Warehouse, Namespace], DataFrame | None], *shared: ArgumentParser
    ) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        own = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=shared
        )
        own.set_defaults(run=run)
        return own

    csv, parquet, strict, cleansing = (ArgumentParser(add_help=False) for _ in range(4))
    csv.add_argument(
        "csv_dir", help="holds source_crm and source_erp, or <table>.csv for each feed"
    )
    for feed in FEEDS:
        csv.add_argument(
            f"--{feed.name.replace('_', '-')}",
            metavar="PATH",
            help="where this feed lies instead",
        )
    parquet.add_argument("data_dir", help="holds <table>.parquet for each input")
    strict.add_argument(
        "--strict",
        action="store_true",
        help="fail on a bad row instead of quarantining it",
    )
    cleansing.add_argument(
        "--load-time",
        type=dt.datetime.fromisoformat,
        help="stamps the rows; default: now, in UTC",
    )
    cleansing.add_argument(
        "--loose-dates", action="store_true", help="accept spellings beyond yyyy-MM-dd"
    )

    command(_build, csv, strict, cleansing)
    command(_load_bronze, csv, strict).add_argument(
        "--append", action="store_true", help="keep the stored rows"
    )
    command(_adopt_bronze, parquet)
    command(_create_silver)
    command(_load_silver, strict, cleansing)
    command(_load_gold)
    command(_create_views)
    refreshing = command(_refresh, strict, cleansing)
    refreshing.add_argument(
        "--deliveries",
        metavar="DATA_DIR",
        help="first load the new files of this landing area",
    )
    refreshing.add_argument(
        "--incremental",
        action="store_true",
        help="process only new rows, and keep surrogate keys",
    )
    command(_apply_changes, parquet, cleansing).add_argument(
        "log", choices=["customers", "sales"]
    )
    streaming = command(_stream, parquet, strict, cleansing)
    streaming.add_argument("name", choices=STREAMS)
    streaming.add_argument(
        "--every",
        help="such as '30 seconds'; without it, the stream ends once it has caught up",
    )
    command(_check).add_argument("name", choices=CHECKS)
    reporting = command(_report)
    reporting.add_argument("name", choices=REPORTS)
    reporting.add_argument(
        "--today",
        type=dt.date.fromisoformat,
        help="the day that ages and recency refer to",
    )
    command(_sql).add_argument("statement")
    showing = command(_show)
    showing.add_argument("table", help="such as quarantine.silver_crm_sales_details")
    showing.add_argument("--version", type=int, help="the number of a manifest")
    command(_tables)
    command(_compact).add_argument("table", help="such as gold.fact_sales")
    command(_obsolete).add_argument(
        "--keep", type=int, default=10, help="snapshots that must stay readable"
    )
    return parser
