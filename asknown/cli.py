"""Build, update and query a point-in-time equity store."""

from __future__ import annotations

import argparse
import csv
import logging
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from asknown.plans.bootstrap import build_store
from asknown.plans.daily import backfill_members, daily_update
from asknown.plans.downloads import build_from_downloads
from asknown.plans.inputs import RawInputs
from asknown.plans.prices import compact_prices
from asknown.plans.quarters import load_new_folders
from asknown.quality.summary import summarize_store
from asknown.session import build_session
from asknown.storage.store import Store
from asknown.storage.tables import REJECTED_DOWNLOADS, UNPRICED_MEMBERS
from asknown.storage.views import StoreViews, open_lookup


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and print its whole result as CSV or write it to ``--output``."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    command = options.pop("command")
    output = options.pop("output")
    store = Store(build_session(options.pop("master")), options.pop("store"))
    result = command(store, **options)
    if result is not None and output:
        result.write.parquet(output)
    elif result is not None:
        table = csv.writer(sys.stdout, lineterminator="\n")
        table.writerow(result.columns)
        table.writerows(result.toLocalIterator())


def build(
    store: Store, raw: str | None, downloads: str | None, run_date: date, **options
) -> None:
    """Build a store from raw tables or from downloaded files, or finish an interrupted build."""
    if downloads:
        report = build_from_downloads(store, downloads, run_date, **options)
    else:
        report = build_store(store, RawInputs(store.spark, raw), run_date, **options)
    if report.failed_quarters:
        raise SystemExit(
            f"built without the quarters {', '.join(report.failed_quarters)}"
        )


def update(store: Store, raw: str, run_date: date) -> None:
    """Bring a store up to date after the close."""
    daily_update(_require_existing_store(store), RawInputs(store.spark, raw), run_date)


def backfill(store: Store, raw: str, run_date: date) -> DataFrame:
    """Load the price history of the members that have none in the store."""
    members = backfill_members(
        _require_existing_store(store), RawInputs(store.spark, raw), run_date
    )
    return members.orderBy("ticker")


def load_quarters(store: Store, landed: str) -> DataFrame:
    """Load the landed quarter folders that are not in the store yet."""
    return load_new_folders(store, landed).orderBy("folder")


def compact(store: Store) -> DataFrame:
    """Rewrite the prices in monthly partitions."""
    return compact_prices(_require_existing_store(store)).orderBy("month")


def summary(store: Store) -> DataFrame:
    """Count the rows, keys and dates of each slice of the store."""
    return summarize_store(_require_existing_store(store).open()).orderBy(
        "stored_table", "slice"
    )


def missing(store: Store, name: str) -> DataFrame:
    """List the members without prices, or the downloads that the last build had to leave out."""
    return _require_existing_store(store).open().read(name, or_empty="problem string")


def snapshots(store: Store, requests: str, strict: bool) -> DataFrame:
    """Answer a Parquet table of ticker and as_of_date requests."""
    lookup = open_lookup(_require_existing_store(store).open(), strict)
    return lookup.snapshots(store.spark.read.parquet(requests))


def universe(store: Store, days: list[date], name: str, strict: bool) -> DataFrame:
    """Give the snapshots of a whole universe on some days."""
    return open_lookup(_require_existing_store(store).open(), strict).universe(
        days, name
    )


def sql(store: Store, query: str) -> DataFrame:
    """Run SQL over the views prices, fundamentals, membership and cik_map."""
    return StoreViews(_require_existing_store(store)).sql(query)


def obsolete(store: Store, keep_releases: int) -> None:
    """List the data folders that the newest releases no longer use."""
    for folder in _require_existing_store(store).obsolete_folders(keep_releases):
        print(folder)


def _require_existing_store(store: Store) -> Store:
    if store.open().number == 0:
        raise SystemExit(f"there is no store at {store.root.path}")
    return store


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="asknown", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(function) -> argparse.ArgumentParser:
        name = function.__name__.replace("_", "-")
        command = commands.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        command.set_defaults(command=function)
        command.add_argument("store", help="the store's folder")
        command.add_argument(
            "--master", help="such as local[*]; leave out under spark-submit"
        )
        command.add_argument(
            "--output", help="a new folder to write the result to, as Parquet"
        )
        return command

    building = add(build)
    updating = add(update)
    backfilling = add(backfill)
    source = building.add_mutually_exclusive_group(required=True)
    source.add_argument("--raw", help="the folder of raw tables")
    source.add_argument("--downloads", help="the folder of downloaded files")
    for command in (updating, backfilling):
        command.add_argument("--raw", required=True, help="the folder of raw tables")
    for command in (building, updating, backfilling):
        command.add_argument("--run-date", required=True, type=date.fromisoformat)
    building.add_argument("--first-quarter", help="such as 2009q1")
    building.add_argument("--last-quarter")
    building.add_argument("--max-tickers", type=int, help="for a trial run")
    building.add_argument("--skip-filings", action="store_true")
    building.add_argument("--skip-prices", action="store_true")
    building.add_argument(
        "--partition-prices-by", choices=("date", "month"), default="date"
    )

    add(load_quarters).add_argument(
        "landed", help="the folder that holds the quarter folders"
    )
    add(compact)
    add(summary)
    add(missing).add_argument(
        "name", choices=(UNPRICED_MEMBERS.name, REJECTED_DOWNLOADS.name)
    )

    asking, listing = add(snapshots), add(universe)
    asking.add_argument("requests")
    listing.add_argument("days", nargs="+", type=date.fromisoformat)
    listing.add_argument("--name", choices=("sp500", "all"), default="sp500")
    for command in (asking, listing):
        command.add_argument(
            "--strict", action="store_true", help="use no hindsight at all"
        )

    add(sql).add_argument("query")
    add(obsolete).add_argument("--keep-releases", type=int, default=10)
    return parser
