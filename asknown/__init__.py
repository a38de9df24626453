"""Point-in-time equity data on Apache Spark: what was known about a stock on a given day."""

from asknown.operators.calendar import Calendar
from asknown.operators.snapshots import Lookup
from asknown.plans.bootstrap import build_store
from asknown.plans.daily import backfill_members, daily_update
from asknown.plans.downloads import build_from_downloads, downloaded_inputs
from asknown.plans.inputs import RawInputs
from asknown.session import build_session
from asknown.storage.store import Store
from asknown.storage.views import StoreViews, open_lookup

__all__ = [
    "Calendar",
    "Lookup",
    "RawInputs",
    "Store",
    "StoreViews",
    "backfill_members",
    "build_from_downloads",
    "build_session",
    "build_store",
    "daily_update",
    "downloaded_inputs",
    "open_lookup",
]
