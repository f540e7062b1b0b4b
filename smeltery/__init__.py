"""A bronze, silver and gold sales warehouse on Spark."""

from smeltery.plans.analyses import publish_report, run_check
from smeltery.plans.bronze import MalformedRecordError, adopt_bronze, load_bronze
from smeltery.plans.silver import (
    UnreadableValueError,
    create_silver_tables,
    load_silver,
)
from smeltery.session import build_session
from smeltery.silver.settings import Cleansing
from smeltery.sources.warehouse import Warehouse

__all__ = [
    "Cleansing",
    "MalformedRecordError",
    "UnreadableValueError",
    "Warehouse",
    "adopt_bronze",
    "build_session",
    "create_silver_tables",
    "load_bronze",
    "load_silver",
    "publish_report",
    "run_check",
]
