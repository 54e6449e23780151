"""Hospital demand warehouse, dashboards and forecasts on Apache Spark."""

from wardcast.session import build_session
from wardcast.sources.feeds import Feeds
from wardcast.sources.warehouse import Table, Warehouse

__all__ = ["Feeds", "Table", "Warehouse", "build_session"]
