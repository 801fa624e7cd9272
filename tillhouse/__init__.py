"""A PySpark retail lakehouse that loads raw files into bronze, silver and gold tables and builds reports from them."""

from tillhouse.session import build_session
from tillhouse.sources.lake import Lakehouse
from tillhouse.sources.raw_zone import open_raw_zone

__all__ = ["Lakehouse", "build_session", "open_raw_zone"]
