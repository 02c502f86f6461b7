"""Spark jobs for an online shop's data ingestion, reporting and streaming metrics."""

from tillhouse.session import build_session
from tillhouse.shop import Shop
from tillhouse.sources.store import Store

__all__ = ["Shop", "Store", "build_session"]
