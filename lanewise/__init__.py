"""Marketplace and delivery analytics on Spark: GMV, late deliveries and repeat purchases."""

from lanewise.session import build_session
from lanewise.sources.marketplace import Marketplace
from lanewise.sources.warehouse import Warehouse

__all__ = ["Marketplace", "Warehouse", "build_session"]
