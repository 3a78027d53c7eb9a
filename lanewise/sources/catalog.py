"""Temporary views, for people who would sooner write SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lanewise.operators.baskets import order_gmv
from lanewise.sources.marketplace import Marketplace
from lanewise.sources.schemas import BASE_TABLES

ORDER_GMV_VIEW = "v_order_gmv"


def register_order_gmv(items: DataFrame) -> DataFrame:
    """Create or replace the view ``v_order_gmv``, and select its rows."""
    order_gmv(items).createOrReplaceTempView(ORDER_GMV_VIEW)
    return items.sparkSession.table(ORDER_GMV_VIEW)


def register_views(tables: Marketplace, prefix: str = "") -> None:
    """Create or replace ``v_order_gmv``, and a view named ``prefix`` + table for each table."""
    for name in BASE_TABLES:
        tables.table(name).createOrReplaceTempView(prefix + name)
    register_order_gmv(tables.items)
