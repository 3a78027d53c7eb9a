"""Cluster customers by recency, frequency and GMV to identify the most valuable to retain."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from lanewise.functions.definitions import money_or_zero
from lanewise.functions.literals import create_small_df
from lanewise.models.kmeans import EPSILON, fit_centres, nearest_centre
from lanewise.operators.baskets import with_gmv
from lanewise.session import run_concurrently
from lanewise.sources.marketplace import Marketplace
from lanewise.sources.scratch import cut_lineage
from lanewise.sources.warehouse import Warehouse

CLUSTERS = 5

Scaling = list[tuple[str, float, float]]


def customer_value(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return each customer's order count, GMV and recency in days as of the latest order overall."""
    latest_order_at = orders.agg(F.max("created_at")).scalar()
    return (
        with_gmv(orders, items)
        .groupBy("customer_id")
        .agg(
            F.max("created_at").alias("last_order"),
            count("*").alias("orders"),
            money_or_zero(F.sum("gmv")).alias("gmv"),
        )
        .withColumn("recency_days", datediff(latest_order_at, "last_order"))
        .select("customer_id", "recency_days", "orders", "gmv")
    )


def _feature_columns() -> dict[str, Column]:
    """Return the features, log-scaling orders and GMV so a few large customers do not dominate."""
    return {
        "recency": col("recency_days").cast("double"),
        "log_orders": log1p("orders"),
        "log_gmv": log1p(greatest("gmv", lit(0))),
    }


def _fit_scaling(customers: DataFrame) -> Scaling:
    """Return the name, mean and standard deviation of each feature."""
    moments = [
        struct(lit(name), avg(x), stddev_pop(x))
        for name, x in _feature_columns().items()
    ]
    return [tuple(stats) for stats in customers.agg(*moments).first()]


def _standardise_features(scaling: Scaling) -> dict[str, Column]:
    features = _feature_columns()
    return {
        name: (features[name] - mean) / std_dev if std_dev > EPSILON else lit(0.0)
        for name, mean, std_dev in scaling
    }


def cluster_customers(
    orders: DataFrame,
    items: DataFrame,
    warehouse: Warehouse,
    num_clusters: int = CLUSTERS,
) -> DataFrame:
    """Fit and save the scaling and centres, and return the customers with their ``cluster``.

    Clusters are numbered from 1 in descending order of mean GMV.
    """
    customers = cut_lineage(customer_value(orders, items))
    if customers.isEmpty():
        _save_model(warehouse, [], [])
        return customers.withColumn("cluster", lit(1))
    scaling = _fit_scaling(customers)
    feature_cols = list(_feature_columns())
    points = customers.withColumns(_standardise_features(scaling))
    centres = fit_centres(points, feature_cols, num_clusters)
    assigned = points.withColumn("centre", nearest_centre(feature_cols, centres))

    cluster_stats = (
        assigned.groupBy("centre")
        .agg(count("*"), avg("gmv").alias("mean_gmv"))
        .collect()
    )
    ranked_clusters = sorted(cluster_stats, key=lambda row: (-row.mean_gmv, row.centre))
    centre_rows = [
        (cluster_id, size, float(mean_gmv), *centres[centre].tolist())
        for cluster_id, (centre, size, mean_gmv) in enumerate(ranked_clusters, start=1)
    ]
    _save_model(warehouse, scaling, centre_rows)
    cluster_id = array_position(
        lit([row.centre for row in ranked_clusters]), col("centre")
    )
    return assigned.select(*customers.columns, cluster_id.cast("int").alias("cluster"))


def _save_model(warehouse: Warehouse, scaling: Scaling, centres: list[tuple]) -> None:
    def publish(name: str, rows: list[tuple], schema: str) -> None:
        table = warehouse.table(f"customer_clusters/{name}")
        table.replace(create_small_df(warehouse.spark, rows, schema))

    feature_schema = ", ".join(f"{name} double" for name in _feature_columns())
    writes = [
        partial(
            publish, "scaling", scaling, "axis string, mean double, std_dev double"
        ),
        partial(
            publish,
            "centres",
            centres,
            f"cluster int, size long, mean_gmv double, {feature_schema}",
        ),
    ]
    run_concurrently(warehouse.spark, writes)


def customer_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return recency, order count, GMV and one of five clusters for each customer with orders."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return cluster_customers(tables.orders, tables.items, Warehouse(spark, output_dir))
