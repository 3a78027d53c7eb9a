"""Cleaning rules for the six base tables: record removal and label normalisation.

A record is removed for the first reason that applies. It is an ``orphan`` if its customer, product
or order is missing or removed. A shipment is ``superseded`` if its order has a later one. All other
records are deduplicated, and the extra copies get the reason ``repeat``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from lanewise.functions.relational import lookup, union_all
from lanewise.operators.quality import LABEL_COLUMNS, label_counts, spelling_variants
from lanewise.sources.schemas import BASE_TABLES, TABLES_WITH_DUPLICATES

# Destinations share their canonical spellings with customer and seller cities.
_LABEL_DOMAINS = {"ship_to_city": "city"}


def usual_spellings(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Map each non-canonical ``variant`` to its most common spelling, ``usual``, per ``column_name``."""
    pooled = label_counts(tables).replace(_LABEL_DOMAINS, subset=["column_name"])
    counts = pooled.groupBy("column_name", "variant").agg(F.sum("n").alias("n"))
    return spelling_variants(counts, "column_name")


def annotate_records(
    tables: Mapping[str, DataFrame], table_name: str, spellings: DataFrame
) -> DataFrame:
    """Return one row per record of ``table_name``, annotated with its cleaning actions.

    Adds the number of ``copies``, the number of ``removed_rows``, the removal ``reason``, and
    ``usual_<column>`` with the canonical spelling of any label that needs normalising.
    """
    df = tables[table_name]
    if table_name in TABLES_WITH_DUPLICATES:
        records = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    else:
        records = df.withColumn("copies", lit(1).cast("long"))

    is_orphan = is_superseded = lit(False)
    for foreign_key, parent_df in _parent_tables(tables).get(table_name, {}).items():
        parent_keys = parent_df.select(
            foreign_key, lit(True).alias(f"has_{foreign_key}")
        )
        records = lookup(records, parent_keys, foreign_key, "left")
        is_orphan |= isnull(f"has_{foreign_key}")
    if table_name == "shipments":
        latest_shipments = df.groupBy("order_id").agg(
            F.max("shipment_id").alias("newest")
        )
        records = lookup(records, latest_shipments, "order_id")
        is_superseded = col("shipment_id") < col("newest")
    for column in LABEL_COLUMNS.get(table_name, ()):
        variants = spellings.filter(
            col("column_name") == _LABEL_DOMAINS.get(column, column)
        )
        corrections = variants.select("variant", "usual").toDF(
            column, f"usual_{column}"
        )
        records = lookup(records, corrections, column, "left")

    reason = (
        when(is_orphan, "orphan").when(is_superseded, "superseded").otherwise("repeat")
    )
    removed_count = col("copies") - (reason == "repeat").cast("long")
    return records.withColumns({"reason": reason, "removed_rows": removed_count})


def _parent_tables(tables: Mapping[str, DataFrame]) -> dict[str, dict[str, DataFrame]]:
    orders = lookup(
        tables["market_orders"], tables["customers"], "customer_id", "left_semi"
    )
    return {
        "market_orders": {"customer_id": tables["customers"]},
        "order_items": {"order_id": orders, "product_id": tables["products"]},
        "shipments": {"order_id": orders},
    }


def _is_retained() -> Column:
    return col("removed_rows") < col("copies")


def get_cleaned_rows(annotated: DataFrame, table_name: str) -> DataFrame:
    """Return the retained records with their labels normalised."""
    labels = {
        column: coalesce(f"usual_{column}", column)
        for column in LABEL_COLUMNS.get(table_name, ())
    }
    return (
        annotated.filter(_is_retained())
        .withColumns(labels)
        .select(*BASE_TABLES[table_name].names)
    )


def removed_rows(annotated: DataFrame, table_name: str) -> DataFrame:
    """Return the removed records unmodified, with their ``reason`` and ``removed_rows`` count."""
    return annotated.filter("removed_rows > 0").select(
        *BASE_TABLES[table_name].names, "reason", "removed_rows"
    )


def cleaning_log(annotated: DataFrame, table_name: str) -> DataFrame:
    """Build an audit log with one row per record and action (removal or label correction)."""
    id_cols = lit(table_name).alias("table_name"), col(
        BASE_TABLES[table_name].names[0]
    ).alias("record_id")
    removals = removed_rows(annotated, table_name).select(
        *id_cols, col("reason").alias("action"), "removed_rows"
    )
    label_changes = [
        annotated.filter(_is_retained() & isnotnull(f"usual_{column}")).select(
            *id_cols,
            lit(f"relabel_{column}").alias("action"),
            lit(0).alias("removed_rows"),
            col(column).alias("old_value"),
            col(f"usual_{column}").alias("new_value"),
        )
        for column in LABEL_COLUMNS.get(table_name, ())
    ]
    return union_all([removals, *label_changes])
