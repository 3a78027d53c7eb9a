"""Publish cleaned copies of the six base tables so that totals reconcile across analyses."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from lanewise.functions.relational import broadcast_if_small, union_all
from lanewise.operators import cleaning, reconciliation
from lanewise.plans.dashboard import whole_mart
from lanewise.session import run_concurrently
from lanewise.sources.marketplace import Marketplace
from lanewise.sources.warehouse import Warehouse

# Output subdirectories. CLEANED can be used as the input directory of any report.
CLEANED = "cleaned"
REMOVED = "removed"
CLEANING_LOG = "cleaning_log"


class CleaningError(ValueError):
    """Raised when row counts or totals do not reconcile after cleaning."""


def _validate_cleaning(
    raw: Mapping[str, DataFrame], kept: Mapping[str, DataFrame], log_df: DataFrame
) -> None:
    removed_counts = dict(log_df.groupBy("table_name").sum("removed_rows").collect())
    failures = [
        name
        for name in raw
        if kept[name].count() + removed_counts.get(name, 0) != raw[name].count()
    ]
    cleaned = Marketplace(kept.__getitem__)
    checks_df = reconciliation.reconcile_totals(
        cleaned.orders,
        cleaned.customers,
        cleaned.items,
        cleaned.products,
        cleaned.shipments,
        whole_mart(cleaned),
    )
    failures += [check.check_name for check in checks_df.filter(~col("ok")).collect()]
    if failures:
        raise CleaningError(
            f"nothing was published, as these do not add up: {', '.join(failures)}"
        )


def clean_tables_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the tables with orphans and duplicates removed and spellings normalised.

    Returns the cleaning log. The raw tables are not modified, and removed rows are written
    separately with the reason for removal.
    """
    raw = Marketplace.from_parquet(spark, data_dir).base_tables()
    warehouse = Warehouse(spark, output_dir)
    # Labels have low cardinality, so a shuffle join on one would use only a few tasks.
    spellings_df = broadcast_if_small(
        warehouse.publish("staging/usual_spellings", cleaning.usual_spellings(raw)),
        octet_length("variant") + octet_length("usual"),
    )

    def annotate_and_stage(name: str) -> DataFrame:
        annotated_df = cleaning.annotate_records(raw, name, spellings_df)
        return warehouse.publish(f"staging/judged_{name}", annotated_df)

    annotated = dict(
        zip(
            raw,
            run_concurrently(
                spark, [partial(annotate_and_stage, name) for name in raw]
            ),
        )
    )
    cleaned = {name: cleaning.get_cleaned_rows(annotated[name], name) for name in raw}
    log_df = union_all(cleaning.cleaning_log(annotated[name], name) for name in raw)
    _validate_cleaning(raw, cleaned, log_df)

    outputs = {f"{CLEANED}/{name}": cleaned[name] for name in raw}
    outputs |= {
        f"{REMOVED}/{name}": cleaning.removed_rows(annotated[name], name)
        for name in raw
    }
    run_concurrently(
        spark, [partial(warehouse.publish, name, df) for name, df in outputs.items()]
    )
    return warehouse.publish(CLEANING_LOG, log_df)
