"""Read the marketplace input tables from Parquet files, a catalog or a warehouse."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache, partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from lanewise.session import run_concurrently
from lanewise.sources.files import Folder, parquet_footer
from lanewise.sources.schemas import BASE_TABLES, INPUT_SCHEMAS, enforce_schema
from lanewise.sources.warehouse import Warehouse

CURRENT_ORDERS = "current_orders"
CURRENT_SHIPMENTS = "current_shipments"

# Maps an input table to the current-state table maintained from its change feed.
_CURRENT_TABLES = {"market_orders": CURRENT_ORDERS, "shipments": CURRENT_SHIPMENTS}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with its declared schema. Raises ``SchemaError`` on a missing column.

    Spark would read a missing column as nulls, and schema inference would launch a job for every
    table in every query, so the footers of the first and last files are checked directly.
    """
    df = spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))
    files = df._jdf.inputFiles()
    for file in {files[0], files[-1]} if len(files) else ():
        if not all(
            map(parquet_footer(spark, file).containsField, INPUT_SCHEMAS[name].names)
        ):
            enforce_schema(spark.read.parquet(unquote(file)), name)
    return df


def _find_table(spark: SparkSession, folders: Sequence[str], name: str) -> DataFrame:
    for folder in folders:
        if Folder(spark, table_path(folder, name)).exists():
            return read_files(spark, folder, name)
        for stored_name in (_CURRENT_TABLES.get(name, name), name):
            table = Warehouse(spark, folder).table(stored_name)
            if table.exists:
                return enforce_schema(table.read(), name)
    raise FileNotFoundError(f"there is no table {name} in {' or '.join(folders)}")


class Marketplace:
    """The input tables, each loaded lazily through ``read_table(name)``."""

    def __init__(self, read_table: Callable[[str], DataFrame]):
        self.table = cache(read_table)

    @classmethod
    def from_parquet(
        cls, spark: SparkSession, data_dir: str | Sequence[str]
    ) -> Marketplace:
        """Read each table from the first of one or more directories that contains it.

        A table may be stored as ``<name>.parquet`` or as a warehouse table written by a job.
        Warehouse orders and shipments come from the current-state tables if updates were applied.
        """
        return cls(
            partial(
                _find_table,
                spark,
                [data_dir] if isinstance(data_dir, str) else data_dir,
            )
        )

    @classmethod
    def checked(
        cls, spark: SparkSession, data_dir: str, names: Sequence[str]
    ) -> Marketplace:
        """Open the named tables eagerly and validate them against their declared schemas."""

        def read_and_validate(name: str) -> DataFrame:
            if Folder(spark, table_path(data_dir, name)).exists():
                return enforce_schema(
                    spark.read.parquet(table_path(data_dir, name)), name
                )
            return _find_table(spark, [data_dir], name)

        tables = run_concurrently(
            spark, [partial(read_and_validate, name) for name in names]
        )
        return cls(dict(zip(names, tables)).__getitem__)

    @classmethod
    def from_csv(cls, spark: SparkSession, data_dir: str) -> Marketplace:
        """Read ``<table>.csv`` files or directories in place. A malformed record fails the query.

        For exports that may contain invalid records, use ``jobs.ingest``, which quarantines them.
        """
        options = {
            "header": True,
            "escape": '"',
            "enforceSchema": False,
            "mode": "FAILFAST",
        }
        return cls(
            lambda name: spark.read.csv(
                f"{data_dir}/{name}.csv", INPUT_SCHEMAS[name], **options
            )
        )

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, database: str | None = None
    ) -> Marketplace:
        """Read tables or views from the session catalog, optionally qualified by ``database``."""
        prefix = f"{database}." if database else ""
        return cls(lambda name: enforce_schema(spark.table(prefix + name), name))

    @classmethod
    def from_warehouse(cls, warehouse: Warehouse) -> Marketplace:
        """Read the warehouse tables written by CSV ingestion."""
        return cls(lambda name: enforce_schema(warehouse.read(name), name))

    def replacing(self, **overrides: DataFrame) -> Marketplace:
        """Return a copy with the named tables replaced by the given DataFrames."""
        return Marketplace(
            lambda name: (
                enforce_schema(overrides[name], name)
                if name in overrides
                else self.table(name)
            )
        )

    def base_tables(self) -> dict[str, DataFrame]:
        """Return the six snapshot tables, keyed by name."""
        return {name: self.table(name) for name in BASE_TABLES}

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def sellers(self) -> DataFrame:
        return self.table("sellers")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def orders(self) -> DataFrame:
        return self.table("market_orders")

    @property
    def items(self) -> DataFrame:
        return self.table("order_items")

    @property
    def shipments(self) -> DataFrame:
        return self.table("shipments")

    @property
    def order_updates(self) -> DataFrame:
        return self.table("order_updates")

    @property
    def shipment_updates(self) -> DataFrame:
        return self.table("shipment_updates")

    @property
    def views(self) -> DataFrame:
        return self.table("dashboard_views")
