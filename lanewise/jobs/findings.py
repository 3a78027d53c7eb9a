"""Publish the consolidated findings as a table and a Markdown report."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators import findings
from lanewise.sources.files import Folder
from lanewise.sources.marketplace import Marketplace
from lanewise.sources.warehouse import Warehouse

FINDINGS = "findings_report"


def render_markdown(report: DataFrame) -> str:
    """Render the findings as Markdown.

    Collecting is safe: there is at most one row per lane or carrier, plus a dozen others.
    """
    lines = ["# Marketplace and delivery findings"]
    rows = findings.sort_findings(report).collect()
    for section, section_rows in groupby(rows, key=lambda row: row.section):
        lines += [
            "",
            f"## {section}",
            "",
            *[f"- {row.finding}" for row in section_rows],
        ]
    return "\n".join([*lines, ""])


def findings_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return the findings, writing ``findings-<version>.md`` to the table directory."""
    tables = Marketplace.from_parquet(spark, data_dir)
    table = Warehouse(spark, output_dir).table(FINDINGS)
    table.replace(
        findings.findings_report(
            tables.orders,
            tables.customers,
            tables.items,
            tables.products,
            tables.shipments,
        )
    )
    Folder(spark, table.path).create_text(
        f"findings-{table.version}.md", render_markdown(table.read())
    )
    return findings.sort_findings(table.read())
