"""Tests for raw CSV ingestion and the mart's CSV round trip. All corrupt records are synthetic."""

from __future__ import annotations

import csv
import gzip
from decimal import Decimal
from pathlib import Path

import pytest

from lanewise.functions.literals import create_small_df
from lanewise.jobs.ingest import QUARANTINE, csv_ingest, load_exports
from lanewise.sources.exports import read_export_lines
from lanewise.sources.mart_csv import export_mart_csv, load_mart_csv, read_mart_csv
from lanewise.sources.schemas import EXPORT_LINES, ORDER_MART
from tests.comparing import LOADED_TABLE_SQL, assert_matches_sql, rows
from tests.marketplaces import parse_timestamp
from tests.sessions import settings

RECORDS = [
    ("customers", '1,"A, ""B""", x \r', "loaded"),
    ("customers", '2,"",', "loaded"),
    ("customers", "2,,", "duplicate_key"),
    ("customers", '3,A"B,x', "malformed"),
    ("customers", '3,"A"B,x', "malformed"),
    ("customers", '3,A,"x', "malformed"),
    ("customers", '3,A,"x" ', "malformed"),
    ("customers", "3,A", "malformed"),
    ("customers", "3,A,x,", "malformed"),
    ("customers", "\r", "malformed"),
    ("customers", "+3,A,x", "bad_value"),
    ("customers", "3 ,A,x", "bad_value"),
    ("customers", "３,A,x", "bad_value"),
    ("customers", "9223372036854775808,A,x", "bad_value"),
    ("customers", "customer_id,city,segment", "bad_value"),
    ("customers", '"",A,x', "missing_value"),
    ("customers", "3,NA,null", "loaded"),
    ("Customers", "4,A,x", "malformed"),
    ("products", '1,"' + 'long, ""title"" \\' * 20_000 + '",x', "loaded"),
    ("market_orders", "1,1,2024-02-29 23:59:59,Placed,2024-03-02,1", "loaded"),
    ("market_orders", "2,1,2023-02-29 10:00:00,Placed,,", "bad_value"),
    ("market_orders", "2,1,2024-01-01 24:00:00,Placed,,", "bad_value"),
    ("market_orders", "2,1,2024-01-01 23:59:60,Placed,,", "bad_value"),
    ("market_orders", "2,1,2024-01-01T10:00:00,Placed,,", "bad_value"),
    ("market_orders", "2,1,2024-01-01 10:00:00,Placed,2024-1-5,", "bad_value"),
    ("market_orders", "2,,2024-01-01 10:00:00,Placed,,2147483648", "bad_value"),
    ("market_orders", "2,1,2024-01-01 10:00:00,,,", "missing_value"),
    ("order_items", "1,1,1,1,-2,1.5,", "loaded"),
    ("order_items", '"01",1,1,1,-2,"1.50",""', "loaded"),
    ("order_items", "1,1,1,1,-2,1.5,0", "duplicate_key"),
    ("order_items", "1,1,1,1,-2,1.5,0", "duplicate_key"),
    ("order_items", "2,1,1,1,1,1.505,", "bad_value"),
    ("order_items", "2,1,1,1,1,.5,", "bad_value"),
    ("order_items", "2,1,1,1,1,1,10.0", "bad_value"),
    ("order_items", "2,1,1,1,1,9999999999.99,9.9999", "loaded"),
]


def test_assigns_first_matching_outcome_to_each_record(spark, warehouse):
    lines = [
        (n, table, "f.csv", n + 2, text) for n, (table, text, _) in enumerate(RECORDS)
    ]
    outcomes_df = load_exports(
        create_small_df(spark, lines, EXPORT_LINES.toDDL()), warehouse
    )
    assert [row[2] for row in sorted(rows(outcomes_df))] == [
        outcome for *_, outcome in RECORDS
    ]
    assert sorted(rows(warehouse.read("customers"))) == [
        (1, 'A, "B"', " x "),
        (2, None, None),
        (3, "NA", "null"),
    ]
    assert sorted(rows(warehouse.read(QUARANTINE))) == [
        (*line, outcome)
        for line, (*_, outcome) in zip(lines, RECORDS)
        if outcome != "loaded"
    ]


def test_rerun_overwrites_loaded_tables(spark, sample_dir, messy_dir, warehouse):
    for data_dir in (sample_dir, messy_dir):
        csv_ingest(spark, data_dir, warehouse.path)
    for table, sql in LOADED_TABLE_SQL.items():
        assert_matches_sql(warehouse.read(table), sql, messy_dir)


def test_ingest_raises_when_directory_has_no_exports(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no CSV exports"):
        csv_ingest(spark, str(tmp_path))


def test_line_numbers_follow_file_order_for_split_and_compressed_files(spark, tmp_path):
    files = {
        "customers_1.csv.gz": ("customers", ["header", "1,Öl,x"]),
        "notes 100%+.csv": ("notes 100%+", ["header"]),
        "orders.csv": (
            "market_orders",
            ["header\r", "", *[f"{n},x\r" for n in range(3000)]],
        ),
    }
    for name, (_, lines) in files.items():
        content = "".join(f"{text}\n" for text in lines).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    small_split_settings = {
        "spark.sql.files.maxPartitionBytes": "2000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, small_split_settings):
        actual = sorted(rows(read_export_lines(spark, str(tmp_path))))
    expected_lines = [
        (table, name, line_number, text)
        for name, (table, lines) in files.items()
        for line_number, text in enumerate(lines, start=1)
    ]
    assert actual == [
        (line_id, *line) for line_id, line in enumerate(expected_lines, start=1)
    ]


def test_mart_csv_round_trip_preserves_values(spark, tmp_path):
    labels = ["", " ", "NA", "null", " a ", '"\0']
    labels += ['a,"b"', '"', '""', "a\nb", "a\r\nb\r", "\\", '\\"', "#😀"]
    timestamps = [
        parse_timestamp("2023-03-12 02:30:00"),
        parse_timestamp("2024-02-29 23:59:59.000001"),
    ]
    amounts = [Decimal("0.00"), Decimal("-" + "9" * 31 + ".10")]
    mart_rows = [
        (
            n,
            timestamps[n % 2],
            "2023-03-01",
            2**62,
            text,
            text,
            text,
            amounts[n % 2],
            1,
            0,
            0,
            1,
        )
        for n, text in enumerate(labels)
    ]
    export_mart_csv(
        create_small_df(spark, mart_rows[:1], ORDER_MART.toDDL()), str(tmp_path)
    )
    export_dir = export_mart_csv(
        create_small_df(spark, mart_rows, ORDER_MART.toDDL()), str(tmp_path)
    )
    assert sorted(rows(load_mart_csv(spark, str(tmp_path)))) == mart_rows

    cities = {}
    for path in Path(export_dir).glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            cities |= {
                int(record["order_id"]): record["city"]
                for record in csv.DictReader(file)
            }
    assert cities == dict(enumerate(labels))


@pytest.mark.parametrize(
    ("old", "new"), [("9.50", "much"), ("9.50", ""), (",1\n", "\n"), ("city,", "town,")]
)
def test_read_mart_csv_fails_on_schema_mismatch(spark, tmp_path, old, new):
    text = (
        ",".join(ORDER_MART.names)
        + "\n1,2024-01-05 10:00:00,2024-01-01,1,A,B,C,9.50,1,1,0,1\n"
    )
    (tmp_path / "good.csv").write_text(text)
    (tmp_path / "bad.csv").write_text(text.replace(old, new))
    assert len(rows(read_mart_csv(spark, str(tmp_path / "good.csv")))) == 1
    with pytest.raises(Exception, match="FAILED_READ_FILE|has no gmv"):
        rows(read_mart_csv(spark, str(tmp_path / "bad.csv")))
