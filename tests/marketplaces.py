"""Small marketplace datasets for tests. All names, prices and CSV lines are synthetic."""

from __future__ import annotations

import csv
import datetime as dt
import random
from collections.abc import Mapping, Sequence
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lanewise.sources.schemas import BASE_TABLES, INPUT_SCHEMAS

Rows = Mapping[str, Sequence[tuple]]

parse_timestamp = dt.datetime.fromisoformat
day = dt.date.fromisoformat


def append_parquet_file(data_dir: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Append ``rows`` to ``table_name`` as a single Parquet file."""
    schema = to_arrow_schema(INPUT_SCHEMAS[table_name].toNullable())
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    # Spark ignores hidden files, so a running stream never reads a partially written file.
    pq.write_table(table, table_dir / ".landing")
    part_number = len(list(table_dir.glob("part-*")))
    (table_dir / ".landing").rename(table_dir / f"part-{part_number:03d}.parquet")


def write_tables(data_dir: Path, tables: Rows, files: int = 1) -> str:
    """Write all input tables and return the directory. Tables not in ``tables`` are empty."""
    for name in INPUT_SCHEMAS:
        for part in range(files):
            append_parquet_file(data_dir, name, tables.get(name, [])[part::files])
    return str(data_dir)


def write_csv_files(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    data_dir.mkdir(exist_ok=True)
    for name, records in tables.items():
        with (data_dir / f"{name}.csv").open("w", newline="") as file:
            csv.writer(file).writerows([BASE_TABLES[name].names, *records])
    return str(data_dir)


def build_small_marketplace() -> dict[str, list[tuple]]:
    """Build an eleven-order dataset small enough to compute expected results by hand."""
    orders = [
        (101, 1, "2025-01-01 10:00:00", "Delivered", "2025-01-03", 1),
        (102, 1, "2025-04-01 10:00:00", "Delivered", "2025-04-04", 0),
        (103, 2, "2025-01-01 10:00:00", "Delivered", "2025-01-04", 0),
        (104, 2, "2025-04-01 10:00:01", "Delivered", "2025-04-06", 0),
        (105, 3, "2025-01-15 09:00:00", "Delivered", "2025-01-17", 1),
        (106, 3, "2025-01-31 23:59:59", "Cancelled", "2025-02-04", 0),
        (107, 4, "2025-02-10 12:00:00", "Delivered", "2025-02-13", 0),
        (108, 4, "2025-02-10 12:00:00", "Delivered", "2025-02-13", 0),
        (109, 3, "2025-04-18 08:00:00", "Shipped", "2025-04-21", 0),
        (110, 3, "2025-04-20 08:00:00", "Returned", "2025-04-23", 0),
        (111, 2, "2025-04-25 08:00:00", "Shipped", "2025-04-28", 0),
    ]
    items = [
        (101, 10, 1, 1, "100.00"),
        (101, 11, 1, 2, "10.25"),
        (102, 10, 1, 1, "200.00"),
        (102, 11, 1, 1, "20.00"),
        (102, 11, 2, 1, "30.00"),
        (103, 10, 1, 1, "50.00"),
        (103, 11, 2, 5, "10.00"),
        (104, 11, 2, 1, "40.00"),
        (105, 10, 1, 1, "300.00"),
        (106, 10, 1, 1, "500.00"),
        (107, 11, 2, 3, "10.00"),
        (109, 10, 1, 1, "80.00"),
        (110, 10, 1, 1, "60.00"),
        (111, 11, 2, 1, "25.00"),
    ]
    shipments = [
        (101, "InHouse", "Alpha", "2025-01-02", "OnTime"),
        (102, "Parcelwick", "Beta", "2025-04-07", "Late_3_5d"),
        (103, "Parcelwick", "Alpha", "2025-01-04", "Late_1_2d"),
        (104, "InHouse", "Alpha", "2025-04-05", "OnTime"),
        (105, "Parcelwick", "Beta", "2025-01-23", "Late_5p"),
        (107, "Zephrail", "Beta", "2025-02-12", "OnTime"),
        (108, "Zephrail", "Beta", "2025-02-14", "Late_1_2d"),
        (109, "Quillhaul", "Beta", None, "InTransit"),
        (110, "Parcelwick", "Beta", "2025-04-23", "Late_1_2d"),
        (111, "Quillhaul", "Alpha", None, "Lost"),
    ]
    fees = {10: Decimal("0.10"), 11: Decimal("0.05")}
    cities = ["Alpha", "Alpha", "Beta", "Beta", "Gamma"]
    return {
        "customers": [
            (customer_id, city, "Regular")
            for customer_id, city in enumerate(cities, start=1)
        ],
        "sellers": [(1, "One", "Alpha"), (2, "Two", "Beta")],
        "products": [(10, "Radio", "Gadgets"), (11, "Atlas", "Books")],
        "market_orders": [
            (o, c, parse_timestamp(t), s, day(p), is_fast)
            for o, c, t, s, p, is_fast in orders
        ],
        "order_items": [
            (
                item_id,
                order_id,
                product_id,
                seller_id,
                quantity,
                Decimal(price),
                fees[product_id],
            )
            for item_id, (
                order_id,
                product_id,
                seller_id,
                quantity,
                price,
            ) in enumerate(items)
        ],
        "shipments": [
            (
                shipment_id,
                order_id,
                carrier,
                city,
                date and parse_timestamp(f"{date} 15:00:00"),
                status,
            )
            for shipment_id, (order_id, carrier, city, date, status) in enumerate(
                shipments
            )
        ],
    }


CITIES = ["Avrenhold"] * 6 + ["Hírsavel", "Ixmere, Old Town"] * 3
CITIES += [
    "avrenhold",
    "Avrenhold ",
    " x",
    "",
    "NA",
    "Unknown",
    'a "b"\nc\\',
    "ÖL",
    "öl",
    None,
]
CATEGORIES = ["Gadgets", "Home, Bath & Garden"] * 3 + [
    "gadgets",
    "Unknown",
    "",
    "😀",
    "～",
    None,
]
CARRIERS = ["InHouse", "Parcelwick", "Zephrail"] * 5 + [
    "Quillhaul",
    "inhouse",
    "Unshipped",
]
ORDER_STATUSES = ["Delivered"] * 8 + [
    "Cancelled",
    "Returned",
    "delivered",
    "Cancelled ",
]
GRADES = ["OnTime"] * 12 + [
    "Late_1_2d",
    "Late_3_5d",
    "Late_5p",
    "Late_Ungraded",
    "late_5p",
]
GRADES += ["OnTime ", "InTransit", "Lost", None]
METRICS = [
    "GMV",
    "orders",
    "repeat_rate",
    "repeat_rate",
    "delayed_order_rate",
    "margin",
]


class _RandomRowGenerator(random.Random):
    """Generates rows from small value ranges so ties, orphans and boundary cases are common."""

    def maybe(self, value, null_probability: float = 0.1):
        return None if self.random() < null_probability else value

    def key(self, num_keys: int) -> int:
        """Return a random ID below ``num_keys``, using the hot key 1 a third of the time."""
        return 1 if self.random() < 1 / 3 else self.randrange(num_keys)

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.choices(rows, k=len(rows) // 8) + [rows[1]] * 5
        return self.sample(rows, len(rows))

    def moment(self) -> dt.datetime:
        # The first timestamp is in New York's DST gap; the second is the month's last microsecond.
        start = self.choice(
            ["2023-03-12 02:30:00", "2023-01-31 23:59:59.999999", "2023-03-15"]
        )
        return parse_timestamp(start) + dt.timedelta(
            days=self.choice([0, 1, 2, 30, 60, 90, 91, 180, 351, 366])
        )

    def order(self, order_id: int) -> tuple:
        created_at = self.moment()
        promised_date = created_at.date() + dt.timedelta(
            days=self.choice([-1, 2, 2, 3, 5, 6])
        )
        is_fast = self.maybe(self.randrange(2))
        status = self.choice(ORDER_STATUSES)
        return (
            order_id,
            self.key(130),
            created_at,
            status,
            self.maybe(promised_date),
            is_fast,
        )

    def line(self, item_id: int, order_id: int) -> tuple:
        price = self.choice(["0.00", "0.25", "10.00", "20.00", "9999999.99"])
        fee = self.maybe(Decimal(self.choice(["0.0950", "0.1234"])))
        quantity = self.choice([-1, 0, 1, 1, 2])
        ids = (item_id, order_id, self.key(28), self.key(5))
        return *ids, quantity, self.maybe(Decimal(price), 0.2), fee

    def shipment(
        self, shipment_id: int, order_id: int, created_at: dt.datetime
    ) -> tuple:
        delivered_at = created_at + dt.timedelta(
            hours=self.choice([-900, -1, 0, 24, 47.5, 48, 72, 700])
        )
        carrier = self.choice(CARRIERS)
        city = self.choice(CITIES)
        is_broken_lane = (carrier, city) == ("Zephrail", "Hírsavel")
        status = "Late_5p" if is_broken_lane else self.choice(GRADES)
        return shipment_id, order_id, carrier, city, self.maybe(delivered_at), status

    def feed(self, rows: list[tuple]) -> list[tuple]:
        def random_timestamp() -> dt.datetime:
            return parse_timestamp("2024-07-01") + dt.timedelta(days=self.randrange(5))

        ids = self.sample(range(len(rows)), len(rows))
        return self.with_copies(
            [
                (id_, *row, random_timestamp(), random_timestamp())
                for id_, row in zip(ids, rows)
            ]
        )

    def view(self, view_id: int) -> tuple:
        dates = [self.maybe(self.moment().date(), 0.3) for _ in range(2)]
        filters = [
            self.maybe(self.choices([*labels, None], k=self.randrange(9)), 0.5)
            for labels in (CITIES, CATEGORIES, CARRIERS)
        ]
        return (
            view_id,
            *dates,
            *filters,
            self.choice(METRICS),
            self.choice(["city", "carrier", "x"]),
        )

    def csv_line(self, row: tuple) -> str:
        """Serialize the row as a CSV record, occasionally corrupting it on purpose."""
        fields = [
            "" if value is None else str(value).replace("\n", " ") for value in row
        ]
        fields = [field.removesuffix(".999999") for field in fields]
        if self.random() < 0.08:
            edge_cases = [
                "",
                "+1",
                " 1",
                "1e3",
                "1.23456",
                "9" * 20,
                "2023-02-30",
                "007",
                "-0",
                "1",
            ]
            fields[self.randrange(len(fields))] = self.choice(edge_cases)
        quote_all = self.random() < 0.2
        line = ",".join(
            (
                '"' + field.replace('"', '""') + '"'
                if quote_all or set(field) & set(',"')
                else field
            )
            for field in fields
        )
        if self.random() < 0.04:
            line = self.choice(
                ["", f'"{line}', f'{line}"', f"{line},", line.partition(",")[2]]
            )
        return line + self.choice(["", "\r"])

    def exports(self, tables: Rows) -> list[tuple]:
        files = [
            (name, part, tables[name][part::2])
            for name in BASE_TABLES
            for part in range(2)
        ]
        files += [("sellers", 2, []), ("returns", 0, [(1, 2)])]
        lines = [
            (name, f"{name}_{part}.csv", line_number, text)
            for name, part, rows in files
            for line_number, text in enumerate(
                ["\ufeffheader", *map(self.csv_line, rows)], start=1
            )
        ]
        return [(line_id, *line) for line_id, line in enumerate(lines)]


def generate_messy_marketplace(
    seed: int = 0, num_orders: int = 400
) -> dict[str, list[tuple]]:
    """Generate all ten tables with nulls, duplicates, ties, orphans, label variants and skew."""
    rng = _RandomRowGenerator(seed)
    num_order_ids = num_orders + 20
    orders = [rng.order(order_id) for order_id in range(num_order_ids)]

    def make_shipment(shipment_id: int) -> tuple:
        order_id = rng.key(num_order_ids)
        return rng.shipment(shipment_id, order_id, orders[order_id][2])

    segments = ["Regular", "Regular", "Trade", "Unknown", None]
    tables = {
        "customers": [
            (n, rng.choice(CITIES), rng.choice(segments)) for n in range(1, 120)
        ],
        "sellers": [
            (n, rng.maybe('"A", Ltd'), rng.choice(CITIES)) for n in range(1, 8)
        ],
        "products": [(n, f'a\\"{n}",' * n, rng.choice(CATEGORIES)) for n in range(25)],
        "market_orders": rng.sample(orders[:num_orders], num_orders),
        "order_items": rng.with_copies(
            [rng.line(n, rng.key(num_order_ids)) for n in range(3 * num_orders)]
        ),
        "shipments": rng.with_copies([make_shipment(n) for n in range(2 * num_orders)]),
        "order_updates": rng.feed(
            [rng.order(rng.key(num_order_ids)) for _ in range(num_orders // 3)]
        ),
        "shipment_updates": rng.feed(
            [make_shipment(rng.key(2 * num_order_ids)) for _ in range(num_orders // 3)]
        ),
        "dashboard_views": [rng.view(n) for n in [*range(-2, 70), 2**40]],
    }
    return {**tables, "export_lines": rng.exports(tables)}
