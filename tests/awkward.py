"""Random test data sampled from a small pool of edge-case values, to force ties and duplicates.

All data is synthetic, including the deliberately malformed lines and payloads.
"""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderflow.settings import HOT_KEY_ROWS
from orderflow.sources.shop import TABLE_SCHEMAS

# No auto-broadcast joins, many small tasks, a very low hot-key threshold and a non-UTC time zone.
STRESS_TEST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    "spark.sql.ansi.enabled": "false",
    HOT_KEY_ROWS: "5",
}

PRODUCTS = [
    *(
        None,
        "",
        " ",
        "lamp",
        "Lamp",
        "lamp ",
        "l\tamp",
        "l\u00a0 amp",
        'a "b", c\\d',
        "x" * 3000,
    ),
    *("caf\u00e9", "cafe\u0301", "CAF\u00c9", "\uff5e", "\U0001f33f", "two\nlines"),
    *(f"item {i}" for i in range(14)),
]
PRICES = [
    None,
    0.0,
    -30.0,
    0.1,
    0.2,
    0.3,
    10.0,
    10.0,
    30.0,
    30.01,
    90.0,
    1999.99,
    12345678.9,
]
STATUSES = [
    None,
    "",
    "COMPLETED",
    "COMPLETED",
    "PENDING",
    "PENDING",
    "CANCELLED",
    "pending",
]
EDGE_CASE_TIMESTAMPS = [
    *(None, "", "unknown", "2026-02-30 00:00:00", "03/07/2026 10:00", "2026", "10:30"),
    *(
        "2026-07-03",
        "2026-07-03T23:30:00Z",
        "2026-07-03T03:00:00+07:00",
        "1970-01-01 00:00:00",
    ),
]
MALFORMED_JSON = [
    "ping",
    "null",
    "12",
    '"text"',
    "{",
    "}",
    '  "price": 5,',
    '{"order_id": "x", "pri',
]
MISSING = object()


class _RandomDataGenerator(random.Random):
    def skewed(self, values, hot):
        """Return `hot` with probability 1/3, otherwise a random element of `values`."""
        return hot if self.random() < 1 / 3 else self.choice(values)

    def mostly(self, default, edge_cases):
        return default if self.random() < 0.85 else self.choice([MISSING, *edge_cases])

    def order_id(self):
        return self.skewed([None, "", "O1", *(f"o{i}" for i in range(150))], "o0")

    def product(self):
        return self.skewed(PRODUCTS, "lamp")

    def time(self, days):
        """Return a timestamp on or near a half-hour boundary, early or late in one of `days`."""
        half_hours = self.choice([0, 1, 2, 3, 5, 46, 47])
        micros = self.choice([0, 0, 0, 1, -1, 999_999])
        day = datetime.fromisoformat(self.choice(days))
        return day + timedelta(minutes=30 * half_hours, microseconds=micros)

    def arrival(self):
        return self.time(["2026-07-01", "2026-07-07", "2026-07-08", "2026-07-12"])

    def time_text(self):
        return self.mostly(f"{self.arrival():%Y-%m-%d %H:%M:%S}", EDGE_CASE_TIMESTAMPS)

    def json_order(self, **fields):
        if self.random() < 0.08:
            return self.choice([*MALFORMED_JSON, "", " \t", "{}"])
        record = {
            "order_id": self.mostly(self.order_id(), [17, 2.5, True]),
            "product_name": self.mostly(self.product(), [404]),
            "price": self.mostly(
                self.choice(PRICES), [7, "12.50", "tbd", "NaN", "", "1,5", [1]]
            ),
            "Price": self.mostly(MISSING, [1, 2]),
            "extra": self.mostly(MISSING, [{"order_id": "inner"}, None]),
            "huge": self.mostly(MISSING, [1, 2**63]),
            **fields,
        }
        present_fields = {
            name: value for name, value in record.items() if value is not MISSING
        }
        return json.dumps(present_fields, ensure_ascii=self.random() < 0.5)

    def file(self, index):
        lines = (
            self.json_order(
                customer_id=self.mostly(
                    self.randrange(9), [None, "7", 1.5, 2**31, "guest"]
                ),
                status=self.mostly(self.choice(STATUSES), []),
                created_at=self.time_text(),
                channel=self.mostly(self.choice(["web", "Web", ""]), [None]),
            )
            for _ in range(self.choice([0, 1, 1, 1, 4]))
        )
        return f"{self.choice('aBc')}{index}.json", self.arrival(), "\n".join(lines)

    def message(self, index):
        payload = self.json_order(
            quantity=self.mostly(self.randrange(-1, 5), [None, "2", 2.0, 2**31]),
            timestamp=self.time_text(),
        )
        invalid_payloads = [
            None,
            f"[{payload}]".encode(),
            b'{"order_id": "\xff"}',
            b"\x1f\x8b\x00",
        ]
        value = (
            payload.encode() if self.random() < 0.95 else self.choice(invalid_payloads)
        )
        partition = 0 if self.random() < 0.8 else self.choice([1, 2**33])
        return partition, 2**32 + index, self.arrival(), value

    def history_row(self, _):
        days = [
            "1970-01-01",
            "2026-01-31",
            "2026-02-01",
            "2026-04-01",
            "2026-05-25",
            "2026-06-01",
        ]
        return (
            self.order_id(),
            self.skewed([None, 2**40, *range(40)], 0),
            self.product(),
            self.choice(PRICES),
            self.choice(STATUSES),
            self.time([*days, "2026-06-24"]) if self.random() < 0.95 else None,
            self.time(["2026-03-31", "2026-04-01", "2026-06-24"]),
        )

    def streamed_row(self, _):
        timestamp = self.time_text()
        quantity = self.choice([None, -1, 0, 1, 2, 3, 2**31 - 1])
        price = self.choice(PRICES[:-1])
        return (
            self.order_id(),
            self.product(),
            price,
            quantity,
            None if timestamp is MISSING else timestamp,
        )

    def change(self, index):
        order_id = self.order_id() or "unknown"
        operations = (
            ["UPDATE"] * 12 + ["update", "INSERT"] + ["DELETE"] * (order_id != "o0")
        )
        status = self.skewed(STATUSES, None)
        price = self.skewed(PRICES, None)
        return index, order_id, self.choice(operations), status, price, self.arrival()


def _build_catalog_rows():
    successors = {
        "lamp": "item 0",
        **{f"item {i}": f"item {i + 1}" for i in range(8)},
        "item 8": "unlisted",
        "item 9": "item 10",
        "item 10": "item 11",
        "item 11": "item 10",
        "item 12": "item 12",
        "": "caf\u00e9",
        "caf\u00e9": None,
        "never sold": None,
    }
    categories = ["light", "tools", None, ""]
    list_prices = [10.0, 25.5, None, 0.0, 30.0]
    return [
        (name, categories[i % 4], list_prices[i % 5], successor)
        for i, (name, successor) in enumerate(successors.items())
    ]


def write_data_set(output_dir, rows, seed=7):
    """Write all tables with approximately `rows` rows each, and return the output path."""
    generator = _RandomDataGenerator(seed)

    def generate_rows(make_row, num_duplicates=0):
        records = [make_row(i) for i in range(rows)]
        return records + generator.sample(records, num_duplicates)

    tables = {
        "order_files": generate_rows(generator.file),
        "order_messages": generate_rows(generator.message),
        "order_history": generate_rows(
            generator.history_row, num_duplicates=rows // 10
        ),
        "streamed_orders": generate_rows(
            generator.streamed_row, num_duplicates=rows // 10
        ),
        "order_changes": generate_rows(generator.change, num_duplicates=rows // 10),
        "product_catalog": _build_catalog_rows() if rows else [],
    }
    return write_tables(output_dir, tables)


def write_tables(output_dir, tables):
    """Write every table as Parquet, empty if absent from `tables`, and return the output path."""
    for name in TABLE_SCHEMAS:
        schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
