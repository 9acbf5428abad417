"""Test data builders and assertion helpers."""

import itertools
import json
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderflow import schemas
from orderflow.sources.shop import TABLE_SCHEMAS

SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "BLOB": "binary",
}


def parse_utc(text):
    """Parse an ISO timestamp assumed to be in UTC. Non-strings, including None, pass through."""
    return datetime.fromisoformat(text) if isinstance(text, str) else text


def make_df(spark, schema, rows):
    """Create a DataFrame from a DDL schema string and row tuples."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def order(
    uuid="a",
    customer=1,
    product="lamp",
    price=10.0,
    status="COMPLETED",
    created="2026-04-01 10:00:00",
    processed="2026-04-01 11:00:00",
):
    return (
        uuid,
        customer,
        product,
        price,
        status,
        parse_utc(created),
        parse_utc(processed),
    )


def make_history_df(spark, *orders):
    return make_df(spark, schemas.ORDER_HISTORY_SCHEMA, orders)


def make_order_line(**fields):
    """Build a JSON order line from valid defaults and the given field overrides."""
    defaults = {
        "order_id": "a",
        "customer_id": 1,
        "product_name": "lamp",
        "price": 10.0,
        "status": "COMPLETED",
        "created_at": "2026-04-01 10:00:00",
    }
    return json.dumps({**defaults, **fields})


def create_order_files_df(spark, *bodies, landed="2026-07-01 12:00:00", prefix="file"):
    rows = [
        (f"{prefix}-{index}.json", parse_utc(landed), body)
        for index, body in enumerate(bodies)
    ]
    return make_df(spark, schemas.ORDER_FILES_SCHEMA, rows)


def payload(**fields):
    """Build a JSON message payload from valid defaults and the given field overrides."""
    defaults = {
        "order_id": "a",
        "product_name": "lamp",
        "price": 10.0,
        "quantity": 2,
        "timestamp": "2026-07-01 10:00:00",
    }
    return json.dumps({**defaults, **fields}).encode()


def create_order_messages_df(
    spark, *payloads, received="2026-07-10 00:00:00", first_offset=0
):
    rows = [
        (0, offset, parse_utc(received), value)
        for offset, value in enumerate(payloads, first_offset)
    ]
    return make_df(spark, schemas.ORDER_MESSAGES_SCHEMA, rows)


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def collect_sorted_rows(result):
    """Return the rows of a DataFrame or list as tuples in a deterministic order."""

    def sort_key(row):
        cells = [(value is None, value) for value in row]
        return [
            cell if not isinstance(cell[1], float) else (False, 0) for cell in cells
        ], cells

    rows = result if isinstance(result, list) else result.collect()
    return sorted((tuple(row) for row in rows), key=sort_key)


def assert_rows_equal(actual, expected):
    """Assert that rows match in any order, counting duplicates and comparing floats with a tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if not all(
            _values_match(*cells)
            for cells in zip(actual_row, expected_row, strict=True)
        ):
            assert actual_row == expected_row
    assert len(actual) == len(expected)


def assert_matches_sql(df, connection, sql):
    """Assert that the DataFrame's columns, types and rows match the DuckDB query result."""
    relation = connection.sql(sql)
    types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
    ]
    assert df.dtypes == list(zip(relation.columns, types))
    assert_rows_equal(df, relation.fetchall())


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-12)
    return actual == expected


def fail_once(monkeypatch, target, name, after=0):
    """Simulate a job crash by patching a function to raise once, after `after` calls."""
    original = getattr(target, name)
    call_counter = itertools.count()

    def call_or_fail(*args, **kwargs):
        if next(call_counter) == after:
            raise InterruptedError(name)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, call_or_fail)


def delete_last_commit(checkpoint):
    """Delete the latest checkpoint commit to simulate a crash between a batch's write and commit."""
    commits_dir = Path(checkpoint, "commits")
    last_batch_id = max(
        int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def run_cases_concurrently(request, run_case):
    """Call `run_case` with the parameters of each selected test that uses the requesting fixture.

    Cases run concurrently because a single case is too small to use all cores. The returned function
    takes a test's parameters and returns that case's result, or raises its exception.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        futures = {
            frozenset(test.callspec.params.items()): pool.submit(
                run_case, **test.callspec.params
            )
            for test in tests
        }
    return lambda **params: futures[frozenset(params.items())].result()
