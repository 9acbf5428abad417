"""Small cases worked out by hand, at the boundaries of each report. All rows are made up."""

from datetime import date

import pytest

from orderflow.plans import batch, customers, live, products, revenue, topic, upkeep
from tests.awkward import write_tables
from tests.support import (
    assert_rows_equal,
    parse_utc,
    make_order_line,
    order,
    payload,
    run_cases_concurrently,
)

JAN = date(2026, 1, 1)
FEB = date(2026, 2, 1)
APR = date(2026, 4, 1)
JULY = date(2026, 7, 1)
TEN = "2026-07-01 10:00:00"
CATALOG = [("lamp", "light", 10.0, None), ("desk", None, 10.0, None)]


def make_message_row(offset, received="2026-07-10", partition=0, **fields):
    return partition, offset, parse_utc(received), payload(**fields)


def change(number, uuid, time, status=None, price=None, kind="UPDATE"):
    return number, uuid, kind, status, price, parse_utc(time)


# For each plan: its tables, and the rows that it must give.
EXAMPLES = {
    upkeep.monthly_revenue_bridge: (
        {
            "order_history": [
                order("a", price=10.0, status="PENDING"),
                order("a", price=12.0, processed="2026-04-02"),
                order("b", price=100.0),
                order("c", price=1000.0),
                order(None, price=0.5, created=None),
            ],
            "order_changes": [
                change(1, "b", TEN, kind="DELETE"),
                change(2, "c", TEN, "CANCELLED", 900.0),
            ],
        },
        [(APR, 1122.0, 1112.0, 912.0, 12.0), (None, 0.5, 0.0, 0.0, 0.0)],
    ),
    topic.topic_retry_audit: (
        {
            "order_messages": [
                make_message_row(1, "2026-07-01 23:59:00"),
                make_message_row(2, "2026-07-02 00:01:00"),
                make_message_row(3, "2026-07-02 00:00:00"),
                make_message_row(4, "2026-07-01 08:00:00", order_id="b"),
                make_message_row(5, "2026-07-01 08:00:05", order_id="b", quantity=3),
                make_message_row(6, "2026-07-02", order_id="c"),
                make_message_row(7, "2026-07-03", order_id=None),
            ]
        },
        [(JULY, 2, 2, 1, 3, 120), (date(2026, 7, 2), 1, 0, 0, 0, 0)],
    ),
    revenue.revenue_by_status: (
        {
            "order_history": [
                order(price=1.0),
                order(price=2.0, status="completed"),
                order(price=4.0, status=None),
                order(None, price=None, status="CANCELLED"),
                order(product=None, price=8.0, status="PENDING"),
            ]
        },
        [("lamp", 1.0, 0.0, 0.0, 6.0, 0.25), (None, 0.0, 8.0, 0.0, 0.0, 0.0)],
    ),
    revenue.revenue_cube: (
        {
            "order_history": [
                order(status="X", price=1.0),
                order(None, status=None, price=2.0),
            ]
        },
        [
            *[(0, "lamp", "X", APR, 1.0, 1), (0, "lamp", None, APR, 2.0, 0)],
            *[(1, "lamp", "X", None, 1.0, 1), (1, "lamp", None, None, 2.0, 0)],
            *[(2, "lamp", None, APR, 3.0, 1), (3, "lamp", None, None, 3.0, 1)],
            *[(4, None, "X", APR, 1.0, 1), (4, None, None, APR, 2.0, 0)],
            *[(5, None, "X", None, 1.0, 1), (5, None, None, None, 2.0, 0)],
            *[(6, None, None, APR, 3.0, 1), (7, None, None, None, 3.0, 1)],
        ],
    ),
    revenue.streamed_units_revenue: (
        {
            "streamed_orders": [
                ("a", "lamp", 0.1, 3, None),
                ("a", "lamp", 2.0, -1, "soon"),
                (None, "lamp", None, 5, TEN),
                ("b", "desk", 9.0, None, TEN),
            ]
        },
        [("lamp", -1.7, 7, 2), ("desk", None, None, 1)],
    ),
    revenue.unified_revenue: (
        {
            "order_history": [order("a"), order(None, price=1.0)],
            "streamed_orders": [
                ("a", "desk", 500.0, 1, "2026-04-01 10:00:00"),
                (None, "lamp", 2.0, 3, "2026-04-01 23:59:59"),
                ("b", "lamp", 4.0, 2, "2026-04-01"),
            ],
        },
        [(APR, "lamp", 17.0, 1, 0), (None, "lamp", 8.0, 0, 1)],
    ),
    revenue.category_monthly_growth: (
        {
            "order_history": [
                order(price=10.0, created="2026-01-31 23:59:59"),
                order(price=0.0, product="desk", created="2026-01-05"),
                order(price=30.0, created="2026-02-01"),
                order(price=10.0, product="unlisted", created="2026-02-01"),
                order(price=5.0, created="2026-04-01"),
            ],
            "product_catalog": CATALOG,
        },
        [
            ("light", JAN, 10.0, 1, 1.0, None),
            (None, JAN, 0.0, 1, 0.0, None),
            ("light", FEB, 30.0, 1, 0.75, 3.0),
            (None, FEB, 10.0, 1, 0.25, None),
            ("light", APR, 5.0, 1, 1.0, None),
        ],
    ),
    revenue.product_moving_revenue: (
        {
            "order_history": [
                order(price=price, created=f"2026-04-{day:02}")
                for day, price in [(1, 1.0), (7, 2.0), (8, 4.0), (20, None)]
            ]
        },
        [
            ("lamp", APR, 1.0, 1.0, 1.0),
            ("lamp", date(2026, 4, 7), 2.0, 3.0, 3.0),
            ("lamp", date(2026, 4, 8), 4.0, 6.0, 7.0),
            ("lamp", date(2026, 4, 20), None, None, 7.0),
        ],
    ),
    revenue.daily_top_products: (
        {
            "order_history": [
                order(product=name) for name in (None, "b", "a", "Z", "z", "z")
            ]
        },
        [(APR, 1, "z", 20.0, 2), (APR, 2, "Z", 10.0, 1), (APR, 3, "a", 10.0, 1)],
    ),
    revenue.pending_order_aging: (
        {
            "order_history": [
                *(
                    order(day, status="PENDING", created=f"2026-{day}")
                    for day in (
                        "04-02",
                        "03-31",
                        "03-30",
                        "03-25",
                        "03-24",
                        "03-02",
                        "03-01",
                    )
                ),
                order("timeless", status="PENDING", created=None, price=None),
                order("settled", status="PENDING"),
                order("settled"),
            ]
        },
        [
            *[("0-1", 2, 20.0), ("2-7", 2, 20.0), ("8-30", 2, 20.0)],
            *[("31+", 1, 10.0), ("unknown", 1, None)],
        ],
    ),
    products.product_abc_classes: (
        {
            "order_history": [
                order(product=name, price=price)
                for name, price in [
                    ("a", 0.8),
                    ("b", 0.15),
                    (None, 0.05),
                    ("free", 0.0),
                ]
            ]
        },
        [("a", 0.8, 0.8, "A"), ("b", 0.15, 0.95, "B"), (None, 0.05, 1.0, "C")],
    ),
    products.price_outliers: (
        {
            "order_history": [
                *(
                    order(price=price)
                    for price in (0.0, 0.09, 0.1, 0.3, 0.4, 0.9, 0.91, None)
                ),
                *(
                    order(product="four prices", price=price)
                    for price in (1.0, 1.0, 1.0, 99.0)
                ),
            ]
        },
        [
            ("a", "lamp", 0.0, 0.3, "low"),
            ("a", "lamp", 0.09, 0.3, "low"),
            ("a", "lamp", 0.91, 0.3, "high"),
        ],
    ),
    products.price_elasticity: (
        {
            "streamed_orders": [
                ("a", "lamp", 10.0, 4, TEN),
                ("a", "lamp", 20.0, 1, TEN),
            ]
            * 5
            + [("b", "desk", 10.0 + n, n, TEN) for n in range(10)],
            "product_catalog": CATALOG,
        },
        [("lamp", 10, -2.0, 4.0)],
    ),
    customers.customer_value_scores: (
        {
            "order_history": [
                order(customer=1, price=None, created="2026-01-01"),
                order(customer=2, price=5.0, created="2026-01-02"),
                order(customer=3, price=5.0, created="2026-01-03"),
                order(None, customer=4, price=9.0, created="2026-01-04"),
                order(customer=None),
            ]
        },
        [
            (1, parse_utc("2026-01-01"), 1, 0.0, 1, 2, 1),
            (2, parse_utc("2026-01-02"), 1, 5.0, 2, 2, 2),
            (3, parse_utc("2026-01-03"), 1, 5.0, 3, 2, 2),
            (4, parse_utc("2026-01-04"), 0, 9.0, 4, 1, 4),
        ],
    ),
    customers.cohort_retention: (
        {
            "order_history": [
                *(
                    order(customer=1, created=f"2026-{day}")
                    for day in ("01-31", "04-01", "04-30")
                ),
                order(customer=2, created="2026-01-01"),
                order(customer=3, created="2026-02-01", price=None),
            ]
        },
        [(JAN, 0, 2, 1.0, 20.0), (JAN, 3, 1, 0.5, 20.0), (FEB, 0, 1, 1.0, None)],
    ),
    upkeep.order_status_periods: (
        {
            "order_history": [
                *(order(status=status) for status in "BA"),
                order(status="A", processed=TEN),
            ],
            "order_changes": [
                change(9, "a", TEN, "Y"),
                change(8, "a", TEN, "X"),
                change(1, "a", "2026-07-02", "Y"),
                change(2, "a", "2026-07-03", "Z", kind="DELETE"),
                change(3, "a", "2026-07-04", "A"),
            ],
        },
        [
            ("a", 1, "A", parse_utc("2026-04-01 11:00"), parse_utc(TEN)),
            ("a", 2, "Y", parse_utc(TEN), parse_utc("2026-07-04")),
            ("a", 3, "A", parse_utc("2026-07-04"), None),
        ],
    ),
    upkeep.open_orders_by_day: (
        {
            "order_history": [
                order(uuid, status="PENDING", processed=TEN) for uuid in "abc"
            ],
            "order_changes": [
                change(1, "a", "2026-07-01 23:59:59.999999", "COMPLETED"),
                change(2, "b", "2026-07-03 00:00:00", "COMPLETED"),
                change(3, "b", "2026-07-04", "COMPLETED"),
                change(4, "c", "2026-07-09", "CANCELLED", kind="DELETE"),
            ],
        },
        [
            (date(2026, 7, day), count)
            for day, count in [(1, 2), (2, 2), (3, 1), (4, 1)]
        ],
    ),
    upkeep.flow_reconciliation: (
        {
            "order_history": [
                *map(order, "abcd"),
                order("a", product=None, price=None),
            ],
            "streamed_orders": [
                ("a", None, None, 1, TEN),
                ("b", "lamp", 10.01, 1, TEN),
                ("c", "Lamp", 10.0, 1, TEN),
                ("e", "lamp", 10.0, 1, TEN),
            ],
        },
        [
            ("a", 2, 1, "match"),
            ("b", 1, 1, "price_differs"),
            ("c", 1, 1, "product_differs"),
            ("d", 1, 0, "batch_only"),
            ("e", 0, 1, "stream_only"),
        ],
    ),
    upkeep.duplicate_order_audit: (
        {
            "order_history": [
                *[order("a"), order("a", processed=TEN), order("a", price=None)],
                *[order("once"), order(None), order(None)],
            ]
        },
        [("a", 3, 2, 20.0, parse_utc("2026-04-01 11:00"), parse_utc(TEN))],
    ),
    topic.topic_disorder_profile: (
        {
            "order_messages": [
                make_message_row(0, timestamp="2026-07-10 00:00:01"),
                make_message_row(1, timestamp="2026-07-02 10:00:00"),
                make_message_row(2, timestamp="2026-07-02 09:59:00"),
                make_message_row(5, timestamp="2026-07-02 09:58:59"),
                make_message_row(9, timestamp=TEN),
                make_message_row(3, partition=1, timestamp=TEN),
            ]
        },
        [(0, 4, 2, 1, 0, 86400), (1, 1, 0, 0, 0, 0)],
    ),
    topic.ingest_lag_by_hour: (
        {
            "order_messages": [
                *(
                    make_message_row(lag, f"2026-07-01 10:00:{lag:02}.9")
                    for lag in range(1, 21)
                ),
                make_message_row(99, "2026-07-01 09:59:59.5"),
            ]
        },
        [
            (parse_utc(TEN), 20, 10, 19, 20, 20),
            (parse_utc("2026-07-01 09:00"), 1, -1, -1, -1, -1),
        ],
    ),
    batch.bronze_schema_inference: (
        {
            "order_files": [
                (
                    "1.json",
                    parse_utc(TEN),
                    '{"i": 1, "d": 1, "s": 1, "n": null, "l": null}\n{"cut": 1',
                ),
                (
                    "2.json",
                    parse_utc("2026-07-02"),
                    '{"i": -2, "d": 1.0, "s": "1", "l": [], "I": {}}',
                ),
            ]
        },
        [
            ("i", "bigint", 2, parse_utc(TEN)),
            ("d", "double", 2, parse_utc(TEN)),
            ("s", "string", 2, parse_utc(TEN)),
            ("n", "string", 0, None),
            ("l", "array", 1, parse_utc("2026-07-02")),
            ("I", "struct", 1, parse_utc("2026-07-02")),
        ],
    ),
    batch.bronze_field_quality: (
        {
            "order_files": [
                (
                    "1.json",
                    parse_utc(TEN),
                    f"{make_order_line(order_id='', price='5', customer_id=2**31)}\n\nping",
                ),
                (
                    "2.json",
                    parse_utc(TEN),
                    make_order_line(status=None, price="tbd", created_at="2026-02-30"),
                ),
            ]
        },
        [
            (JULY, "order_id", 1, 0, 0, 2),
            (JULY, "customer_id", 1, 0, 1, 1),
            (JULY, "product_name", 1, 0, 0, 2),
            (JULY, "price", 1, 0, 1, 1),
            (JULY, "status", 1, 1, 0, 1),
            (JULY, "created_at", 1, 0, 1, 1),
        ],
    ),
    live.stream_trending_products: (
        {
            "order_messages": [
                *(
                    make_message_row(n, product_name=name)
                    for n, name in enumerate(["b", "c", "d", None])
                ),
                make_message_row(9, product_name="a", timestamp="2026-07-01 09:59:59"),
            ]
        },
        [
            (parse_utc(f"2026-07-01 {start}"), rank_no, name, 1)
            for start, names in zip(
                ["09:00", "09:15", "09:30", "09:45", "10:00"],
                ["a", "abc", "abc", "abc", "bcd"],
            )
            for rank_no, name in enumerate(names, 1)
        ],
    ),
    live.stream_category_revenue: (
        {
            "order_messages": [
                make_message_row(1),
                make_message_row(2, price="5", quantity=-1),
                make_message_row(3, product_name="Lamp", quantity=2.0),
                make_message_row(4, timestamp="2026-07-01"),
            ],
            "product_catalog": CATALOG,
        },
        [(JULY, "light", 2, 1, 20.0), (JULY, None, 1, None, None)],
    ),
    topic.stream_dedup_orders: (
        {
            "order_messages": [
                make_message_row(1, "2026-07-11", quantity=1),
                make_message_row(2, partition=1, quantity=2),
                make_message_row(4, quantity=4),
                make_message_row(3, quantity=3, timestamp="soon"),
                make_message_row(5, order_id=None),
            ]
        },
        [("a", "lamp", 10.0, 3, "soon")],
    ),
    live.stream_order_state: (
        {
            "order_changes": [
                change(2, "a", TEN, "SECOND"),
                change(1, "a", TEN, "FIRST", 5.0),
                change(3, "a", "2026-07-09", kind="delete"),
                change(4, "b", TEN, kind="DELETE"),
                change(5, "b", "2026-07-02", "LATE", 1.0),
            ]
        },
        [
            ("a", False, "SECOND", 5.0, parse_utc(TEN)),
            ("b", True, None, None, parse_utc("2026-07-02")),
        ],
    ),
}


@pytest.fixture(scope="module")
def computed(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("examples")

    def compute(plan):
        folder = root / plan.__name__
        folder.mkdir()
        return plan(spark, write_tables(folder, EXAMPLES[plan][0])).collect()

    return run_cases_concurrently(request, compute)


@pytest.mark.parametrize("plan", EXAMPLES, ids=lambda plan: plan.__name__)
def test_plan_gives_the_rows_worked_out_by_hand(computed, plan):
    assert_rows_equal(computed(plan=plan), EXAMPLES[plan][1])
