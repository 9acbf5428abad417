"""Streaming jobs under any arrival order, any batching, and crashes. All payloads are made up."""

import random
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import month, pmod

from orderflow import schemas
from orderflow.lake import Lake
from orderflow.operators.sketches import find_frequent_products
from orderflow.plans import live, live_sql, topic_sql
from orderflow.plans.common_sql import MESSAGES_CTE
from orderflow.settings import BATCH_BYTES, SHUFFLE_PARTITIONS, STREAM_PARTITIONS
from orderflow.sources import shop
from orderflow.sources.feeds import FolderFeed
from orderflow.sources.folders import Folder
from orderflow.sources.tables import append_table, read_table
from orderflow.sources.topics import FolderTopic
from orderflow.sources.versioned import VersionedTable
from orderflow.streaming import confirmations, demand, ingest, orders, revenue, traffic
from orderflow.streaming.sinks import AVAILABLE_NOW_TRIGGER, every, running
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    parse_utc,
    connect_duckdb,
    fail_once,
    create_order_files_df,
    delete_last_commit,
    make_history_df,
    make_order_line,
    create_order_messages_df,
    order,
    payload,
    run_cases_concurrently,
)


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure({STREAM_PARTITIONS: "2"})


class IncrementalJobRunner:
    """Runs a job once per delivery, each time anew from the same checkpoint."""

    def __init__(
        self, spark, lake, job, inputs=(schemas.ORDER_MESSAGES_SCHEMA,), arguments=()
    ):
        self.spark = spark
        self.lake = lake
        self.job = job
        self.arguments = arguments
        self.feeds = [
            FolderFeed(spark, lake.path(f"input-{number}"), schema)
            for number, schema in enumerate(inputs)
        ]

    def after(self, *deliveries):
        """The job's table once it has caught up with one more delivery to each input."""
        for feed, rows in zip(self.feeds, deliveries):
            feed.deliver(rows)
        streams = (feed.stream() for feed in self.feeds)
        self.query = self.job(
            *streams,
            *self.arguments,
            self.lake.gold,
            self.lake.checkpoint,
            AVAILABLE_NOW_TRIGGER,
        )
        self.query.awaitTermination()
        return read_table(self.spark, self.lake.gold)


TOPIC_TABLES = ["order_messages"]

FINAL_TABLES = {
    ingest.ingest_orders: (TOPIC_TABLES, topic_sql.DECODED_ORDERS),
    ingest.ingest_unique_orders: (TOPIC_TABLES, topic_sql.FIRST_MESSAGES),
    ingest.ingest_valid_orders: (TOPIC_TABLES, topic_sql.DEAD_LETTERS),
    revenue.track_product_revenue: (TOPIC_TABLES, live_sql.TOPIC_REVENUE),
    revenue.track_hourly_revenue: (TOPIC_TABLES, live_sql.HOURLY_REVENUE),
    revenue.track_category_revenue: (TOPIC_TABLES, live_sql.CATEGORY_REVENUE),
    demand.track_trending_products: (TOPIC_TABLES, live_sql.TRENDING_PRODUCTS),
    demand.track_demand_spikes: (TOPIC_TABLES, live_sql.DEMAND_SPIKES),
    orders.track_order_state: (["order_changes"], live_sql.ORDER_STATES),
    orders.track_sessions: (["order_history"], live_sql.CUSTOMER_SESSIONS),
    confirmations.track_confirmations: (
        [*TOPIC_TABLES, "order_files"],
        live_sql.CONFIRMED_MESSAGES,
    ),
}


@pytest.fixture(scope="module")
def replayed(request, spark, awkward_dir, tmp_path_factory):
    """A job's table after three deliveries in no time order, the second of which runs twice."""
    root = tmp_path_factory.mktemp("replays")

    def replay(job):
        lake = Lake(str(root / job.__name__))
        names = FINAL_TABLES[job][0]
        arguments = {
            ingest.ingest_valid_orders: [lake.stream_silver],
            revenue.track_product_revenue: [lake.stream_silver],
            revenue.track_category_revenue: [shop.product_catalog(spark, awkward_dir)],
        }
        runs = IncrementalJobRunner(
            spark,
            lake,
            job,
            [shop.TABLE_SCHEMAS[name] for name in names],
            arguments.get(job, ()),
        )
        tables = [shop.read(spark, awkward_dir, name) for name in names]
        for third in range(3):
            deliveries = (
                rows.where(pmod(F.hash(*rows.columns), 3) == third) for rows in tables
            )
            result = runs.after(*deliveries)
            if third == 1:
                delete_last_commit(lake.checkpoint)
        return result.drop(
            "payload", "batch_no", ingest.FIRST_SEEN, *orders.SESSION_DAY_COLUMNS
        )

    return run_cases_concurrently(request, replay)


@pytest.mark.parametrize("job", FINAL_TABLES, ids=lambda job: job.__name__)
def test_shuffled_arrival_and_a_repeated_batch_give_the_same_table(
    replayed, awkward_dir, job
):
    with connect_duckdb(awkward_dir) as connection:
        assert_matches_sql(replayed(job=job), connection, FINAL_TABLES[job][1])


@pytest.mark.parametrize("starting, expected", [("latest", "bc"), ("earliest", "abc")])
def test_the_starting_position_counts_on_the_first_start_only(
    spark, lake, starting, expected
):
    topic = FolderTopic(spark, lake.topic)
    for order_id in "abc":
        topic.publish(create_order_messages_df(spark, payload(order_id=order_id)))
        query = ingest.start_topic_ingest(
            topic, lake.silver, lake.checkpoint, AVAILABLE_NOW_TRIGGER, starting
        )
        query.awaitTermination()
        starting = "latest"
    assert_rows_equal(
        read_table(spark, lake.silver).select("order_id"),
        [(name,) for name in expected],
    )
    assert sum(batch["numInputRows"] for batch in query.recentProgress) == 1


def test_a_running_ingest_picks_up_what_is_published_later(spark, lake):
    topic = FolderTopic(spark, lake.topic, {"maxFilesPerTrigger": "1"})
    query = ingest.start_topic_ingest(
        topic, lake.silver, lake.checkpoint, every("50 milliseconds")
    )
    with running(query):
        for _ in range(2):
            topic.publish(
                create_order_messages_df(spark, payload(), None).repartition(2)
            )
    assert not query.isActive
    assert read_table(spark, lake.silver).count() == 4


def test_a_large_backlog_is_taken_in_several_batches(spark, lake, configure):
    configure({BATCH_BYTES: "1"})
    for _ in range(3):
        append_table(
            create_order_messages_df(spark, payload()),
            shop.get_table_path(lake.root, "order_messages"),
        )
    backlog = shop.stream(spark, lake.root, "order_messages")
    query = revenue.track_hourly_revenue(
        backlog, lake.gold, lake.checkpoint, AVAILABLE_NOW_TRIGGER
    )
    query.awaitTermination()
    assert [batch["numInputRows"] for batch in query.recentProgress] == [1, 1, 1]
    assert_rows_equal(
        read_table(spark, lake.gold), [(parse_utc("2026-07-01 10:00"), "lamp", 30.0, 3)]
    )


def test_a_stream_has_its_own_number_of_partitions(spark, lake):
    runs = IncrementalJobRunner(spark, lake, revenue.track_hourly_revenue)
    runs.after(create_order_messages_df(spark, payload()))
    assert runs.query.lastProgress["stateOperators"][0]["numShufflePartitions"] == 2
    assert spark.conf.get(SHUFFLE_PARTITIONS) == "8"


def test_files_that_the_sink_never_logged_stay_unseen(spark, lake):
    runs = IncrementalJobRunner(spark, lake, ingest.ingest_orders)
    runs.after(create_order_messages_df(spark, payload(order_id="a")))
    runs.after(create_order_messages_df(spark, payload(order_id="b")))
    delete_last_commit(lake.checkpoint)
    for name in ("1", ".1.crc"):
        Path(lake.gold, "_spark_metadata", name).unlink()
    assert_rows_equal(runs.after().select("order_id"), [("a",), ("b",)])


@pytest.mark.parametrize("job", [ingest.ingest_orders, revenue.track_hourly_revenue])
def test_a_new_checkpoint_on_an_old_table_is_refused(spark, lake, job):
    runs = IncrementalJobRunner(spark, lake, job)
    runs.after(create_order_messages_df(spark, payload()))
    with pytest.raises(ValueError, match="another checkpoint"):
        job(
            runs.feeds[0].stream(), lake.gold, lake.path("fresh"), AVAILABLE_NOW_TRIGGER
        )


def test_a_crash_between_the_two_tables_routes_each_message_once(
    spark, lake, monkeypatch
):
    runs = IncrementalJobRunner(
        spark, lake, ingest.ingest_valid_orders, arguments=[lake.silver]
    )
    fail_once(monkeypatch, ingest, "replace_table", after=1)
    with pytest.raises(StreamingQueryException):
        runs.after(create_order_messages_df(spark, payload(), b"ping"))
    assert_rows_equal(
        runs.after().select("reason", "payload"), [("malformed", b"ping")]
    )
    assert_rows_equal(read_table(spark, lake.silver).select("order_id"), [("a",)])


def test_a_crash_between_silver_and_gold_counts_nothing_twice(spark, lake, monkeypatch):
    runs = IncrementalJobRunner(
        spark, lake, revenue.track_product_revenue, arguments=[lake.silver]
    )
    runs.after(create_order_messages_df(spark, payload()))
    fail_once(monkeypatch, Folder, "create_text")
    with pytest.raises(StreamingQueryException):
        runs.after(create_order_messages_df(spark, payload()))
    assert_rows_equal(runs.after(), [("lamp", 20.0, 2)])
    assert read_table(spark, lake.silver).count() == 2


def test_a_closed_hour_is_published_once_and_forgotten(spark, lake):
    def placed(*times):
        return create_order_messages_df(
            spark, *(payload(timestamp=f"2026-07-01 {time}") for time in times)
        )

    runs = IncrementalJobRunner(spark, lake, traffic.publish_closed_hours)
    assert_rows_equal(runs.after(placed("10:10:00", "11:59:59")), [])
    from_a_fast_clock = create_order_messages_df(
        spark, payload(timestamp="2026-08-01 00:00:00")
    )
    assert_rows_equal(runs.after(from_a_fast_clock), [])
    closed = [(parse_utc("2026-07-01 10:00"), 2)]
    assert_rows_equal(runs.after(placed("10:20:00", "12:00:00")), closed)
    delete_last_commit(lake.checkpoint)
    assert_rows_equal(runs.after(placed("10:30:00")), closed)
    assert runs.query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2


def test_closed_hours_count_at_least_their_punctual_orders(spark, data_dir):
    published = dict(live.stream_closed_hours(spark, data_dir).collect())
    with connect_duckdb(data_dir) as connection:
        arrivals = connection.sql(
            f"WITH {MESSAGES_CTE} SELECT ordered_at, max(ordered_at) OVER (ORDER BY broker_time)"
            " FROM messages WHERE ordered_at <= broker_time"
        ).fetchall()
    hour = timedelta(hours=1)
    newest = max(time for time, _ in arrivals)
    punctual, every_order = Counter(), Counter()
    for time, newest_so_far in arrivals:
        start = time.replace(minute=0, second=0)
        if start + 2 * hour <= newest:
            every_order[start] += 1
            punctual[start] += newest_so_far - time < hour
    assert published and published.keys() <= every_order.keys()
    assert all(
        punctual[key] <= published.get(key, 0) <= most
        for key, most in every_order.items()
    )


def test_late_orders_withdraw_a_spike_alert(spark, lake):
    runs = IncrementalJobRunner(spark, lake, demand.track_demand_spikes)
    burst = create_order_messages_df(
        spark, *[payload(timestamp="2026-07-02 00:30:00")] * 5
    )
    assert_rows_equal(runs.after(burst), [("lamp", parse_utc("2026-07-02"), 5, 0)])
    just_inside = "2026-07-01 00:00:00"
    just_outside = "2026-06-30 23:59:59"
    late = [payload(timestamp=just_inside)] * 29 + [payload(timestamp=just_outside)]
    alerts = [
        ("lamp", parse_utc("2026-07-01"), 29, 1),
        ("lamp", parse_utc("2026-07-02"), 5, 29),
    ]
    assert_rows_equal(runs.after(create_order_messages_df(spark, *late)), alerts)
    assert_rows_equal(
        runs.after(create_order_messages_df(spark, late[0])),
        [("lamp", parse_utc("2026-07-01"), 30, 1)],
    )


def test_a_late_order_joins_two_sessions(spark, lake):
    runs = IncrementalJobRunner(
        spark, lake, orders.track_sessions, [schemas.ORDER_HISTORY_SCHEMA]
    )
    first = "2026-04-01 10:00"
    middle = "2026-04-01 10:30"
    last = "2026-04-01 11:00"
    assert (
        runs.after(
            make_history_df(spark, order(created=first), order(created=last))
        ).count()
        == 2
    )
    joined = runs.after(make_history_df(spark, order(created=middle)))
    assert_rows_equal(
        joined.drop(*orders.SESSION_DAY_COLUMNS),
        [(1, parse_utc(first), parse_utc(last), 30.0, 3)],
    )


def corrupt_files(folder, pattern):
    """Make stored files unreadable, so that a job fails if it so much as opens them."""
    spoiled = list(Path(folder).rglob(f"{pattern}/*.parquet"))
    assert spoiled
    for file in spoiled:
        file.write_bytes(b"spoiled on purpose")


def test_a_batch_reads_and_writes_only_the_sessions_near_it(spark, lake):
    runs = IncrementalJobRunner(
        spark, lake, orders.track_sessions, [schemas.ORDER_HISTORY_SCHEMA]
    )
    runs.after(
        make_history_df(
            spark, *(order(created=f"2026-{day} 23:50") for day in ("03-01", "04-01"))
        )
    )
    corrupt_files(lake.gold, "last_day=2026-03-01")
    sessions = runs.after(make_history_df(spark, order(created="2026-04-02 00:20")))
    assert sum("2026-03-01" in file for file in sessions.inputFiles()) == 1
    april = VersionedTable(spark, lake.gold).read(month("last_day") == 4)
    assert_rows_equal(
        april.select("session_end", "total_orders"),
        [(parse_utc("2026-04-02 00:20"), 2)],
    )


def test_a_late_arrival_reads_only_the_hours_next_to_it(spark, lake):
    inputs = [schemas.ORDER_MESSAGES_SCHEMA, schemas.ORDER_FILES_SCHEMA]
    runs = IncrementalJobRunner(spark, lake, confirmations.track_confirmations, inputs)
    runs.after(
        create_order_messages_df(spark, payload(), received="2026-07-05"),
        create_order_files_df(spark, make_order_line()),
    )
    corrupt_files(
        lake.checkpoint, f"hour={int(parse_utc('2026-07-05').timestamp()) // 3600}"
    )
    late = create_order_messages_df(
        spark, payload(), received="2026-07-01 12:30", first_offset=1
    )
    matches = runs.after(
        late,
        create_order_files_df(
            spark, make_order_line(), landed="2026-07-09", prefix="new"
        ),
    )
    assert_rows_equal(
        matches.select("msg_offset", "file_name"), [(0, None), (1, "file-0.json")]
    )


def test_unique_orders_stay_plain_parquet_through_a_crashed_correction(
    spark, lake, monkeypatch
):
    runs = IncrementalJobRunner(spark, lake, ingest.ingest_unique_orders)
    stored = runs.after(
        create_order_messages_df(spark, payload(), payload(order_id="b"))
    ).inputFiles()
    assert (
        runs.after(
            create_order_messages_df(spark, payload(quantity=5), first_offset=5)
        ).inputFiles()
        == stored
    )

    def cut_short(rows, path):
        monkeypatch.undo()
        rows.limit(0).write.parquet(path, mode="overwrite")
        raise InterruptedError

    monkeypatch.setattr(ingest, "replace_table", cut_short)
    with pytest.raises(StreamingQueryException):
        runs.after(
            create_order_messages_df(
                spark, payload(quantity=9), received="2026-07-01", first_offset=9
            )
        )
    runs.after()
    assert_rows_equal(
        spark.read.parquet(lake.gold).select("order_id", "quantity"),
        [("a", 9), ("b", 2)],
    )


def test_state_is_kept_on_disk_in_a_plain_session_too(spark, lake):
    plain = spark.newSession()
    runs = IncrementalJobRunner(plain, lake, revenue.track_hourly_revenue)
    runs.after(create_order_messages_df(plain, payload()))
    assert (
        "rocksdbGetCount"
        in runs.query.lastProgress["stateOperators"][0]["customMetrics"]
    )
    assert "RocksDB" not in plain.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_a_file_replaces_the_row_of_an_unconfirmed_message(spark, lake, monkeypatch):
    inputs = [schemas.ORDER_MESSAGES_SCHEMA, schemas.ORDER_FILES_SCHEMA]
    runs = IncrementalJobRunner(spark, lake, confirmations.track_confirmations, inputs)
    message = create_order_messages_df(spark, payload(), received="2026-07-01 11:00")
    too_late = create_order_files_df(
        spark, make_order_line(), landed="2026-07-01 12:00:00.000001", prefix="late"
    )
    assert_rows_equal(runs.after(message, too_late).select("file_name"), [(None,)])
    fail_once(monkeypatch, Folder, "create_text", after=1)
    with pytest.raises(StreamingQueryException):
        runs.after(
            create_order_messages_df(spark),
            create_order_files_df(
                spark,
                f"{make_order_line()}\n{make_order_line()}",
                landed="2026-07-01 12:00",
            ),
        )
    assert_rows_equal(runs.after().select("file_name"), [("file-0.json",)] * 2)


def test_frequent_products_are_found_with_far_fewer_counters_than_products(spark, lake):
    capacity, dice = 40, random.Random(5)
    names = (
        ["hot"] * 900
        + ["steady"] * 300
        + [""] * 301
        + [f"rare {n}" for n in range(1499)]
    )
    dice.shuffle(names)
    names.sort(key=lambda name: name == "hot")

    def job(*arguments):
        return demand.track_frequent_products(*arguments, capacity=capacity)

    runs = IncrementalJobRunner(spark, lake, job)
    for start in range(0, 3000, 750):
        batch = [payload(product_name=name) for name in names[start : start + 750]]
        summary = runs.after(
            create_order_messages_df(spark, *batch, payload(product_name=None), None)
        )
        assert summary.count() <= capacity + 1
        if start:
            delete_last_commit(lake.checkpoint)
    reported = find_frequent_products(summary, share=0.1, capacity=capacity).collect()
    assert {row.product_name for row in reported} == {"hot", "steady", ""}
    for name, estimate, total in reported:
        assert total == 3000
        assert 0 <= names.count(name) - estimate <= total / (capacity + 1)


def test_unique_orders_are_estimated_across_batches(spark, lake):
    runs = IncrementalJobRunner(spark, lake, traffic.track_unique_orders)
    for ids in (range(0, 4000), range(2000, 6000)):
        result = runs.after(
            create_order_messages_df(
                spark, *(payload(order_id=f"o{n}") for n in ids), None
            )
        )
    [(_, message_count, unique_orders)] = result.collect()
    assert message_count == 8002
    assert unique_orders == pytest.approx(6000, rel=0.03)
