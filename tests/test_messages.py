"""Tests for message encoding, decoding and transport.

The malformed payloads, broker addresses and credentials are synthetic test data.
"""

import json
from types import SimpleNamespace
from unittest.mock import MagicMock

import pytest
from pyspark.sql.functions import lit

from orderflow import settings
from orderflow.operators.messages import (
    decode_with_corrupt_payloads,
    decode_messages,
    encode_messages,
)
from orderflow.plans.topic import broker_live_ingest, publish_order_messages
from orderflow.schemas import MESSAGE_FIELDS
from orderflow.settings import KAFKA_PREFIX
from orderflow.sources import shop
from orderflow.sources.topics import FolderTopic, KafkaTopic, open_topic
from tests.support import (
    assert_rows_equal,
    parse_utc,
    make_df,
    create_order_messages_df,
    payload,
)

ORDER_TIMESTAMP = "2026-07-01 10:00:00"
NULL_ROW = (None,) * 5

VALID_PAYLOADS = {
    payload(): ("a", "lamp", 10.0, 2, ORDER_TIMESTAMP),
    payload(price=600, timestamp="x", extra=[1]): ("a", "lamp", 600.0, 2, "x"),
    b'{"order_id": 1.50, "product_name": 7, "price": null}': (
        "1.50",
        "7",
        None,
        None,
        None,
    ),
    b'{"Order_Id": "a", "inner": {"price": 1}}': NULL_ROW,
}
MALFORMED_PAYLOADS = {
    payload(quantity="two"): ("a", "lamp", 10.0, None, ORDER_TIMESTAMP),
    payload(price="12.5", quantity=2.0): ("a", "lamp", None, None, ORDER_TIMESTAMP),
    payload(price="NaN", quantity=2**31): ("a", "lamp", None, None, ORDER_TIMESTAMP),
    payload(price={"net": 1}): ("a", "lamp", None, 2, ORDER_TIMESTAMP),
    b"[" + payload() + b"]": NULL_ROW,
    payload()[:-1]: NULL_ROW,
    b'{"order_id": "\xff", "price": 1}': NULL_ROW,
    b'{"order_id": "\\u00e", "price": 1}': NULL_ROW,
    b'{"price": NaN}': NULL_ROW,
    b" ": NULL_ROW,
    b"": NULL_ROW,
    None: NULL_ROW,
}


def test_decode_returns_nulls_for_invalid_fields_and_unparseable_payloads(spark):
    cases = {**VALID_PAYLOADS, **MALFORMED_PAYLOADS}
    expected = [
        (
            0,
            offset,
            *fields,
            value in MALFORMED_PAYLOADS,
            value if value in MALFORMED_PAYLOADS else None,
        )
        for offset, (value, fields) in enumerate(cases.items())
    ]
    assert_rows_equal(
        decode_with_corrupt_payloads(create_order_messages_df(spark, *cases)), expected
    )
    assert_rows_equal(
        decode_messages(create_order_messages_df(spark, *cases)), list(cases.values())
    )


def test_timestamp_columns_are_encoded_in_wire_format(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    orders_df = make_df(
        spark, "timestamp timestamp", [(parse_utc("2026-07-01 10:00:00.999"),)]
    )
    assert json.loads(
        encode_messages(orders_df, {"timestamp": "string"}).first().payload
    ) == {"timestamp": ORDER_TIMESTAMP}


def test_published_messages_match_source_rows(spark, awkward_dir):
    published_df = publish_order_messages(spark, awkward_dir)
    assert_rows_equal(
        published_df.drop("message"), shop.streamed_orders(spark, awkward_dir)
    )
    for message, *values in published_df.collect():
        assert list(json.loads(message).items()) == list(zip(MESSAGE_FIELDS, values))


def test_folder_topic_assigns_unique_partition_offset_pairs(spark, tmp_path):
    topic = open_topic(spark, str(tmp_path / "topic"))
    assert isinstance(topic, FolderTopic)
    for _ in range(2):
        topic.publish(
            spark.range(50, numPartitions=3).select(lit(b"x").alias("payload"))
        )
    assert topic.read().select("msg_partition", "msg_offset").distinct().count() == 100


def test_subscribe_rejects_unknown_starting_offsets(spark, tmp_path):
    with pytest.raises(ValueError, match="starting"):
        FolderTopic(spark, str(tmp_path)).subscribe(
            str(tmp_path / "checkpoint"), "middle"
        )


def test_open_topic_parses_kafka_url_and_applies_session_options(spark, configure):
    configure({KAFKA_PREFIX + "security.protocol": "SASL_SSL"})
    topic = open_topic(
        spark, "kafka://one:9092,two:9092/orders", {"minPartitions": "64"}
    )
    assert (topic.servers, topic.name) == ("one:9092,two:9092", "orders")
    assert topic.options == {
        "kafka.security.protocol": "SASL_SSL",
        "minPartitions": "64",
    }
    assert "SASL_SSL" not in repr(topic)
    with pytest.raises(ValueError, match="host:port/topic"):
        open_topic(spark, "kafka://one:9092")


def test_kafka_topic_passes_reader_options_and_renames_columns(spark):
    records_df = make_df(
        spark,
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
        [(None, payload(), "orders", 0, 0, parse_utc("2026-07-10"))],
    )
    mock_spark = SimpleNamespace(read=MagicMock(), readStream=MagicMock())
    mock_spark.read.load.return_value = mock_spark.readStream.load.return_value = (
        records_df
    )
    topic = KafkaTopic(mock_spark, "one:9092", "orders", {"minPartitions": "64"})
    expected_options = {
        "format": "kafka",
        "kafka.bootstrap.servers": "one:9092",
        "subscribe": "orders",
        "minPartitions": "64",
    }
    for messages_df in (topic.subscribe("checkpoint"), topic.read()):
        assert messages_df.dtypes == create_order_messages_df(spark).dtypes
        assert_rows_equal(messages_df, create_order_messages_df(spark, payload()))
    mock_spark.readStream.load.assert_called_once_with(
        **expected_options, startingOffsets="latest"
    )
    mock_spark.read.load.assert_called_once_with(
        **expected_options, startingOffsets="earliest"
    )


def test_live_ingest_uses_configured_source_and_sink(
    spark, lake, configure, monkeypatch
):
    record_schema = "value binary, partition int, offset bigint, timestamp timestamp"
    make_df(
        spark, record_schema, [(payload(), 3, 7, parse_utc("2026-07-10"))]
    ).write.parquet(lake.topic)
    mock_load = MagicMock(
        return_value=spark.readStream.schema(record_schema).parquet(lake.topic)
    )
    monkeypatch.setattr("pyspark.sql.streaming.DataStreamReader.load", mock_load)
    configure(
        {
            settings.INGEST_TOPIC: "kafka://one:9092/orders",
            settings.INGEST_TABLE: lake.stream_silver,
            settings.INGEST_CHECKPOINT: lake.checkpoint,
            settings.INGEST_CATCH_UP: "true",
            KAFKA_PREFIX + "sasl.jaas.config": "made up",
        }
    )
    broker_live_ingest(spark, "no data set is needed")
    connection_options = {
        "kafka.bootstrap.servers": "one:9092",
        "kafka.sasl.jaas.config": "made up",
    }
    mock_load.assert_called_once_with(
        format="kafka",
        subscribe="orders",
        startingOffsets="latest",
        **connection_options
    )
    silver_df = spark.read.parquet(lake.stream_silver)
    assert_rows_equal(
        silver_df,
        [(3, 7, parse_utc("2026-07-10"), "a", "lamp", 10.0, 2, ORDER_TIMESTAMP)],
    )


def test_kafka_publish_writes_values_without_keys(spark, monkeypatch):
    captured = {}

    def fake_save(writer, **options):
        captured.update(options, rows=writer._df.collect(), columns=writer._df.columns)

    monkeypatch.setattr("pyspark.sql.DataFrameWriter.save", fake_save)
    KafkaTopic(spark, "one:9092", "orders").publish(
        create_order_messages_df(spark, b"x")
    )
    assert captured == {
        "format": "kafka",
        "mode": "append",
        "kafka.bootstrap.servers": "one:9092",
        "topic": "orders",
        "columns": ["value"],
        "rows": [(b"x",)],
    }
