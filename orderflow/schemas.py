"""Schemas for the batch and streaming order pipelines and their tables."""

from typing import NamedTuple


class Field(NamedTuple):
    """Mapping from a JSON field in an order file to a silver column."""

    source: str
    target: str
    type: str = "string"


# Order file fields, in silver column order.
ORDER_FIELDS = (
    Field("order_id", "order_uuid"),
    Field("customer_id", "customer_id", "int"),
    Field("product_name", "product_name"),
    Field("price", "price", "double"),
    Field("status", "status"),
    Field("created_at", "created_at", "timestamp"),
)

# Fields required by the revenue report. Parsing fewer fields is faster.
REVENUE_FIELDS = tuple(
    field
    for field in ORDER_FIELDS
    if field.source in ("order_id", "product_name", "price")
)

# Order message fields. They keep their names and types in silver.
MESSAGE_FIELDS = {
    "order_id": "string",
    "product_name": "string",
    "price": "double",
    "quantity": "int",
    "timestamp": "string",
}

# The columns that identify a message within its topic.
MESSAGE_POSITION_COLUMNS = ("msg_partition", "msg_offset")

# Valid order statuses.
STATUSES = ("COMPLETED", "PENDING", "CANCELLED")
COMPLETED, PENDING, CANCELLED = STATUSES

ORDER_FILES_SCHEMA = "file_name string, landed_at timestamp, body string"

ORDER_MESSAGES_SCHEMA = (
    "msg_partition bigint, msg_offset bigint, broker_time timestamp, payload binary"
)

ORDER_HISTORY_SCHEMA = (
    "order_uuid string, customer_id bigint, product_name string, price double, status string,"
    " created_at timestamp, processed_at timestamp"
)

STREAMED_ORDERS_SCHEMA = "order_id string, product_name string, price double, quantity int, order_time string"

ORDER_CHANGES_SCHEMA = (
    "change_id bigint, order_uuid string, change_kind string, status string, price double,"
    " changed_at timestamp"
)

PRODUCT_CATALOG_SCHEMA = (
    "product_name string, category string, list_price double, replaced_by string"
)
