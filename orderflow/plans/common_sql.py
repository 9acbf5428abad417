"""Shared DuckDB SQL fragments for exact sums, timestamp parsing and decoding raw orders."""


def money_decimal(amount: str = "price") -> str:
    """Return SQL that casts `amount` to an exact decimal."""
    return f"CAST({amount} AS DECIMAL(28, 2))"


def money_sum(amount: str = "price") -> str:
    """Return SQL that sums `amount` as an exact decimal and casts the result to double."""
    return f"CAST(sum({money_decimal(amount)}) AS DOUBLE)"


def revenue_measures_sql(order_id: str = "order_uuid") -> str:
    """Return SQL for the `total_revenue` and `total_orders` aggregates."""
    return f"{money_sum()} AS total_revenue, count({order_id}) AS total_orders"


def to_utc(expr: str) -> str:
    """Return SQL that converts `expr` to a naive UTC timestamp in any session time zone."""
    return f"make_timestamp(epoch_us({expr}))"


def parse_wire_timestamp(expr: str) -> str:
    """Return SQL that parses `expr` as a wire-format timestamp, yielding null if invalid."""
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d"
    return f"TRY_CAST(if(regexp_full_match({expr}, '{pattern}'), {expr}, NULL) AS TIMESTAMP)"


def _json_object(expr: str) -> str:
    document = f"TRY_CAST({expr} AS JSON)"
    return f"CASE WHEN json_type({document}) = 'OBJECT' THEN {document} END"


WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]"

REVENUE_RANK_ORDER = "total_revenue DESC NULLS LAST, product_name NULLS LAST"

ORDER_COLUMNS = "order_uuid, customer_id, product_name, price, status, created_at"

MESSAGE_COLUMNS = 'order_id, product_name, price, quantity, "timestamp"'

HISTORY_CTE = f"""history AS (
    SELECT * REPLACE ({to_utc("created_at")} AS created_at, {to_utc("processed_at")} AS processed_at)
    FROM order_history
)"""

PRODUCT_REPORT_CTE = f"""report AS (
    SELECT product_name, {revenue_measures_sql()} FROM order_history GROUP BY product_name
)"""

LINES_CTE = rf"""split AS (
    SELECT file_name, {to_utc("landed_at")} AS landed_at,
           unnest(string_split(body, chr(10))) AS raw_line,
           generate_subscripts(string_split(body, chr(10)), 1) AS line_no
    FROM order_files
), parsed AS (
    SELECT *, {_json_object("raw_line")} AS doc
    FROM split WHERE NOT regexp_full_match(raw_line, '{WHITE_SPACE}*')
), texts AS (
    SELECT *, doc ->> 'customer_id' AS customer_text, doc ->> 'price' AS price_text,
           doc ->> 'created_at' AS time_text
    FROM parsed
), lines AS (
    SELECT *, doc ->> 'order_id' AS order_uuid, doc ->> 'product_name' AS product_name,
           doc ->> 'status' AS status,
           CASE WHEN regexp_full_match(customer_text, '\s*[+-]?\d+\s*')
                THEN TRY_CAST(customer_text AS INTEGER) END AS customer_id,
           CASE WHEN regexp_full_match(price_text, '[-+.\deE\s]+')
                THEN TRY_CAST(price_text AS DOUBLE) END AS price,
           CASE WHEN regexp_full_match(time_text, '\d{{4}}-\d\d-\d\d([T ][\d:.]{{5,}})?')
                THEN TRY_CAST(time_text AS TIMESTAMP)
                WHEN regexp_full_match(time_text, '\d{{4}}-\d\d-\d\d[T ][\d:.]{{5,}}(Z|[+-][\d:]+)')
                THEN {to_utc("TRY_CAST(time_text AS TIMESTAMPTZ)")} END AS created_at
    FROM texts
)"""

MESSAGES_CTE = f"""payloads AS (
    SELECT msg_partition, msg_offset, {to_utc("broker_time")} AS broker_time, payload,
           {_json_object("TRY(decode(payload))")} AS doc
    FROM order_messages
), messages AS (
    SELECT *, doc ->> 'order_id' AS order_id, doc ->> 'product_name' AS product_name,
           CASE WHEN json_type(doc, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN TRY_CAST(doc ->> 'price' AS DOUBLE) END AS price,
           CASE WHEN json_type(doc, '$.quantity') IN ('UBIGINT', 'BIGINT')
                THEN TRY_CAST(doc ->> 'quantity' AS INTEGER) END AS quantity,
           doc ->> 'timestamp' AS "timestamp",
           {parse_wire_timestamp("doc ->> 'timestamp'")} AS ordered_at
    FROM payloads
)"""

NET_CHANGES_CTE = """net AS (
    SELECT order_uuid, bool_or(change_kind = 'DELETE') AS deleted,
           last(status ORDER BY changed_at, change_id)
               FILTER (change_kind = 'UPDATE' AND status IS NOT NULL) AS new_status,
           last(price ORDER BY changed_at, change_id)
               FILTER (change_kind = 'UPDATE' AND price IS NOT NULL) AS new_price,
           max(changed_at) AS last_changed_at
    FROM order_changes WHERE change_kind IN ('UPDATE', 'DELETE') GROUP BY order_uuid
)"""
