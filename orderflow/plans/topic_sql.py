"""DuckDB reference queries for the streaming pipeline plans."""

from orderflow.plans.common_sql import MESSAGE_COLUMNS, MESSAGES_CTE, to_utc

REPLAYED_ORDERS = 'SELECT * RENAME (order_time AS "timestamp") FROM streamed_orders'

DECODED_ORDERS = f"WITH {MESSAGES_CTE} SELECT {MESSAGE_COLUMNS} FROM messages"

ORDERS_WITH_OFFSETS = f"""
WITH {MESSAGES_CTE} SELECT msg_partition, msg_offset, {MESSAGE_COLUMNS} FROM messages
"""

SECOND_WEEK_ORDERS = (
    f"{ORDERS_WITH_OFFSETS} WHERE broker_time >= TIMESTAMP '2026-07-08'"
)

ORDERS_WITH_ARRIVAL = f"""
WITH {MESSAGES_CTE} SELECT msg_partition, msg_offset, broker_time, {MESSAGE_COLUMNS} FROM messages
"""

FIRST_MESSAGES = f"""
WITH {MESSAGES_CTE}
SELECT {MESSAGE_COLUMNS} FROM messages WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY broker_time, msg_partition, msg_offset
) = 1
"""

DEAD_LETTERS = f"""
WITH {MESSAGES_CTE}
SELECT msg_partition, msg_offset, broker_time,
       CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
            WHEN doc IS NULL THEN 'malformed'
            WHEN coalesce(order_id, '') = '' THEN 'order_id'
            WHEN coalesce(product_name, '') = '' THEN 'product_name'
            WHEN coalesce(price, 0) <= 0 THEN 'price'
            WHEN coalesce(quantity, 0) <= 0 THEN 'quantity'
            WHEN ordered_at IS NULL THEN 'timestamp' END AS reason
FROM messages WHERE reason IS NOT NULL
"""

ORDERS_WITH_CORRUPT_PAYLOADS = f"""
WITH {MESSAGES_CTE}
SELECT msg_partition, msg_offset, {MESSAGE_COLUMNS},
       doc IS NULL
           OR (price IS NULL AND (doc ->> 'price') IS NOT NULL)
           OR (quantity IS NULL AND (doc ->> 'quantity') IS NOT NULL) AS damaged,
       CASE WHEN damaged THEN payload END AS raw_payload
FROM messages
"""

OFFSET_GAPS = f"""
SELECT msg_partition,
       lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) + 1 AS first_missing,
       msg_offset - 1 AS last_missing, msg_offset - first_missing AS missing_count,
       {to_utc("broker_time")} AS resumed_at
FROM order_messages QUALIFY missing_count > 0
"""

HOURLY_LAG = f"""
WITH {MESSAGES_CTE}, hours AS (
    SELECT date_trunc('hour', broker_time) AS hour_start, count(*) AS n,
           list_sort(list(date_diff('second', ordered_at, date_trunc('second', broker_time))))
               AS lags
    FROM messages WHERE ordered_at IS NOT NULL GROUP BY ALL
)
SELECT hour_start, n AS order_count, lags[(50 * n + 99) // 100] AS p50_lag,
       lags[(95 * n + 99) // 100] AS p95_lag, lags[(99 * n + 99) // 100] AS p99_lag,
       lags[n] AS max_lag
FROM hours
"""

OUT_OF_ORDER_STATS = f"""
WITH {MESSAGES_CTE}, delays AS (
    SELECT msg_partition,
           date_diff('second', ordered_at,
                     max(ordered_at) OVER (PARTITION BY msg_partition ORDER BY msg_offset)) AS delay
    FROM messages WHERE ordered_at <= broker_time
)
SELECT msg_partition, count(*) AS order_count, count(*) FILTER (delay > 60) AS over_minute,
       count(*) FILTER (delay > 3600) AS over_hour, count(*) FILTER (delay > 86400) AS over_day,
       max(delay) AS max_delay
FROM delays GROUP BY ALL
"""

DAILY_RETRIES = f"""
WITH {MESSAGES_CTE}, ids AS (
    SELECT CAST(min(broker_time) AS DATE) AS arrival_date, count(*) AS copies,
           count(DISTINCT ({MESSAGE_COLUMNS})) AS contents,
           date_diff('second', min(broker_time), max(broker_time)) AS delay
    FROM messages WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT arrival_date, count(*) AS order_count, count(*) FILTER (copies > 1) AS repeated_orders,
       count(*) FILTER (contents > 1) AS altered_orders,
       CAST(sum(copies - 1) AS BIGINT) AS extra_messages, max(delay) AS max_retry_delay
FROM ids GROUP BY ALL
"""
