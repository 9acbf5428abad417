"""DuckDB reference queries for the table maintenance plans, each a full recomputation."""

from orderflow.plans.common_sql import (
    HISTORY_CTE,
    LINES_CTE,
    NET_CHANGES_CTE,
    ORDER_COLUMNS,
    revenue_measures_sql,
    money_decimal,
    money_sum,
    to_utc,
    parse_wire_timestamp,
)

_CHANGED_ORDERS_CTE = f"""{HISTORY_CTE}, {NET_CHANGES_CTE}, changed AS (
    SELECT order_uuid, customer_id, product_name, coalesce(new_price, price) AS price,
           coalesce(new_status, status) AS status, created_at, processed_at
    FROM history LEFT JOIN net USING (order_uuid) WHERE deleted IS NOT TRUE
)"""

QUARANTINED_LINES = f"""
WITH {LINES_CTE}
SELECT file_name, CAST(line_no AS INTEGER) AS line_no,
       CASE WHEN doc IS NULL THEN 'malformed'
            WHEN coalesce(order_uuid, '') = '' THEN 'order_id'
            WHEN customer_id IS NULL THEN 'customer_id'
            WHEN coalesce(product_name, '') = '' THEN 'product_name'
            WHEN coalesce(price, 0) <= 0 THEN 'price'
            WHEN coalesce(status, '') NOT IN ('COMPLETED', 'PENDING', 'CANCELLED') THEN 'status'
            WHEN created_at IS NULL THEN 'created_at' END AS reason,
       raw_line
FROM lines WHERE reason IS NOT NULL
"""

ORDERS_BY_LOAD = f"""
WITH {LINES_CTE}
SELECT {ORDER_COLUMNS}, if(landed_at < TIMESTAMP '2026-07-08', 1, 2) AS load_no FROM lines
"""

REVENUE_BY_CHANNEL = f"""
WITH {LINES_CTE}
SELECT CASE WHEN landed_at >= TIMESTAMP '2026-07-12' THEN doc ->> 'channel' END AS channel,
       count(*) AS row_count, {revenue_measures_sql()}
FROM lines GROUP BY ALL
"""

LATEST_ORDERS = f"""
WITH {HISTORY_CTE}
SELECT * FROM history WHERE order_uuid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_uuid
    ORDER BY processed_at DESC, status NULLS LAST, price NULLS LAST, created_at NULLS LAST,
             customer_id NULLS LAST, product_name NULLS LAST
) = 1
"""

UPSERTED_ORDERS = f"""
WITH {HISTORY_CTE}, {LINES_CTE}, landed AS (
    SELECT {ORDER_COLUMNS}, landed_at AS processed_at FROM lines WHERE order_uuid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_uuid ORDER BY landed_at DESC, file_name DESC, line_no DESC
    ) = 1
)
SELECT * FROM history ANTI JOIN landed USING (order_uuid)
UNION ALL
SELECT * FROM landed
"""

CHANGED_ORDERS = f"WITH {_CHANGED_ORDERS_CTE} SELECT * FROM changed"

STATUS_PERIODS = f"""
WITH {HISTORY_CTE}, seen AS (
    SELECT order_uuid, status, processed_at AS valid_from, NULL AS change_id FROM history
    UNION ALL
    SELECT order_uuid, status, {to_utc("changed_at")}, change_id
    FROM order_changes WHERE change_kind = 'UPDATE'
), observations AS (
    SELECT order_uuid, valid_from,
           first(status ORDER BY change_id DESC NULLS LAST, status) AS status
    FROM seen WHERE order_uuid IS NOT NULL AND status IS NOT NULL GROUP BY order_uuid, valid_from
), starts AS (
    SELECT * FROM observations
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_uuid ORDER BY valid_from)
)
SELECT order_uuid, CAST(row_number() OVER periods AS INTEGER) AS version_no, status, valid_from,
       lead(valid_from) OVER periods AS valid_to
FROM starts WINDOW periods AS (PARTITION BY order_uuid ORDER BY valid_from)
"""

DATED_STREAM_ORDERS = f"""
SELECT *, CAST({parse_wire_timestamp("order_time")} AS DATE) AS order_date FROM streamed_orders
"""

REVENUE_OF_HISTORY_AND_FILES = f"""
WITH {LINES_CTE}
SELECT product_name, {revenue_measures_sql()}
FROM (
    SELECT order_uuid, product_name, price FROM order_history
    UNION ALL
    SELECT order_uuid, product_name, price FROM lines
)
GROUP BY ALL
"""

CHANGED_REVENUE_BY_STATUS = f"""
WITH {_CHANGED_ORDERS_CTE} SELECT product_name, status, {revenue_measures_sql()} FROM changed GROUP BY ALL
"""

RESTATED_DAYS = f"""
WITH {HISTORY_CTE}, loads AS (SELECT *, processed_at >= TIMESTAMP '2026-06-24' AS late FROM history)
SELECT CAST(created_at AS DATE) AS order_date,
       {money_sum("if(late, NULL, price)")} AS earlier_revenue, {revenue_measures_sql()},
       bool_or(late) AS restated
FROM loads GROUP BY ALL
"""

BATCH_STREAM_RECONCILIATION = f"""
WITH batch AS (
    SELECT order_uuid AS order_id, count(*) AS n FROM order_history GROUP BY ALL
), stream AS (
    SELECT order_id, count(*) AS n FROM streamed_orders GROUP BY ALL
), alike AS (
    SELECT order_id,
           bool_or({money_decimal("b.price")} IS NOT DISTINCT FROM {money_decimal("s.price")}) AS same_price
    FROM order_history b JOIN streamed_orders s
      ON order_uuid = order_id AND b.product_name IS NOT DISTINCT FROM s.product_name
    GROUP BY ALL
)
SELECT order_id, coalesce(batch.n, 0) AS batch_rows, coalesce(stream.n, 0) AS stream_rows,
       CASE WHEN stream.n IS NULL THEN 'batch_only'
            WHEN batch.n IS NULL THEN 'stream_only'
            WHEN same_price THEN 'match'
            WHEN NOT same_price THEN 'price_differs'
            ELSE 'product_differs' END AS verdict
FROM batch FULL JOIN stream USING (order_id) LEFT JOIN alike USING (order_id)
WHERE order_id IS NOT NULL
"""

DUPLICATE_ORDERS = f"""
WITH {HISTORY_CTE}
SELECT order_uuid, count(*) AS row_count,
       count(DISTINCT (customer_id, product_name, price, status, created_at)) AS version_count,
       {money_sum()} AS counted_revenue,
       min(processed_at) AS first_processed_at, max(processed_at) AS last_processed_at
FROM history WHERE order_uuid IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

REVENUE_BRIDGE = f"""
WITH {NET_CHANGES_CTE}, latest AS ({LATEST_ORDERS}), corrected AS (
    SELECT created_at, coalesce(new_price, price) AS price, coalesce(new_status, status) AS status
    FROM latest LEFT JOIN net USING (order_uuid) WHERE deleted IS NOT TRUE
), steps AS (
    SELECT 1 AS step, {to_utc("created_at")} AS created_at, price FROM order_history
    UNION ALL SELECT 2, created_at, price FROM latest
    UNION ALL SELECT 3, created_at, price FROM corrected
    UNION ALL SELECT 4, created_at, price FROM corrected WHERE status = 'COMPLETED'
)
SELECT CAST(date_trunc('month', created_at) AS DATE) AS order_month,
       coalesce({money_sum("if(step = 1, price, 0)")}, 0) AS reported_revenue,
       coalesce({money_sum("if(step = 2, price, 0)")}, 0) AS latest_revenue,
       coalesce({money_sum("if(step = 3, price, 0)")}, 0) AS corrected_revenue,
       coalesce({money_sum("if(step = 4, price, 0)")}, 0) AS completed_revenue
FROM steps GROUP BY ALL
"""

PENDING_BY_DAY = f"""
WITH periods AS ({STATUS_PERIODS}), observed AS (
    SELECT CAST({to_utc("processed_at")} AS DATE) AS day FROM order_history
    WHERE order_uuid IS NOT NULL AND status IS NOT NULL
    UNION
    SELECT CAST({to_utc("changed_at")} AS DATE) FROM order_changes
    WHERE change_kind = 'UPDATE' AND status IS NOT NULL
), days AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS report_date
    FROM observed
)
SELECT report_date, count(order_uuid) AS open_orders
FROM days LEFT JOIN (SELECT * FROM periods WHERE status = 'PENDING')
    ON valid_from < report_date + 1 AND coalesce(valid_to, 'infinity') >= report_date + 1
GROUP BY report_date
"""

PURGE_RECEIPT = f"""
WITH {LINES_CTE}, deleted AS (
    SELECT order_uuid AS id, min({to_utc("changed_at")}) AS deleted_at
    FROM order_changes WHERE change_kind = 'DELETE' GROUP BY order_uuid
)
SELECT id AS order_uuid, deleted_at,
       (SELECT count(*) FROM lines WHERE lines.order_uuid = id) AS bronze_lines,
       (SELECT count(*) FROM order_history WHERE order_history.order_uuid = id) AS batch_rows,
       (SELECT count(*) FROM streamed_orders WHERE order_id = id) AS stream_rows
FROM deleted
"""
