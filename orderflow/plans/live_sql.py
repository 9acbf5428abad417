"""DuckDB batch queries that compute the final output of the streaming reports."""

from orderflow.plans.common_sql import (
    HISTORY_CTE,
    LINES_CTE,
    MESSAGES_CTE,
    NET_CHANGES_CTE,
    revenue_measures_sql,
    money_decimal,
    to_utc,
)

TOPIC_REVENUE = f"""
WITH {MESSAGES_CTE} SELECT product_name, {revenue_measures_sql("order_id")} FROM messages GROUP BY ALL
"""

HOURLY_REVENUE = f"""
WITH {MESSAGES_CTE}
SELECT date_trunc('hour', ordered_at) AS hour_start, product_name, {revenue_measures_sql("order_id")}
FROM messages WHERE ordered_at IS NOT NULL GROUP BY ALL
"""

CATEGORY_REVENUE = f"""
WITH {MESSAGES_CTE}
SELECT CAST(ordered_at AS DATE) AS order_date, category, count(*) AS order_count,
       CAST(sum(quantity) AS BIGINT) AS total_units,
       CAST(sum({money_decimal()} * quantity) AS DOUBLE) AS total_revenue
FROM messages LEFT JOIN product_catalog USING (product_name)
WHERE ordered_at IS NOT NULL GROUP BY ALL
"""

TRENDING_PRODUCTS = f"""
WITH {MESSAGES_CTE}, counts AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, ordered_at) - to_minutes(back) AS window_start,
           product_name, count(*) AS order_count
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM messages)
    WHERE ordered_at IS NOT NULL AND product_name IS NOT NULL GROUP BY ALL
)
SELECT window_start,
       CAST(row_number() OVER (
           PARTITION BY window_start ORDER BY order_count DESC, product_name
       ) AS INTEGER) AS rank_no,
       product_name, order_count
FROM counts QUALIFY rank_no <= 3
"""

DEMAND_SPIKES = f"""
WITH {MESSAGES_CTE}, counts AS (
    SELECT product_name, date_trunc('hour', ordered_at) AS hour_start, count(*) AS order_count
    FROM messages WHERE ordered_at IS NOT NULL AND product_name IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(sum(order_count) OVER (
           PARTITION BY product_name ORDER BY hour_start RANGE INTERVAL 24 HOURS PRECEDING
       ) AS BIGINT) - order_count AS earlier_count
FROM counts QUALIFY order_count >= 5 AND 6 * order_count > earlier_count
"""

CONFIRMED_MESSAGES = f"""
WITH {MESSAGES_CTE}, {LINES_CTE}
SELECT msg_partition, msg_offset, order_id, broker_time, file_name, landed_at
FROM messages LEFT JOIN lines
  ON order_id = order_uuid
 AND landed_at BETWEEN broker_time - INTERVAL 1 HOUR AND broker_time + INTERVAL 1 HOUR
WHERE order_id IS NOT NULL
"""

CUSTOMER_SESSIONS = f"""
WITH {HISTORY_CTE}, paused AS (
    SELECT *, created_at > INTERVAL 30 MINUTE
                  + lag(created_at) OVER (PARTITION BY customer_id ORDER BY created_at) AS is_first
    FROM history WHERE customer_id IS NOT NULL AND created_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (is_first) OVER (PARTITION BY customer_id ORDER BY created_at)
                  AS session_no
    FROM paused
)
SELECT customer_id, min(created_at) AS session_start, max(created_at) AS session_end, {revenue_measures_sql()}
FROM numbered GROUP BY customer_id, session_no
"""

ORDER_STATES = f"""
WITH {NET_CHANGES_CTE}
SELECT order_uuid, deleted, if(deleted, NULL, new_status) AS status,
       if(deleted, NULL, new_price) AS price, {to_utc("last_changed_at")} AS last_changed_at
FROM net
"""
