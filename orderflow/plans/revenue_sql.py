"""DuckDB reference queries for the revenue reports."""

from orderflow.plans.common_sql import (
    REVENUE_RANK_ORDER,
    HISTORY_CTE,
    PRODUCT_REPORT_CTE,
    revenue_measures_sql,
    money_decimal,
    money_sum,
    parse_wire_timestamp,
)

RANKED_REVENUE = f"""
WITH {PRODUCT_REPORT_CTE} SELECT row_number() OVER (ORDER BY {REVENUE_RANK_ORDER}) AS rank_no, * FROM report
"""

REVENUE_BY_PERIOD = f"""
WITH {HISTORY_CTE}
SELECT grain, CAST(date_trunc(grain, created_at) AS TIMESTAMP) AS period_start, {revenue_measures_sql()}
FROM (SELECT *, unnest(['hour', 'day', 'week', 'month']) AS grain FROM history)
GROUP BY ALL
"""

DAILY_PRODUCT_REVENUE = f"""
WITH {HISTORY_CTE}
SELECT CAST(created_at AS DATE) AS order_date, product_name, {revenue_measures_sql()} FROM history GROUP BY ALL
"""

STATUS_SPLIT = f"""
WITH amounts AS (
    SELECT product_name, status, coalesce(price, 0) AS price,
           status IN ('COMPLETED', 'PENDING', 'CANCELLED') AS known
    FROM order_history
)
SELECT product_name,
       {money_sum("if(status = 'COMPLETED', price, 0)")} AS completed_revenue,
       {money_sum("if(status = 'PENDING', price, 0)")} AS pending_revenue,
       {money_sum("if(status = 'CANCELLED', price, 0)")} AS cancelled_revenue,
       {money_sum("if(known, 0, price)")} AS other_revenue,
       count(*) FILTER (status = 'CANCELLED') / count(*) AS cancel_rate
FROM amounts GROUP BY ALL
"""

REVENUE_CUBE = f"""
WITH {HISTORY_CTE}
SELECT CAST(grouping(product_name, status, order_month) AS INTEGER) AS rolled_up,
       product_name, status, order_month, {revenue_measures_sql()}
FROM (SELECT *, CAST(date_trunc('month', created_at) AS DATE) AS order_month FROM history)
GROUP BY CUBE (product_name, status, order_month) HAVING count(*) > 0
"""

UNITS_REVENUE = f"""
SELECT product_name, CAST(sum({money_decimal()} * quantity) AS DOUBLE) AS total_revenue,
       CAST(sum(quantity) AS BIGINT) AS total_units, count(order_id) AS total_orders
FROM streamed_orders GROUP BY ALL
"""

COMBINED_DAILY_REVENUE = f"""
WITH {HISTORY_CTE}, taken AS (
    SELECT created_at, product_name, {money_decimal()} AS amount, order_uuid, NULL AS order_id FROM history
    UNION ALL
    SELECT {parse_wire_timestamp("order_time")}, s.product_name, {money_decimal("s.price")} * quantity, NULL, order_id
    FROM streamed_orders s ANTI JOIN history ON order_id = order_uuid
)
SELECT CAST(created_at AS DATE) AS order_date, product_name,
       CAST(sum(amount) AS DOUBLE) AS total_revenue,
       count(order_uuid) AS batch_orders, count(order_id) AS stream_orders
FROM taken GROUP BY ALL
"""

CATEGORY_GROWTH = f"""
WITH {HISTORY_CTE}, months AS (
    SELECT category, CAST(date_trunc('month', created_at) AS DATE) AS order_month, {revenue_measures_sql()}
    FROM history LEFT JOIN product_catalog USING (product_name)
    WHERE created_at IS NOT NULL GROUP BY ALL
), whole AS (
    SELECT order_month, {money_sum("total_revenue")} AS revenue FROM months GROUP BY ALL
)
SELECT this.*, this.total_revenue / nullif(whole.revenue, 0) AS month_share,
       this.total_revenue / nullif(earlier.total_revenue, 0) AS growth_factor
FROM months this
JOIN whole ON whole.order_month = this.order_month
LEFT JOIN months earlier
  ON earlier.category IS NOT DISTINCT FROM this.category
 AND earlier.order_month + INTERVAL 1 MONTH = this.order_month
"""

MOVING_REVENUE = f"""
WITH {HISTORY_CTE}, daily AS (
    SELECT product_name, CAST(created_at AS DATE) AS order_date, sum({money_decimal()}) AS revenue
    FROM history WHERE created_at IS NOT NULL GROUP BY ALL
)
SELECT product_name, order_date, CAST(revenue AS DOUBLE) AS day_revenue,
       CAST(sum(revenue) OVER (
           PARTITION BY product_name ORDER BY order_date RANGE INTERVAL 6 DAYS PRECEDING
       ) AS DOUBLE) AS week_revenue,
       CAST(sum(revenue) OVER (
           PARTITION BY product_name ORDER BY order_date
       ) AS DOUBLE) AS running_revenue
FROM daily
"""

DAILY_TOP_PRODUCTS = f"""
SELECT order_date,
       CAST(row_number() OVER (PARTITION BY order_date ORDER BY {REVENUE_RANK_ORDER}) AS INTEGER)
           AS rank_no,
       product_name, total_revenue, total_orders
FROM ({DAILY_PRODUCT_REVENUE}) WHERE order_date IS NOT NULL QUALIFY rank_no <= 3
"""

PENDING_BY_AGE = f"""
WITH {HISTORY_CTE}, latest AS (
    SELECT * FROM history WHERE order_uuid IS NOT NULL
    QUALIFY processed_at = max(processed_at) OVER (PARTITION BY order_uuid)
), pending AS (
    SELECT max(price) AS price,
           (SELECT CAST(max(processed_at) AS DATE) FROM history)
               - CAST(min(created_at) AS DATE) AS age
    FROM latest GROUP BY order_uuid HAVING bool_and(status IS NOT DISTINCT FROM 'PENDING')
)
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age <= 1 THEN '0-1' WHEN age <= 7 THEN '2-7'
            WHEN age <= 30 THEN '8-30' ELSE '31+' END AS age_band,
       count(*) AS open_orders, {money_sum()} AS open_amount
FROM pending GROUP BY ALL
"""
