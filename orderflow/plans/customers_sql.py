"""DuckDB reference queries for the customer reports."""

from orderflow.plans.common_sql import HISTORY_CTE, money_sum

RFM_SCORES = f"""
WITH {HISTORY_CTE}, customers AS (
    SELECT customer_id, max(created_at) AS last_order_at, count(order_uuid) AS total_orders,
           coalesce({money_sum()}, 0) AS total_revenue, count(*) OVER () AS n
    FROM history WHERE customer_id IS NOT NULL AND created_at IS NOT NULL GROUP BY customer_id
)
SELECT * EXCLUDE (n),
       CAST(1 + 5 * (rank() OVER (ORDER BY last_order_at) - 1) // n AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // n AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_revenue) - 1) // n AS INTEGER) AS spend_score
FROM customers
"""

COHORTS = f"""
WITH {HISTORY_CTE}, placed AS (
    SELECT *, CAST(date_trunc('month', min(created_at) OVER (PARTITION BY customer_id)) AS DATE)
               AS cohort_month
    FROM history WHERE customer_id IS NOT NULL AND created_at IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS size FROM placed GROUP BY ALL
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, created_at) AS INTEGER) AS months_since,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / any_value(size) AS retention, {money_sum()} AS total_revenue
FROM placed JOIN sizes USING (cohort_month) GROUP BY ALL
"""
