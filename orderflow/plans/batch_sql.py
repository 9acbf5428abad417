"""DuckDB reference queries for the batch plans."""

from orderflow.plans.common_sql import (
    REVENUE_RANK_ORDER,
    HISTORY_CTE,
    LINES_CTE,
    ORDER_COLUMNS,
    PRODUCT_REPORT_CTE,
    revenue_measures_sql,
    to_utc,
)

LANDED_ORDERS = f"""
WITH {HISTORY_CTE}
SELECT order_uuid AS order_id, customer_id, product_name, price, status,
       strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at
FROM history
"""

SILVER_ORDERS = f"""
WITH {LINES_CTE}
SELECT {ORDER_COLUMNS}, TIMESTAMP '2026-07-15' AS processed_at FROM lines
"""

REVENUE_BY_PRODUCT = f"WITH {PRODUCT_REPORT_CTE} SELECT * FROM report"

TOP_PRODUCTS = f"""
WITH {PRODUCT_REPORT_CTE}
SELECT CAST(row_number() OVER (ORDER BY {REVENUE_RANK_ORDER}) AS INTEGER) AS rank_no, *
FROM report QUALIFY rank_no <= 20
"""

REVENUE_AFTER_EACH_RUN = f"""
WITH {LINES_CTE}
SELECT 1 AS run_no, product_name, {revenue_measures_sql()} FROM lines
WHERE landed_at < (SELECT date_trunc('hour', {to_utc("max(landed_at)")}) FROM order_files)
GROUP BY product_name
UNION ALL
SELECT 2, product_name, {revenue_measures_sql()} FROM lines GROUP BY product_name
"""

LAYER_TOTALS = f"""
WITH {LINES_CTE}
SELECT 'bronze' AS layer, count(*) AS row_count, {revenue_measures_sql()} FROM lines
UNION ALL
SELECT 'silver', count(*), {revenue_measures_sql()} FROM lines
UNION ALL
SELECT 'gold', count(DISTINCT [product_name]), {revenue_measures_sql()} FROM lines
"""

DISCOVERED_FIELDS = f"""
WITH {LINES_CTE}, members AS (
    SELECT landed_at, member.key AS field_name, nullif(member.type, 'NULL') AS kind,
           TRY_CAST(member.value AS BIGINT) IS NOT NULL AS fits_64_bits
    FROM lines, json_each(doc) AS member
)
SELECT field_name,
       CASE WHEN bool_and(kind IN ('UBIGINT', 'BIGINT') AND (kind IS NULL OR fits_64_bits))
            THEN 'bigint'
            WHEN bool_and(kind IN ('UBIGINT', 'BIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(kind = 'OBJECT') THEN 'struct'
            WHEN bool_and(kind = 'ARRAY') THEN 'array'
            ELSE 'string' END AS field_type,
       count(kind) AS filled_lines,
       min(landed_at) FILTER (kind IS NOT NULL) AS first_landed_at
FROM members GROUP BY field_name
"""

FIELD_QUALITY = f"""
WITH {LINES_CTE}, checks AS (
    SELECT CAST(landed_at AS DATE) AS landing_date, doc,
           unnest(['order_id', 'customer_id', 'product_name', 'price', 'status', 'created_at'])
               AS field_name,
           unnest([true, customer_id NOTNULL, true, price NOTNULL, true, created_at NOTNULL])
               AS fits
    FROM lines
)
SELECT landing_date, field_name,
       count(*) FILTER (doc IS NULL) AS malformed,
       count(doc) FILTER ((doc ->> field_name) IS NULL) AS missing,
       count(doc ->> field_name) FILTER (NOT fits) AS unconvertible,
       count(doc ->> field_name) FILTER (fits) AS usable
FROM checks GROUP BY ALL
"""

LANDING_GAPS = f"""
WITH busy AS (
    SELECT date_trunc('hour', {to_utc("landed_at")}) AS gap_end, count(*) AS files_after
    FROM order_files GROUP BY ALL
)
SELECT lag(gap_end) OVER (ORDER BY gap_end) + INTERVAL 1 HOUR AS gap_start, gap_end,
       date_diff('hour', gap_start, gap_end) AS missed_hours, files_after
FROM busy QUALIFY gap_start < gap_end
"""

EXPORTED_REPORTS = f"""
WITH {HISTORY_CTE}, {PRODUCT_REPORT_CTE}, days AS (
    SELECT CAST(created_at AS DATE) AS day, {revenue_measures_sql()} FROM history GROUP BY day
)
SELECT 'product' AS report, row_number() OVER (ORDER BY {REVENUE_RANK_ORDER}) AS record_no,
       product_name AS label, total_revenue, total_orders
FROM report
UNION ALL
SELECT 'time', row_number() OVER (ORDER BY day NULLS LAST), CAST(day AS VARCHAR),
       total_revenue, total_orders
FROM days
"""
