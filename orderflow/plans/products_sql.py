"""DuckDB reference queries for the product reports, favoring clarity over performance."""

from orderflow.plans.common_sql import (
    REVENUE_RANK_ORDER,
    HISTORY_CTE,
    PRODUCT_REPORT_CTE,
    WHITE_SPACE,
    revenue_measures_sql,
    money_decimal,
)

_BASKETS_CTE = f"""{HISTORY_CTE}, items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, CAST(created_at AS DATE)) AS basket,
           product_name
    FROM history
    WHERE customer_id IS NOT NULL AND created_at IS NOT NULL AND product_name IS NOT NULL
), singles AS (
    SELECT product_name, count(*) AS baskets FROM items GROUP BY ALL
), pairs AS (
    SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS pair_baskets,
           sa.baskets AS baskets_a, sb.baskets AS baskets_b
    FROM items a
    JOIN items b ON a.basket = b.basket AND a.product_name < b.product_name
    JOIN singles sa ON sa.product_name = a.product_name
    JOIN singles sb ON sb.product_name = b.product_name
    GROUP BY ALL
), all_baskets AS (SELECT max(basket) FROM items)"""

REVENUE_BY_CLEAN_NAME = f"""
SELECT nullif(
           trim(regexp_replace(lower(nfc_normalize(product_name)), '{WHITE_SPACE}+', ' ', 'g')), ''
       ) AS clean_name,
       count(DISTINCT product_name) AS spellings, {revenue_measures_sql()}
FROM order_history GROUP BY ALL
"""

REVENUE_BY_SUCCESSOR = f"""
WITH RECURSIVE links AS (
    SELECT product_name, replaced_by FROM product_catalog WHERE replaced_by IS NOT NULL
), walks AS (
    SELECT product_name, replaced_by AS reached, 1 AS steps FROM links
    UNION ALL
    SELECT walks.product_name, replaced_by, steps + 1
    FROM walks JOIN links ON links.product_name = reached
    WHERE steps < (SELECT count(*) FROM links)
), ends AS (
    SELECT * FROM walks ANTI JOIN links ON links.product_name = reached
)
SELECT coalesce(reached, product_name) AS current_product,
       count(DISTINCT product_name) AS source_names, max(coalesce(steps, 0)) AS max_steps,
       {revenue_measures_sql()}
FROM order_history LEFT JOIN ends USING (product_name) GROUP BY ALL
"""

ABC_CLASSES = f"""
WITH {PRODUCT_REPORT_CTE}, summed AS (
    SELECT *, {money_decimal("total_revenue")} AS own, sum(own) OVER () AS total,
           sum(own) OVER (ORDER BY {REVENUE_RANK_ORDER}) AS cumulative
    FROM report WHERE total_revenue > 0
)
SELECT product_name, total_revenue, cumulative / total AS cumulative_share,
       CASE WHEN cumulative - own < 0.8 * total THEN 'A'
            WHEN cumulative - own < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM summed
"""

PRICE_OUTLIERS = f"""
WITH usual AS (
    SELECT product_name, list_sort(list(price))[(count(*) + 1) // 2] AS usual_price
    FROM order_history WHERE price > 0 GROUP BY product_name HAVING count(*) >= 5
)
SELECT order_uuid, product_name, price, usual_price,
       CASE WHEN {money_decimal()} > 3 * {money_decimal("usual_price")} THEN 'high'
            WHEN 3 * {money_decimal()} < {money_decimal("usual_price")} THEN 'low' END AS direction
FROM order_history JOIN usual USING (product_name) WHERE direction IS NOT NULL
"""

ELASTICITIES = """
SELECT product_name, count(*) AS row_count,
       regr_slope(ln(quantity), ln(price / list_price)) AS elasticity,
       exp(regr_intercept(ln(quantity), ln(price / list_price))) AS base_quantity
FROM streamed_orders JOIN product_catalog USING (product_name)
WHERE price > 0 AND quantity > 0 AND list_price > 0
GROUP BY product_name
HAVING count(*) >= 10 AND count(DISTINCT price) > 1 AND count(DISTINCT quantity) > 1
"""

PAIRS_WITH_LIFT = f"""
WITH {_BASKETS_CTE}
SELECT *, pair_baskets * (FROM all_baskets) / (baskets_a * baskets_b) AS lift
FROM pairs WHERE pair_baskets >= 3
"""

FREQUENT_ITEMSETS = f"""
WITH RECURSIVE {_BASKETS_CTE}, subsets AS (
    SELECT basket, [product_name] AS products FROM items
    UNION ALL
    SELECT basket, list_append(products, product_name) AS longer
    FROM subsets JOIN items USING (basket)
    WHERE product_name > products[-1] AND len(products) < 4
    QUALIFY count(*) OVER (PARTITION BY longer) >= greatest(3, (FROM all_baskets) / 2000)
)
SELECT products, CAST(len(products) AS INTEGER) AS set_size, count(*) AS basket_count,
       count(*) / (FROM all_baskets) AS support
FROM subsets WHERE len(products) > 1 GROUP BY products
"""

PRODUCT_FAMILIES = f"""
WITH RECURSIVE {_BASKETS_CTE}, links AS (
    SELECT unnest([product_a, product_b]) AS one, unnest([product_b, product_a]) AS other
    FROM pairs WHERE pair_baskets >= 2 AND 20 * pair_baskets >= baskets_a + baskets_b - pair_baskets
), relatives AS (
    SELECT product_name, product_name AS relative FROM singles
    UNION
    SELECT product_name, other FROM relatives JOIN links ON one = relative
)
SELECT product_name, min(relative) AS family_name, count(*) AS family_size
FROM relatives GROUP BY ALL
"""

NEXT_PURCHASE_SCORES = f"""
WITH RECURSIVE {HISTORY_CTE}, purchases AS (
    SELECT DISTINCT customer_id, created_at, product_name FROM history
    WHERE customer_id IS NOT NULL AND created_at IS NOT NULL AND product_name IS NOT NULL
), moves AS (
    SELECT product_name AS source,
           lead(product_name) OVER (PARTITION BY customer_id ORDER BY created_at, product_name)
               AS target
    FROM purchases QUALIFY source <> target
), links AS (
    SELECT source, target, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
    FROM moves GROUP BY source, target
), nodes AS (
    SELECT product_name, count(*) OVER () AS n, product_name IN (SELECT source FROM links) AS linked
    FROM purchases GROUP BY product_name
), scores AS (
    SELECT 0 AS step, product_name, n, linked, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, product_name, n, linked,
           0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(linked, 0, score)) OVER () / n)
    FROM scores LEFT JOIN (
        SELECT target, sum(score * share) AS received
        FROM scores JOIN links ON source = product_name GROUP BY target
    ) ON target = product_name
    WHERE step < 20
)
SELECT product_name, score FROM scores WHERE step = 20
"""
