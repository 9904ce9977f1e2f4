"""DuckDB SQL equivalents of the product catalogue jobs."""

from tillsight.plans.common_sql import (
    DATED_SALES,
    ITEMS,
    LINE_REVENUE,
    HAS_KNOWN_PRODUCT,
    MONTH,
    REVENUE,
    UNITS,
    divide_half_even,
    percent,
)

VARIANT_KEYS = (
    f"SELECT product_key, item_code, item_description, stem, base_words FROM {ITEMS}"
)

VARIANT_FAMILIES = f"""
WITH RECURSIVE held AS (
    SELECT product_key, 'stem ' || stem AS shared FROM {ITEMS} WHERE stock_code IS NOT NULL AND length(stem) >= 4
    UNION ALL
    SELECT product_key, 'words ' || base_words FROM {ITEMS} WHERE description IS NOT NULL AND base_words <> ''
), links AS (
    SELECT a.product_key AS reached, b.product_key AS next FROM held a JOIN held b USING (shared)
), reach AS (
    SELECT product_key, product_key AS reached FROM dim_product
    UNION
    SELECT product_key, next FROM reach JOIN links USING (reached)
)
SELECT product_key, min(reached) AS family_key, count(*) AS family_size FROM reach GROUP BY ALL"""

MONTHLY_GROWTH = f"""
WITH sold AS (
    SELECT product_key, {MONTH} AS year_month, {REVENUE} AS earned
    FROM {DATED_SALES} WHERE {HAS_KNOWN_PRODUCT} GROUP BY ALL
), grid AS (
    SELECT product_key, unnest(generate_series(min(year_month), max(year_month), INTERVAL 1 MONTH))::DATE AS year_month
    FROM sold GROUP BY product_key
)
SELECT product_key, year_month, coalesce(earned, 0) AS revenue,
    {percent("revenue - lag(revenue) OVER w", "lag(revenue) OVER w")} AS mom_change_pct,
    {percent("revenue - lag(revenue, 12) OVER w", "lag(revenue, 12) OVER w")} AS yoy_change_pct,
    rank() OVER (PARTITION BY year_month ORDER BY revenue DESC) AS revenue_rank
FROM grid NATURAL LEFT JOIN sold WINDOW w AS (PARTITION BY product_key ORDER BY year_month)"""

SEASONAL_PROFILES = f"""
WITH sold AS (
    SELECT product_key, month(date_key)::INT AS month_number, {REVENUE} AS earned
    FROM {DATED_SALES} WHERE {HAS_KNOWN_PRODUCT} GROUP BY ALL
), grid AS (
    SELECT *, coalesce(earned, 0) AS revenue, sum(revenue) OVER (PARTITION BY product_key) AS own,
        {percent("sum(revenue) OVER (PARTITION BY month_number)", "sum(revenue) OVER ()")} AS usual
    FROM (SELECT product_key, unnest(range(1, 13))::INT AS month_number FROM dim_product) NATURAL LEFT JOIN sold
)
SELECT product_key, month_number, revenue, {percent("revenue", "own")} AS revenue_share_pct,
    revenue_share_pct / nullif(usual, 0) AS seasonal_index,
    revenue > 0 AND row_number() OVER (PARTITION BY product_key ORDER BY revenue DESC, month_number) <= 3 AS is_peak
FROM grid WHERE own > 0"""

ABC_CLASSES = f"""
WITH earners AS (
    SELECT product_key, {REVENUE} AS revenue FROM fact_sales WHERE NOT is_return AND {HAS_KNOWN_PRODUCT}
    GROUP BY ALL HAVING revenue > 0
)
SELECT *, row_number() OVER w AS revenue_rank,
    {percent("sum(revenue) OVER w", "sum(revenue) OVER ()")} AS cumulative_share_pct,
    CASE WHEN sum(revenue) OVER w - revenue < 0.8 * sum(revenue) OVER () THEN 'A'
         WHEN sum(revenue) OVER w - revenue < 0.95 * sum(revenue) OVER () THEN 'B' ELSE 'C' END AS abc_class
FROM earners WINDOW w AS (ORDER BY revenue DESC, product_key)"""

RETURN_RATES = f"""
SELECT product_key,
    coalesce(sum(quantity) FILTER (NOT is_return), 0)::BIGINT AS units_sold,
    coalesce(-sum(quantity) FILTER (is_return), 0)::BIGINT AS units_returned,
    coalesce(sum({LINE_REVENUE}) FILTER (NOT is_return), 0)::DECIMAL(28,3) AS gross_revenue,
    coalesce(-sum({LINE_REVENUE}) FILTER (is_return), 0)::DECIMAL(28,3) AS returned_value,
    (gross_revenue - returned_value)::DECIMAL(28,3) AS net_revenue,
    if(units_sold > 0, 100 * units_returned / units_sold, NULL) AS return_rate_pct
FROM fact_sales WHERE is_return IS NOT NULL AND {HAS_KNOWN_PRODUCT} GROUP BY product_key"""

MATCHED_RETURNS = """
WITH lines AS (FROM fact_sales WHERE customer_key IS NOT NULL AND product_key IS NOT NULL AND date_key IS NOT NULL),
came_back AS (
    SELECT customer_key, product_key, date_key AS return_date, (-sum(quantity))::BIGINT AS units_returned
    FROM lines WHERE is_return AND quantity < 0 GROUP BY ALL
)
SELECT customer_key, product_key, return_date, units_returned, max(date_key) FILTER (quantity > 0) AS purchase_date,
    (return_date - purchase_date)::INT AS days_to_return, sum(quantity) < 0 AS exceeds_purchases
FROM came_back JOIN lines USING (customer_key, product_key)
WHERE date_key <= return_date AND is_return = (quantity < 0) GROUP BY 1, 2, 3, 4"""

PRICE_ELASTICITY = f"""
SELECT product_key, count(*) AS line_count, count(DISTINCT unit_price) AS price_points,
    if(min(quantity) = max(quantity), 0, regr_slope(ln(quantity), ln(unit_price))) AS elasticity,
    regr_intercept(ln(quantity), ln(unit_price)) AS intercept,
    if(min(quantity) = max(quantity), NULL, corr(ln(quantity), ln(unit_price)) ** 2) AS r_squared
FROM fact_sales WHERE NOT is_return AND quantity > 0 AND unit_price > 0 AND {HAS_KNOWN_PRODUCT}
GROUP BY ALL HAVING line_count >= 30 AND price_points >= 3"""

REVENUE_BRIDGE = f"""
WITH sold AS (
    SELECT product_key, {MONTH} AS year_month, {UNITS} AS units, {REVENUE} AS revenue
    FROM {DATED_SALES} WHERE product_key NOT NULL GROUP BY ALL
), year_ago (product_key, year_month, old_units, old_revenue) AS (
    SELECT * REPLACE ((year_month + INTERVAL 1 YEAR)::DATE AS year_month) FROM sold
), changes AS (
    SELECT year_month, coalesce(revenue, 0) - coalesce(old_revenue, 0) AS change,
        CASE WHEN old_units > 0 AND units > 0 THEN 'kept' WHEN old_units > 0 THEN 'lost' ELSE 'gained' END AS kind,
        if(kind = 'kept', {divide_half_even("(units - old_units) * old_revenue", "old_units", 3)}, 0) AS volume
    FROM sold NATURAL FULL JOIN year_ago
    WHERE year_month BETWEEN (SELECT min(year_month) FROM year_ago) AND (SELECT max(year_month) FROM sold)
)
SELECT year_month, sum(change)::DECIMAL(28,3) AS revenue_change, sum(volume)::DECIMAL(28,3) AS volume_effect,
    sum(if(kind = 'kept', change - volume, 0))::DECIMAL(28,3) AS price_effect,
    sum(if(kind = 'gained', change, 0))::DECIMAL(28,3) AS gained_products_effect,
    sum(if(kind = 'lost', change, 0))::DECIMAL(28,3) AS lost_products_effect
FROM changes GROUP BY year_month"""
