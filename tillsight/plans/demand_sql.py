"""DuckDB SQL equivalents of the demand jobs that don't depend on fitted parameters."""

from tillsight.plans.common_sql import (
    HAS_KNOWN_DATE,
    HAS_KNOWN_PRODUCT,
    WEEKLY_PRODUCT_STORE_SALES,
    UNITS,
    WEEK,
)

BEST_SELLERS = f"""
SELECT product_key, {UNITS} AS net_units, stock_code, description
FROM fact_sales NATURAL JOIN dim_product GROUP BY ALL ORDER BY net_units DESC, product_key LIMIT 20"""

WEEKLY_SERIES = f"""
WITH sold AS (
    SELECT product_key, {WEEK} AS week_start, {UNITS} AS units
    FROM fact_sales WHERE {HAS_KNOWN_DATE} AND {HAS_KNOWN_PRODUCT} GROUP BY ALL
), grid AS (
    SELECT product_key, unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
    FROM sold GROUP BY product_key
)
SELECT product_key, week_start, coalesce(units, 0) AS net_units, units IS NULL AS is_gap
FROM grid NATURAL LEFT JOIN sold"""

SLOW_SELLER_RATES = f"""
WITH selling AS (
    SELECT *, (week_start - lag(week_start) OVER w) / 7 AS gap, row_number() OVER w AS place,
        0.9::DOUBLE ** (count(*) OVER (PARTITION BY product_key, store_key) - place) AS decay
    FROM {WEEKLY_PRODUCT_STORE_SALES} WHERE net_units > 0 WINDOW w AS (PARTITION BY product_key, store_key ORDER BY week_start)
)
SELECT product_key, store_key, count(*)::INT AS selling_weeks, avg(gap) AS mean_gap_weeks,
    sum(net_units * decay * if(place = 1, 1, 0.1)) AS smoothed_size,
    sum(gap * decay * if(place = 2, 1, 0.1)) AS smoothed_gap, smoothed_size / smoothed_gap AS weekly_rate
FROM selling GROUP BY product_key, store_key HAVING mean_gap_weeks > 1.32"""
