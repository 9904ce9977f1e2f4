"""DuckDB SQL equivalents of the inventory jobs, using a recursive CTE over every calendar week."""

from tillsight.plans.common_sql import WEEKLY_PRODUCT_STORE_SALES, divide_half_even


def ledger_ctes(demand_relation: str = "weekly") -> str:
    """Build a WITH clause defining ``policy``, a dense ``grid`` of ``demand_relation`` and the resulting ``ledger``."""
    return f"""
WITH RECURSIVE weekly AS {WEEKLY_PRODUCT_STORE_SALES},
pairs AS (SELECT product_key, store_key, sum(net_units)::BIGINT AS total_units FROM weekly GROUP BY ALL),
calendar AS (
    SELECT week_start, (row_number() OVER (ORDER BY week_start))::INT AS week_no
    FROM weekly NATURAL JOIN pairs WHERE total_units > 0 GROUP BY week_start
), policy AS (
    SELECT *, total_units / weeks AS avg_weekly_units, {divide_half_even("6 * total_units", "weeks")} AS opening_stock,
        {divide_half_even("2 * total_units", "weeks")} AS reorder_point, {divide_half_even("4 * total_units", "weeks")} AS restock_qty
    FROM (SELECT *, (SELECT count(*) FROM calendar) AS weeks FROM pairs WHERE total_units > 0)
), grid AS MATERIALIZED (
    SELECT * REPLACE (coalesce(net_units, 0) AS net_units)
    FROM (SELECT *, unnest(range(1, weeks + 1))::INT AS week_no FROM policy)
    JOIN calendar USING (week_no) LEFT JOIN {demand_relation} USING (product_key, store_key, week_start)
), steps AS (
    SELECT product_key, store_key, 1 AS week_no, opening_stock AS stock_left, 0::BIGINT AS shortfall,
        opening_stock AS stock_on_hand
    FROM policy
    UNION ALL
    SELECT product_key, store_key, grid.week_no, greatest(stock_on_hand - net_units, 0) AS remaining,
        greatest(net_units - stock_on_hand, 0), remaining + if(remaining < reorder_point, restock_qty, 0)
    FROM steps JOIN grid USING (product_key, store_key) WHERE grid.week_no = steps.week_no + 1
), ledger AS (FROM steps JOIN grid USING (product_key, store_key, week_no))"""


REORDER_POLICY = f"""{ledger_ctes()}
SELECT product_key, store_key, total_units, total_units > 0 AS is_active, avg_weekly_units, opening_stock,
    reorder_point, restock_qty
FROM pairs NATURAL LEFT JOIN policy"""

STOCK_LEDGER = f"""{ledger_ctes()}
SELECT product_key, store_key, week_start AS date_key, stock_on_hand, reorder_point FROM ledger"""

TOP_PAIR_TIMELINE = f"""{ledger_ctes()}
SELECT product_key, store_key, week_no, week_start AS date_key, net_units, stock_on_hand, reorder_point
FROM ledger QUALIFY rank() OVER (ORDER BY total_units DESC, product_key, store_key) = 1"""

STOCKOUTS = f"""{ledger_ctes()}
SELECT product_key, store_key, (count(*) FILTER (shortfall > 0))::INT AS stockout_weeks,
    sum(shortfall)::BIGINT AS lost_units,
    (count(*) FILTER (week_no > 1 AND stock_left < reorder_point))::INT AS restock_weeks,
    1 - lost_units / sum(net_units) FILTER (week_no > 1 AND net_units > 0) AS fill_rate,
    avg(stock_on_hand) AS avg_stock_on_hand
FROM ledger GROUP BY product_key, store_key"""

SAFETY_STOCK = f"""{ledger_ctes()},
levels AS (
    SELECT product_key, store_key, avg_weekly_units, stddev_pop(net_units) AS sd_weekly_units,
        1.645 * sqrt(2) * sd_weekly_units AS safety_stock, 2 * avg_weekly_units + safety_stock AS reorder_level
    FROM grid GROUP BY 1, 2, 3
), spans AS (
    SELECT product_key, store_key,
        net_units + lag(net_units) OVER (PARTITION BY product_key, store_key ORDER BY week_no) AS demand
    FROM grid
)
SELECT levels.*, avg((demand > reorder_level)::INT) AS stockout_risk FROM levels NATURAL JOIN spans GROUP BY ALL"""

BULK_WEEKS = f"""
SELECT product_key, store_key, week_start, net_units, (count(*) OVER w)::INT AS selling_weeks,
    median(net_units) OVER w AS median_units, net_units / sum(net_units) OVER w AS share_of_demand
FROM {WEEKLY_PRODUCT_STORE_SALES} WHERE net_units > 0 WINDOW w AS (PARTITION BY product_key, store_key)
QUALIFY net_units >= 100 AND (selling_weeks = 1 OR net_units >= 10 * median_units)"""

_CLOSING_POSITIONS = f"""({ledger_ctes()}
SELECT product_key, store_key, (sum(net_units) FILTER (week_no > weeks - 13))::BIGINT AS recent_units,
    arg_max(stock_on_hand, week_no) AS stock_on_hand
FROM ledger GROUP BY ALL)"""

RECENT_POSITIONS = f"""
SELECT *, recent_units / sum(recent_units) OVER (PARTITION BY product_key) AS store_share
FROM {_CLOSING_POSITIONS} SEMI JOIN dim_product USING (product_key) WHERE recent_units > 0"""

IDLE_STOCK = f"""
SELECT product_key, count(*) FILTER (stock_on_hand > 0 AND recent_units <= 0) AS idle_stores,
    (sum(stock_on_hand) FILTER (recent_units <= 0))::BIGINT AS idle_units,
    sum(greatest(recent_units - stock_on_hand, 0))::BIGINT AS units_wanted_elsewhere,
    least(idle_units, units_wanted_elsewhere) AS units_to_move
FROM {_CLOSING_POSITIONS} GROUP BY product_key HAVING idle_stores > 0"""
