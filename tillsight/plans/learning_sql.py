"""DuckDB reference queries for the model-independent columns of the ML results."""

from tillsight.plans.common_sql import LINE_REVENUE, KNOWN_CUSTOMER_PURCHASES, REVENUE
from tillsight.plans.demand_sql import WEEKLY_SERIES

CUTOFF_SPLIT_LINES = f"(SELECT *, max(date_key) OVER () - 180 AS cutoff, date_key > cutoff AS later FROM {KNOWN_CUSTOMER_PURCHASES})"

CUSTOMER_FEATURES = f"""
SELECT customer_key, (max(max(date_key)) OVER () - max(date_key))::INT AS recency,
    count(DISTINCT invoice) AS frequency, {REVENUE} AS monetary
FROM {KNOWN_CUSTOMER_PURCHASES} GROUP BY customer_key"""

CHURN_OUTCOMES = f"""
SELECT customer_key, (min(cutoff - date_key) FILTER (NOT later))::INT AS recency, NOT bool_or(later) AS churned
FROM {CUTOFF_SPLIT_LINES} GROUP BY customer_key HAVING NOT bool_and(later)"""

SPEND_OUTCOMES = f"""
SELECT customer_key, coalesce(sum({LINE_REVENUE}) FILTER (NOT later), 0)::DECIMAL(28,3) AS past_spend,
    coalesce(sum({LINE_REVENUE}) FILTER (later), 0)::DECIMAL(28,3) AS actual_spend
FROM {CUTOFF_SPLIT_LINES} GROUP BY customer_key HAVING NOT bool_and(later)"""

BACKTEST_WEEKS = f"""
SELECT product_key, week_start, net_units AS actual_units, lag(net_units) OVER w AS naive_units
FROM ({WEEKLY_SERIES}) WINDOW w AS (PARTITION BY product_key ORDER BY week_start)
QUALIFY row_number() OVER w > 8 AND week_start > max(week_start) OVER () - 56"""
