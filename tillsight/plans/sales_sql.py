"""DuckDB SQL equivalents of the sales reporting jobs."""

from tillsight.plans.common_sql import (
    DATED_SALES,
    LINE_REVENUE,
    MONTH,
    QUARTER,
    REVENUE,
    UNITS,
    divide_half_even,
    percent,
)

_TOTAL_REVENUE = f"(SELECT {REVENUE} FROM fact_sales WHERE NOT is_return)"
_PRODUCT_LABEL = (
    "coalesce(stock_code, 'UNKNOWN') || ' - ' || coalesce(description, 'UNKNOWN')"
)

DAILY_TREND = f"""
SELECT date_key, count(*) AS line_count, {REVENUE} AS revenue, {UNITS} AS units FROM {DATED_SALES} GROUP BY ALL"""

MONTHLY_TREND = f"""
WITH months AS (SELECT {MONTH} AS year_month, {REVENUE} AS earned, {UNITS} AS units FROM {DATED_SALES} GROUP BY ALL),
compared AS (
    SELECT *, lag(earned) OVER w AS month_ago, lag(earned, 12) OVER w AS year_ago
    FROM months WINDOW w AS (ORDER BY year_month)
)
SELECT year_month, ({divide_half_even("earned", "1", 2)})::DECIMAL(18,2) AS revenue, units,
    ({divide_half_even("100 * (earned - month_ago)", "month_ago", 2)})::DECIMAL(18,2) AS mom_change_pct,
    ({divide_half_even("100 * (earned - year_ago)", "year_ago", 2)})::DECIMAL(18,2) AS yoy_change_pct
FROM compared"""

SEASONALITY = f"""
WITH months AS (
    SELECT monthname(date_key) AS month_name, month(date_key)::INT AS month_number, {REVENUE} AS earned,
        {UNITS} AS total_units, count(DISTINCT year(date_key)) AS years, {_TOTAL_REVENUE} AS everything
    FROM {DATED_SALES} GROUP BY 1, 2
)
SELECT month_name, month_number, ({divide_half_even("earned", "1", 2)})::DECIMAL(18,2) AS total_revenue, total_units,
    ({divide_half_even("earned", "years", 2)})::DECIMAL(18,2) AS avg_monthly_revenue,
    ({divide_half_even("100 * earned", "everything", 2)})::DECIMAL(18,2) AS revenue_share_pct,
    CASE WHEN row_number() OVER (ORDER BY earned DESC, month_number) <= 3 THEN 'Top 3 Peak'
         WHEN row_number() OVER (ORDER BY earned, month_number DESC) <= 3 THEN 'Bottom 3 Trough'
         ELSE 'Regular' END AS seasonality_flag
FROM months"""

QUARTERLY_TREND = f"""
SELECT *, {percent("revenue - lag(revenue) OVER w", "lag(revenue) OVER w")} AS qoq_change_pct,
    {percent("revenue - lag(revenue, 4) OVER w", "lag(revenue, 4) OVER w")} AS yoy_change_pct
FROM (SELECT {QUARTER} AS quarter_start, {REVENUE} AS revenue, {UNITS} AS units FROM {DATED_SALES} GROUP BY ALL)
WINDOW w AS (ORDER BY quarter_start)"""


def _top_by_revenue_query(alias: str, group_expr: str, dim_table: str) -> str:
    return f"""
SELECT (row_number() OVER (ORDER BY revenue DESC, {alias}))::INT AS revenue_rank, *,
    {percent("revenue", _TOTAL_REVENUE)} AS revenue_share_pct
FROM (
    SELECT {group_expr} AS {alias}, {REVENUE} AS revenue, {UNITS} AS units
    FROM fact_sales NATURAL LEFT JOIN {dim_table} WHERE NOT is_return GROUP BY ALL
)
WHERE {alias} IS NOT NULL QUALIFY revenue_rank <= 10"""


TOP_PRODUCTS = _top_by_revenue_query("product_label", _PRODUCT_LABEL, "dim_product")
TOP_COUNTRIES = _top_by_revenue_query("country", "country", "dim_store")

EXECUTIVE_KPIS = f"""
WITH best AS (FROM ({QUARTERLY_TREND}) ORDER BY revenue DESC, quarter_start LIMIT 1),
product AS (FROM ({TOP_PRODUCTS}) WHERE revenue_rank = 1),
market AS (FROM ({TOP_COUNTRIES}) WHERE revenue_rank = 1),
flagged AS (
    SELECT seasonality_flag, string_agg(month_name, ', ' ORDER BY month_number) AS listed
    FROM ({SEASONALITY}) GROUP BY ALL
)
SELECT count(*) AS line_count, {REVENUE} AS total_revenue, {UNITS} AS total_units,
    (SELECT quarter_start FROM best) AS best_quarter, (SELECT revenue FROM best) AS best_quarter_revenue,
    (SELECT product_label FROM product) AS top_product,
    (SELECT revenue_share_pct FROM product) AS top_product_share_pct,
    (SELECT country FROM market) AS top_country, (SELECT revenue_share_pct FROM market) AS top_country_share_pct,
    (SELECT listed FROM flagged WHERE seasonality_flag = 'Top 3 Peak') AS peak_months,
    (SELECT listed FROM flagged WHERE seasonality_flag = 'Bottom 3 Trough') AS trough_months
FROM fact_sales WHERE NOT is_return"""

SALE_LINES = f"""
SELECT invoice, date_key, {MONTH} AS year_month, {QUARTER} AS quarter_start, monthname(date_key) AS month_name,
    {_PRODUCT_LABEL} AS product_label, country, quantity, unit_price, ({LINE_REVENUE})::DECIMAL(28,3) AS revenue
FROM (SELECT f.* EXCLUDE (date_key), d.date_key FROM fact_sales f LEFT JOIN dim_date d ON f.date_key = d.date_key)
NATURAL LEFT JOIN dim_product NATURAL LEFT JOIN dim_store
WHERE NOT is_return"""

SALES_CUBE = f"""
WITH per_period AS (
    SELECT *, unnest([
        strftime(date_key, '%Y-%m'), concat(year(date_key), '-Q', quarter(date_key)), year(date_key)::TEXT, 'ALL'
    ]) AS period_label
    FROM {DATED_SALES} NATURAL LEFT JOIN dim_store
)
SELECT period_label, all_countries, if(all_countries, 'ALL', coalesce(country, 'UNKNOWN')) AS country,
    {REVENUE} AS revenue, {UNITS} AS units, count(DISTINCT invoice) AS invoices,
    count(DISTINCT customer_key) AS customers
FROM (SELECT *, unnest([false, true]) AS all_countries FROM per_period) GROUP BY ALL"""
