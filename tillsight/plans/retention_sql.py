"""DuckDB SQL equivalents of the cohort retention and repeat-purchase jobs."""

from tillsight.plans.common_sql import (
    KNOWN_CUSTOMER_PURCHASES,
    MONTH,
    PURCHASES,
    REVENUE,
    divide_half_even,
    percent,
)


def _cohort_ctes(purchases_sql: str) -> str:
    return f"""
WITH lines AS (
    SELECT *, min({MONTH}) OVER (PARTITION BY customer_key) AS cohort_month,
        date_diff('month', cohort_month, {MONTH})::INT AS period_number
    FROM {purchases_sql}
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_key) AS customers_initial FROM lines GROUP BY ALL
), cells AS (
    SELECT cohort_month, period_number, count(DISTINCT customer_key) AS customers_active, {REVENUE} AS earned
    FROM lines GROUP BY ALL
)"""


COHORT_RETENTION = f"""{_cohort_ctes(PURCHASES)}
SELECT cohort_month, period_number, customers_active, customers_initial,
    ({divide_half_even("100 * customers_active", "customers_initial", 2)})::DECIMAL(6,2) AS retention_pct
FROM cells JOIN cohorts USING (cohort_month)"""

RETENTION_CELLS = f"""{_cohort_ctes(KNOWN_CUSTOMER_PURCHASES)}
SELECT cohort_month, period_number, customers_initial,
    ({divide_half_even("100 * customers_active", "customers_initial", 1)})::DECIMAL(4,1) AS retention_pct
FROM (SELECT *, unnest((SELECT list(DISTINCT period_number) FROM cells)) AS period_number FROM cohorts)
LEFT JOIN cells USING (cohort_month, period_number)"""

LIFETIME_REVENUE = f"""{_cohort_ctes(PURCHASES)},
grid AS (
    SELECT *, unnest(range(date_diff('month', cohort_month, (SELECT max({MONTH}) FROM lines)) + 1))::INT
        AS period_number
    FROM cohorts
)
SELECT cohort_month, period_number, customers_initial, coalesce(earned, 0) AS revenue,
    (sum(revenue) OVER (PARTITION BY cohort_month ORDER BY period_number))::DECIMAL(28,3) AS cumulative_revenue,
    cumulative_revenue / customers_initial AS revenue_per_customer
FROM grid LEFT JOIN cells USING (cohort_month, period_number)"""

WHOLESALE_CONCENTRATION = f"""
WITH accounts AS (
    SELECT customer_key, min({MONTH}) AS cohort_month, count(DISTINCT invoice) AS invoices, {REVENUE} AS spend
    FROM {PURCHASES} GROUP BY ALL
), ranked AS (
    SELECT *, (count(*) OVER (PARTITION BY cohort_month) + 9) // 10 AS top_accounts,
        row_number() OVER (PARTITION BY cohort_month ORDER BY invoices DESC, spend DESC, customer_key)
            <= top_accounts AS is_top
    FROM accounts
)
SELECT cohort_month, count(*) AS customers, top_accounts, sum(spend)::DECIMAL(28,3) AS revenue,
    {percent("sum(invoices) FILTER (is_top)", "sum(invoices)")} AS top_invoice_share_pct,
    {percent("sum(spend) FILTER (is_top)", "sum(spend)")} AS top_revenue_share_pct
FROM ranked GROUP BY ALL"""

PURCHASE_INTERVALS = f"""
WITH days AS (SELECT DISTINCT customer_key, date_key FROM {KNOWN_CUSTOMER_PURCHASES}),
gaps AS (SELECT *, date_key - lag(date_key) OVER (PARTITION BY customer_key ORDER BY date_key) AS gap FROM days),
orders AS (SELECT customer_key, count(DISTINCT invoice) AS invoice_count FROM {KNOWN_CUSTOMER_PURCHASES} GROUP BY ALL)
SELECT customer_key, invoice_count, count(*) AS purchase_days, invoice_count / count(*) AS invoices_per_day,
    median(gap) AS median_gap_days, (max(max(date_key)) OVER () - max(date_key))::INT AS recency,
    recency > 2 * median_gap_days AS is_overdue
FROM gaps JOIN orders USING (customer_key) GROUP BY customer_key, invoice_count"""

GROWTH_ACCOUNTING = f"""
WITH active AS (
    SELECT DISTINCT customer_key, {MONTH} AS year_month, min({MONTH}) OVER (PARTITION BY customer_key) AS joined
    FROM {PURCHASES}
), active_before AS (
    SELECT customer_key, (year_month + INTERVAL 1 MONTH)::DATE AS year_month, true AS was_active FROM active
), months AS (
    SELECT unnest(generate_series(min(year_month), max(year_month), INTERVAL 1 MONTH))::DATE AS year_month FROM active
)
SELECT year_month,
    count(*) FILTER (joined = year_month) AS new_customers,
    count(*) FILTER (joined < year_month AND was_active) AS retained_customers,
    count(*) FILTER (joined < year_month AND was_active IS NULL) AS reactivated_customers,
    count(*) FILTER (joined IS NULL AND was_active) AS lapsed_customers
FROM months LEFT JOIN (FROM active FULL JOIN active_before USING (customer_key, year_month)) USING (year_month)
GROUP BY year_month"""

SECOND_PURCHASE_CURVE = f"""
WITH customers AS (SELECT list(DISTINCT date_key ORDER BY date_key) AS d FROM {PURCHASES} GROUP BY customer_key),
waits AS (SELECT d[2] NOT NULL AS came, (coalesce(d[2], max(d[-1]) OVER ()) - d[1])::INT AS days FROM customers),
steps AS (
    SELECT days, (SELECT count(*) FROM waits other WHERE other.days >= waits.days) AS customers_waiting,
        count(*) AS customers_returning
    FROM waits WHERE came GROUP BY days
)
SELECT *, 1 - product(1 - customers_returning / customers_waiting) OVER (ORDER BY days) AS returned_share FROM steps"""
