"""DuckDB reference queries that compute each stream's expected result in a single batch."""

from tillsight.plans.affinity_sql import ASSOCIATION_RULES
from tillsight.plans.common_sql import (
    HAS_KNOWN_DATE,
    DATED_SALES,
    KNOWN_CUSTOMER_PURCHASES,
    REVENUE,
    UNITS,
    WEEK,
)
from tillsight.plans.incremental_sql import FACT_COLUMNS, KEYED_STAGING
from tillsight.plans.loading_sql import IS_FIRST_DELIVERY
from tillsight.plans.retention_sql import COHORT_RETENTION
from tillsight.plans.stock_sql import ledger_ctes

LOADED_FACTS = f"""
SELECT {FACT_COLUMNS} FROM {KEYED_STAGING}
WHERE product_key NOT NULL AND quantity NOT NULL AND price NOT NULL AND invoice_date NOT NULL"""

FIRST_DELIVERIES = f"FROM staging_transactions QUALIFY {IS_FIRST_DELIVERY}"

MISSING_INVOICES = """
SELECT invoice, min(loaded_at)::DATE AS staged_on FROM staging_transactions s
WHERE invoice NOT NULL AND customer_id <> '' GROUP BY invoice
HAVING staged_on + 2 < (SELECT max(load_date) FROM fact_sales)
    AND coalesce((SELECT min(load_date) FROM fact_sales f WHERE f.invoice = s.invoice) > staged_on + 2, true)"""

DAILY_COUNTRY_SALES = f"""
SELECT date_key, coalesce(country, 'UNKNOWN') AS country, count(*) AS line_count,
    count(*) FILTER (load_date > date_key) AS late_lines, {UNITS} AS units, {REVENUE} AS revenue
FROM {DATED_SALES} NATURAL LEFT JOIN dim_store GROUP BY ALL"""

CUSTOMER_METRICS = f"""
SELECT customer_key, max(date_key) AS last_purchase_date, (max(max(date_key)) OVER () - max(date_key))::INT AS recency,
    count(DISTINCT invoice) AS frequency, {REVENUE} AS monetary
FROM {KNOWN_CUSTOMER_PURCHASES} GROUP BY customer_key"""

COHORT_ACTIVITY = f"SELECT * EXCLUDE (retention_pct) FROM ({COHORT_RETENTION})"

PAIR_COUNTS = f"""
SELECT antecedent AS product_a, consequent AS product_b, co_occurrence_count
FROM ({ASSOCIATION_RULES}) WHERE antecedent < consequent"""

_ON_TIME_SALES = f"(FROM fact_sales WHERE product_key NOT NULL AND {HAS_KNOWN_DATE} AND load_date - {WEEK} <= 20)"
_ON_TIME_WEEKLY_UNITS = f"""(
    SELECT product_key, store_key, {WEEK} AS week_start, {UNITS} AS net_units FROM {_ON_TIME_SALES} GROUP BY ALL
)"""

CLOSED_WEEKS = f"""
SELECT product_key, {WEEK} AS week_start, {UNITS} AS net_units, count(*) AS line_count FROM {_ON_TIME_SALES} GROUP BY ALL"""

REORDER_ALERTS = f"""{ledger_ctes(_ON_TIME_WEEKLY_UNITS)}
SELECT product_key, store_key, week_start, stock_left, reorder_point, restock_qty
FROM ledger WHERE week_no > 1 AND stock_left < reorder_point"""
