"""DuckDB reference queries that compute the expected results of the incremental loads as a full refresh."""

from tillsight.plans.common_sql import DATED_SALES, MONTH, REVENUE, UNITS
from tillsight.plans.loading_sql import IS_FIRST_DELIVERY

KEYED_STAGING = """(
    SELECT *,
        (SELECT min(customer_key) FROM dim_customer d WHERE d.customer_id || '.0' = s.customer_id) AS customer_key,
        (SELECT min(product_key) FROM dim_product d WHERE d.stock_code = s.stock_code) AS product_key,
        (SELECT min(store_key) FROM dim_store d WHERE d.country = s.country) AS store_key
    FROM staging_transactions s
)"""

FACT_COLUMNS = """invoice, customer_key, product_key, store_key, invoice_date::DATE AS date_key, quantity,
    price AS unit_price, quantity < 0 AS is_return, loaded_at::DATE AS load_date"""

PENDING_LINES = f"""
FROM (
    SELECT {FACT_COLUMNS},
        CASE WHEN NOT {IS_FIRST_DELIVERY} THEN 'redelivered'
             WHEN product_key IS NULL OR invoice_date IS NULL OR (customer_id <> '' AND customer_key IS NULL)
                THEN 'held'
             ELSE 'appended' END AS status
    FROM {KEYED_STAGING}
)
WHERE coalesce(load_date > (SELECT max(f.load_date) FROM fact_sales f), true)"""

MONTHLY_PRODUCT_SALES = f"""
SELECT {MONTH} AS year_month, product_key, count(*) AS line_count, {UNITS} AS units, {REVENUE} AS revenue,
    CASE WHEN bool_and(in_batch) THEN 'inserted' WHEN bool_or(in_batch) THEN 'updated' ELSE 'unchanged' END AS action
FROM (SELECT *, load_date > (SELECT max(load_date) - 56 FROM fact_sales) AS in_batch FROM {DATED_SALES})
WHERE product_key NOT NULL GROUP BY ALL"""
