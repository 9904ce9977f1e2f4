"""DuckDB reference queries for the invoice backfill and audit jobs."""

from tillsight.plans.common_sql import LINE_REVENUE, REVENUE, UNITS

SALE_JOIN_KEYS = "customer_key, product_key, date_key, is_return"


def staged_invoices_per_sale(staging: str = "staging_transactions") -> str:
    """Return a subquery with the distinct count and maximum of the staged invoices for each sale join key."""
    return f"""(
    SELECT customer_key, product_key, invoice_date::DATE AS date_key, quantity < 0 AS is_return,
        count(DISTINCT invoice) AS invoice_count, max(invoice) AS kept_invoice
    FROM {staging}
    JOIN (SELECT customer_key, customer_id || '.0' AS customer_id FROM dim_customer) USING (customer_id)
    JOIN dim_product USING (stock_code)
    GROUP BY ALL
)"""


BACKFILLED_SALES = f"""
SELECT f.* REPLACE (if(invoice_count IS NULL, invoice, kept_invoice) AS invoice), invoice_count IS NOT NULL AS matched
FROM fact_sales f LEFT JOIN {staged_invoices_per_sale()} USING ({SALE_JOIN_KEYS})"""

BACKFILL_COLLISIONS = f"""
SELECT {SALE_JOIN_KEYS}, invoice_count, kept_invoice, count(load_date) AS fact_rows,
    count(*) FILTER (invoice <> kept_invoice) AS overwritten_rows
FROM {staged_invoices_per_sale()} LEFT JOIN fact_sales USING ({SALE_JOIN_KEYS})
WHERE invoice_count > 1 AND date_key NOT NULL AND is_return NOT NULL GROUP BY ALL"""

INVOICE_COUNTS = """
SELECT customer_id, count(DISTINCT invoice) AS fact_invoice_count,
    (SELECT count(DISTINCT s.invoice) FROM staging_transactions s WHERE s.customer_id = c.customer_id || '.0')
        AS staging_invoice_count
FROM fact_sales NATURAL JOIN dim_customer c WHERE customer_id IS NOT NULL GROUP BY customer_id"""

_DIMENSIONS = ("customer", "product", "store", "date")
_FAILURE_CONDITIONS = {
    **{f"null_{name}": f"{name}_key IS NULL" for name in _DIMENSIONS},
    **{
        f"orphan_{name}": f"{name}_key IS NOT NULL AND {name}_key NOT IN (SELECT {name}_key FROM dim_{name})"
        for name in _DIMENSIONS
    },
    "missing_invoice": "invoice IS NULL AND customer_key IS NOT NULL",
    "bad_quantity": "coalesce(quantity, 0) = 0",
    "bad_price": "coalesce(unit_price, 0) <= 0",
    "null_return_flag": "is_return IS NULL",
    "return_flag_mismatch": "is_return <> (quantity < 0)",
    "repeated_row": "copy_no > 1",
}

INTEGRITY_CHECKS = (
    "WITH lines AS (SELECT *, row_number() OVER (PARTITION BY f) AS copy_no FROM fact_sales f) "
    + (
        " UNION ALL ".join(
            f"SELECT '{name}' AS check_name, count(*) FILTER ({condition}) AS failed_rows, count(*) AS total_rows FROM lines"
            for name, condition in _FAILURE_CONDITIONS.items()
        )
    )
)

DAILY_DIFFERENCES = f"""
WITH s AS (
    SELECT invoice_date::DATE AS sale_date, count(*) AS lines, {UNITS} AS units, {REVENUE} AS amount
    FROM (SELECT *, price AS unit_price FROM staging_transactions) GROUP BY ALL
), f AS (
    SELECT date_key AS sale_date, count(*) AS lines, {UNITS} AS units, {REVENUE} AS amount FROM fact_sales GROUP BY ALL
)
SELECT sale_date, coalesce(s.lines, 0) AS staging_lines, coalesce(f.lines, 0) AS fact_lines,
    coalesce(s.units, 0) AS staging_units, coalesce(f.units, 0) AS fact_units,
    coalesce(s.amount, 0) AS staging_amount, coalesce(f.amount, 0) AS fact_amount,
    CASE WHEN fact_lines = 0 THEN 'staging_only' WHEN staging_lines = 0 THEN 'fact_only'
         WHEN (s.lines, s.units, s.amount) = (f.lines, f.units, f.amount) THEN 'equal' ELSE 'different' END AS status
FROM s FULL JOIN f USING (sale_date) WHERE sale_date IS NOT NULL"""

_COMPARISON_AGGREGATES = ", ".join(
    f"""count(*) FILTER (side = '{side}') AS {side}_lines,
    coalesce(sum(quantity) FILTER (side = '{side}'), 0)::BIGINT AS {side}_units,
    coalesce(sum({LINE_REVENUE}) FILTER (side = '{side}'), 0)::DECIMAL(28,3) AS {side}_amount"""
    for side in ("staged", "fact")
)

LARGEST_INVOICES_TRACED = f"""
SELECT invoice, stock_code, {_COMPARISON_AGGREGATES} FROM (
    SELECT invoice, stock_code, quantity, price AS unit_price, 'staged' AS side FROM staging_transactions
    UNION ALL
    SELECT invoice, stock_code, quantity, unit_price, 'fact' FROM fact_sales LEFT JOIN dim_product USING (product_key)
)
WHERE invoice IN (SELECT invoice FROM fact_sales WHERE invoice NOT NULL GROUP BY 1 ORDER BY {REVENUE} DESC, 1 LIMIT 10)
GROUP BY invoice, stock_code"""
