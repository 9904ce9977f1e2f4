"""DuckDB reference queries for the partitioning, bucketing and fact migration jobs."""

from tillsight.plans.common_sql import REVENUE
from tillsight.plans.quality_sql import SALE_JOIN_KEYS, staged_invoices_per_sale


def _sale_month(date_col: str) -> str:
    return f"coalesce(strftime({date_col}, '%Y-%m'), 'undated') AS sale_month"


STORED_MONTHS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {_sale_month(date_col)}, count(*) AS stored_rows,
        count(DISTINCT invoice) AS invoices, min({date_col})::DATE AS first_day, max({date_col})::DATE AS last_day,
        true AS rewritten
    FROM {table} GROUP BY ALL"""
    for table, date_col in [
        ("fact_sales", "date_key"),
        ("staging_transactions", "invoice_date"),
    ]
)

STORED_DIMENSIONS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS stored_rows, count(*) AS added_rows, 0::BIGINT AS changed_rows,
        0::BIGINT AS removed_rows
    FROM {table}"""
    for table in ("dim_customer", "dim_product")
)

_EARLIER_STAGING = """(
    FROM staging_transactions WHERE loaded_at::DATE <= (SELECT max(loaded_at::DATE) - 28 FROM staging_transactions)
)"""

MIGRATED_MONTHS = f"""
WITH versions AS (
    SELECT date_key, quantity, unit_price, early.kept_invoice AS first_invoice, late.kept_invoice AS last_invoice
    FROM fact_sales
    LEFT JOIN {staged_invoices_per_sale(_EARLIER_STAGING)} early USING ({SALE_JOIN_KEYS})
    LEFT JOIN {staged_invoices_per_sale()} late USING ({SALE_JOIN_KEYS})
), runs AS (
    SELECT *, unnest([1, 2, 3]) AS run_no, unnest([NULL, first_invoice, last_invoice]) AS old_invoice,
        unnest([first_invoice, last_invoice, last_invoice]) AS invoice
    FROM versions
)
SELECT run_no, {_sale_month("date_key")}, count(*) AS fact_rows, count(invoice) AS invoiced_rows,
    count(DISTINCT invoice) AS invoices, count(*) FILTER (invoice IS DISTINCT FROM old_invoice) AS changed_rows,
    {REVENUE} AS net_revenue, changed_rows > 0 AS rewritten
FROM runs GROUP BY run_no, sale_month"""
