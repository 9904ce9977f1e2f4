"""Schemas of the input and analytical tables, and helpers to apply them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MONEY_TYPE = "decimal(28,3)"

FACT_SALES = (
    "invoice string, customer_key bigint, product_key bigint, store_key bigint, date_key date, "
    "quantity int, unit_price decimal(12,3), is_return boolean, load_date date"
)
RAW_LINE = (
    "invoice string, stock_code string, description string, quantity int, invoice_date timestamp_ntz, "
    "price decimal(12,3), customer_id string, country string"
)
STAGING = f"{RAW_LINE}, loaded_at timestamp_ntz"

INPUT_TABLES = {
    "fact_sales": FACT_SALES,
    "dim_customer": "customer_key bigint, customer_id string",
    "dim_product": "product_key bigint, stock_code string, description string",
    "dim_store": "store_key bigint, country string",
    "dim_date": "date_key date",
    "staging_transactions": STAGING,
    "export_lines": "line_id bigint, file_name string, raw_text string",
}

# Maps sales export headers to staging column names.
EXPORT_HEADER_MAPPING = {
    "Invoice": "invoice",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "Price": "price",
    "Customer ID": "customer_id",
    "Country": "country",
}

ANALYTICAL_TABLES = {
    "fact_rfm": (
        "customer_key bigint, recency int, frequency bigint, monetary decimal(18,2), "
        "r_score int, f_score int, m_score int, rfm_score string, segment string"
    ),
    "fact_cohort_retention": (
        "cohort_month date, period_number int, customers_active bigint, customers_initial bigint, "
        "retention_pct decimal(6,2)"
    ),
    "fact_sales_monthly": (
        "year_month date, revenue decimal(18,2), units bigint, "
        "mom_change_pct decimal(18,2), yoy_change_pct decimal(18,2)"
    ),
    "fact_sales_seasonality": (
        "month_name string, month_number int, total_revenue decimal(18,2), total_units bigint, "
        "avg_monthly_revenue decimal(18,2), revenue_share_pct decimal(18,2), seasonality_flag string"
    ),
    "fact_forecast": (
        "product_key bigint, week_start date, type string, quantity decimal(18,2), "
        "stock_code string, description string"
    ),
    "fact_inventory_v2": (
        "product_key bigint, store_key bigint, date_key date, stock_on_hand bigint, reorder_point bigint"
    ),
}


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select, order and cast columns to match a DDL schema string."""
    return df.select(
        *(
            F.col(f.name).cast(f.dataType).alias(f.name)
            for f in StructType.fromDDL(schema)
        )
    )


def ensure_column(
    df: DataFrame, name: str = "invoice", data_type: str = "string"
) -> DataFrame:
    """Add the column with null values if it is missing."""
    return (
        df if name in df.columns else df.withColumn(name, F.lit(None).cast(data_type))
    )
