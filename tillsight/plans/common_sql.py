"""DuckDB SQL fragments shared by the jobs' queries."""

from tillsight.functions.text import MODIFIER_WORDS

HAS_KNOWN_DATE = "date_key IN (SELECT date_key FROM dim_date)"
HAS_KNOWN_CUSTOMER = "customer_key IN (SELECT customer_key FROM dim_customer)"
HAS_KNOWN_PRODUCT = "product_key IN (SELECT product_key FROM dim_product)"

LINE_REVENUE = "quantity * unit_price::DECIMAL(28,3)"
REVENUE = f"coalesce(sum({LINE_REVENUE}), 0)::DECIMAL(28,3)"
UNITS = "coalesce(sum(quantity), 0)::BIGINT"
WEEK, MONTH, QUARTER = (
    f"date_trunc('{grain}', date_key)::DATE" for grain in ("week", "month", "quarter")
)

DATED_SALES = f"(SELECT * FROM fact_sales WHERE NOT is_return AND {HAS_KNOWN_DATE})"
PURCHASES = f"(SELECT * FROM {DATED_SALES} WHERE customer_key IS NOT NULL)"
KNOWN_CUSTOMER_PURCHASES = f"(SELECT * FROM {DATED_SALES} WHERE {HAS_KNOWN_CUSTOMER})"

WEEKLY_PRODUCT_STORE_SALES = f"""(
    SELECT product_key, store_key, {WEEK} AS week_start, {UNITS} AS net_units, {REVENUE} AS net_revenue
    FROM fact_sales WHERE product_key IS NOT NULL AND store_key IS NOT NULL AND {HAS_KNOWN_DATE} GROUP BY ALL
)"""


def divide_half_even(dividend: str, divisor: str, scale: int = 0) -> str:
    """Return SQL for the exact quotient of two values with up to three decimal places, rounded half to even."""
    numerator = f"(abs({dividend}) * {10 ** (scale + 3)})::HUGEINT"
    denominator = f"nullif((abs({divisor}) * 1000)::HUGEINT, 0)"
    half_up = f"(2 * {numerator} + {denominator}) // (2 * {denominator})"
    tie_correction = f"((2 * {numerator}) % (4 * {denominator}) = {denominator})::INT"
    return f"(sign({dividend}) * sign({divisor}) * ({half_up} - {tie_correction}))::BIGINT * {10**-scale}"


def percent(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage as a double, which is null when the denominator is 0."""
    return f"100 * ({numerator})::DOUBLE / nullif({denominator}, 0)"


def _clean_text(column: str) -> str:
    whitespace_pattern = r"[\pZ\t\n\x0b\f\r\x85]+"
    return f"coalesce(regexp_replace({column}, '^{whitespace_pattern}|{whitespace_pattern}$', '', 'g'), 'UNKNOWN')"


ITEMS = rf"""(
    SELECT *, {_clean_text("stock_code")} AS item_code, {_clean_text("description")} AS item_description,
        item_code || ' - ' || item_description AS item,
        upper(replace(item_code, 'ß', 'SS')) AS capitals,
        CASE WHEN regexp_full_match(capitals, '[A-Z0-9]+[A-Z][A-Z]') THEN capitals[:-3]
             WHEN regexp_full_match(capitals, '[A-Z0-9]+[A-Z]') THEN capitals[:-2]
             ELSE capitals END AS stem,
        coalesce(array_to_string(list_sort(list_distinct([
            word FOR word IN regexp_extract_all(upper(replace(item_description, 'ß', 'SS')), '[\pL\pN_]+')
            IF word NOT IN {MODIFIER_WORDS}
        ])), ' '), '') AS base_words
    FROM dim_product
)"""
