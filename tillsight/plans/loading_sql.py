"""DuckDB reference queries for the ingestion and dimension jobs."""

from string import ascii_lowercase, ascii_uppercase

LINE_COLUMNS_SQL = "invoice, stock_code, description, quantity, invoice_date, price, customer_id, country"
IS_FIRST_DELIVERY = f"loaded_at = min(loaded_at) OVER (PARTITION BY {LINE_COLUMNS_SQL})"

_NORMALIZED_CUSTOMER_ID = (
    r"nullif(regexp_replace(trim(customer_id, ' '), '\.0$', ''), '')"
)
_CSV_RECORD_PATTERN = "^" + ",".join(['("(?:[^"]|"")*"|[^,"]*)'] * 8) + "$"
_UNQUOTED_FIELDS = ", ".join(
    f"""nullif(if(f.{name} LIKE '"%', replace(f.{name}[2:-2], '""', '"'), f.{name}), '') AS {name}"""
    for name in LINE_COLUMNS_SQL.split(", ")
)

PARSED_EXPORT_LINES = rf"""
WITH fields AS (
    SELECT line_id, raw_text, {_UNQUOTED_FIELDS}
    FROM (SELECT *, regexp_extract(raw_text, '{_CSV_RECORD_PATTERN}', {LINE_COLUMNS_SQL.split(", ")}) AS f FROM export_lines)
), judged AS (
    SELECT *, try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') AS sold_at,
        CASE WHEN coalesce(raw_text, '') = '' THEN 'blank'
             WHEN starts_with(raw_text, 'Invoice,') THEN 'header'
             WHEN NOT regexp_matches(raw_text, '{_CSV_RECORD_PATTERN}') THEN 'malformed'
             WHEN quantity NOT NULL AND NOT (quantity SIMILAR TO '-?\d+' AND try_cast(quantity AS INT) NOT NULL)
                THEN 'bad_quantity'
             WHEN invoice_date IS DISTINCT FROM sold_at::TEXT THEN 'bad_date'
             WHEN price NOT SIMILAR TO '-?\d{{1,9}}(\.\d{{1,3}})?' THEN 'bad_price'
             ELSE 'ok' END AS status
    FROM fields
), typed AS (
    SELECT line_id, invoice, stock_code, description, try_cast(quantity AS INT) AS quantity, sold_at AS invoice_date,
        try_cast(price AS DECIMAL(12,3)) AS price, customer_id, country
    FROM judged WHERE status = 'ok'
)
FROM (SELECT line_id, status FROM judged) NATURAL LEFT JOIN typed"""

STAR_LINES = f"""
WITH kept AS (
    FROM staging_transactions
    WHERE stock_code NOT NULL AND quantity NOT NULL AND invoice_date NOT NULL AND price NOT NULL
    QUALIFY {IS_FIRST_DELIVERY}
), usual AS (
    SELECT stock_code, description FROM kept WHERE description NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY count(*) DESC, description) = 1
)
SELECT invoice, {_NORMALIZED_CUSTOMER_ID} AS customer_id, stock_code, usual.description, country, invoice_date::DATE AS date_key,
    quantity, price AS unit_price, quantity < 0 AS is_return
FROM kept LEFT JOIN usual USING (stock_code)"""

_SALES_WITH_DESCRIPTION = """(
    FROM staging_transactions
    WHERE quantity > 0 AND stock_code NOT NULL AND description NOT NULL AND invoice_date NOT NULL
)"""

MERGED_PRODUCTS = f"""
WITH newest AS (
    SELECT stock_code, first(description ORDER BY invoice_date DESC, description DESC) AS wording
    FROM {_SALES_WITH_DESCRIPTION} GROUP BY ALL
), unseen AS (
    SELECT stock_code FROM staging_transactions WHERE stock_code NOT NULL EXCEPT SELECT stock_code FROM dim_product
)
SELECT product_key, product_key AS previous_key, stock_code, coalesce(wording, description) AS description,
    if(wording IS NULL OR wording = description, 'unchanged', 'updated') AS action
FROM dim_product NATURAL LEFT JOIN newest
UNION ALL
SELECT (SELECT coalesce(max(product_key), 0) FROM dim_product) + row_number() OVER (ORDER BY stock_code), NULL,
    stock_code, wording, 'inserted'
FROM unseen NATURAL LEFT JOIN newest"""

MERGED_CUSTOMERS = f"""
SELECT customer_key, customer_key AS previous_key, customer_id, 'unchanged' AS action FROM dim_customer
UNION ALL
SELECT (SELECT coalesce(max(customer_key), 0) FROM dim_customer) + row_number() OVER (ORDER BY id), NULL, id, 'inserted'
FROM (SELECT {_NORMALIZED_CUSTOMER_ID} AS id FROM staging_transactions EXCEPT SELECT customer_id FROM dim_customer)
WHERE id NOT NULL"""

DESCRIPTION_VERSIONS = f"""
WITH days AS (
    SELECT stock_code, description, invoice_date::DATE AS valid_from FROM {_SALES_WITH_DESCRIPTION} GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY stock_code, valid_from ORDER BY count(*) DESC, description) = 1
), changes AS (
    FROM days
    QUALIFY description IS DISTINCT FROM lag(description) OVER (PARTITION BY stock_code ORDER BY valid_from)
)
SELECT stock_code, (row_number() OVER w)::INT AS version_no, description, valid_from,
    lead(valid_from) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY stock_code ORDER BY valid_from)"""


def _surviving_key_map(dimension: str, natural_key: str, key: str) -> str:
    stripped = (
        rf"regexp_replace({natural_key}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"
    )
    normalized = f"translate({stripped}, '{ascii_lowercase}', '{ascii_uppercase}')"
    return f"(SELECT {key}, min({key}) OVER (PARTITION BY {normalized}) AS survivor FROM {dimension} WHERE {normalized} <> '')"


REKEYED_SALES = f"""
SELECT invoice, coalesce(c.survivor, f.customer_key) AS customer_key,
    coalesce(p.survivor, f.product_key) AS product_key, store_key, date_key, quantity, unit_price, is_return, load_date,
    coalesce(p.survivor <> f.product_key, false) AS product_moved,
    coalesce(c.survivor <> f.customer_key, false) AS customer_moved
FROM fact_sales f
LEFT JOIN {_surviving_key_map("dim_product", "stock_code", "product_key")} p ON p.product_key = f.product_key
LEFT JOIN {_surviving_key_map("dim_customer", "customer_id", "customer_key")} c ON c.customer_key = f.customer_key"""
