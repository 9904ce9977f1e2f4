"""DuckDB SQL equivalents of the customer segmentation jobs."""

from tillsight.plans.common_sql import (
    HAS_KNOWN_PRODUCT,
    KNOWN_CUSTOMER_PURCHASES,
    QUARTER,
    REVENUE,
    percent,
)


def _rfm_ctes(purchases_sql: str) -> str:
    """Build a WITH clause whose ``rfm`` CTE scores customers within each ``population`` in ``purchases_sql``."""
    return f"""
WITH metrics AS (
    SELECT population, customer_key, max(max(date_key)) OVER (PARTITION BY population) AS anchor_date,
        (anchor_date - max(date_key))::INT AS recency, count(DISTINCT invoice) AS frequency, {REVENUE} AS monetary
    FROM ({purchases_sql}) GROUP BY population, customer_key
), measured AS (
    SELECT population, customer_key, anchor_date, unnest(['recency', 'frequency', 'monetary']) AS metric,
        unnest([recency, frequency, monetary]) AS value
    FROM metrics
), sorted AS (
    SELECT population, metric, list(value ORDER BY value) AS v, count(*) - 1 AS n FROM measured GROUP BY ALL
), fivefold_edges AS (
    SELECT DISTINCT population, metric,
        (5 - n * k % 5) * v[n * k // 5 + 1] + (n * k % 5) * coalesce(v[n * k // 5 + 2], 0) AS edge
    FROM (SELECT *, unnest(range(6)) AS k FROM sorted)
), binned AS (
    SELECT population, customer_key, metric, greatest(count(*) FILTER (edge < 5 * value) - 1, 0) AS bin
    FROM measured JOIN fivefold_edges USING (population, metric) GROUP BY ALL
), stretched AS (
    SELECT *, max(bin) OVER (PARTITION BY population, metric) AS top,
        if(top = 0, 3, round(1 + 4 * if(metric = 'recency', top - bin, bin) / top))::INT AS score
    FROM binned
), scores AS (
    SELECT population, customer_key, max(score) FILTER (metric = 'recency') AS r,
        max(score) FILTER (metric = 'frequency') AS f, max(score) FILTER (metric = 'monetary') AS m
    FROM stretched GROUP BY ALL
), rfm AS (
    SELECT *, round(monetary, 2)::DECIMAL(18,2) AS rounded, concat(r, f, m) AS rfm_score,
        CASE WHEN least(r, f, m) >= 4 THEN 'Champions'
             WHEN r <= 2 AND least(f, m) >= 4 THEN 'At Risk'
             WHEN r BETWEEN 2 AND 4 AND least(f, m) >= 3 THEN 'Loyal Customers'
             WHEN r = 1 AND f <= 3 AND m >= 4 THEN 'Can''t Lose Them'
             WHEN r >= 4 AND f <= 2 THEN 'New Customers'
             WHEN greatest(r, f, m) <= 2 THEN 'Lost'
             ELSE 'Need Attention / Potential Loyalist' END AS segment
    FROM metrics JOIN scores USING (population, customer_key)
)"""


_ALL_CUSTOMERS_RFM = _rfm_ctes(
    f"SELECT 0 AS population, * FROM {KNOWN_CUSTOMER_PURCHASES}"
)
_PROFILE_COLUMNS = (
    "customer_key, recency, frequency, rounded AS monetary, rfm_score, segment"
)

CUSTOMER_SCORES = f"""{_ALL_CUSTOMERS_RFM}
SELECT customer_key, recency, frequency, rounded AS monetary, r AS r_score, f AS f_score, m AS m_score,
    rfm_score, segment
FROM rfm"""

SEGMENT_COUNTS = (
    f"{_ALL_CUSTOMERS_RFM} SELECT segment, count(*) AS customers FROM rfm GROUP BY ALL"
)

WATCHLISTS = f"""{_ALL_CUSTOMERS_RFM}
SELECT 'top_monetary' AS list_name, (row_number() OVER (ORDER BY rfm.monetary DESC, customer_key))::INT AS list_rank,
    {_PROFILE_COLUMNS}
FROM rfm QUALIFY list_rank <= 10
UNION ALL
SELECT 'most_lapsed', (row_number() OVER (ORDER BY recency DESC, customer_key))::INT AS list_rank, {_PROFILE_COLUMNS}
FROM rfm QUALIFY list_rank <= 10"""

METRIC_SUMMARY = f"""{_ALL_CUSTOMERS_RFM}
SELECT metric, min(value)::DOUBLE AS min_value, max(value)::DOUBLE AS max_value, avg(value) AS mean_value,
    count(*) AS customers, anchor_date
FROM measured GROUP BY ALL"""

SEGMENT_PRODUCTS = f"""{_ALL_CUSTOMERS_RFM},
sold AS (
    SELECT segment, product_key, {REVENUE} AS revenue, count(DISTINCT customer_key) AS buyers
    FROM {KNOWN_CUSTOMER_PURCHASES} JOIN rfm USING (customer_key) WHERE {HAS_KNOWN_PRODUCT} GROUP BY ALL
)
SELECT segment, (row_number() OVER (PARTITION BY segment ORDER BY revenue DESC, product_key))::INT AS revenue_rank,
    product_key, revenue, buyers, {percent("buyers", "customers")} AS reach_pct
FROM sold JOIN (SELECT segment, count(*) AS customers FROM rfm GROUP BY ALL) USING (segment)
QUALIFY revenue_rank <= 10"""

_COUNTRY_LINES = f"""
SELECT country AS population, * FROM {KNOWN_CUSTOMER_PURCHASES} JOIN dim_store USING (store_key) WHERE country IS NOT NULL"""

COUNTRY_SCORES = f"{_rfm_ctes(_COUNTRY_LINES)} SELECT population AS country, {_PROFILE_COLUMNS} FROM rfm"

_SNAPSHOT_LINES = f"""
SELECT unnest(generate_series({QUARTER}, final_quarter, INTERVAL 3 MONTH))::DATE AS population, *
FROM (SELECT *, max({QUARTER}) OVER () AS final_quarter FROM {KNOWN_CUSTOMER_PURCHASES})"""

SEGMENT_TRANSITIONS = f"""{_rfm_ctes(_SNAPSHOT_LINES)}
SELECT *, count(*) AS customers FROM (
    SELECT population AS quarter_start,
        lag(segment, 1, 'Unscored') OVER (PARTITION BY customer_key ORDER BY population) AS from_segment,
        segment AS to_segment
    FROM rfm
) GROUP BY ALL"""

_BEFORE_AND_AFTER_LINES = f"""
SELECT 'after' AS population, * FROM {KNOWN_CUSTOMER_PURCHASES}
UNION ALL
SELECT 'before', * FROM {KNOWN_CUSTOMER_PURCHASES} WHERE load_date <= (SELECT max(load_date) - 28 FROM fact_sales)"""

SCORE_CHANGES = f"""{_rfm_ctes(_BEFORE_AND_AFTER_LINES)}
SELECT later.customer_key, if(earlier.segment IS NULL, 'inserted', 'rescored') AS action,
    earlier.rfm_score AS old_rfm_score, earlier.segment AS old_segment, later.rfm_score, later.segment
FROM rfm later LEFT JOIN rfm earlier ON earlier.population = 'before' AND earlier.customer_key = later.customer_key
WHERE later.population = 'after' AND later.rfm_score IS DISTINCT FROM earlier.rfm_score"""
