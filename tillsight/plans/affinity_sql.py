"""DuckDB reference queries for the market basket analysis jobs."""

from tillsight.plans.common_sql import ITEMS, HAS_KNOWN_CUSTOMER


def _basket_ctes(item_id_expr: str) -> str:
    """Return a WITH clause defining the ``members``, ``items`` and ``pairs`` CTEs, with pairs in both directions."""
    return f"""
WITH RECURSIVE catalogue AS (SELECT *, {item_id_expr} AS id FROM {ITEMS}),
members AS (
    FROM (SELECT DISTINCT invoice, id FROM fact_sales NATURAL JOIN catalogue WHERE NOT is_return AND invoice NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY invoice) > 1
), items AS (
    SELECT id, item, stem, base_words, count(*) AS baskets, (SELECT count(DISTINCT invoice) FROM members) AS n
    FROM members JOIN (SELECT DISTINCT ON (id) * FROM catalogue) USING (id) GROUP BY 1, 2, 3, 4
), pairs AS (
    SELECT x.id AS id_a, y.id AS id_b, count(*) AS shared
    FROM members x JOIN members y USING (invoice) WHERE x.id <> y.id GROUP BY ALL HAVING shared >= 10
)"""


_BASKET_CTES_BY_LABEL = _basket_ctes("item")
_PAIR_ITEMS_JOIN = "pairs JOIN items a ON a.id = id_a JOIN items b ON b.id = id_b"

BASKET_PAIRS = f"""{_basket_ctes("[item_code, item_description]")}
SELECT a.item AS product_a, b.item AS product_b, shared AS co_occurrence_count, a.baskets / a.n AS support_a,
    b.baskets / a.n AS support_b, shared / a.n AS support_ab, shared * a.n / (a.baskets * b.baskets) AS lift,
    if((a.stem = b.stem AND length(a.stem) >= 4) OR (a.base_words = b.base_words AND a.base_words <> ''),
        'Variant', 'Cross-Category') AS pair_type
FROM {_PAIR_ITEMS_JOIN} WHERE id_a < id_b"""

TOP_PAIRS_BY_LIFT = f"""
SELECT pair_type,
    (row_number() OVER (PARTITION BY pair_type ORDER BY lift DESC, product_a, product_b))::INT AS lift_rank,
    product_a, product_b, co_occurrence_count, support_ab, lift
FROM ({BASKET_PAIRS}) QUALIFY lift_rank <= 15"""

ITEM_SUPPORT = (
    f"{_BASKET_CTES_BY_LABEL} SELECT item, baskets, baskets / n AS support FROM items"
)

ASSOCIATION_RULES = f"""{_BASKET_CTES_BY_LABEL}
SELECT id_a AS antecedent, id_b AS consequent, shared AS co_occurrence_count, shared / a.n AS support,
    shared / a.baskets AS confidence, confidence / (b.baskets / a.n) AS lift
FROM {_PAIR_ITEMS_JOIN}"""

CROSS_SELL_OFFERS = f"""
WITH rules AS (
    FROM ({ASSOCIATION_RULES})
    QUALIFY row_number() OVER (PARTITION BY antecedent ORDER BY confidence DESC, consequent) <= 20
), owned AS (
    SELECT DISTINCT customer_key, item FROM fact_sales NATURAL JOIN {ITEMS} WHERE NOT is_return AND {HAS_KNOWN_CUSTOMER}
), candidates AS (
    SELECT customer_key, consequent AS item, max(confidence) AS confidence
    FROM owned JOIN rules ON antecedent = owned.item GROUP BY ALL
)
SELECT customer_key, (row_number() OVER (PARTITION BY customer_key ORDER BY confidence DESC, item))::INT AS offer_rank,
    item, confidence
FROM candidates ANTI JOIN owned USING (customer_key, item) QUALIFY offer_rank <= 5"""

FREQUENT_ITEMSETS = f"""{_BASKET_CTES_BY_LABEL},
holders AS (
    SELECT invoice, [id] AS bundle, n FROM members JOIN items USING (id) WHERE baskets >= greatest(10, n / 1000)
    UNION ALL
    SELECT invoice, list_append(bundle, id) AS grown, n FROM holders JOIN members USING (invoice) WHERE id > bundle[-1]
    QUALIFY count(*) OVER (PARTITION BY grown) >= greatest(10, n / 1000)
)
SELECT array_to_string(bundle, ' | ') AS itemset, len(bundle)::INT AS item_count, count(*) AS basket_count,
    count(*) / n AS support
FROM holders WHERE len(bundle) > 1 GROUP BY bundle, n"""

ITEM_CENTRALITY = f"""{_BASKET_CTES_BY_LABEL},
links AS (SELECT *, shared / sum(shared) OVER (PARTITION BY id_a) AS share FROM pairs),
walk AS (
    SELECT 0 AS step, id_a AS item, count(*) AS neighbours, 1 / count(*) OVER () AS score, score AS even
    FROM links GROUP BY id_a
    UNION ALL
    SELECT step + 1, id_b, count(*), 0.15 * even + 0.85 * sum(score * share), even
    FROM walk JOIN links ON id_a = item WHERE step < 200 GROUP BY step, id_b, even
)
SELECT item, neighbours, score FROM walk WHERE step = 200"""
