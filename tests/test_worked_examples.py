"""Check jobs against hand-calculated results, covering ties, nulls, duplicates and rows that must be excluded."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pytest

from tests.support import sale, staging_row, make_star, collect_sorted, week_start
from tillsight.plans import (
    affinity,
    catalogue,
    demand,
    loading,
    quality,
    retention,
    sales,
    segments,
    stock,
)

JAN, FEB, MAR, APR = (f"2021-0{month}-01" for month in range(1, 5))
A, B = (f"1000{key} - ARTICLE {key}" for key in (1, 2))
CHAMPIONS = "Champions"
LOYAL = "Loyal Customers"
LOST = "Lost"

# Customer n last purchased on January n and has n invoices of 10 each, so all three RFM scores are n.
RFM_SALES = [
    sale(f"2021-01-0{n}", customer=n, price="10", invoice=f"{n}-{k}")
    for n in range(1, 6)
    for k in range(n)
]
RFM_SALES += [
    sale(FEB, customer=1, quantity=-9),
    sale(FEB, customer=None),
    sale(JAN, price=None, invoice=None),
]

COHORT_SALES = [
    sale("2021-01-31", customer=1, price="10", invoice="1"),
    sale(MAR, customer=1, price="5", invoice="2"),
    sale(APR, customer=1, price=None, invoice=None),
    sale(JAN, customer=2, price="20", invoice="3"),
    sale(JAN, customer=2, price="25", invoice="4"),
    sale(MAR, customer=3, price="0", invoice=None),
    sale(FEB, customer=2, quantity=-1),
]

# Products 1 and 2 co-occur in 10 of 12 baskets, 1 and 3 in only two. Customer 2 bought product 1 with a null invoice.
BASKET_SALES = [
    sale(invoice=str(n), product=key)
    for n in range(12)
    for key in (1, 1, 2 if n < 10 else 3)
]
BASKET_SALES += [
    sale(invoice="alone", product=2, customer=3),
    sale(invoice=None, customer=2),
    sale(invoice=None, product=3),
]

# Maps each job to (sales rows, other input tables, expected rows).
EXAMPLES = {
    segments.rfm_report: (
        RFM_SALES,
        {},
        [
            ("frequency", 1, 5, 3, 5, "2021-01-05"),
            ("monetary", 10, 50, 30, 5, "2021-01-05"),
            ("recency", 0, 4, 2, 5, "2021-01-05"),
        ],
    ),
    segments.rfm_segment_counts: (
        RFM_SALES,
        {},
        [(CHAMPIONS, 2), (LOST, 2), (LOYAL, 1)],
    ),
    segments.rfm_customer_watchlists: (
        [sale(customer=1, price="1.001"), sale(customer=2, price="1.004")],
        {},
        [
            (
                "most_lapsed",
                1,
                1,
                0,
                1,
                1,
                "331",
                "Need Attention / Potential Loyalist",
            ),
            ("most_lapsed", 2, 2, 0, 1, 1, "335", LOYAL),
            ("top_monetary", 1, 2, 0, 1, 1, "335", LOYAL),
            (
                "top_monetary",
                2,
                1,
                0,
                1,
                1,
                "331",
                "Need Attention / Potential Loyalist",
            ),
        ],
    ),
    segments.rfm_by_country: (
        [
            *RFM_SALES,
            sale(MAR, store=2, price="7"),
            sale(APR, store=3),
            sale(APR, store=99),
        ],
        {"dim_store": [(1, "Home"), (2, "home"), (3, None)]},
        [
            ("Home", 1, 4, 1, 10, "111", LOST),
            ("Home", 2, 3, 2, 20, "222", LOST),
            ("Home", 3, 2, 3, 30, "333", LOYAL),
            ("Home", 4, 1, 4, 40, "444", CHAMPIONS),
            ("Home", 5, 0, 5, 50, "555", CHAMPIONS),
            ("home", 1, 0, 1, 7, "333", LOYAL),
        ],
    ),
    segments.rfm_segment_migration: (
        [
            sale(JAN),
            sale("2021-07-01", customer=2, invoice="2"),
            sale("2021-09-30", customer=2, invoice="3"),
        ],
        {},
        [
            (JAN, "Unscored", LOYAL, 1),
            (APR, LOYAL, LOYAL, 1),
            ("2021-07-01", LOYAL, LOST, 1),
            ("2021-07-01", "Unscored", CHAMPIONS, 1),
        ],
    ),
    segments.segment_top_products: (
        [sale(product=3), sale(product=2, price="2")]
        + [sale(customer=2, product=3), sale(customer=2, product=9, price="2")],
        {"dim_product": [(2, "2"), (3, "3")]},
        [(LOYAL, 1, 2, 2, 1, 50), (LOYAL, 2, 3, 2, 2, 100)],
    ),
    retention.cohort_lifetime_revenue: (
        COHORT_SALES,
        {},
        [
            (JAN, 0, 2, 55, 55, 27.5),
            (JAN, 1, 2, 0, 55, 27.5),
            (JAN, 2, 2, 5, 60, 30),
            (JAN, 3, 2, 0, 60, 30),
            (MAR, 0, 1, 0, 0, 0),
            (MAR, 1, 1, 0, 0, 0),
        ],
    ),
    retention.cohort_wholesale_concentration: (
        COHORT_SALES,
        {},
        [(JAN, 2, 1, 60, 50, 75), (MAR, 1, 1, 0, None, None)],
    ),
    retention.customer_order_rhythm: (
        [*COHORT_SALES, sale("2021-01-03", customer=2, invoice="4")],
        {},
        [
            (1, 2, 3, 2 / 3, 30, 0, False),
            (2, 2, 2, 1, 2, 88, True),
            (3, 0, 1, 0, None, 31, None),
        ],
    ),
    retention.customer_growth_accounting: (
        COHORT_SALES,
        {},
        [(JAN, 2, 0, 0, 0), (FEB, 0, 0, 0, 2), (MAR, 1, 0, 1, 0), (APR, 0, 1, 0, 1)],
    ),
    sales.sales_seasonality_load: (
        [
            *(
                sale(day, price=price)
                for day, price in [(JAN, "20"), ("2022-01-09", "0.01"), (FEB, "10.005")]
            ),
            *(
                sale(day, price=price)
                for day, price in [(MAR, "10.005"), (APR, "10.015"), (None, "49.965")]
            ),
        ],
        {},
        [
            ("April", 4, 10.02, 1, 10.02, 10.02, "Top 3 Peak"),
            ("February", 2, 10, 1, 10, 10, "Top 3 Peak"),
            ("January", 1, 20.01, 2, 10, 20.01, "Top 3 Peak"),
            ("March", 3, 10, 1, 10, 10, "Bottom 3 Trough"),
        ],
    ),
    sales.daily_sales_trend: (
        [sale(JAN, quantity=2, price="1.5")] * 2
        + [sale(JAN, price=None), sale(JAN, quantity=-1), sale(FEB), sale(None)],
        {"dim_date": [(date(2021, 1, 1),)]},
        [(JAN, 3, 6, 5)],
    ),
    sales.quarterly_sales_trend: (
        [
            sale(day, price=price)
            for day, price in [(MAR, "10"), (APR, None), ("2021-07-01", "4")]
        ]
        + [sale("2022-01-01", price="5"), sale("2022-06-30", price="15")],
        {},
        [
            (JAN, 10, 1, None, None),
            (APR, 0, 1, -100, None),
            ("2021-07-01", 4, 1, None, None),
            ("2022-01-01", 5, 1, 25, None),
            ("2022-04-01", 15, 1, 200, 50),
        ],
    ),
    sales.top_products_by_revenue: (
        [sale(product=1), sale(None, product=2), sale(product=3, price="2")]
        + [sale(product=9, price="4"), sale(quantity=-5)],
        {"dim_product": [(1, "b", None), (2, "b", None), (3, "b", " JUG")]},
        [
            (1, "UNKNOWN - UNKNOWN", 4, 1, 50),
            (2, "b -  JUG", 2, 1, 25),
            (3, "b - UNKNOWN", 2, 2, 25),
        ],
    ),
    demand.top_products_by_units: (
        [sale(None, product=key, quantity=5) for key in range(1, 23)]
        + [sale(quantity=-1), sale(product=2, quantity=None)],
        {},
        [(key, 5, str(10000 + key), f"ARTICLE {key}") for key in range(2, 22)],
    ),
    sales.sales_cube_load: (
        [
            sale(JAN, price="2"),
            sale(FEB, price="3"),
            sale(FEB, store=None, customer=None, invoice="2", price=None),
        ],
        {},
        [
            ("2021", False, "Land 1", 5, 2, 1, 1),
            ("2021", False, "UNKNOWN", 0, 1, 1, 0),
            ("2021", True, "ALL", 5, 3, 2, 1),
            ("2021-01", False, "Land 1", 2, 1, 1, 1),
            ("2021-01", True, "ALL", 2, 1, 1, 1),
            ("2021-02", False, "Land 1", 3, 1, 1, 1),
            ("2021-02", False, "UNKNOWN", 0, 1, 1, 0),
            ("2021-02", True, "ALL", 3, 2, 2, 1),
            ("2021-Q1", False, "Land 1", 5, 2, 1, 1),
            ("2021-Q1", False, "UNKNOWN", 0, 1, 1, 0),
            ("2021-Q1", True, "ALL", 5, 3, 2, 1),
            ("ALL", False, "Land 1", 5, 2, 1, 1),
            ("ALL", False, "UNKNOWN", 0, 1, 1, 0),
            ("ALL", True, "ALL", 5, 3, 2, 1),
        ],
    ),
    catalogue.product_monthly_growth: (
        [
            sale(JAN, price="4"),
            sale(MAR, price="6"),
            sale(JAN, product=2, price="4"),
            sale(FEB, product=2, price="5"),
        ],
        {},
        [
            (1, JAN, 4, None, None, 1),
            (1, FEB, 0, -100, None, 2),
            (1, MAR, 6, None, None, 1),
            (2, JAN, 4, None, None, 1),
            (2, FEB, 5, 25, None, 1),
        ],
    ),
    catalogue.product_seasonality: (
        [
            sale(JAN, price="2"),
            sale("2022-01-01", price="4"),
            sale(FEB, price="2"),
            sale(JAN, product=2, price="-4"),
        ],
        {},
        [(1, 1, 6, 75, 1.5, True), (1, 2, 2, 25, 0.5, True)]
        + [(1, month, 0, 0, None, False) for month in range(3, 13)],
    ),
    catalogue.product_abc_classes: (
        [
            sale(product=key, price=price)
            for key, price in enumerate(["5", "40", "40", "15", "0"], start=1)
        ],
        {},
        [
            (1, 5, 4, 100, "C"),
            (2, 40, 1, 40, "A"),
            (3, 40, 2, 80, "A"),
            (4, 15, 3, 95, "B"),
        ],
    ),
    catalogue.product_return_rates: (
        [
            sale(quantity=3, price="2"),
            sale(quantity=-1, is_return=False),
            sale(quantity=-3),
            sale(is_return=None),
        ]
        + [sale(product=2, quantity=-1, price=None)],
        {},
        [(1, 2, 3, 5, 3, 2, 150), (2, 0, 1, 0, 0, 0, None)],
    ),
    catalogue.return_purchase_match: (
        [
            sale(JAN, quantity=-1),
            sale(FEB, quantity=4),
            sale(FEB, quantity=-1),
            sale(FEB, quantity=-1),
        ]
        + [
            sale(MAR, quantity=-2),
            sale(APR, quantity=9),
            sale(MAR, customer=None, quantity=-1),
        ],
        {},
        [
            (1, 1, JAN, 1, None, None, True),
            (1, 1, FEB, 2, FEB, 0, False),
            (1, 1, MAR, 2, FEB, 28, True),
        ],
    ),
    catalogue.price_elasticity: (
        [sale(quantity=16 // price**2, price=str(price)) for price in (1, 2, 4)] * 10
        + [sale(product=2, quantity=3, price=price) for price in "124"] * 10
        + [sale(product=3, price=price) for price in "120"] * 20,
        {},
        [(1, 30, 3, -2, math.log(16), 1), (2, 30, 3, 0, math.log(3), None)],
    ),
    affinity.association_rules: (
        BASKET_SALES,
        {},
        [(A, B, 10, 10 / 12, 10 / 12, 1), (B, A, 10, 10 / 12, 1, 1)],
    ),
    affinity.cross_sell_offers: (BASKET_SALES, {}, [(2, 1, B, 10 / 12), (3, 1, A, 1)]),
    # Mean demand of 10 gives an opening stock of 60, depleted in the second week. One restock of 40 covers the rest.
    stock.stockout_report: (
        [sale(week_start(week), quantity=80 if week == 1 else 0) for week in range(8)],
        {},
        [(1, 1, 1, 20, 1, 0.75, 42.5)],
    ),
    stock.bulk_order_weeks: (
        [
            sale(week_start(n), quantity=units)
            for n, units in [(0, 2), (1, 8), (2, 12), (3, 100), (4, 500), (4, -500)]
        ]
        + [sale(product=2, quantity=100), sale(product=3, quantity=99)],
        {},
        [
            (1, 1, "2021-01-25", 100, 4, 10, 100 / 122),
            (2, 1, "2021-01-04", 100, 1, 100, 1),
        ],
    ),
    quality.backfill_collision_audit: (
        [sale(invoice="9"), sale(invoice="10"), sale(invoice="10"), sale(invoice=None)],
        {
            "staging_transactions": [
                staging_row("9"),
                staging_row("9"),
                staging_row("10"),
                staging_row(None),
                staging_row("R1", quantity=-1),
            ],
            "dim_customer": [(1, "1"), (2, "1")],
        },
        [
            (1, 1, "2021-01-04", False, 2, "9", 4, 2),
            (2, 1, "2021-01-04", False, 2, "9", 0, 0),
        ],
    ),
    quality.star_integrity_audit: (
        [sale(None, customer=None, store=7, invoice=None, price="0")] * 3
        + [
            sale(product=None, invoice=None, quantity=0, is_return=True),
            sale(FEB, customer=5, is_return=None),
        ],
        {
            "dim_customer": [(1, "1")],
            "dim_store": [(1, "Home")],
            "dim_date": [(week_start(0),)],
        },
        [
            *(
                ("bad_price", 3, 5),
                ("bad_quantity", 1, 5),
                ("missing_invoice", 1, 5),
                ("null_customer", 3, 5),
            ),
            *(
                ("null_date", 3, 5),
                ("null_product", 1, 5),
                ("null_return_flag", 1, 5),
                ("null_store", 0, 5),
            ),
            *(
                ("orphan_customer", 1, 5),
                ("orphan_date", 1, 5),
                ("orphan_product", 0, 5),
                ("orphan_store", 3, 5),
            ),
            *(("repeated_row", 2, 5), ("return_flag_mismatch", 1, 5)),
        ],
    ),
    quality.staging_fact_daily_diff: (
        [sale(JAN), sale(FEB, price=None), sale(MAR, quantity=-2), sale(None)],
        {
            "staging_transactions": [
                staging_row(sold=day) for day in (JAN, FEB, APR, None)
            ]
        },
        [
            (JAN, 1, 1, 1, 1, 1, 1, "equal"),
            (FEB, 1, 1, 1, 1, 1, 0, "different"),
            (MAR, 0, 1, 0, -2, 0, -2, "fact_only"),
            (APR, 1, 0, 1, 0, 1, 0, "staging_only"),
        ],
    ),
    loading.product_description_history: (
        [],
        {
            "staging_transactions": [
                *(
                    staging_row(sold=day, description=text)
                    for day, text in [(APR, "JUG"), (JAN, "jug"), (JAN, "JUG")]
                ),
                *(
                    staging_row(sold=day, description=text)
                    for day, text in [(FEB, "JUG"), (MAR, "POT"), (MAR, None)]
                ),
                staging_row(sold="2021-05-01", description="BROKEN", quantity=-1),
            ]
        },
        [
            ("10001", 1, "JUG", JAN, MAR),
            ("10001", 2, "POT", MAR, APR),
            ("10001", 3, "JUG", APR, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark):
    """Run the jobs concurrently, since scheduling overhead dominates on tables this small."""

    def run_job(job):
        sales_rows, tables, _ = EXAMPLES[job]
        return collect_sorted(job(spark, make_star(spark, sales_rows, **tables)))

    with ThreadPoolExecutor(6) as pool:
        yield {job: pool.submit(run_job, job) for job in EXAMPLES}


def plain(value):
    return (
        float(value)
        if isinstance(value, Decimal)
        else str(value) if isinstance(value, date) else value
    )


@pytest.mark.parametrize("job", EXAMPLES, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(job, results):
    actual = [tuple(map(plain, row)) for row in results[job].result()]
    assert actual == [pytest.approx(row) for row in EXAMPLES[job][-1]]
