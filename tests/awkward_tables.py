"""Small warehouse datasets covering edge cases. All values, including the corrupted text, are synthetic."""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

START_DATE = date(2021, 11, 25)
NUM_DAYS = 900

PRODUCTS = [
    (1, "10001a", "OAK TRAY"),
    (2, "10001BL", "PINE BOX"),
    (3, "10002", "RED TEA POT"),
    (4, "10003", "pot tea LARGE"),
    (5, "123A", "CUP"),
    (6, "123B", "PLATE"),
    (7, "10004", "RED"),
    (8, "10005", "BLUE"),
    (9, "10006", "S/4 MUGS"),
    (10, "10007", "S/6 MUGS"),
    (11, "10008", None),
    (12, None, None),
    (13, None, ""),
    (14, " 10002\u00a0", "\tRED TEA POT\u2003"),
    (15, "10002", "BOX PINE SMALL"),
    (16, "00420", ' 7" DISH, "BEST" \\ \nCRÈME '),
    (17, "A - B", "C"),
    (18, "A", "B - C"),
    (19, "SHIP", "手作り \U0001f381 ручная " * 80),
    (20, "Ａ", "\U0001f381"),
    (-21, "UNKNOWN", "UNKNOWN"),
    (2**40, "10009", "GLASS JUG"),
]
CUSTOMERS = [(key, str(400 + key)) for key in range(1, 60)] + [
    (60, "401"),
    (61, None),
    (2**41, "999"),
]
STORES = [
    (1, "Home"),
    (2, "Home"),
    (3, "HOME"),
    (4, None),
    (5, "Far, Upper"),
    (6, "UNKNOWN"),
    (7, "ALL"),
]

EXPORT_CSV_TEXTS = [
    "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country",
    "1,00420, TRAY ,3,2025-05-02 10:37:00,1.5,401.0,Home",
    '"1","","7"" DISH, BIG","-3","2025-05-02 10:37:00","-0.125","",""',
    ",,,,,,,",
    "1,2,A\\,3,2024-02-29 23:59:59,999999999.999,,",
    None,
    "",
    " ",
    "1,2,3",
    "1,2,A,3,2025-05-02 10:37:00,1,4,Home,",
    '1,2,"A,3,2025-05-02 10:37:00,1,4,Home',
    '1,2,7" DISH,3,2025-05-02 10:37:00,1,4,Home',
    "1,2,A,2147483648,never,1,4,Home",
    "1,2,A,3,2025-02-30 10:37:00,free,4,Home",
    "1,2,A,3,2025-05-02 10:37:00,1.2345,4,Home",
]


def _generate_sales(rng):
    for invoice_index in range(420):
        sale_date = START_DATE + timedelta(days=rng.randrange(NUM_DAYS))
        if (sale_date.year, sale_date.month) in {
            (2022, 7),
            (2022, 8),
            (2022, 9),
            (2023, 2),
        }:
            continue
        customer_key = (
            1 if rng.random() < 0.33 else rng.choice([*CUSTOMERS, (None,), (777,)])[0]
        )
        store_key = 1 if rng.random() < 0.6 else rng.randint(2, 8)
        for product in rng.choices(
            [*PRODUCTS, *PRODUCTS[:3] * 3, (888,)], k=rng.choice([1, 2, 5, 8, 14])
        ):
            quantity = rng.choice(
                [1, 1, 2, 3, 6, 12, 0, -2, 400 if rng.random() < 0.1 else 1]
            )
            row = {
                "invoice": str(990 + invoice_index + (rng.random() < 0.08))
                + " " * (rng.random() < 0.02),
                "customer_key": customer_key,
                "product_key": product[0],
                "store_key": store_key,
                "date_key": sale_date,
                "quantity": quantity,
                "unit_price": Decimal(
                    rng.choice(["0.125", "1.005", "2.5", "2.5", "19.995", "0", "-1.5"])
                ),
                "is_return": (quantity < 0) != (rng.random() < 0.02),
            }
            row = {
                name: None if rng.random() < 0.02 else value
                for name, value in row.items()
            }
            row["load_date"] = sale_date + timedelta(
                days=rng.choice([0] * 20 + [-9, 1, 3, 17, 90])
            )
            yield from [row] * rng.choice([1] * 12 + [2, 3])


def _generate_staging_rows(rng, sales):
    products = {row[0]: row[1:] for row in PRODUCTS}
    customer_ids = dict(CUSTOMERS)
    countries = dict(STORES)
    for sale in sales:
        stock_code, description = products.get(
            sale["product_key"], (f"NEW{rng.randrange(3)}", "NOVELTY")
        )
        customer_id = customer_ids.get(
            sale["customer_key"], sale["customer_key"] and str(rng.randrange(700, 704))
        )
        row = {
            "invoice": (
                sale["invoice"] if rng.random() < 0.97 else f"R{rng.randrange(40)}"
            ),
            "stock_code": stock_code,
            "description": (
                description
                if rng.random() < 0.8
                else rng.choice(["damaged", "Damaged", None])
            ),
            "quantity": sale["quantity"],
            "invoice_date": sale["date_key"]
            and datetime.combine(sale["date_key"], time(23, 59)),
            "price": sale["unit_price"],
            "customer_id": customer_id
            and rng.choice(
                [f"{customer_id}.0"] * 15 + [customer_id, f" {customer_id}.0 ", ""]
            ),
            "country": countries.get(sale["store_key"], "Nowhere"),
            "loaded_at": datetime.combine(sale["load_date"], time(0)),
        }
        yield row
        if rng.random() < 0.05:
            yield {
                **row,
                "loaded_at": row["loaded_at"]
                + timedelta(hours=rng.choice([1, 70, 9000])),
            }


def make_edge_case_tables():
    """Build tables with nulls, duplicates, orphan keys, late-arriving rows, missing months, skew and messy text."""
    rng = random.Random(7)
    sales = list(_generate_sales(rng))
    return {
        "fact_sales": [
            row
            for row in sales
            if row["load_date"] < START_DATE + timedelta(days=NUM_DAYS - 30)
        ],
        "staging_transactions": list(_generate_staging_rows(rng, sales)),
        "dim_product": PRODUCTS,
        "dim_customer": CUSTOMERS,
        "dim_store": STORES,
        "dim_date": [
            (START_DATE + timedelta(days=day),)
            for day in range(NUM_DAYS)
            if day % 37 != 5
        ],
        "export_lines": [
            (line_number, "week.csv", text)
            for line_number, text in enumerate(EXPORT_CSV_TEXTS * 2)
        ],
    }


def make_all_null_tables():
    """Build tables in which every nullable column is null."""
    return {
        "fact_sales": [{"load_date": START_DATE}] * 2,
        "staging_transactions": [
            {"loaded_at": datetime(2022, 1, day)} for day in (1, 1, 2)
        ],
        "dim_product": [(1,), (2,)],
        "dim_customer": [(1,)],
        "dim_store": [(1,)],
        "dim_date": [(START_DATE,)],
        "export_lines": [(1, "week.csv")],
    }
