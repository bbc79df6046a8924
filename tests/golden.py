"""A tiny hand-made raw zone (made up for the tests) and its hand-worked sales fact."""

import datetime
from decimal import Decimal as Dec

from stockyard.schemas import RAW_SCHEMAS, with_landing

LANDED = datetime.datetime(2021, 1, 1, 1, 0)

ORDERS = [
    (1, 1, 10, 4, Dec("10"), Dec("0.10"), Dec("0.20"), "CASH", "COMPLETE", Dec("100")),
    (1, 1, 10, 4, Dec("10"), Dec("0.10"), Dec("0.20"), "CASH", "COMPLETE", Dec("100")),
    (1, 1, 10, 6, None, None, Dec("0.40"), "CASH", "COMPLETE", Dec("100")),
    (1, 1, 11, 5, Dec("0"), Dec("0"), Dec("-0.10"), "CASH", "COMPLETE", Dec("20")),
    (2, 2, 11, None, Dec("5"), Dec("0.05"), None, None, None, None),
    (3, 3, 10, 3, Dec("0"), Dec("0"), Dec("0.10"), "DEBIT", "COMPLETE", Dec("100")),
    (4, 4, 10, 1, Dec("0"), Dec("0"), Dec("0.10"), "DEBIT", "COMPLETE", Dec("100")),
    (5, 99, 10, 1, Dec("0"), Dec("0"), Dec("0.10"), "DEBIT", "COMPLETE", Dec("100")),
]
CUSTOMERS = [
    (1, "aNN mARIE", "SMITH", "Corporate", "A", "S", "C", "00725"),
    (1, "ANN MARIE", "smith", "Corporate", "A", "S", "C", "00725"),
    (2, None, "o'NEIL", None, "A", "S", "C", "00725"),
    (3, "bo", "li", "Consumer", "A", "S", "C", "00725"),
    (3, "bo", "li", "Consumer", "B", "S", "C", "00725"),
    (4, "", "x", "corporate", "A", "S", "C", "00725"),
]
PRODUCTS = [
    (10, "DESK LAMP", 1, "Electronics", 1, "Lighting"),
    (11, "canoe", 2, None, 2, "Water"),
]
DELIVERIES = [
    (1, 2, "On time", 0, "2/3/18", "FIRST CLASS"),
    (2, None, "Late", None, "junk", None),
    (3, 5, "Late", 1, "1/2/95", "standard class"),
    (4, 3, "On time", 0, None, "Same Day"),
    (5, 6, "Late", 1, "12/31/17", "Second Class"),
]

FACT = [
    (1, "0000000001", 1, "Ann marie", "Corporate", 10, "Desk lamp", datetime.date(2018, 2, 3), "On time",
     "First class", 10, Dec("1000.00"), Dec("40.000000"), 0.05, 0.30, "Large Order", "CASH", "COMPLETE"),
    (2, "0000000001", 1, "Ann marie", "Corporate", 11, "Canoe", datetime.date(2018, 2, 3), "On time",
     "First class", 5, Dec("100.00"), Dec("0.000000"), 0.0, -0.10, "Medium Order", "CASH", "COMPLETE"),
    (3, "0000000002", 2, None, "Unknown", 11, "Canoe", None, "Late", "Unknown", 0, None, None, 0.05, 0.0,
     "Small Order", "Unknown", "Pending"),
    (4, "0000000003", 3, "Bo", "Consumer", 10, "Desk lamp", datetime.date(2095, 1, 2), "Late",
     "Standard class", 6, Dec("600.00"), Dec("0.000000"), 0.0, 0.10, "Medium Order", "DEBIT", "COMPLETE"),
]


def raw_frames(spark, copies: int = 1):
    """The four raw tables, each row repeated ``copies`` times in a landed file of its own."""
    out = {}
    for name, rows in (("raw_orders", ORDERS), ("raw_customers", CUSTOMERS), ("raw_products", PRODUCTS),
                       ("raw_deliveries", DELIVERIES)):
        landed = [r + (f"landing/{name}/copy-{k}.csv", LANDED + datetime.timedelta(days=k))
                  for k in range(copies) for r in rows]
        out[name] = spark.createDataFrame(landed, with_landing(RAW_SCHEMAS[name]))
    return out


def write_zone(spark, root: str, copies: int = 1) -> str:
    for name, df in raw_frames(spark, copies).items():
        df.write.parquet(f"{root}/{name}.parquet")
    return root
