"""Small hand-built warehouses for the tests (all rows are made up for the tests)."""

import datetime as dt
from decimal import Decimal

from craftmart import schemas
from craftmart.sources.tables import Warehouse

T1 = dt.datetime(2024, 3, 1, 10, 0, 0)
T2 = dt.datetime(2024, 3, 5, 10, 0, 0)
D = dt.date


def customers(stamp_3=T1):
    return [
        (1, "Anna", "Street 1", D(1980, 1, 1), "anna@example.com", T1),
        (2, "Boris", "Street 2", D(1981, 2, 2), "boris@example.com", T1),
        (3, "Clara", "Street 3", D(1982, 3, 3), "clara@example.com", stamp_3),
    ]


CRAFTSMEN = [
    (1, "Maker One", "Workshop 1", D(1970, 1, 1), "one@example.com", T1),
    (2, "Maker Two", "Workshop 2", D(1971, 1, 1), "two@example.com", T1),
]

PRODUCTS = [
    (1, "Bowl", "Blue bowl", "ceramics", Decimal("10.00"), T1),
    (2, "Cup", "Small cup", "ceramics", Decimal("10.05"), T1),
    (3, "Scarf", "Wool scarf", "textile", Decimal("30.00"), T1),
]

# order, customer, product, craftsman, created, completed, status, stamp
ORDERS = [
    (1, 1, 1, 2, D(2024, 1, 5), D(2024, 1, 7), "done", T1),
    (2, 1, 2, 1, D(2024, 1, 10), D(2024, 1, 15), "done", T1),
    (3, 1, 3, 2, D(2024, 2, 1), None, "in progress", T1),
    (4, 2, 1, 1, D(2024, 1, 20), None, "created", T1),
    (5, 2, 3, 2, D(2024, 1, 21), None, "delivery", T1),
    (6, 1, 3, 1, D(2024, 2, 10), D(2024, 2, 14), "done", T2),
    (7, 1, 3, 1, D(2024, 3, 2), None, None, T2),
    (8, 3, 2, 2, D(2024, 3, 3), None, "cancelled", T2),
]


def fact_rows(upto=T2):
    return [(o, p, k, c, cr, co, st, ts) for (o, c, p, k, cr, co, st, ts) in ORDERS if ts <= upto]


def star_frames(spark, upto=T2):
    return {
        "d_customer": spark.createDataFrame(customers(T1 if upto == T1 else T2), schemas.D_CUSTOMER),
        "d_craftsman": spark.createDataFrame(CRAFTSMEN, schemas.D_CRAFTSMAN),
        "d_product": spark.createDataFrame(PRODUCTS, schemas.D_PRODUCT),
        "f_order": spark.createDataFrame(fact_rows(upto), schemas.F_ORDER),
    }


def write_star(spark, root: str, frames) -> Warehouse:
    wh = Warehouse(root)
    for name, df in frames.items():
        df.write.parquet(wh.path(name))
    return wh


def write_log(spark, location: str, rows, precise=False):
    schema = schemas.LOAD_LOG_PRECISE if precise else schemas.LOAD_LOG
    spark.createDataFrame(rows, schema).write.parquet(location)
    return location


# Expected report rows: customer, period, spend, fee, orders, avg, median, category, craftsman,
# created / in progress / delivery / done / not done.
EXPECTED_T1 = [
    (1, "2024-01", "20.05", "2.01", 2, "10.03", "3.5", "ceramics", 2, (0, 0, 0, 2, 0)),
    (1, "2024-02", "30.00", "3.00", 1, "30.00", None, "textile", 2, (0, 1, 0, 0, 1)),
    (2, "2024-01", "40.00", "4.00", 2, "20.00", None, "ceramics", 1, (1, 0, 1, 0, 2)),
]
EXPECTED_T2 = [
    (1, "2024-01", "20.05", "2.01", 2, "10.03", "3.5", "ceramics", 1, (0, 0, 0, 2, 0)),
    (1, "2024-02", "60.00", "6.00", 2, "30.00", "4.0", "textile", 1, (0, 1, 0, 1, 1)),
    (1, "2024-03", "30.00", "3.00", 1, "30.00", None, "textile", 1, (0, 0, 0, 0, 0)),
    (2, "2024-01", "40.00", "4.00", 2, "20.00", None, "ceramics", 1, (1, 0, 1, 0, 2)),
    (3, "2024-03", "10.05", "1.01", 1, "10.05", None, "ceramics", 2, (0, 0, 0, 0, 1)),
]


def report_tuple(row):
    def dec(v):
        return None if v is None else str(v)

    return (row["customer_id"], row["report_period"], dec(row["customer_money"]), dec(row["platform_money"]),
            row["count_order"], dec(row["avg_price_order"]), dec(row["median_time_order_completed"]),
            row["top_product_category"], row["top_craftsman_id"],
            (row["count_order_created"], row["count_order_in_progress"], row["count_order_delivery"],
             row["count_order_done"], row["count_order_not_done"]))
