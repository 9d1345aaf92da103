"""Repairs of repeated dimension rows, repeated facts and order versions.  All rows are made up for the tests."""

import datetime as dt

from craftmart import schemas
from craftmart.plans import repair
from craftmart.sources import tables
from tests.fixtures import CRAFTSMEN, PRODUCTS, T1, customers
from tests.util import rows_sorted

D = dt.date
RUN = dt.datetime(2024, 7, 1, 3)
FACTS = [  # order, product, craftsman, customer, created, completed, status
    (1, 1, 1, 1, D(2024, 1, 5), None, "created"),
    (2, 1, 1, 9, D(2024, 1, 5), None, "created"),  # the same order under the repeated customer
    (3, 1, 1, 1, D(2024, 1, 5), D(2024, 1, 9), "done"),  # a later version
    (4, 2, 1, 9, D(2024, 1, 6), None, None),
    (5, 2, 7, 8, D(2024, 1, 6), None, None),  # ids without a dimension row
    (6, 2, 7, 8, D(2024, 1, 6), None, None),
    (7, 3, 2, 2, D(2024, 1, 6), None, "delivery"),
]


def star_with_repeats(spark):
    people = customers() + [(9, *customers()[0][1:5], T1), (10, None, None, None, None, T1), (11, None, None, None, None, T1)]
    return {"d_customer": spark.createDataFrame(people, schemas.D_CUSTOMER), "d_craftsman": spark.createDataFrame(CRAFTSMEN, schemas.D_CRAFTSMAN),
            "d_product": spark.createDataFrame(PRODUCTS, schemas.D_PRODUCT),
            "f_order": spark.createDataFrame([(*f, T1) for f in FACTS], schemas.F_ORDER)}


def test_repeated_rows_and_facts_become_one(spark, scratch):
    out = tables.Warehouse(f"{scratch}/repaired")
    facts = repair.repair_star(spark, star_with_repeats(spark), out, RUN)
    assert sorted((r.order_id, r.customer_id, r.order_status, r.load_dttm) for r in facts.where("order_id <> 4").collect()) == [
        (1, 1, "created", RUN), (3, 1, "done", T1), (5, 8, None, RUN), (7, 2, "delivery", T1)]
    assert [(r.customer_id, r.load_dttm) for r in facts.where("order_id = 4").collect()] == [(1, RUN)]
    removed = {t: sorted(map(tuple, spark.read.parquet(out.path(f"removed_{t}")).collect())) for t in ("d_customer", "d_product", "f_order")}
    assert removed == {"d_customer": [(9, 1), (11, 10)], "d_product": [], "f_order": [(2, 1), (6, 5)]}
    assert sorted(r.customer_id for r in spark.read.parquet(out.path("d_customer")).collect()) == [1, 2, 3, 10]
    spend = {r.customer_id: r.count_order for r in spark.read.parquet(out.sub("mart").path("customer_report_datamart")).collect()}
    assert spend == {1: 3, 2: 1}
    again = repair.repair_star(spark, tables.read_star(spark, out), tables.Warehouse(f"{scratch}/again"), dt.datetime(2024, 8, 1))
    assert rows_sorted(again) == rows_sorted(facts)


def test_versions_of_an_order_become_its_latest(spark, scratch):
    out = tables.Warehouse(f"{scratch}/settled")
    facts = repair.settle_order_versions(spark, star_with_repeats(spark), out, RUN)
    assert sorted((r.order_id, r.customer_id, r.order_completion_date, r.order_status or "", r.load_dttm) for r in facts.where("order_id in (1, 2, 5)").collect()) == [
        (1, 1, D(2024, 1, 9), "done", RUN), (2, 9, None, "created", T1), (5, 8, None, "", RUN)]
    assert facts.count() == 5
    assert sorted(map(tuple, spark.read.parquet(out.path("removed_f_order")).collect())) == [(3, 1), (6, 5)]
