"""Loading source batches into the star: merges, rejections and replays.

All people, makers and products here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest

from craftmart import schemas
from craftmart.plans import warehouse
from craftmart.sources import tables
from tests.util import stop_while_writing

D = dt.date
T0 = dt.datetime(2024, 1, 1, 0, 0, 0)
RUN = dt.datetime(2024, 7, 1, 3, 0, 0)
RUN2 = dt.datetime(2024, 7, 2, 3, 0, 0)

CUSTOMER = ("Anna", "Street 1", D(1980, 1, 1), "anna@example.com")
MAKER = ("Maker", "Workshop", D(1970, 1, 1), "maker@example.com")
PRODUCT = ("Bowl", "Blue bowl", "ceramics", Decimal("10.00"))


def base_star(spark):
    return {
        "d_customer": spark.createDataFrame([(1, *CUSTOMER, T0)], schemas.D_CUSTOMER),
        "d_craftsman": spark.createDataFrame([(1, *MAKER, T0)], schemas.D_CRAFTSMAN),
        "d_product": spark.createDataFrame([(1, *PRODUCT, T0)], schemas.D_PRODUCT),
        "f_order": spark.createDataFrame([(1, 1, 1, 1, D(2024, 6, 1), None, "created", T0)], schemas.F_ORDER),
    }


def order_row(src_id=10, completed=None, status="created", maker=MAKER, product=PRODUCT, created=D(2024, 6, 1)):
    return (src_id, created, completed, status, maker[0], maker[1], maker[2], maker[3], *product)


def sources(spark, orders, customers=None):
    customers = customers if customers is not None else [(10, *CUSTOMER)]
    return {
        "src_customers": spark.createDataFrame(customers, schemas.SRC_CUSTOMERS),
        "src_craft_orders": spark.createDataFrame(orders, schemas.SRC_CRAFT_ORDERS),
    }


def run_load(spark, scratch, src, star, run_ts=RUN, name="out"):
    out = tables.Warehouse(f"{scratch}/{name}")
    res = warehouse.load_batch(spark, src, star, out, run_ts)
    return {t: spark.read.parquet(out.path(t)) for t in ("d_customer", "d_craftsman", "d_product", "f_order")}, res


def test_replay_restamps_without_duplicating_the_open_order(spark, scratch):
    star, _ = run_load(spark, scratch, sources(spark, [order_row()]), base_star(spark))
    again, _ = run_load(spark, scratch, sources(spark, [order_row()]), star, RUN2, "again")
    facts = again["f_order"].collect()
    assert len(facts) == 1 and facts[0]["order_id"] == 1 and facts[0]["load_dttm"] == RUN2
    assert again["d_customer"].count() == 1 and again["d_customer"].first()["load_dttm"] == RUN2


def test_exact_duplicate_source_rows_make_one_fact(spark, scratch):
    rows = [order_row(completed=D(2024, 6, 3), status="done")] * 2
    star, _ = run_load(spark, scratch, sources(spark, rows), base_star(spark))
    assert star["f_order"].count() == 2


def test_attribute_change_overwrites_in_place_with_nulls(spark, scratch):
    moved = [(10, "Anna", "Street 9", None, "anna@example.com")]
    star, _ = run_load(spark, scratch, sources(spark, [order_row()], moved), base_star(spark))
    row = star["d_customer"].first()
    assert (row["customer_id"], row["customer_address"], row["customer_birthday"]) == (1, "Street 9", None)


def test_new_email_is_a_second_customer(spark, scratch):
    other = [(10, "Anna", "Street 1", D(1980, 1, 1), "anna@new.example.com")]
    star, _ = run_load(spark, scratch, sources(spark, [order_row()], other), base_star(spark))
    ids = sorted(r["customer_id"] for r in star["d_customer"].collect())
    assert ids == [1, 2]
    assert {r["customer_id"] for r in star["f_order"].collect()} == {1, 2}


def test_recategorised_product_keeps_its_id(spark, scratch):
    product = ("Bowl", "Blue bowl", "pottery", Decimal("10.00"))
    star, _ = run_load(spark, scratch, sources(spark, [order_row(product=product)]), base_star(spark))
    rows = star["d_product"].collect()
    assert [(r["product_id"], r["product_type"]) for r in rows] == [(1, "pottery")]


def test_repriced_product_is_a_second_product(spark, scratch):
    product = ("Bowl", "Blue bowl", "ceramics", Decimal("12.00"))
    star, _ = run_load(spark, scratch, sources(spark, [order_row(product=product)]), base_star(spark))
    assert star["d_product"].count() == 2
    facts = {r["order_id"]: r["product_id"] for r in star["f_order"].collect()}
    assert facts == {1: 1, 2: 2}


def test_status_change_adds_a_fact_by_default(spark, scratch):
    done = order_row(completed=D(2024, 6, 5), status="done")
    star, _ = run_load(spark, scratch, sources(spark, [done]), base_star(spark))
    assert star["f_order"].count() == 2


def test_status_change_updates_in_place_with_four_column_key(spark):
    base = base_star(spark)
    staged = spark.createDataFrame([(1, 1, 1, D(2024, 6, 1), D(2024, 6, 5), "done")],
                                   "product_id long, craftsman_id long, customer_id long, order_created_date date, "
                                   "order_completion_date date, order_status string")
    rows = warehouse.merge_order_facts_four_key(base["f_order"], staged, RUN).collect()
    assert [(r["order_id"], r["order_status"], r["load_dttm"]) for r in rows] == [(1, "done", RUN)]


def test_conflicting_customer_rows_are_rejected(spark, scratch):
    conflict = [(10, "Anna", "Street 1", D(1980, 1, 1), "anna@example.com"),
                (11, "Anna", "Street 2", D(1980, 1, 1), "anna@example.com")]
    src = sources(spark, [order_row()], conflict)
    star, _ = run_load(spark, scratch, src, base_star(spark))
    assert star["d_customer"].first()["load_dttm"] == T0
    assert star["f_order"].count() == 1
    reasons = {(r["source"], r["reason"]): r["n_rows"]
               for r in warehouse.rejected_source_rows(src["src_customers"], src["src_craft_orders"]).collect()}
    assert reasons == {("customers", "conflict"): 2, ("orders", "customer_rejected"): 1}


def test_unknown_customer_and_null_key_are_not_loaded(spark, scratch):
    orders = [order_row(src_id=99), order_row(maker=("Maker", "Workshop", D(1970, 1, 1), None))]
    src = sources(spark, orders)
    star, res = run_load(spark, scratch, src, base_star(spark))
    assert star["f_order"].count() == 1
    quarantined = {(r["source"], r["reason"]) for r in spark.read.parquet(res.quarantine).collect()}
    assert quarantined == {("orders", "unknown_customer"), ("orders", "null_key")}


def test_new_ids_follow_natural_key_order(spark):
    dim = spark.createDataFrame([(5, "Zed", "x", None, "z@example.com", T0)], schemas.D_CUSTOMER)
    src = spark.createDataFrame([(1, "Bea", "a", None, "b@example.com"), (2, "Abe", "a", None, "a@example.com")],
                                schemas.SRC_CUSTOMERS)
    ids = {r["customer_name"]: r["customer_id"] for r in warehouse.new_customer_keys(dim, src).collect()}
    assert ids == {"Abe": 6, "Bea": 7}


def test_rerunning_a_load_into_the_same_folder_changes_nothing(spark, scratch):
    src = sources(spark, [order_row(completed=D(2024, 6, 3), status="done")])
    first, _ = run_load(spark, scratch, src, base_star(spark))
    before = sorted(first["f_order"].collect())
    second, _ = run_load(spark, scratch, src, base_star(spark))
    assert sorted(second["f_order"].collect()) == before


def test_staged_distinct_counts_copies(spark):
    from craftmart.operators.staging import stage_distinct
    df = spark.createDataFrame([(1, None), (1, None), (1, "a")], "k int, v string")
    assert sorted((tuple(r) for r in stage_distinct(df).collect()), key=repr) == [(1, "a", 1), (1, None, 2)]


def test_upsert_source_null_overwrites(spark):
    from craftmart.operators.merge import upsert
    target = spark.createDataFrame([(1, "k", "old")], "id long, key string, v string")
    source = spark.createDataFrame([("k", None), ("n", "new")], "key string, v string")
    rows = sorted((tuple(r) for r in upsert(target, source, ["key"], ["v"], "id").collect()), key=repr)
    assert rows == [(1, "k", None), (2, "n", "new")]


@pytest.mark.parametrize("status", ["Done", "done ", "cancelled"])
def test_unknown_status_counts_only_as_not_done(spark, status):
    from craftmart.plans import report
    from tests.fixtures import CRAFTSMEN, PRODUCTS, customers
    star = {"d_customer": spark.createDataFrame(customers(), schemas.D_CUSTOMER),
            "d_craftsman": spark.createDataFrame(CRAFTSMEN, schemas.D_CRAFTSMAN),
            "d_product": spark.createDataFrame(PRODUCTS, schemas.D_PRODUCT),
            "f_order": spark.createDataFrame([(1, 1, 1, 1, D(2024, 5, 1), None, status, T0)], schemas.F_ORDER)}
    row = report.status_counts(star).first()
    assert [row[c] for c in row.asDict() if c.startswith("count_")] == [0, 0, 0, 0, 1]


def test_rejected_customer_rows_do_not_count_as_people(spark):
    # Id 10 has a valid row and one without an e-mail; id 11 has only rows that are rejected.
    other = ("Bea", "Street 2", D(1981, 1, 1), None)
    src = sources(spark, [order_row(10), order_row(11)], [(10, *CUSTOMER), (10, *other), (11, *other), (11, "Cleo", *other[1:])])
    got = {(r.source, r.reason): r.n_rows for r in warehouse.rejected_source_rows(src["src_customers"], src["src_craft_orders"]).collect()}
    assert got == {("customers", "null_key"): 3, ("orders", "customer_rejected"): 1}


def test_a_batch_key_is_staged_with_its_variants(spark):
    from craftmart.operators.staging import stage_keys
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 1), ("b", None), (None, 3)], "k string, v int")
    assert {r.k: (r.n_variants, r.reason) for r in stage_keys(df, ["k"], ["v"]).collect()} == {"a": (1, None), "b": (2, "conflict"), None: (1, "null_key")}
    plan = stage_keys(df, ["k"], ["v"])._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Scan ") == 1 and "Join" not in plan


def test_key_lookups_can_be_split(spark, scratch):
    out = tables.Warehouse(f"{scratch}/out")
    src, star = sources(spark, [order_row()]), base_star(spark)
    warehouse.merge_and_judge(src, star, out, RUN)
    people, makers, products = (spark.read.parquet(out.path(t)) for t in ("source_people", "keys_craftsman", "keys_product"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = warehouse.judged_orders(src["src_craft_orders"], people, makers, products)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    lines = [line.lstrip(" :+-*()0123456789") for line in plan.splitlines()]
    below = [lines[i + 1] for i, line in enumerate(lines) if line.startswith("Sort ")]
    assert len(below) == 6 and all(line.startswith("Exchange hashpartitioning") for line in below)


def test_lookups_leave_the_details_of_orders_behind(spark, scratch):
    out = tables.Warehouse(f"{scratch}/out")
    judged, _ = warehouse.merge_and_judge(sources(spark, [order_row(), order_row(), order_row(src_id=99)]), base_star(spark), out, RUN)
    assert not {"craftsman_address", "product_description", "product_type"} & set(judged.columns)
    found = warehouse.rejected_orders(spark, judged, out).collect()
    assert [(r.src_customer_id, r.product_description, r.unknown_customer) for r in found] == [(99, "Blue bowl", True)]


def test_an_id_that_names_two_people_is_staged_under_the_smaller(spark, scratch):
    other = ("Bea", "Street 2", D(1981, 1, 1), "bea@example.com")
    src = sources(spark, [order_row()], [(10, *CUSTOMER), (10, *other)])
    orders, _ = warehouse.merge_and_judge(src, base_star(spark), tables.Warehouse(f"{scratch}/out"), RUN)
    relaxed = [r for r in warehouse.ORDER_REASONS if r != "ambiguous_customer"]
    assert [r.customer_id for r in warehouse.staged_order_facts(orders, relaxed).collect()] == [1]
    assert warehouse.staged_order_facts(orders).count() == 0


def test_a_preview_writes_nothing_and_agrees_with_the_load(spark, monkeypatch):
    monkeypatch.setattr(tables, "reliable_checkpoint", None)
    monkeypatch.setattr(tables, "materialize", None)
    new = ("Vase", "Tall vase", "ceramics", Decimal("20.00"))
    src = sources(spark, [order_row(), order_row(product=new), order_row(product=new), order_row(src_id=99)])
    got = {(r.entity, r.action): r.n for r in warehouse.load_preview(src, base_star(spark)).collect()}
    assert got == {("customer", "restamp"): 1, ("craftsman", "restamp"): 1, ("product", "restamp"): 1, ("product", "insert"): 1,
                   ("fact", "restamp"): 1, ("fact", "insert"): 1, ("fact", "reject"): 1}


def test_a_load_stopped_while_writing_facts_completes(spark, scratch, monkeypatch):
    src = sources(spark, [order_row(completed=D(2024, 6, 3), status="done"), order_row(src_id=99)])
    want, _ = run_load(spark, scratch, src, base_star(spark), name="whole")
    stop_while_writing(monkeypatch, "f_order")
    with pytest.raises(RuntimeError, match="stopped"):
        run_load(spark, scratch, src, base_star(spark), name="killed")
    monkeypatch.undo()
    got, res = run_load(spark, scratch, src, base_star(spark), name="killed")
    assert sorted(got["f_order"].collect()) == sorted(want["f_order"].collect())
    assert spark.read.parquet(res.quarantine).count() == 1


def test_a_written_merge_joins_only_facts_of_customers_in_the_batch(spark, scratch, monkeypatch):
    from craftmart.operators import merge
    columns = "order_id long, product_id long, craftsman_id long, customer_id long, order_created_date date, order_completion_date date, order_status string, load_dttm timestamp_ntz"
    day = D(2024, 6, 1)
    # Fact 3 already has the new stamp, and customer 9 has no order in the batch.
    fact = spark.createDataFrame([(1, 1, 1, 1, day, None, "created", T0), (2, 1, 1, 1, day, None, None, T0), (3, 2, 1, 2, day, None, "done", RUN),
                                  (4, 1, 1, 9, day, None, "created", T0)], columns)
    staged = spark.createDataFrame([(1, 1, 1, day, None, None), (2, 1, 1, day, None, "done"), (2, 1, 2, day, None, "created")],
                                   ", ".join(columns.split(", ")[1:-1]))
    joined, in_id_set = [], merge.in_id_set

    def seen(*args, **options):
        rows = in_id_set(*args, **options)
        joined.extend(r.order_id for r in rows.collect() if options.get("found", True))
        return rows

    monkeypatch.setattr(merge, "in_id_set", seen)
    for merge_facts, want in ((warehouse.merge_order_facts, [(1, "created", T0), (2, None, RUN), (3, "done", RUN), (4, "created", T0), (5, "done", RUN), (6, "created", RUN)]),
                              (warehouse.merge_order_facts_four_key, [(1, None, RUN), (2, None, RUN), (3, "created", RUN), (4, "created", T0), (5, "done", RUN)])):
        joined.clear()
        written = merge_facts(fact, staged, RUN, f"{scratch}/{merge_facts.__name__}.parquet")
        assert sorted(joined) == [1, 2, 3]
        assert [(r.order_id, r.order_status, r.load_dttm) for r in written.orderBy("order_id").collect()] == want
        assert sorted(map(str, written.collect())) == sorted(map(str, merge_facts(fact, staged, RUN).collect()))


def test_a_load_in_place_updates_the_fact_of_a_changed_order(spark, scratch):
    src = sources(spark, [order_row(completed=D(2024, 6, 5), status="done"), order_row(status="delivery"), order_row(created=D(2024, 6, 9))])
    for name, star, run in (("one", base_star(spark), RUN), ("two", None, RUN)):
        star = star or tables.read_star(spark, tables.Warehouse(f"{scratch}/one"))
        out = tables.Warehouse(f"{scratch}/{name}")
        rows = warehouse.load_batch(spark, src, star, out, run, in_place=True).fact(spark).orderBy("order_id").collect()
        assert [(r.order_id, r.order_completion_date, r.order_status, r.load_dttm) for r in rows] == [
            (1, D(2024, 6, 5), "done", RUN), (2, None, "created", RUN)]


def test_rejected_orders_load_once_their_customer_arrives(spark, scratch):
    late = ("Zoé \"Z\"", "Street 3", D(1982, 1, 1), "zoe@example.com")
    orders = [order_row(src_id=11), order_row(src_id=12), order_row(src_id=12)]
    _, first = run_load(spark, scratch, sources(spark, orders), base_star(spark))
    assert spark.read.parquet(first.quarantine).count() == 2
    customers = sources(spark, orders, [(10, *CUSTOMER), (11, *late)])["src_customers"]
    second = warehouse.retry_rejected_orders(spark, customers, first, tables.Warehouse(f"{scratch}/retry"), RUN2)
    assert sorted((r.order_id, r.customer_id, r.load_dttm) for r in second.fact(spark).collect()) == [(1, 1, T0), (2, 2, RUN2)]
    left = spark.read.parquet(second.quarantine)
    assert [r.customer_id for r in warehouse.quarantined_orders(left).collect()] == [12]


def test_near_matches_ignore_outer_spaces_and_ascii_case_of_the_email(spark):
    people = [("Anna", "anna@example.com"), (" Anna ", "ANNA@example.com"), ("anna", "anna@example.com"), ("An na", "anna@example.com"),
              ("\tAnna", "anna@example.com"), ("Zoé", "ÉVA@example.com"), ("Zoé", "éVA@example.com"), ("Anna", None)]
    src = spark.createDataFrame([(i, n, None, None, e) for i, (n, e) in enumerate(people * 2)], schemas.SRC_CUSTOMERS)
    dim = spark.createDataFrame([(1, "Anna", None, None, "anna@example.com", T0), (2, "Anna ", None, None, "Anna@example.com", T0),
                                 (3, "Zoé", None, None, "éva@example.com", T0)], schemas.D_CUSTOMER)
    got = sorted(tuple(r) for r in warehouse.near_match_customers(src, dim).collect())
    assert got == [(" Anna ", "ANNA@example.com", 1), (" Anna ", "ANNA@example.com", 2), ("Zoé", "éVA@example.com", 3)]


def test_old_values_restore_the_earlier_dimension(spark):
    star = base_star(spark)
    moved = sources(spark, [order_row(product=("Bowl", "Blue bowl", None, Decimal("10.00")))], [(10, "Anna", "Street 9", D(1980, 1, 1), "anna@example.com")])
    rows = [tuple(r) for e, t, src in (("customer", "d_customer", "src_customers"), ("product", "d_product", "src_craft_orders"))
            for r in warehouse.overwritten_values(e, star[t], warehouse.staged_dimension(e, moved[src]), RUN).collect()]
    assert rows == [("d_customer", 1, "customer_address", "Street 1", "Street 9", RUN), ("d_product", 1, "product_type", "ceramics", None, RUN)]
