"""Loading a source batch into the star.

Order of a load (one run time ``run_ts`` stamps everything):

1. stage both extracts without exact copies;
2. merge the three dimensions on their natural keys, rejecting NULL keys and
   keys whose batch rows disagree, and write them;
3. resolve each source order to warehouse ids through key maps written from the
   merged dimensions, rejecting orders whose customer, craftsman or product is rejected;
4. merge the distinct resolved orders into ``f_order`` on the six business
   columns, and write it, with the rejected source rows in a quarantine table.

Natural keys compare exactly: case and spaces count, and a NULL part never
matches.  New ids are dense (greatest id + rank of the natural key).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from craftmart import schemas
from craftmart.functions.columns import stamp_literal
from craftmart.operators import keys as ids
from craftmart.operators import merge, staging
from craftmart.operators.staging import key_has_null
from craftmart.sources import tables

ORDER_COLUMNS = [f.name for f in schemas.SRC_CRAFT_ORDERS.fields]

# Each dimension: (table, id column, natural key, overwritten attributes, source extract).
DIMENSIONS = {
    "customer": ("d_customer", "customer_id", schemas.CUSTOMER_KEY, schemas.CUSTOMER_ATTRS, "src_customers"),
    "craftsman": ("d_craftsman", "craftsman_id", schemas.CRAFTSMAN_KEY, schemas.CRAFTSMAN_ATTRS, "src_craft_orders"),
    "product": ("d_product", "product_id", schemas.PRODUCT_KEY, schemas.PRODUCT_ATTRS, "src_craft_orders"),
}


def staged_dimension(entity: str, source: DataFrame) -> DataFrame:
    """The natural keys of one dimension in a source extract (see :func:`staging.stage_keys`)."""
    _, _, key, attrs, _ = DIMENSIONS[entity]
    return staging.stage_keys(source, key, attrs)


def merge_dimension(entity: str, dim: DataFrame, staged: DataFrame, run_ts, location: str | None = None) -> DataFrame:
    """The next version of one dimension, from its staged keys.

    Known keys overwrite their attributes (NULLs included) and are re-stamped
    even when nothing changed; new keys are inserted with fresh ids; rejected
    keys are left out.  ``staged`` is used several times, so pass a written table.
    With ``location``, the result is written there (see :func:`merge.upsert`).
    """
    _, id_col, key, attrs, _ = DIMENSIONS[entity]
    return merge.upsert(dim, staged.where("reason is null"), key, attrs, id_col, stamp=stamp_literal(run_ts), order_by=key, location=location)


def new_customer_keys(dim: DataFrame, src_customers: DataFrame) -> DataFrame:
    """The customer keys a load would insert, with the ids they would get."""
    accepted = staged_dimension("customer", src_customers).where("reason is null")
    fresh = accepted.select(*schemas.CUSTOMER_KEY).join(dim.select(*schemas.CUSTOMER_KEY), schemas.CUSTOMER_KEY, "left_anti")
    ids = merge.assign_surrogate_keys(fresh, dim, "customer_id", schemas.CUSTOMER_KEY)
    return ids.select("customer_id", *schemas.CUSTOMER_KEY)


def conflicting_natural_keys(src_customers: DataFrame, src_orders: DataFrame) -> DataFrame:
    """Natural keys whose batch carries two or more distinct attribute rows."""
    parts = []
    for entity, source in (("customer", src_customers), ("craftsman", src_orders), ("product", src_orders)):
        key = DIMENSIONS[entity][2]
        parts.append(staged_dimension(entity, source).where("reason = 'conflict'").select(
            F.lit(entity).alias("entity"), F.col(key[0]).alias("key_name"), F.col(key[1]).alias("key_detail"),
            (F.col(key[2]) if len(key) > 2 else F.lit(None)).cast("decimal(15,2)").alias("key_price"), "n_variants"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def overwritten_values(entity: str, dim: DataFrame, staged: DataFrame, run_ts) -> DataFrame:
    """The values that :func:`merge_dimension` replaces by different ones, one row per dimension row and column.

    Putting ``old_value`` back restores the dimension's earlier rows, stamps aside.
    """
    table, id_col, key, attrs, _ = DIMENSIONS[entity]
    new = staged.where("reason is null").select(*key, *[F.col(c).alias(f"new_{c}") for c in attrs])
    changes = F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"new_{c}")), F.struct(
        F.lit(c).alias("column_name"), F.col(c).cast("string").alias("old_value"), F.col(f"new_{c}").cast("string").alias("new_value")))
        for c in attrs])
    return (dim.join(new, key).select(F.lit(table).alias("table_name"), F.col(id_col).alias("row_id"), F.explode(F.array_compact(changes)).alias("c"))
            .select("table_name", "row_id", "c.*", stamp_literal(run_ts).alias("changed_at")))


def near_match_customers(src_customers: DataFrame, dim: DataFrame) -> DataFrame:
    """New source customers whom the warehouse has under another spelling, with the warehouse ids.

    Spellings agree when only spaces at either end of name and e-mail, or the case of A to Z in the
    e-mail, differ.  Keys that equal a warehouse row exactly are not new.
    """
    key = schemas.CUSTOMER_KEY
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    spelling = [F.trim("customer_name").alias("_name"), F.translate(F.trim("customer_email"), upper, upper.lower()).alias("_email")]
    fresh = src_customers.select(*key).distinct().join(dim.select(*key), key, "left_anti")
    return (fresh.select(*key, *spelling).join(dim.select("customer_id", *spelling), ["_name", "_email"])
            .select(*key, "customer_id"))


# ---------------------------------------------------------------------------
# Resolving source orders


def join_source_customers(src_orders: DataFrame, src_customers: DataFrame) -> DataFrame:
    """Each distinct source order paired with each distinct source customer row of its id."""
    customers = src_customers.distinct()
    return src_orders.distinct().join(customers, "customer_id").select(
        *ORDER_COLUMNS, *[c for c in schemas.CUSTOMER_COLUMNS if c != "customer_id"])


def _min_id_by_key(dim: DataFrame, key: list[str], id_col: str) -> DataFrame:
    """Smallest id per natural key (NULL key parts never match, so they are left out)."""
    return dim.where(~key_has_null(key)).groupBy(*key).agg(F.min(id_col).alias(id_col))


def key_map(entity: str, dim: DataFrame | None, staged: DataFrame) -> DataFrame:
    """Each staged natural key without NULLs: ``*key, <id>, rejected``.

    The id is the smallest of the dimension's rows with that key (NULL for none, or without
    ``dim``).  Write the map before joining orders to it: then nothing stands between the shuffle
    and the join, and adaptive execution can split the orders of a popular maker or product.
    """
    _, id_col, key, _, _ = DIMENSIONS[entity]
    rows = staged.where(~key_has_null(key)).select(*key, F.col("reason").isNotNull().alias("rejected"))
    if dim is None:
        return rows.withColumn(id_col, F.lit(None).cast("long"))
    return rows.join(_min_id_by_key(dim, key, id_col), key, "left")


def resolve_order_keys(src_orders: DataFrame, src_customers: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Source orders with warehouse ids from the dimensions as they stand, without merging.

    Returns one row per source order row (copies included) that resolves on all
    three dimensions: the six business columns.  A source customer id whose rows
    name several people takes the smallest resolved customer id.
    """
    ids = {entity: tables.reliable_checkpoint(_min_id_by_key(dims[table], key, id_col))
           for entity, (table, id_col, key, _, _) in DIMENSIONS.items()}
    people = tables.reliable_checkpoint(
        src_customers.select(F.col("customer_id").alias("src_customer_id"), *schemas.CUSTOMER_KEY).distinct()
        .join(ids["customer"], schemas.CUSTOMER_KEY).groupBy("src_customer_id").agg(F.min("customer_id").alias("customer_id")))
    return (src_orders.withColumnRenamed("customer_id", "src_customer_id").join(people, "src_customer_id")
            .join(ids["craftsman"], schemas.CRAFTSMAN_KEY).join(ids["product"], schemas.PRODUCT_KEY)
            .select(*schemas.FACT_BUSINESS_KEY))


def resolved_order_counts(src_orders: DataFrame, src_customers: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Distinct resolved six-column combinations with the number of source rows behind each."""
    return (resolve_order_keys(src_orders, src_customers, dims)
            .groupBy(*schemas.FACT_BUSINESS_KEY).agg(F.count(F.lit(1)).alias("n_rows")))


def source_people(src_customers: DataFrame, customers: DataFrame) -> DataFrame:
    """Whom each source customer id names, by the customers' :func:`key_map`.

    Returns ``src_customer_id, customer_id, person, ambiguous_customer, customer_rejected``: the smallest
    warehouse id and key among the id's accepted rows, whether these name several people, and
    whether the id has no accepted row.
    """
    rows = src_customers.select(F.col("customer_id").alias("src_customer_id"), *schemas.CUSTOMER_KEY).distinct()
    accepted = ~F.coalesce("rejected", F.lit(True))
    return (rows.join(customers, schemas.CUSTOMER_KEY, "left").groupBy("src_customer_id").agg(
        F.min(F.when(accepted, F.col("customer_id"))).alias("customer_id"),
        F.min(F.when(accepted, F.struct(*schemas.CUSTOMER_KEY))).alias("person"),
        F.count_if(accepted).alias("_people"))
        .select("src_customer_id", "customer_id", "person", (F.col("_people") > 1).alias("ambiguous_customer"),
                (F.col("_people") == 0).alias("customer_rejected")))


ORDER_REASONS = ["unknown_customer", "customer_rejected", "ambiguous_customer", "null_key",
                 "craftsman_conflict", "product_conflict"]


def _judge(orders: DataFrame, keep: list[str], people: DataFrame, craftsmen: DataFrame, products: DataFrame) -> DataFrame:
    """The columns ``keep`` of each source order, its warehouse ids and a boolean column per rejection reason.

    Products come first: their keys are the longest, and once their ids are known no later join moves them.
    """
    o = orders.withColumn("null_key", key_has_null(schemas.CRAFTSMAN_KEY) | key_has_null(schemas.PRODUCT_KEY)).withColumnRenamed("customer_id", "src_customer_id")
    for entity, keys in (("product", products), ("craftsman", craftsmen)):
        o = o.join(keys.withColumnRenamed("rejected", f"_{entity}"), DIMENSIONS[entity][2], "left")
    o = o.join(people.withColumn("_known", F.lit(True)), "src_customer_id", "left")
    flag = lambda name: F.coalesce(name, F.lit(False))
    return o.select(
        *keep, "customer_id", "craftsman_id", "product_id",
        F.col("_known").isNull().alias("unknown_customer"), flag("customer_rejected").alias("customer_rejected"),
        flag("ambiguous_customer").alias("ambiguous_customer"), "null_key",
        flag("_craftsman").alias("craftsman_conflict"), flag("_product").alias("product_conflict"))


def judged_orders(src_orders: DataFrame, people: DataFrame, craftsmen: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct source orders with their warehouse ids and a boolean column per rejection reason.

    ``people`` is from :func:`source_people`, the other two are :func:`key_map` tables.
    """
    keep = ["src_customer_id", *[c for c in ORDER_COLUMNS if c != "customer_id"], "person"]
    return _judge(src_orders.distinct(), keep, people, craftsmen, products)


def any_reason(reasons: list[str] = ORDER_REASONS):
    return F.greatest(*[F.col(r) for r in reasons])


def judged_customers(src_customers: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct source customer rows with their rejection reason flags."""
    return src_customers.distinct().join(customers.select(*schemas.CUSTOMER_KEY, "rejected"), schemas.CUSTOMER_KEY, "left").select(
        *schemas.CUSTOMER_COLUMNS, key_has_null(schemas.CUSTOMER_KEY).alias("null_key"),
        F.coalesce("rejected", F.lit(False)).alias("conflict"))


def quarantine_rows(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Rejected source rows, once per reason: ``source, reason, row`` (the row as JSON).

    Takes the tables of :func:`judged_customers` and :func:`judged_orders`.
    """
    order_cols = [F.col("src_customer_id").alias("customer_id"), *[F.col(c) for c in ORDER_COLUMNS if c != "customer_id"]]
    parts = [rows.select(F.lit(source).alias("source"), F.explode(F.array_compact(F.array(*[F.when(F.col(r), F.lit(r)) for r in reasons]))).alias("reason"),
                         F.to_json(F.struct(*cols)).alias("row"))
             for source, rows, reasons, cols in (("customers", customers, ["null_key", "conflict"], schemas.CUSTOMER_COLUMNS),
                                                 ("orders", orders, ORDER_REASONS, order_cols))]
    return parts[0].unionByName(parts[1])


def quarantined_orders(quarantine: DataFrame) -> DataFrame:
    """The distinct source orders in a quarantine table, as they were delivered."""
    row = F.from_json("row", schemas.SRC_CRAFT_ORDERS)
    return quarantine.where("source = 'orders'").select("row").distinct().select(row.alias("o")).select("o.*")


def _unwritten_maps(sources: dict[str, DataFrame], star: dict[str, DataFrame] | None = None) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Staged keys and key maps of every dimension, computed on the way (for reports that write nothing)."""
    staged = {e: staged_dimension(e, sources[d[4]]) for e, d in DIMENSIONS.items()}
    return staged, {e: key_map(e, star[d[0]] if star else None, staged[e]) for e, d in DIMENSIONS.items()}


def rejected_source_rows(src_customers: DataFrame, src_orders: DataFrame) -> DataFrame:
    """Distinct source rows a load would not integrate, counted per extract and reason."""
    _, keys = _unwritten_maps({"src_customers": src_customers, "src_craft_orders": src_orders})
    orders = judged_orders(src_orders, source_people(src_customers, keys["customer"]), keys["craftsman"], keys["product"])
    return (quarantine_rows(judged_customers(src_customers, keys["customer"]), orders)
            .groupBy("source", "reason").agg(F.count(F.lit(1)).alias("n_rows")))


def staged_order_facts(judged: DataFrame, reasons: list[str] = ORDER_REASONS) -> DataFrame:
    """The distinct facts (six columns, NULL equal to NULL) of the orders that have none of ``reasons``."""
    ids = F.col("customer_id").isNotNull() & F.col("craftsman_id").isNotNull() & F.col("product_id").isNotNull()
    return judged.where(~any_reason(reasons) & ids).select(*schemas.FACT_BUSINESS_KEY).distinct()


def merge_order_facts(fact: DataFrame, staged: DataFrame, run_ts, location: str | None = None) -> DataFrame:
    """Merge distinct staged facts on all six business columns (NULL equal to NULL).

    Matches only get the new stamp; the rest are inserted with fresh order ids.
    A status change therefore adds a second fact beside the old one.
    With ``location``, the result is written there (see :func:`merge.upsert`).
    """
    return merge.upsert(fact, staged, schemas.FACT_BUSINESS_KEY, [],
                        "order_id", stamp=stamp_literal(run_ts), order_by=schemas.FACT_BUSINESS_KEY, null_safe=True, location=location, within="customer_id")


FOUR_KEY = ["product_id", "craftsman_id", "customer_id", "order_created_date"]


def merge_order_facts_four_key(fact: DataFrame, staged: DataFrame, run_ts, location: str | None = None) -> DataFrame:
    """Merge keyed on customer, craftsman, product and creation date, so that a
    status change updates the existing fact.  Among staged facts sharing a key,
    the greatest (completion date, status) wins, NULL lowest.  With ``location``,
    the result is written there (see :func:`merge.upsert`)."""
    winners = (staged.groupBy(*FOUR_KEY)
               .agg(F.max(F.struct("order_completion_date", "order_status")).alias("w"))
               .select(*FOUR_KEY, "w.order_completion_date", "w.order_status"))
    return merge.upsert(fact, winners, FOUR_KEY, ["order_completion_date", "order_status"], "order_id",
                        stamp=stamp_literal(run_ts), order_by=FOUR_KEY + ["order_completion_date", "order_status"],
                        null_safe=True, location=location, within="customer_id")


# ---------------------------------------------------------------------------
# Whole loads


@dataclass(frozen=True)
class LoadResult:
    star: tables.Warehouse
    rejected_keys: str
    quarantine: str

    def fact(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.star.path("f_order"))


def stage_and_merge(entity: str, source: DataFrame, dim: DataFrame, out: tables.Warehouse, run_ts) -> tuple[DataFrame, DataFrame]:
    """Write one dimension's staged keys, its next version and its key map; returns ``(staged, key map)``."""
    table = DIMENSIONS[entity][0]
    staged = tables.materialize(staged_dimension(entity, source), out.path(f"staged_{entity}"))
    merged = merge_dimension(entity, dim, staged, run_ts, out.path(table))
    return staged, tables.materialize(key_map(entity, merged, staged), out.path(f"keys_{entity}"))


def merge_and_judge(sources: dict[str, DataFrame], star: dict[str, DataFrame], out: tables.Warehouse, run_ts) -> tuple[DataFrame, DataFrame]:
    """Merge the three dimensions, then resolve every source order against them.

    Returns the ids and rejection reasons of each source order, and :func:`judged_customers`.  The three
    dimensions are independent, so they run concurrently.  The orders are written with a number, ``row``, so that
    the lookups move only keys and ids; :func:`rejected_orders` finds the whole rows again.
    """
    done = dict(zip(DIMENSIONS, tables.run_concurrently(
        [lambda e=e, d=d: stage_and_merge(e, sources[d[4]], star[d[0]], out, run_ts) for e, d in DIMENSIONS.items()])))
    rejected = [staged.where("reason is not null").select(F.lit(e).alias("entity"), "reason", F.to_json(F.struct(*DIMENSIONS[e][2])).alias("natural_key"))
                for e, (staged, _) in done.items()]
    keys = {e: found for e, (_, found) in done.items()}
    _, people = tables.materialize_all([(rejected[0].unionByName(rejected[1]).unionByName(rejected[2]), out.path("rejected_keys")),
                                        (source_people(sources["src_customers"], keys["customer"]), out.path("source_people"))])
    # Orders of a product lie side by side, so its long key shrinks in the table and in the shuffle that looks it up.
    orders = sources["src_craft_orders"].select("*", F.monotonically_increasing_id().alias("row")).sortWithinPartitions(*schemas.PRODUCT_KEY, *schemas.CRAFTSMAN_KEY)
    orders = tables.materialize(orders, out.path("source_orders"))
    judged = _judge(orders, ["row", "order_created_date", "order_completion_date", "order_status"], people, keys["craftsman"], keys["product"])
    return tables.materialize(judged, out.path("judged_orders")), judged_customers(sources["src_customers"], keys["customer"])


def rejected_orders(spark: SparkSession, judged: DataFrame, out: tables.Warehouse) -> DataFrame:
    """The distinct source orders that :func:`merge_and_judge` rejected, with their reasons."""
    # Written first, so that Spark knows its size.  Only rejected orders are then moved to meet their reasons.
    rejected = tables.materialize(judged.where(any_reason()).select("row", *ORDER_REASONS), out.path("rejected_orders"))
    orders = spark.read.parquet(out.path("source_orders")).withColumnRenamed("customer_id", "src_customer_id")
    return ids.in_id_set(orders, "row", ids.write_id_set(rejected, "row")).join(rejected, "row").drop("row").distinct()


def load_source(spark: SparkSession, source: tables.Warehouse, star: tables.Warehouse,
                out: tables.Warehouse, run_ts: dt.datetime, in_place: bool = False) -> LoadResult:
    """Integrate one source batch: dimensions first, then facts, all stamped ``run_ts``.

    Reads the extracts from ``source`` and the star from ``star`` with their
    declared schemas; writes the next star, the rejected keys and the
    quarantined source rows under ``out``, beside the load's intermediate
    tables.  Every step skips itself when its output already committed, so
    rerunning the same batch with the same run time completes a stopped load
    and otherwise changes nothing.

    A status change adds a fact beside the old one, unless ``in_place`` is set:
    then it updates the old one (see :func:`merge_order_facts_four_key`).
    """
    return load_batch(spark, tables.read_sources(spark, source), tables.read_star(spark, star), out, run_ts, in_place)


def load_batch(spark: SparkSession, sources: dict[str, DataFrame], current: dict[str, DataFrame],
               out: tables.Warehouse, run_ts: dt.datetime, in_place: bool = False) -> LoadResult:
    """:func:`load_source` over extracts and a star given as DataFrames."""
    result = LoadResult(out, out.path("rejected_keys"), out.path("quarantine"))
    if is_loaded(spark, out):
        return result
    orders, customers = merge_and_judge(sources, current, out, run_ts)
    staged = tables.materialize(staged_order_facts(orders), out.path("staged_facts"))
    merge_facts = merge_order_facts_four_key if in_place else merge_order_facts
    tables.run_concurrently([
        lambda: merge_facts(current["f_order"], staged, run_ts, out.path("f_order")),
        lambda: tables.materialize(quarantine_rows(customers, rejected_orders(spark, orders, out)), out.path("quarantine"))])
    return result


def is_loaded(spark: SparkSession, out: tables.Warehouse) -> bool:
    """Whether a load into ``out`` finished: its last two tables, facts and quarantine, are both committed."""
    return tables.is_complete(spark, out.path("f_order")) and tables.is_complete(spark, out.path("quarantine"))


def retry_rejected_orders(spark: SparkSession, customers: DataFrame, earlier: LoadResult, out: tables.Warehouse,
                          run_ts: dt.datetime) -> LoadResult:
    """Load the orders that an earlier load put into quarantine, with customers that have arrived since.

    Continues from the star that load left.  Orders that are rejected again are in the new quarantine with
    their new reasons; the others leave it.
    """
    # Written once, since every dimension is staged from them.
    orders = tables.materialize(quarantined_orders(spark.read.parquet(earlier.quarantine)), out.path("retried_orders"))
    return load_batch(spark, {"src_customers": customers, "src_craft_orders": orders}, tables.read_star(spark, earlier.star), out, run_ts)


def load_preview(sources: dict[str, DataFrame], star: dict[str, DataFrame]) -> DataFrame:
    """What a load would insert, update, re-stamp or reject, counted per entity; writes nothing."""
    staged, keys = _unwritten_maps(sources, star)
    parts = []
    for entity, (table, _, key, attrs, _) in DIMENSIONS.items():
        dim = star[table].select(*key, *[F.col(c).alias(f"_{c}") for c in attrs], F.lit(True).alias("_dim"))
        same = F.lit(True)
        for c in attrs:
            same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
        per_key = (staged[entity].where("reason is null").join(dim, key, "left")
                   .groupBy(*key).agg(F.first("_dim").alias("known"), F.min(same).alias("same")))
        actions = per_key.select(F.when(F.col("known").isNull(), "insert").when(F.col("same"), "restamp").otherwise("update").alias("action"))
        rejected = staged[entity].where("reason is not null").select(F.lit("reject").alias("action"))
        parts.append(actions.unionByName(rejected).withColumn("entity", F.lit(entity)))
    orders = judged_orders(sources["src_craft_orders"], source_people(sources["src_customers"], keys["customer"]), keys["craftsman"], keys["product"])
    out = _preview_facts(orders, star["f_order"]).withColumn("entity", F.lit("fact")).select("entity", "action", "n")
    for p in parts:
        out = out.unionByName(p.groupBy("entity", "action").agg(F.count(F.lit(1)).alias("n")))
    return out


def _preview_facts(orders: DataFrame, fact: DataFrame) -> DataFrame:
    """``action, n`` for some :func:`judged_orders`, whose ids come from the dimensions as they stand.

    Where an id is missing, the load would insert the customer, craftsman or product.  Its natural key then tells
    facts apart, and no earlier fact can be equal.  One grouping counts the rejected orders and compares the
    others with the earlier facts, so the orders are judged once and the facts shuffled once.
    """
    missing = {"_customer": F.when(F.col("customer_id").isNull(), F.col("person")),
               "_craftsman": F.when(F.col("craftsman_id").isNull(), F.struct(*schemas.CRAFTSMAN_KEY)),
               "_product": F.when(F.col("product_id").isNull(), F.struct(*schemas.PRODUCT_KEY))}
    columns = {**{c: F.col(c) for c in schemas.FACT_BUSINESS_KEY}, **missing}
    rejected = any_reason()
    new = orders.select(rejected.alias("_rejected"), *[F.when(~rejected, c).alias(name) for name, c in columns.items()], F.lit(1).alias("_new"), F.lit(0).alias("_seen"))
    seen = fact.select(F.lit(False).alias("_rejected"), *schemas.FACT_BUSINESS_KEY, *[F.lit(None).cast(new.schema[name].dataType).alias(name) for name in missing],
                       F.lit(0).alias("_new"), F.lit(1).alias("_seen"))
    facts = new.unionByName(seen).groupBy("_rejected", *columns).agg(F.sum("_new").alias("_new"), F.max("_seen").alias("_seen")).where("_new > 0")
    action = F.when(F.col("_rejected"), "reject").when(F.col("_seen") == 1, "restamp").otherwise("insert")
    return facts.groupBy(action.alias("action")).agg(F.sum(F.when(F.col("_rejected"), F.col("_new")).otherwise(1)).alias("n"))
