"""Data-quality audits of the star: what silently vanishes from or inflates the report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from craftmart import schemas
from craftmart.functions import columns as C
from craftmart.plans import incremental


def orphan_orders(star: dict[str, DataFrame]) -> DataFrame:
    """Facts whose customer, craftsman or product id has no dimension row."""
    fact = star["f_order"].select("order_id", "customer_id", "craftsman_id", "product_id")
    for table, id_col in (("d_customer", "customer_id"), ("d_craftsman", "craftsman_id"), ("d_product", "product_id")):
        fact = fact.join(star[table].select(id_col).distinct().withColumn(f"_has_{id_col}", F.lit(True)), id_col, "left")
    out = fact.select(
        "order_id",
        F.col("_has_customer_id").isNull().alias("missing_customer"),
        F.col("_has_craftsman_id").isNull().alias("missing_craftsman"),
        F.col("_has_product_id").isNull().alias("missing_product"))
    return out.where(F.col("missing_customer") | F.col("missing_craftsman") | F.col("missing_product"))


def duplicate_order_facts(fact: DataFrame) -> DataFrame:
    """Groups of facts repeating one order's six business columns (NULL equal to NULL)."""
    return (fact.groupBy(*schemas.FACT_BUSINESS_KEY)
            .agg(F.count(F.lit(1)).alias("n_facts"), F.min("order_id").alias("min_order_id"),
                 F.max("order_id").alias("max_order_id"))
            .where(F.col("n_facts") > 1))


def dimension_key_duplicates(star: dict[str, DataFrame]) -> DataFrame:
    """Natural keys held by several dimension rows, with the rows' ids in ascending order.

    ``ids`` collects one group's ids; a group is one natural key, bounded by the
    number of times a load re-inserted that key.
    """
    parts = []
    for entity, table, id_col, key in (("customer", "d_customer", "customer_id", schemas.CUSTOMER_KEY),
                                       ("craftsman", "d_craftsman", "craftsman_id", schemas.CRAFTSMAN_KEY),
                                       ("product", "d_product", "product_id", schemas.PRODUCT_KEY)):
        groups = (star[table].groupBy(*key)
                  .agg(F.count(F.lit(1)).alias("n_rows"), F.sort_array(F.collect_list(id_col)).alias("ids"))
                  .where(F.col("n_rows") > 1))
        parts.append(groups.select(
            F.lit(entity).alias("entity"), F.col(key[0]).alias("key_name"), F.col(key[1]).alias("key_detail"),
            (F.col(key[2]) if len(key) > 2 else F.lit(None)).cast("decimal(15,2)").alias("key_price"),
            "n_rows", "ids"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def status_profile(fact: DataFrame) -> DataFrame:
    """Each distinct status with its fact count and whether the report's counters know it."""
    return fact.groupBy("order_status").agg(F.count(F.lit(1)).alias("n_facts")).select(
        "order_status", "n_facts",
        F.when(F.col("order_status").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.col("order_status").isin(*C.KNOWN_STATUSES)).alias("recognised"))


def reopened_periods(star: dict[str, DataFrame], mark: dt.datetime) -> DataFrame:
    """Per month: delta lines, their customers and how many carry a new fact stamp."""
    delta = incremental.delta_lines(star, mark)
    return delta.groupBy("report_period").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("customer_id").alias("n_customers"),
        F.count_if(C.after(F.col("order_load_dttm"), C.stamp_literal(mark))).alias("n_new_facts"))
