"""Monthly spend kept current while order facts arrive as a stream.

Facts are read with ``readStream`` from a folder of Parquet files and joined
to the dimensions as static lookups (stream-static joins, no state).  The
aggregation per customer and month is Spark's stateful streaming aggregate:
its state lives in the checkpoint folder, so a restart resumes from the last
committed offsets without loss or double counting.  No watermark is set on
purpose: a late fact for a long-closed month must still update that month,
and the state is bounded by the number of customer-months.

Each micro-batch emits the groups it changed (``update`` mode).  The sink
appends them to a table partitioned by epoch; a replayed epoch writes the
same rows again, and each group's row from the newest epoch counts, so
the result stays exact.  After each run the current result is written as a
table: the last one, brought up to date by the epochs since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from craftmart import schemas
from craftmart.functions import columns as C
from craftmart.sources import tables

KEY = ["customer_id", "report_period"]
RESULT = T.StructType([f for f in schemas.REPORT.fields if f.name in (*KEY, "customer_money", "platform_money", "count_order")])


def spend_updates(facts: DataFrame, star: dict[str, DataFrame]) -> DataFrame:
    """Streaming aggregate of spend and order count per customer and month."""
    products = star["d_product"].select("product_id", "product_price")
    lines = (facts.join(products, "product_id")
             .join(star["d_craftsman"].select("craftsman_id"), "craftsman_id")
             .join(star["d_customer"].select("customer_id"), "customer_id")
             .withColumn("report_period", C.report_period(F.col("order_created_date"))))
    return lines.groupBy(*KEY).agg(F.sum("product_price").alias("money"), F.count(F.lit(1)).alias("count_order"))


def current_spend(updates: DataFrame) -> DataFrame:
    """The running result: each group's values from the newest epoch that changed it."""
    latest = updates.groupBy(*KEY).agg(F.max_by(F.struct("money", "count_order"), "epoch").alias("v"))
    return latest.select(
        *KEY,
        C.checked_decimal(F.col("v.money"), 15, 2, "customer_money").alias("customer_money"),
        C.checked_decimal(C.platform_fee(F.col("v.money")), 10, 2, "platform_money").alias("platform_money"),
        F.col("v.count_order").alias("count_order"))


def write_result(spark: SparkSession, out: tables.Warehouse) -> DataFrame:
    """Write the result as of the newest epoch to ``<out>/monthly_spend/epoch-<n>.parquet``, and return it."""
    result = lambda epoch: f"{out.root}/monthly_spend/epoch-{epoch}.parquet"
    epochs = sorted(int(name.removeprefix("epoch=")) for name in tables.list_children(spark, out.path("spend_updates")) if name.startswith("epoch="))
    if not epochs:
        return tables.materialize(tables.empty_table(spark, RESULT), result("none"))
    updates = spark.read.parquet(out.path("spend_updates"))
    written = [e for e in epochs[:-1] if tables.is_complete(spark, result(e))]
    if written:
        before = spark.read.parquet(result(written[-1])).select(
            *KEY, F.col("customer_money").alias("money"), "count_order", F.lit(written[-1]).cast("long").alias("epoch"))
        updates = updates.where(F.col("epoch") > written[-1]).select(*KEY, "money", "count_order", F.col("epoch").cast("long")).unionByName(before)
    return tables.materialize(current_spend(updates), result(epochs[-1]))


def run_monthly_spend(spark: SparkSession, facts_location: str, star_wh: tables.Warehouse, out: tables.Warehouse,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every fact file available now, then return the running result.

    ``out`` holds the stream's checkpoint, its updates and its results; calling again
    with the same ``out`` resumes where the last run stopped.
    """
    star = {name: tables.scan_table(spark, star_wh.path(name), schemas.STAR_SCHEMAS[name])
            for name in ("d_customer", "d_craftsman", "d_product")}
    limit = {} if max_files_per_trigger is None else {"maxFilesPerTrigger": max_files_per_trigger}
    facts = spark.readStream.schema(schemas.F_ORDER).options(**limit).parquet(facts_location)
    updates_location = out.path("spend_updates")

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        batch.withColumn("epoch", F.lit(epoch_id).cast("long")).write.mode("append") \
            .partitionBy("epoch").parquet(updates_location)

    query = (spend_updates(facts, star).writeStream.outputMode("update")
             .option("checkpointLocation", f"{out.root}/checkpoint")
             .foreachBatch(write_epoch).trigger(availableNow=True).start())
    query.awaitTermination()
    return write_result(spark, out)
