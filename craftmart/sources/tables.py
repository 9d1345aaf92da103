"""Table locations, scans and sinks.

A *warehouse root* is a folder holding one Parquet table per name, at
``<root>/<name>.parquet``.  Jobs never overwrite what they read: every output
goes to a location the caller names, and each write refuses an existing
target unless the step already finished there (see :func:`is_complete`) or
was stopped while writing it, so a rerun after a crash picks up where it stopped.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from craftmart import schemas


@dataclass(frozen=True)
class Warehouse:
    """A folder of Parquet tables, one per name."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def sub(self, name: str) -> "Warehouse":
        """A nested warehouse folder, for one step's outputs."""
        return Warehouse(f"{self.root.rstrip('/')}/{name}")


def scan_table(spark: SparkSession, location: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table, with a declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(location)


def read_star(spark: SparkSession, wh: Warehouse) -> dict[str, DataFrame]:
    """The three dimensions and the fact table, with their declared schemas."""
    return {name: scan_table(spark, wh.path(name), schema) for name, schema in schemas.STAR_SCHEMAS.items()}


def read_sources(spark: SparkSession, wh: Warehouse) -> dict[str, DataFrame]:
    """Both source extracts, with their declared schemas."""
    return {name: scan_table(spark, wh.path(name), schema) for name, schema in schemas.SOURCE_SCHEMAS.items()}


def read_log(spark: SparkSession, location: str) -> DataFrame:
    """The load log; marks may be stored as dates or as timestamps."""
    return read_log_frame(spark.read.parquet(location))


def read_log_frame(log: DataFrame) -> DataFrame:
    """A load log with its marks as timestamps."""
    return log.select(F.col("id").cast("int").alias("id"), F.col("load_dttm").cast("timestamp_ntz").alias("load_dttm"))


def _hadoop_path(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_complete(spark: SparkSession, location: str) -> bool:
    """True when a Spark write to ``location`` committed (its ``_SUCCESS`` marker exists)."""
    path, fs = _hadoop_path(spark, f"{location.rstrip('/')}/_SUCCESS")
    return bool(fs.exists(path))


def exists(spark: SparkSession, location: str) -> bool:
    path, fs = _hadoop_path(spark, location)
    return bool(fs.exists(path))


def list_children(spark: SparkSession, location: str) -> list[str]:
    """Names of the entries directly under ``location`` (empty if it does not exist)."""
    path, fs = _hadoop_path(spark, location)
    if not fs.exists(path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(path)]


def _beside(location: str, suffix: str) -> str:
    """A name next to ``location`` that table scans skip."""
    folder, name = location.rstrip("/").rsplit("/", 1)
    return f"{folder}/_{name}.{suffix}"


def materialize(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` as a new table at ``location`` and return the table as written.

    A location that already holds a committed table is kept as it is, so a
    step that finished before a crash is not redone.  While a table is being
    written, a marker file beside it says so.  An unfinished table with that
    marker was left by a stopped job: it is moved aside, not deleted, and
    written anew.  A location holding anything else is an error.
    """
    return _write_new(df.sparkSession, location, lambda: df.write.mode("errorifexists").parquet(location))


def materialize_with_more(df: DataFrame, more: Callable[[DataFrame], DataFrame], location: str) -> DataFrame:
    """:func:`materialize` ``df`` followed by the rows that ``more`` finds from ``df`` as written.

    The table counts as committed only when both are in it.
    """
    def write() -> None:
        df.write.mode("errorifexists").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(location)
        more(df.sparkSession.read.schema(df.schema).parquet(location)).write.mode("append").parquet(location)
    return _write_new(df.sparkSession, location, write)


def _write_new(spark: SparkSession, location: str, write: Callable[[], None]) -> DataFrame:
    if is_complete(spark, location):
        return spark.read.parquet(location)
    marker, fs = _hadoop_path(spark, _beside(location, "started"))
    stopped = bool(fs.exists(marker))
    if stopped and exists(spark, location):
        aside, _ = _hadoop_path(spark, _beside(location, f"unfinished-{uuid.uuid4().hex}"))
        if not fs.rename(_hadoop_path(spark, location)[0], aside):
            raise OSError(f"cannot move the unfinished table at {location} aside")
    elif not exists(spark, location):
        fs.create(marker, True).close()
    write()
    if not stopped:
        fs.delete(marker, False)
    return spark.read.parquet(location)


def run_concurrently(steps: Sequence[Callable[[], object]]) -> list:
    """Run independent steps at once, each submitting its own Spark jobs.

    Spark schedules jobs from several threads side by side, so small
    independent jobs share the executors instead of queueing.  Results come
    back in order; the first failure is raised.
    """
    if len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def materialize_all(pairs: Sequence[tuple[DataFrame, str]]) -> list[DataFrame]:
    """:func:`materialize` several independent tables concurrently."""
    return run_concurrently([lambda df=df, loc=loc: materialize(df, loc) for df, loc in pairs])


def append_rows(df: DataFrame, location: str, rename: dict[str, str] | None = None) -> None:
    """``INSERT ... SELECT``: add rows to an append-only table, renaming columns first."""
    for old, new in (rename or {}).items():
        df = df.withColumnRenamed(old, new)
    df.write.mode("append").parquet(location)


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their outputs")
    return root.rstrip("/")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` eagerly into the shared checkpoint folder and cut its lineage.

    The context's checkpoint folder is taken from the session's
    ``spark.checkpoint.dir`` when the context has none yet, so a setting made
    after start-up still applies.  Reliable checkpoints survive lost executors.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(scratch_root(df.sparkSession))
    return df.checkpoint(eager=True)


def new_run_location(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder under the shared scratch root for one run's outputs."""
    return f"{scratch_root(spark)}/craftmart/{label}-{uuid.uuid4().hex}"


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def init_mart(spark: SparkSession, location: str) -> Warehouse:
    """Create an empty, typed mart and load log under ``location``."""
    wh = Warehouse(location)
    materialize(empty_table(spark, schemas.MART), wh.path("customer_report_datamart"))
    materialize(empty_table(spark, schemas.LOAD_LOG_PRECISE), wh.path("load_log"))
    return wh


def audit_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its name and row count, duplicates and NULL rows included.

    The counts run as one union of global aggregates, so Spark computes them
    in a single job.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
