"""Streaming jobs: a resumed stream equals the batch result, without double counting."""

import datetime as dt

import pytest

from craftmart import schemas
from craftmart.plans import report
from craftmart.sources import tables
from craftmart.streaming import spend
from tests.fixtures import ORDERS, T2, star_frames, write_star
from tests.util import rows_sorted


def _facts(rows):
    return [(o, p, k, c, cr, co, st, ts) for (o, c, p, k, cr, co, st, ts) in rows]


def test_resumed_stream_equals_batch_spend(spark, scratch):
    star = write_star(spark, f"{scratch}/star", {k: v for k, v in star_frames(spark, T2).items() if k != "f_order"})
    incoming = f"{scratch}/incoming"
    out = tables.Warehouse(f"{scratch}/stream")
    spark.createDataFrame(_facts(ORDERS[:5]), schemas.F_ORDER).write.mode("append").parquet(incoming)
    first = spend.run_monthly_spend(spark, incoming, star, out).collect()
    assert len(first) == 3
    # A fact for an already reported month and facts for two new months arrive later.
    spark.createDataFrame(_facts(ORDERS[5:]), schemas.F_ORDER).write.mode("append").parquet(incoming)
    resumed = spend.run_monthly_spend(spark, incoming, star, out)
    batch = report.customer_report(star_frames(spark, T2)).select(*resumed.columns)
    assert rows_sorted(resumed) == rows_sorted(batch)
    again = spend.run_monthly_spend(spark, incoming, star, out)
    assert rows_sorted(again) == rows_sorted(batch)
    written = [name for name in tables.list_children(spark, f"{out.root}/monthly_spend") if not name.startswith(("_", "."))]
    assert len(written) == 2 and any(rows_sorted(spark.read.parquet(f"{out.root}/monthly_spend/{name}")) == rows_sorted(batch) for name in written)
