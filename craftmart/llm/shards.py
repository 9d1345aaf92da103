"""Rendezvous sharding: a record's key and the shard weights decide where it goes.

Each shard draws a score from a hash of (key, shard number), stretched by the shard's weight, and the
highest score wins.  A shard's scores do not depend on the others, so adding a shard moves only the
records that the new one wins, about its share of the total weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from craftmart.llm import ordering


def rendezvous(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that wins ``key``; a null key is hashed like any other value."""
    def score(shard: int, weight: float) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.lit(float(weight)) / -F.log(draw)

    scores = F.array(*[score(i, w) for i, w in enumerate(weights)])
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def write_shards(docs: DataFrame, key: str, weights: Sequence[float], location: str) -> DataFrame:
    """Write ``docs`` to ``<location>/shard=N`` and return what was written: ``record, shard, slot``.

    ``record`` holds a row with all its columns, so their names never clash with the added ones.
    ``slot`` numbers the rows of a shard from 0 by ascending key.  A shard spans many files and tasks.
    """
    rows = docs.select(F.struct(*docs.columns).alias("record"), F.col(key).alias("_key"), rendezvous(F.col(key), weights).alias("shard"))
    ordering.with_places(rows, ["shard"], ["_key"]).drop("_key").write.partitionBy("shard").parquet(location)
    written = docs.sparkSession.read.schema(
        "record " + rows.schema["record"].dataType.simpleString() + ", _part int, _pos long, shard int").parquet(location)
    return ordering.number_placed(written, ["shard"], "slot")
