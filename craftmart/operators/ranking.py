"""Frequencies and favourites per group.

Favourites are picked with aggregates rather than windows where possible:
``min(struct(-count, value))`` and ``mode(value, deterministic=True)`` both
combine partially on the map side, so a group holding a large share of the
rows never has to sit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from craftmart.operators import keys


def frequency(df: DataFrame, by: Sequence[str], value: str, name: str = "n_orders") -> DataFrame:
    """Rows per group and value; a NULL value forms its own row with count 0 (``COUNT(value)``)."""
    return df.groupBy(*by, value).agg(F.count(value).alias(name))


def top_per_group(freq: DataFrame, by: Sequence[str], value: str, count: str = "n_orders") -> DataFrame:
    """The most frequent non-NULL value per group, ties to the lowest value.

    Groups whose values are all NULL get a NULL favourite with count 0.
    """
    best = F.min(F.when(F.col(value).isNotNull(), F.struct((-F.col(count)).alias("neg"), F.col(value).alias("v"))))
    return (freq.groupBy(*by).agg(best.alias("_best"))
            .select(*by, F.col("_best.v").alias(value),
                    F.coalesce(-F.col("_best.neg"), F.lit(0)).cast("bigint").alias(count)))


def rank_by_count(freq: DataFrame, by: Sequence[str], count: str, name: str) -> DataFrame:
    """``RANK()`` by descending count within each group: ties share a rank, the next one skips."""
    w = Window.partitionBy(*by).orderBy(F.desc(count))
    return freq.withColumn(name, F.rank().over(w))


def number_by_count(freq: DataFrame, by: Sequence[str], count: str, tiebreak: str, name: str) -> DataFrame:
    """The number of each row by descending count, then ascending ``tiebreak``: a strict order."""
    return keys.number_within(freq, by, [F.desc(count), F.asc(tiebreak)], name)
