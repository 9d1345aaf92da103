"""Staging copies of source extracts and the candidate rows pulled out of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stage_distinct(df: DataFrame, count_name: str = "n_copies") -> DataFrame:
    """One row per distinct source row (NULLs equal, strings exact) with its number of copies.

    Grouping on every column combines partially on the map side, so heavy
    duplication shrinks before the shuffle.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_name))


def extract_dimension(wide: DataFrame, cols: Sequence[str], count_name: str = "n_rows") -> DataFrame:
    """Distinct combinations of ``cols`` in a source extract, with how many rows carry each."""
    return wide.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name))


def key_has_null(key: Sequence[str]):
    cond = F.lit(False)
    for k in key:
        cond = cond | F.col(k).isNull()
    return cond


def stage_keys(source: DataFrame, key: Sequence[str], attrs: Sequence[str]) -> DataFrame:
    """One row per natural key of a source extract: ``*key, *attrs, n_variants, reason``.

    ``n_variants`` counts the distinct attribute rows of the key.  ``reason`` says
    why a merge must reject it: ``null_key`` when a part of it is NULL,
    ``conflict`` when it has several variants, otherwise NULL.  The attributes
    ride along in the same aggregation, so the extract is read once and a
    frequent key shrinks before the shuffle.
    """
    row = F.struct(*attrs)
    reason = F.when(key_has_null(key), "null_key").when(F.col("n_variants") > 1, "conflict")
    return (source.groupBy(*key).agg(F.min(row).alias("_row"), F.count_distinct(row).alias("n_variants"))
            .select(*key, "_row.*", "n_variants", reason.alias("reason")))
