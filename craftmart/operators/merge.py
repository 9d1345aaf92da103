"""Merges that return a table's next state.

Parquet tables cannot be updated in place, so each merge is a join that
produces the complete next version of the target, to be written to a new
location.  Matching uses plain equality by default (a NULL key part never
matches, as in SQL ``MERGE``) or NULL-safe equality when asked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from craftmart.operators.keys import assign_surrogate_keys, in_id_set, write_id_set
from craftmart.sources import tables


def _match(left: str, right: str, key: Sequence[str], null_safe: bool) -> Column:
    """Join condition between two aliased sides on ``key``."""
    cond = None
    for k in key:
        lk, rk = F.col(f"{left}.{k}"), F.col(f"{right}.{k}")
        c = lk.eqNullSafe(rk) if null_safe else lk == rk
        cond = c if cond is None else cond & c
    return cond


def upsert(target: DataFrame, source: DataFrame, key: Sequence[str], update_cols: Sequence[str],
           id_col: str, stamp: Column | None = None, stamp_col: str = "load_dttm",
           order_by: Sequence[str] | None = None, null_safe: bool = False, location: str | None = None,
           within: str | None = None) -> DataFrame:
    """``MERGE``: matched target rows take ``update_cols`` from the source (NULLs too)
    and get ``stamp``; unmatched source rows are inserted with fresh ids; target
    rows without a match are kept as they are.

    ``source`` must hold at most one row per key.  Every target row sharing a
    matched key is updated.

    With ``location``, which needs a ``stamp``, the result is written there.  That joins the target once instead
    of twice: every matched key is then among the written rows with the new stamp.

    ``within`` names an id column of ``key`` that is never NULL in the source: target rows whose id the source
    does not have are not joined at all.
    """
    everything, others = target, None
    if within is not None:
        ids = write_id_set(source, within)
        target, others = in_id_set(target, within, ids), in_id_set(target, within, ids, found=False)
    src = source.select(*key, *update_cols).withColumn("_matched", F.lit(True))
    joined = target.alias("t").join(src.alias("s"), _match("t", "s", key, null_safe), "left")
    out_cols = []
    for name in target.columns:
        if name in update_cols:
            out_cols.append(F.when(F.col("s._matched"), F.col(f"s.{name}")).otherwise(F.col(f"t.{name}")).alias(name))
        elif stamp is not None and name == stamp_col:
            out_cols.append(F.when(F.col("s._matched"), stamp).otherwise(F.col(f"t.{name}")).alias(name))
        else:
            out_cols.append(F.col(f"t.{name}").alias(name))
    updated = joined.select(*out_cols)
    updated = updated if others is None else updated.unionByName(others)

    def inserted(known: DataFrame) -> DataFrame:
        """The source rows whose key is not in ``known``, with fresh ids."""
        fresh = (source.select(*key, *update_cols).alias("n").join(known.alias("m"), _match("n", "m", key, null_safe), "left_anti")
                 .select(*[F.col(f"n.{c}").alias(c) for c in [*key, *update_cols]]))
        if stamp is not None:
            fresh = fresh.withColumn(stamp_col, stamp)
        return assign_surrogate_keys(fresh, everything, id_col, order_by or list(key)).select(*target.columns)

    if location is not None:
        return tables.materialize_with_more(updated, lambda written: inserted(written.where(F.col(stamp_col) == stamp).select(*key)), location)
    # Keys that matched, taken from the same join: the target is never shuffled
    # just to find which source rows are new (the source side is usually small
    # enough for adaptive execution to broadcast).
    return updated.unionByName(inserted(joined.where(F.col("s._matched")).select(*[F.col(f"s.{k}").alias(k) for k in key]).distinct()))


def update_from(target: DataFrame, source: DataFrame, key: Sequence[str], cols: Sequence[str], within: str | None = None) -> DataFrame:
    """``UPDATE ... FROM``: matched rows take ``cols`` from the source; nothing is inserted.

    ``source`` must hold at most one row per key (NULL-safe match).  ``within`` is that of :func:`upsert`.
    """
    if within is not None:
        ids = write_id_set(source, within)
        return update_from(in_id_set(target, within, ids), source, key, cols).unionByName(in_id_set(target, within, ids, found=False))
    s = source.select(*key, *cols).withColumn("_matched", F.lit(True)).alias("s")
    joined = target.alias("t").join(s, _match("t", "s", key, True), "left")
    return joined.select(*[
        (F.when(F.col("s._matched"), F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")) if c in cols else F.col(f"t.{c}"))
        .alias(c) for c in target.columns])


def upsert_rows(target: DataFrame, changes: DataFrame, key: Sequence[str], id_col: str, within: str | None = None) -> DataFrame:
    """Idempotent upsert keeping ids: changed keys take the change's values,
    new keys are appended with ids ``max(id) + rank`` in key order.  ``within`` is that of :func:`upsert`."""
    cols = [c for c in target.columns if c != id_col and c not in key]
    updated = update_from(target, changes, key, cols, within)
    # The few new keys are found first, so that the changes need not be shuffled with all their columns.
    new = tables.materialize(changes.select(*key).join(target.select(*key), list(key), "left_anti").distinct(),
                             f"{tables.new_run_location(changes.sparkSession, 'new-keys')}/keys.parquet")
    fresh = changes.alias("c").join(new.alias("n"), _match("c", "n", key, True), "left_semi")
    inserted = assign_surrogate_keys(fresh, target, id_col, list(key))
    return updated.unionByName(inserted.select(*target.columns))


def append_with_ids(target: DataFrame, rows: DataFrame, key: Sequence[str], id_col: str) -> DataFrame:
    """``INSERT``: append ``rows`` with ids ``max(id) + rank`` in key order."""
    inserted = assign_surrogate_keys(rows, target, id_col, list(key))
    return target.unionByName(inserted.select(*target.columns))
