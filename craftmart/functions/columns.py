"""Scalar column expressions of the report and the loads.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status values the report's counters recognise, compared exactly.
KNOWN_STATUSES = ("created", "in progress", "delivery", "done")

# The mark used when nothing has been logged yet.
FLOOR_MARK = "1900-01-01 00:00:00"

# The platform keeps 10% of what customers spend.
PLATFORM_FEE_RATE = Decimal("0.1")


def completion_days(done: Column, created: Column) -> Column:
    """Days from creation to completion; NULL if either is NULL, negatives kept."""
    return F.datediff(done, created)


def report_period(created: Column) -> Column:
    """``yyyy-MM`` of the creation date, NULL for a NULL date."""
    return F.date_format(created, "yyyy-MM")


def platform_fee(total: Column, rate: Decimal = PLATFORM_FEE_RATE) -> Column:
    """The platform's share of ``total``, kept exact as a decimal."""
    return total * F.lit(rate)


def status_flag(status: Column, value: str) -> Column:
    """1 when ``status`` equals ``value`` exactly, else 0 (NULL gives 0)."""
    return F.when(status == value, 1).otherwise(0)


def default_stamp(col: Column, fallback: Column) -> Column:
    return F.coalesce(col, fallback)


def latest_stamp(*cols: Column) -> Column:
    """Row-wise greatest value, skipping NULLs."""
    return F.greatest(*cols)


def stamp_literal(ts: dt.datetime | str) -> Column:
    """One fixed load time for a whole run, as a time-zone-free timestamp."""
    text = ts.isoformat(sep=" ") if isinstance(ts, dt.datetime) else str(ts)
    return F.lit(text).cast("timestamp_ntz")


def after(stamp: Column, mark: Column) -> Column:
    """``stamp > mark`` where a NULL stamp is never after."""
    return F.coalesce(stamp > mark, F.lit(False))


def fits_decimal(value: Column, precision: int, scale: int) -> Column:
    """Whether ``value`` rounded half away from zero to ``scale`` fits ``DECIMAL(precision, scale)``."""
    limit = Decimal(10) ** (precision - scale)
    return value.isNull() | (F.abs(F.round(value, scale)) < F.lit(limit))


def checked_decimal(value: Column, precision: int, scale: int, name: str) -> Column:
    """Round once, half away from zero, and cast; a value too wide for the type is an error.

    The check runs in the JVM (``raise_error``), whatever the session's ANSI setting.
    """
    rounded = F.round(value, scale)
    return F.when(
        fits_decimal(value, precision, scale),
        rounded.cast(f"decimal({precision},{scale})"),
    ).otherwise(F.raise_error(F.lit(f"{name} does not fit DECIMAL({precision},{scale})")))
