"""Run-time settings shared by the jobs.

Every clock read in the library goes through one ``as_of`` timestamp, so a run is
reproducible.  Jobs take it as a keyword argument; when it is omitted they read the
Spark conf ``spark.crmlake.asOf`` (``yyyy-MM-dd HH:mm:ss``) and fall back to
``DEFAULT_AS_OF``, the close of the standard reporting period.  Weekly pivots use
``spark.crmlake.rangeStart`` / ``spark.crmlake.rangeEnd`` the same way.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

# Close of the standard reporting period and the standard weekly-pivot range.
DEFAULT_AS_OF = dt.datetime(2025, 6, 28, 12, 0, 0)
DEFAULT_RANGE_START = dt.date(2025, 3, 5)
DEFAULT_RANGE_END = dt.date(2025, 5, 21)


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        return spark.conf.get(key, None)
    except Exception:
        return None


def as_of(spark: SparkSession, value: dt.datetime | None = None) -> dt.datetime:
    """The run's clock: the argument, else the session conf, else the default."""
    if value is not None:
        return value
    text = _conf(spark, "spark.crmlake.asOf")
    return dt.datetime.fromisoformat(text) if text else DEFAULT_AS_OF


def pivot_range(
    spark: SparkSession, start: dt.date | None = None, end: dt.date | None = None
) -> tuple[dt.date, dt.date]:
    """The pivot date range: the arguments, else the session conf, else the default."""
    s = _conf(spark, "spark.crmlake.rangeStart")
    e = _conf(spark, "spark.crmlake.rangeEnd")
    start = start or (dt.date.fromisoformat(s) if s else DEFAULT_RANGE_START)
    end = end or (dt.date.fromisoformat(e) if e else DEFAULT_RANGE_END)
    return start, end
