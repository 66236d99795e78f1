"""Properties: exact rounding of ratios, and results that do not depend on partitioning."""

from __future__ import annotations

import datetime as dt
import decimal
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crmlake.functions.expressions import percent, ratio
from crmlake.operators import customer_status as CS
from crmlake.operators.cleaning import normalize_click_events
from crmlake.sources import feed as fd
from crmlake.sources.tables import CrmTables

TABLES = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
AS_OF = dt.datetime(2025, 6, 28, 12, 0, 0)


def _half_up(a: int, b: int):
    if b == 0:
        return None
    q = (decimal.Decimal(a) / decimal.Decimal(b)).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    return float(q)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(0, 10**6)), min_size=1, max_size=200))
def test_ratio_rounds_half_up_exactly(spark, pairs):
    df = spark.createDataFrame(pairs + [(201, 200), (1, 8), (5, 0)], "a bigint, b bigint")
    got = df.select("a", "b", ratio(F.col("a"), F.col("b")).alias("r"),
                    percent(F.col("a"), F.col("b")).alias("p")).collect()
    for row in got:
        assert row.r == _half_up(row.a, row.b)
        assert row.p == _half_up(100 * row.a, row.b)


def _status_changes(spark, partitions: int):
    t = CrmTables(spark, TABLES)
    items = fd.feed_items(fd.read_inbound_feed(spark, TABLES), "customer_status").repartition(partitions)
    live = (CS.live_contacts(t.crmentity, t.contactdetails, t.contactscf)
            .unionByName(CS.live_accounts(t.crmentity, t.accounts, t.accountscf))).repartition(partitions)
    changes = CS.status_changes(CS.status_messages(items), live, 10**6)
    return sorted(tuple(r) for r in changes.collect())


def test_status_changes_do_not_depend_on_partitioning(spark):
    assert _status_changes(spark, 1) == _status_changes(spark, 7)


def test_wide_pivot_keeps_every_cell(spark):
    from crmlake.operators.pivots import interaction_weekly_pivot, to_wide
    t = CrmTables(spark, TABLES)
    long = interaction_weekly_pivot(t.interactions, t.interaction_types, start=dt.date(2025, 3, 5),
                                    end=dt.date(2025, 5, 21))
    wide = to_wide(long.drop("total_interactions"), ["interaction_type", "status"])
    weeks = [c for c in wide.columns if c not in ("interaction_type", "status")]
    assert weeks == sorted(r.week for r in long.select("week").distinct().collect())
    sums = {(r.interaction_type, r.status): r.s for r in
            long.groupBy("interaction_type", "status").agg(F.sum("n").alias("s")).collect()}
    for row in wide.collect():
        assert sum(row[w] or 0 for w in weeks) == sums[(row.interaction_type, row.status)]
