"""Weekly pivots, returned in long form ``(group, week, n)``.

Counting happens on executors into one row per (group, week).  A wide table is one ``pivot``
away (see :func:`to_wide`).

Two week conventions appear:

* **sparse** pivots have a column only for weeks with data, labelled
  ``'S → E'``, with ``S = date - (DAYOFWEEK - 2)`` (Sunday = 1), which moves a Sunday
  into the following Monday's week; ``iso_weeks=True`` uses the ISO Monday instead;
* **dense** pivots have every week of the range, labelled ``'S_to_E'``.

End dates compare as midnight, so a timestamp later on the end day is out
(``iso_weeks=True`` keeps the whole end day).  Missing cells are 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmlake.functions.expressions import (
    calendar_weeks,
    date_lit,
    iso_week_start,
    monday_on_or_before,
    sunday_shifted_week_start,
    ts_lit,
    week_label,
)
from crmlake.operators.interactions import typed_interactions
from crmlake.operators.scorecards import (
    contacts_by_account_type,
    address_events,
    classified_accounts,
    phone_success,
)

PIVOT_CELL_LIMIT = 1000
SOCIAL_TYPE_ID = 2
# Status keywords of social events, in match order, and the label each gives.
SOCIAL_STATUS_LABELS = (("like", "Like"), ("comment", "Comment"), ("repost", "Share"))


def _range_filter(at: Column, start: dt.date, end: dt.date, iso_weeks: bool) -> Column:
    lower = ts_lit(dt.datetime(start.year, start.month, start.day))
    end_day = dt.datetime(end.year, end.month, end.day)
    if iso_weeks:
        return (at >= lower) & (at < ts_lit(end_day + dt.timedelta(days=1)))
    return (at >= lower) & (at <= ts_lit(end_day))


def _week_start(at: Column, iso_weeks: bool) -> Column:
    return iso_week_start(at) if iso_weeks else sunday_shifted_week_start(at)


def sparse_grid(cells: DataFrame, group_col: str, start: dt.date, end: dt.date) -> DataFrame:
    """Fill sparse ``(group, week_start, n)`` cells to every group times every week that has a cell.

    Each group gets all weeks of the date range; weeks without any cell then go.
    """
    first = monday_on_or_before(start)
    # A Sunday may count for the Monday after it.
    last = max(first, end + dt.timedelta(days=1))
    weeks = F.sequence(date_lit(first), date_lit(last), F.expr("interval 7 days"))
    per_group = cells.groupBy(group_col).agg(
        F.map_from_entries(F.collect_list(F.struct("week_start", "n"))).alias("_cells"))
    grid = per_group.select(group_col, "_cells", F.explode(weeks).alias("week_start")).select(
        group_col, "week_start", F.coalesce(F.col("_cells")[F.col("week_start")], F.lit(0)).alias("n"))
    in_week = F.sum("n").over(Window.partitionBy("week_start"))
    return grid.withColumn("_in_week", in_week).where("_in_week > 0").select(
        group_col, week_label(F.col("week_start")).alias("week"), "n")


def to_wide(long: DataFrame, group_cols: list[str], week_col: str = "week", value_col: str = "n") -> DataFrame:
    """Wide form of a long pivot: one column per week label, in label order."""
    labels = sorted(r[0] for r in long.select(week_col).distinct().collect())
    return long.groupBy(*group_cols).pivot(week_col, labels).agg(F.first(value_col))


def address_weekly_pivot(
    freetagged_objects: DataFrame, accountscf: DataFrame, contactscf: DataFrame,
    *, start: dt.date, end: dt.date, limit: int = PIVOT_CELL_LIMIT, iso_weeks: bool = False,
) -> DataFrame:
    """Sparse weekly counts of address-work events per stage.

    Only the first ``limit`` cells, ordered by stage then week, are kept; the grid
    is the stages with a kept cell times the weeks among kept cells.
    """
    events = address_events(freetagged_objects, accountscf, contactscf, require_tag_date=True)
    cells = (
        events.where(_range_filter(F.col("event_at"), start, end, iso_weeks))
        .groupBy("metric_type", _week_start(F.col("event_at"), iso_weeks).alias("week_start"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("metric_type", "week_start")
        .limit(limit)
    )
    return sparse_grid(cells, "metric_type", start, end)


def address_calendar_pivot(
    freetagged_objects: DataFrame, accountscf: DataFrame, contactscf: DataFrame,
    *, start: dt.date, end: dt.date, iso_weeks: bool = False,
) -> DataFrame:
    """Dense weekly counts of address-work events per stage from the Monday of ``start``.

    A week's cell counts events whose time minus its weekday offset is that week's
    Monday at 00:00:00 exactly, so a tag with a time of day is counted only in
    ``total`` (``iso_weeks=True`` truncates times instead).
    """
    first = monday_on_or_before(start)
    weeks = calendar_weeks(first, end, clip=True)
    events = address_events(freetagged_objects, accountscf, contactscf, require_tag_date=True)
    at = F.col("event_at")
    kept = events.where(_range_filter(at, first, end, iso_weeks))
    monday = F.date_sub(F.to_date(at), F.weekday(at))
    on_midnight = F.lit(True) if iso_weeks else (at == F.to_date(at).cast("timestamp_ntz"))
    counts = [F.count_if(on_midnight & (monday == date_lit(s))).alias(label) for s, _, label in weeks]
    grouped = kept.groupBy(F.col("metric_type").alias("module")).agg(*counts, F.count(F.lit(1)).alias("total"))
    return grouped.unpivot(["module", "total"], [label for _, _, label in weeks], "week", "n").select(
        "module", "week", "n", "total")


def email_verification_weekly_pivot(
    contactscf: DataFrame, *, start: dt.date, end: dt.date, iso_weeks: bool = False
) -> DataFrame:
    """Sparse weekly counts of contacts per exact email verdict by verdict date."""
    rows = contactscf.where(
        F.col("cf_907").isNotNull() & (F.col("cf_907") != "")
        & (F.col("cf_923") >= date_lit(start)) & (F.col("cf_923") <= date_lit(end))
    )
    cells = rows.groupBy(
        F.col("cf_907").alias("email_status"), _week_start(F.col("cf_923"), iso_weeks).alias("week_start")
    ).agg(F.count(F.lit(1)).alias("n"))
    return sparse_grid(cells, "email_status", start, end)


def classification_weekly_pivot(
    accounts: DataFrame, accountscf: DataFrame, *, start: dt.date, end: dt.date
) -> DataFrame:
    """Dense counts of classified accounts per type label in 7-day bins counted from ``start``."""
    if start > end:
        raise ValueError(f"start {start} is after end {end}")
    bins = calendar_weeks(start, end, clip=True)
    rows = classified_accounts(accounts, accountscf).where(
        (F.col("cf_925") >= date_lit(start)) & (F.col("cf_925") <= date_lit(end)))
    bin_no = F.floor(F.datediff(F.col("cf_925"), date_lit(start)) / 7)
    counts = [F.count_if(bin_no == k).alias(label) for k, (_, _, label) in enumerate(bins)]
    grouped = rows.groupBy(F.col("label").alias("account_type")).agg(*counts)
    return grouped.unpivot(["account_type"], [label for _, _, label in bins], "week", "n")


def phone_enrichment_weekly_pivot(
    phone_enrichment_logs: DataFrame, *, start: dt.date, end: dt.date, iso_weeks: bool = False
) -> DataFrame:
    """Sparse weekly counts of successful lookups per platform (null merged into ``'Unknown'``)."""
    rows = phone_enrichment_logs.where(phone_success() & _range_filter(F.col("Datetime"), start, end, iso_weeks))
    cells = rows.groupBy(
        F.coalesce(F.col("Platform"), F.lit("Unknown")).alias("platform"),
        _week_start(F.col("Datetime"), iso_weeks).alias("week_start"),
    ).agg(F.count(F.lit(1)).alias("n"))
    return sparse_grid(cells, "platform", start, end)


def normalized_status(type_id: Column, status: Column) -> Column:
    """Social statuses reduced to Like / Comment / Share; others raw; null as ``'No Status'``."""
    social = None
    for keyword, label in SOCIAL_STATUS_LABELS:
        cond = (type_id == SOCIAL_TYPE_ID) & status.ilike(f"%{keyword}%")
        social = F.when(cond, F.lit(label)) if social is None else social.when(cond, F.lit(label))
    return social.otherwise(F.coalesce(status, F.lit("No Status")))


def interaction_weekly_pivot(
    interactions: DataFrame, interaction_types: DataFrame, *, start: dt.date, end: dt.date,
    iso_weeks: bool = False,
) -> DataFrame:
    """Dense weekly typed-event counts per (type, normalized status) from the Monday of ``start``.

    A cell spans ``S 00:00:00`` to ``S + 6 days 00:00:00`` inclusive, so Sunday events
    after midnight are only in ``total_interactions`` (``iso_weeks=True`` counts whole days).
    """
    first = monday_on_or_before(start)
    weeks = calendar_weeks(first, end, clip=False)
    at = F.col("occurred_at")
    kept = typed_interactions(interactions, interaction_types).where(_range_filter(at, first, end, iso_weeks))
    counts = []
    for s, e, label in weeks:
        lo = ts_lit(dt.datetime(s.year, s.month, s.day))
        hi = dt.datetime(e.year, e.month, e.day)
        cond = (at >= lo) & ((at < ts_lit(hi + dt.timedelta(days=1))) if iso_weeks else (at <= ts_lit(hi)))
        counts.append(F.count_if(cond).alias(label))
    grouped = kept.groupBy(
        F.col("type_name").alias("interaction_type"),
        normalized_status(F.col("interaction_type_id"), F.col("status")).alias("status"),
    ).agg(*counts, F.count(F.lit(1)).alias("total_interactions"))
    return grouped.unpivot(
        ["interaction_type", "status", "total_interactions"], [label for _, _, label in weeks], "week", "n"
    ).select("interaction_type", "status", "week", "n", "total_interactions")


# Sections of the weekly enrichment report, in output order.
REPORT_SECTIONS = (
    "account_classification", "phone_enrichment", "email_verification",
    "address_enhancement", "contact_count_by_account_type",
)


def widened_range(start: dt.date, end: dt.date) -> tuple[dt.date, dt.date]:
    """The Monday on or before ``start`` and the Sunday on or after ``end``."""
    return monday_on_or_before(start), end + dt.timedelta(days=6 - end.weekday())


def weekly_enrichment_report(
    accounts: DataFrame, accountscf: DataFrame, contactdetails: DataFrame, contactscf: DataFrame,
    phone_enrichment_logs: DataFrame, freetagged_objects: DataFrame,
    *, start: dt.date, end: dt.date, limit: int = PIVOT_CELL_LIMIT,
) -> DataFrame:
    """Classification, phone, email and address pivots plus contacts per account type.

    The range is widened to whole Monday-to-Sunday weeks.  The result is the long
    form ``(section, group_label, week, n)`` of every non-zero cell; contact counts
    have a null week.  The widened range is recorded as ``requested_range``
    metadata on the ``week`` column (``{"start": ..., "end": ...}``).
    """
    lo, hi = widened_range(start, end)
    parts = [
        ("account_classification", classification_weekly_pivot(accounts, accountscf, start=lo, end=hi),
         "account_type"),
        ("phone_enrichment", phone_enrichment_weekly_pivot(phone_enrichment_logs, start=lo, end=hi),
         "platform"),
        ("email_verification", email_verification_weekly_pivot(contactscf, start=lo, end=hi), "email_status"),
        ("address_enhancement",
         address_weekly_pivot(freetagged_objects, accountscf, contactscf, start=lo, end=hi, limit=limit),
         "metric_type"),
    ]
    out = None
    for section, df, group in parts:
        part = df.where(F.col("n") != 0).select(
            F.lit(section).alias("section"), F.col(group).alias("group_label"),
            F.col("week"), F.col("n").cast("long").alias("n"))
        out = part if out is None else out.unionByName(part)
    contacts = contacts_by_account_type(contactdetails, accounts).where(F.col("contact_count") != 0).select(
        F.lit("contact_count_by_account_type").alias("section"), F.col("account_type").alias("group_label"),
        F.lit(None).cast("string").alias("week"), F.col("contact_count").alias("n"))
    out = out.unionByName(contacts)
    meta = {"requested_range": {"start": lo.isoformat(), "end": hi.isoformat()}}
    return out.select("section", "group_label", F.col("week").alias("week", metadata=meta), "n")
