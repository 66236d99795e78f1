"""Engagement reports over the interaction log.

Every report is a lazy DataFrame over ``interactions`` (and, for *typed* reports,
``interaction_types``).  Conventions shared by all of them:

* users are distinct non-null ``email`` values compared as exact text (``''`` is a user);
* ratios are rounded half up to 2 places and are null on a zero divisor
  (:func:`crmlake.functions.expressions.ratio`);
* a *typed* report inner-joins the small type dimension, dropping unknown types;
* time windows count back from midnight of ``as_of`` with no upper bound, so
  events stamped after ``as_of`` still count.

Per-user reports aggregate by email with partial (map-side) aggregation, so a single
address holding a large share of the log collapses to one row per task before the
shuffle.  Top-k outputs use ``orderBy().limit()``, planned as a bounded take.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmlake.functions.expressions import midnight, percent, ratio, small_side, ts_lit

# Segment bands for user_segmentation: (label, lowest event count), highest band first.
SEGMENT_BANDS = (
    ("Power Users (20+)", 20),
    ("Active Users (10-19)", 10),
    ("Regular Users (5-9)", 5),
    ("Casual Users (2-4)", 2),
    ("One-time Users (1)", 1),
)
TOP_USERS = 50
TOP_POSTS = 100
TOP_VELOCITY = 50
TOP_INACTIVE = 100
INACTIVE_AFTER_DAYS = 30
# The longest time that a report in RECENT_REPORTS looks back.
RECENT_DAYS = 30


def _day(c: str = "occurred_at") -> Column:
    return F.to_date(F.col(c))


def counted(interactions: DataFrame) -> DataFrame:
    """``interactions`` with ``events`` and ``last_at``: how many events a row stands for, and the last one's time."""
    if "events" in interactions.columns:
        return interactions
    return interactions.withColumns({"events": F.lit(1).cast("long"), "last_at": F.col("occurred_at")})


def hourly_events(interactions: DataFrame) -> DataFrame:
    """Events that share a type, email, status, post and hour as one row, which every report takes as its log.

    ``occurred_at`` is the first event's time.  All reports cut at midnight and look no closer than the hour.  Rows made
    from different parts of a log can simply be put together.  ``last_id`` is the highest event id.
    """
    at = F.col("occurred_at")
    return (counted(interactions)
            .groupBy("interaction_type_id", "email", "status", "post_url", _day().alias("_day"), F.hour(at).alias("_hour"))
            .agg(F.min(at).alias("occurred_at"), F.max("last_at").alias("last_at"), F.sum("events").alias("events"),
                 F.max("id").alias("last_id"))
            .drop("_day", "_hour"))


def recent_events(interactions: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The part of a log that the reports in :data:`RECENT_REPORTS` look at."""
    return interactions.where(F.col("occurred_at") >= ts_lit(midnight(as_of) - dt.timedelta(days=RECENT_DAYS)))


def _events(condition: Column | None = None) -> Column:
    """The number of events, or of those that meet ``condition``."""
    n = F.col("events") if condition is None else F.when(condition, F.col("events"))
    return F.coalesce(F.sum(n), F.lit(0))


def _distinct(c: Column | str) -> Column:
    """How many distinct non-null values a group has, for columns with few of them in any one group.

    They are gathered while grouping. ``count_distinct`` would first group by these values as well.
    """
    return F.size(F.collect_set(c)).cast("long")


def _span_days(first: Column, last: Column) -> Column:
    """Calendar days between the dates of two timestamps."""
    return F.datediff(F.to_date(last), F.to_date(first)).cast("int")


def _distinct_sorted_text(c: Column) -> Column:
    """Distinct non-null values sorted by binary order and joined by ``', '``; null if none.

    Used for type names (bounded by the type dimension) and statuses of one group.
    """
    values = F.array_sort(F.collect_set(c))
    return F.when(F.size(values) > 0, F.array_join(values, ", "))


def typed_interactions(interactions: DataFrame, interaction_types: DataFrame) -> DataFrame:
    """Events whose type id is in the type dimension, with ``type_name`` and ``type_description``.

    The dimension is broadcast after its size is checked.
    """
    types = interaction_types.select(
        F.col("id").alias("interaction_type_id"),
        F.col("name").alias("type_name"),
        F.col("description").alias("type_description"),
    )
    return counted(interactions).join(small_side(types), "interaction_type_id", "inner")


def per_user(interactions: DataFrame) -> DataFrame:
    """One row per non-null email: events, active days, first and last event, types used.

    Shared by segmentation, retention, velocity and inactivity reports.
    """
    return (
        counted(interactions).where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(
            _events().alias("n"),
            _distinct(_day()).alias("days"),
            F.min("occurred_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            _distinct("interaction_type_id").alias("types_used"),
        )
    )


def executive_summary(interactions: DataFrame) -> DataFrame:
    """One row: volumes, distinct users/types/posts, first and last event, span and averages."""
    agg = counted(interactions).agg(
        _events().alias("total_interactions"),
        F.count_distinct("email").alias("total_unique_users"),
        F.count_distinct("interaction_type_id").alias("total_interaction_types"),
        F.count_distinct("post_url").alias("total_unique_posts"),
        F.min("occurred_at").alias("first_interaction_date"),
        F.max("last_at").alias("last_interaction_date"),
    )
    span = _span_days(F.col("first_interaction_date"), F.col("last_interaction_date"))
    return agg.select(
        "total_interactions",
        "total_unique_users",
        "total_interaction_types",
        "total_unique_posts",
        ratio(F.col("total_interactions"), F.col("total_unique_users")).alias("avg_interactions_per_user"),
        "first_interaction_date",
        "last_interaction_date",
        span.alias("days_of_activity"),
        ratio(F.col("total_interactions"), span).alias("avg_daily_interactions"),
    )


def interaction_type_breakdown(interactions: DataFrame, interaction_types: DataFrame) -> DataFrame:
    """Per known type: volume, users, share of all typed events, events per user, first/last, days."""
    per_type = (
        typed_interactions(interactions, interaction_types)
        .groupBy("interaction_type_id", "type_name", "type_description")
        .agg(
            _events().alias("total_count"),
            F.count_distinct("email").alias("unique_users"),
            F.min("occurred_at").alias("first_occurrence"),
            F.max("last_at").alias("last_occurrence"),
            F.count_distinct(_day()).alias("active_days"),
        )
    )
    # The window runs over one row per type, never over detail rows.
    all_typed = F.sum("total_count").over(Window.partitionBy())
    return per_type.select(
        F.col("type_name").alias("interaction_type"),
        F.col("type_description").alias("description"),
        "total_count",
        "unique_users",
        percent(F.col("total_count"), all_typed).alias("percentage_of_total"),
        ratio(F.col("total_count"), F.col("unique_users")).alias("avg_per_user"),
        "first_occurrence",
        "last_occurrence",
        "active_days",
    ).orderBy(F.desc("total_count"), F.asc_nulls_first("interaction_type"))


def weekly_trends_dashboard(
    interactions: DataFrame, interaction_types: DataFrame, *, as_of: dt.datetime
) -> DataFrame:
    """Typed events per (type, raw status) in each of the last four 7-day bins and in total.

    Bins count back from midnight of ``as_of``; the current week has no upper bound.
    A null status is labelled ``'No Status'`` after grouping, so it can share a label
    with a literal ``'No Status'`` group.
    """
    d = midnight(as_of)
    cut = [ts_lit(d - dt.timedelta(days=7 * k)) for k in range(5)]
    ts = F.col("occurred_at")
    recent = typed_interactions(interactions, interaction_types).where(ts >= cut[4])
    return (
        recent.groupBy("type_name", "status")
        .agg(
            _events(ts >= cut[1]).alias("current_week"),
            _events((ts >= cut[2]) & (ts < cut[1])).alias("previous_week"),
            _events((ts >= cut[3]) & (ts < cut[2])).alias("two_weeks_ago"),
            _events((ts >= cut[4]) & (ts < cut[3])).alias("three_weeks_ago"),
            _events().alias("total_4_weeks"),
        )
        .select(
            F.col("type_name").alias("interaction_type"),
            F.coalesce(F.col("status"), F.lit("No Status")).alias("status"),
            "current_week", "previous_week", "two_weeks_ago", "three_weeks_ago", "total_4_weeks",
        )
        .orderBy(F.asc_nulls_first("interaction_type"), F.desc("total_4_weeks"),
                 F.asc_nulls_first("status"))
    )


def daily_trends_30d(interactions: DataFrame, *, as_of: dt.datetime) -> DataFrame:
    """Per calendar date since midnight of ``as_of`` minus 30 days: volume, users, types, posts."""
    since = ts_lit(midnight(as_of) - dt.timedelta(days=RECENT_DAYS))
    return (
        counted(interactions).where(F.col("occurred_at") >= since)
        .groupBy(_day().alias("activity_date"))
        .agg(
            _events().alias("total_interactions"),
            F.count_distinct("email").alias("unique_users"),
            F.count_distinct("interaction_type_id").alias("interaction_types_used"),
            F.count_distinct("post_url").alias("unique_posts_engaged"),
        )
        .select(
            "activity_date",
            F.date_format("activity_date", "EEEE").alias("day_of_week"),
            "total_interactions", "unique_users", "interaction_types_used", "unique_posts_engaged",
            ratio(F.col("total_interactions"), F.col("unique_users")).alias("avg_interactions_per_user"),
        )
        .orderBy(F.desc("activity_date"))
    )


def hourly_patterns(interactions: DataFrame) -> DataFrame:
    """Per hour of day: volume, users and the hour's share of all events."""
    per_hour = counted(interactions).groupBy(F.hour("occurred_at").alias("hour_of_day")).agg(
        _events().alias("total_interactions"),
        F.count_distinct("email").alias("unique_users"),
    )
    total = F.sum("total_interactions").over(Window.partitionBy())
    return per_hour.select(
        F.col("hour_of_day").cast("int").alias("hour_of_day"),
        "total_interactions",
        "unique_users",
        percent(F.col("total_interactions"), total).alias("percentage_of_total"),
    ).orderBy(F.desc("total_interactions"), F.asc_nulls_first("hour_of_day"))


def day_of_week_analysis(interactions: DataFrame) -> DataFrame:
    """Per weekday (Sunday = 1): volume, users, mean hour of day and types used."""
    return (
        counted(interactions).groupBy(
            F.date_format("occurred_at", "EEEE").alias("day_name"),
            F.dayofweek("occurred_at").alias("day_number"),
        )
        .agg(
            _events().alias("total_interactions"),
            F.count_distinct("email").alias("unique_users"),
            F.sum(F.hour("occurred_at") * F.col("events")).alias("hour_sum"),
            _events(F.col("occurred_at").isNotNull()).alias("hour_n"),
            F.count_distinct("interaction_type_id").alias("interaction_types_used"),
        )
        .select(
            "day_name",
            F.col("day_number").cast("int").alias("day_number"),
            "total_interactions",
            "unique_users",
            ratio(F.col("hour_sum"), F.col("hour_n")).alias("avg_hour_of_interaction"),
            "interaction_types_used",
        )
        .orderBy(F.asc_nulls_first("day_number"))
    )


def segment_of(n: Column, bands=SEGMENT_BANDS) -> Column:
    expr = None
    for label, low in bands:
        expr = F.when(n >= low, F.lit(label)) if expr is None else expr.when(n >= low, F.lit(label))
    return expr


def user_segmentation(interactions: DataFrame, bands=SEGMENT_BANDS, users: DataFrame | None = None) -> DataFrame:
    """Users banded by event count: size, share of users, volume, mean events and mean active days.

    ``users`` may pass a stored :func:`per_user` table instead of aggregating ``interactions``.
    """
    users = per_user(interactions) if users is None else users
    users = users.withColumn("user_segment", segment_of(F.col("n"), bands))
    order = F.lit(len(bands))
    for rank, (label, _) in reversed(list(enumerate(bands))):
        order = F.when(F.col("user_segment") == label, F.lit(rank)).otherwise(order)
    seg = users.groupBy("user_segment").agg(
        F.count(F.lit(1)).alias("users_in_segment"),
        F.sum("n").alias("total_interactions_from_segment"),
        F.sum("days").alias("days_sum"),
    )
    all_users = F.sum("users_in_segment").over(Window.partitionBy())
    return seg.select(
        "user_segment",
        "users_in_segment",
        percent(F.col("users_in_segment"), all_users).alias("percentage_of_users"),
        F.col("total_interactions_from_segment").cast("long").alias("total_interactions_from_segment"),
        ratio(F.col("total_interactions_from_segment"), F.col("users_in_segment"))
        .alias("avg_interactions_per_user"),
        ratio(F.col("days_sum"), F.col("users_in_segment")).alias("avg_days_active"),
    ).orderBy(order)


def top_users(interactions: DataFrame, interaction_types: DataFrame, limit: int = TOP_USERS) -> DataFrame:
    """The ``limit`` most active emails among typed events, ties by email ascending."""
    per_email = (
        typed_interactions(interactions, interaction_types)
        .where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(
            _events().alias("total_interactions"),
            _distinct("interaction_type_id").alias("interaction_types_used"),
            _distinct(_day()).alias("days_active"),
            F.min("occurred_at").alias("first_interaction"),
            F.max("last_at").alias("last_interaction"),
            _distinct_sorted_text(F.col("type_name")).alias("interaction_types"),
        )
    )
    return per_email.select(
        "email", "total_interactions", "interaction_types_used", "days_active",
        "first_interaction", "last_interaction",
        (_span_days(F.col("first_interaction"), F.col("last_interaction")) + 1)
        .cast("int").alias("engagement_span_days"),
        "interaction_types",
    ).orderBy(F.desc("total_interactions"), F.asc("email")).limit(limit)


def status_distribution(interactions: DataFrame, interaction_types: DataFrame) -> DataFrame:
    """Typed events per (type, raw status): count, users and share within the type."""
    groups = (
        typed_interactions(interactions, interaction_types)
        .groupBy("type_name", "status")
        .agg(_events().alias("count"), F.count_distinct("email").alias("unique_users"))
    )
    # Window over aggregated rows only (one per type and status).
    type_total = F.sum("count").over(Window.partitionBy("type_name"))
    return groups.select(
        F.col("type_name").alias("interaction_type"),
        F.coalesce(F.col("status"), F.lit("No Status")).alias("status"),
        "count",
        "unique_users",
        percent(F.col("count"), type_total).alias("pct_within_type"),
    ).orderBy(F.asc_nulls_first("interaction_type"), F.desc("count"), F.asc_nulls_first("status"))


def post_performance(interactions: DataFrame, interaction_types: DataFrame, limit: int = TOP_POSTS) -> DataFrame:
    """The ``limit`` posts with most typed events (``''`` is a post), ties by url ascending."""
    per_post = (
        typed_interactions(interactions, interaction_types)
        .where(F.col("post_url").isNotNull())
        .groupBy("post_url")
        .agg(
            _events().alias("total_interactions"),
            F.count_distinct("email").alias("unique_engagers"),
            _distinct("interaction_type_id").alias("interaction_types"),
            _distinct("status").alias("unique_statuses"),
            F.min("occurred_at").alias("first_interaction"),
            F.max("last_at").alias("last_interaction"),
            _distinct_sorted_text(F.col("type_name")).alias("interaction_types_list"),
        )
    )
    return per_post.select(
        "post_url", "total_interactions", "unique_engagers", "interaction_types", "unique_statuses",
        "first_interaction", "last_interaction",
        (_span_days(F.col("first_interaction"), F.col("last_interaction")) + 1)
        .cast("int").alias("engagement_span_days"),
        "interaction_types_list",
    ).orderBy(F.desc("total_interactions"), F.asc("post_url")).limit(limit)


def monthly_trends(interactions: DataFrame) -> DataFrame:
    """Per calendar month: volume, active users, types, posts, events per user, active days."""
    return (
        counted(interactions).groupBy(
            F.year("occurred_at").alias("year"),
            F.month("occurred_at").alias("month"),
            F.date_format("occurred_at", "yyyy-MM").alias("year_month"),
        )
        .agg(
            _events().alias("total_interactions"),
            F.count_distinct("email").alias("monthly_active_users"),
            F.count_distinct("interaction_type_id").alias("interaction_types_used"),
            F.count_distinct("post_url").alias("unique_posts"),
            F.count_distinct(_day()).alias("active_days_in_month"),
        )
        .select(
            F.col("year").cast("int").alias("year"),
            F.col("month").cast("int").alias("month"),
            "year_month", "total_interactions", "monthly_active_users", "interaction_types_used",
            "unique_posts",
            ratio(F.col("total_interactions"), F.col("monthly_active_users"))
            .alias("avg_interactions_per_user"),
            "active_days_in_month",
        )
        .orderBy(F.desc_nulls_last("year"), F.desc_nulls_last("month"))
    )


def retention_analysis(interactions: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """One row: users with email, one-time and returning users, repeat rate, events per user."""
    users = per_user(interactions) if users is None else users
    agg = users.agg(
        F.count(F.lit(1)).alias("total_users_with_email"),
        F.sum(F.when(F.col("n") == 1, 1).otherwise(0)).alias("one_time_users"),
        F.sum(F.when(F.col("n") > 1, 1).otherwise(0)).alias("returning_users"),
        F.sum("n").alias("n_sum"),
        F.max("n").alias("max_interactions_by_single_user"),
    )
    return agg.select(
        "total_users_with_email",
        F.col("one_time_users").cast("long").alias("one_time_users"),
        F.col("returning_users").cast("long").alias("returning_users"),
        percent(F.col("returning_users"), F.col("total_users_with_email")).alias("retention_rate_pct"),
        ratio(F.col("n_sum"), F.col("total_users_with_email")).alias("avg_interactions_per_user"),
        F.col("max_interactions_by_single_user").cast("long").alias("max_interactions_by_single_user"),
    )


def recent_activity_7d(
    interactions: DataFrame, interaction_types: DataFrame, *, as_of: dt.datetime
) -> DataFrame:
    """Typed events since midnight of ``as_of`` minus 7 days, per date and type, with statuses seen."""
    since = ts_lit(midnight(as_of) - dt.timedelta(days=7))
    return (
        typed_interactions(interactions, interaction_types)
        .where(F.col("occurred_at") >= since)
        .groupBy(_day().alias("activity_date"), F.col("type_name").alias("interaction_type"))
        .agg(
            _events().alias("interactions"),
            F.count_distinct("email").alias("unique_users"),
            _distinct_sorted_text(F.col("status")).alias("statuses_used"),
        )
        .orderBy(F.desc("activity_date"), F.desc("interactions"), F.asc_nulls_first("interaction_type"))
    )


def engagement_velocity(interactions: DataFrame, limit: int = TOP_VELOCITY,
                        users: DataFrame | None = None) -> DataFrame:
    """Emails with more than one event over more than one day, top ``limit`` by rounded events per day."""
    users = per_user(interactions) if users is None else users
    users = users.withColumn("span", _span_days(F.col("first_at"), F.col("last_at")))
    return (
        users.where((F.col("n") > 1) & (F.col("span") > 0))
        .select(
            "email",
            F.col("first_at").alias("first_interaction"),
            F.col("last_at").alias("last_interaction"),
            F.col("n").alias("total_interactions"),
            F.col("span").alias("days_between_first_last"),
            ratio(F.col("n"), F.col("span")).alias("interactions_per_day"),
        )
        .orderBy(F.desc("interactions_per_day"), F.asc("email"))
        .limit(limit)
    )


def inactive_users(
    interactions: DataFrame, *, as_of: dt.datetime, idle_days: int = INACTIVE_AFTER_DAYS,
    limit: int = TOP_INACTIVE, users: DataFrame | None = None,
) -> DataFrame:
    """Emails last seen more than ``idle_days`` calendar days before ``as_of``, longest idle first."""
    today = F.lit(as_of.date().isoformat()).cast("date")
    users = (per_user(interactions) if users is None else users).withColumn(
        "idle", F.datediff(today, F.to_date("last_at")).cast("int"))
    return (
        users.where(F.col("idle") > idle_days)
        .select(
            "email",
            F.col("last_at").alias("last_interaction"),
            F.col("idle").alias("days_since_last_interaction"),
            F.col("n").alias("total_historical_interactions"),
            F.col("types_used").alias("interaction_types_used"),
        )
        .orderBy(F.desc("days_since_last_interaction"), F.asc("email"))
        .limit(limit)
    )


# Report name -> builder(interactions, interaction_types, as_of, users); ``users`` is an optional
# stored per-user aggregate shared by the four per-user reports.  Used by the dashboard.
REPORTS = {
    "executive_summary": lambda i, t, a, u=None: executive_summary(i),
    "interaction_type_breakdown": lambda i, t, a, u=None: interaction_type_breakdown(i, t),
    "weekly_trends_dashboard": lambda i, t, a, u=None: weekly_trends_dashboard(i, t, as_of=a),
    "daily_trends_30d": lambda i, t, a, u=None: daily_trends_30d(i, as_of=a),
    "hourly_patterns": lambda i, t, a, u=None: hourly_patterns(i),
    "day_of_week_analysis": lambda i, t, a, u=None: day_of_week_analysis(i),
    "user_segmentation": lambda i, t, a, u=None: user_segmentation(i, users=u),
    "top_users": lambda i, t, a, u=None: top_users(i, t),
    "status_distribution": lambda i, t, a, u=None: status_distribution(i, t),
    "post_performance": lambda i, t, a, u=None: post_performance(i, t),
    "monthly_trends": lambda i, t, a, u=None: monthly_trends(i),
    "retention_analysis": lambda i, t, a, u=None: retention_analysis(i, users=u),
    "recent_activity_7d": lambda i, t, a, u=None: recent_activity_7d(i, t, as_of=a),
    "engagement_velocity": lambda i, t, a, u=None: engagement_velocity(i, users=u),
    "inactive_users": lambda i, t, a, u=None: inactive_users(i, as_of=a, users=u),
}

# Reports that look back RECENT_DAYS at most, so that a log of those days is enough for them.
RECENT_REPORTS = ("weekly_trends_dashboard", "daily_trends_30d", "recent_activity_7d")
