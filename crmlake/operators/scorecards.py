"""Coverage and recency scorecards.

Each scorecard labels rows, then counts them with three cumulative lower bounds
(``last_24h``, ``last_7d``, ``last_30d``, inclusive, no upper bound) and a ``total``.
The cutoffs differ per scorecard and are passed in explicitly:

* address work counts back 1, 7 and 30 days from **midnight** of ``as_of``;
* email verdicts count back 24 hours, 7 days and one **calendar month** from ``as_of``;
* phone lookups and classifications count back 24 hours, 7 and 30 days from ``as_of``.

Date columns compare as midnight of their day.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmlake.functions.expressions import as_midnight, midnight, ts_lit

# Address-work events: tag id and tagger id that mean "address enhanced".
ENHANCED_TAG_ID = 12
ENHANCED_TAGGER_ID = 16
# Stage order of the address scorecard; other labels follow in name order.
STAGE_ORDER = ("Accounts_Started", "Contacts_Started", "Accounts_Enhanced", "Contacts_Enhanced")
SCORECARD_LIMIT = 100
CLASSIFICATION_NEVER = dt.date(1970, 1, 1)


def address_events(
    freetagged_objects: DataFrame, accountscf: DataFrame, contactscf: DataFrame,
    *, require_tag_date: bool = False,
) -> DataFrame:
    """Address-work events ``(metric_type, event_at)``: enhancement tags and work-started dates.

    Tags with the enhancement tag and tagger and a module are labelled
    ``<module>_Enhanced`` at ``tagged_on``; ``accountscf.cf_943`` and
    ``contactscf.cf_941`` give ``Accounts_Started`` and ``Contacts_Started`` at midnight.
    Repeated tag rows count each time.
    """
    tag_filter = (
        (F.col("tag_id") == ENHANCED_TAG_ID)
        & (F.col("tagger_id") == ENHANCED_TAGGER_ID)
        & F.col("module").isNotNull()
    )
    if require_tag_date:
        tag_filter = tag_filter & F.col("tagged_on").isNotNull()
    tags = freetagged_objects.where(tag_filter).select(
        F.concat(F.col("module"), F.lit("_Enhanced")).alias("metric_type"),
        F.col("tagged_on").alias("event_at"),
    )
    accounts = accountscf.where(F.col("cf_943").isNotNull()).select(
        F.lit("Accounts_Started").alias("metric_type"), as_midnight(F.col("cf_943")).alias("event_at"))
    contacts = contactscf.where(F.col("cf_941").isNotNull()).select(
        F.lit("Contacts_Started").alias("metric_type"), as_midnight(F.col("cf_941")).alias("event_at"))
    return tags.unionByName(accounts).unionByName(contacts)


def stage_rank(c: Column) -> Column:
    rank = F.lit(len(STAGE_ORDER))
    for i, stage in reversed(list(enumerate(STAGE_ORDER))):
        rank = F.when(c == stage, F.lit(i)).otherwise(rank)
    return rank


def recency_counts(at: Column, cutoffs: tuple[dt.datetime, dt.datetime, dt.datetime], ok: Column | None = None):
    """The four cumulative counts for one event-time column and three lower bounds."""
    ok = F.lit(True) if ok is None else ok
    c24, c7, c30 = (ts_lit(c) for c in cutoffs)
    return [
        F.count_if(ok & (at >= c24)).alias("last_24h"),
        F.count_if(ok & (at >= c7)).alias("last_7d"),
        F.count_if(ok & (at >= c30)).alias("last_30d"),
        F.count_if(ok).alias("total"),
    ]


def contacts_by_account_type(contactdetails: DataFrame, accounts: DataFrame) -> DataFrame:
    """Contacts per raw account type of their account; contacts without a matching account drop out.

    Contacts are counted per account id before the join, so an account holding many
    contacts reaches the join as one row.
    """
    per_account = (contactdetails.where(F.col("accountid").isNotNull())
                   .groupBy("accountid").agg(F.count(F.lit(1)).alias("n")))
    return (
        per_account.join(accounts.select("accountid", "account_type"), "accountid", "inner")
        .groupBy("account_type")
        .agg(F.sum("n").cast("long").alias("contact_count"))
        .orderBy(F.desc("contact_count"), F.asc_nulls_first("account_type"))
    )


def address_recency(
    freetagged_objects: DataFrame, accountscf: DataFrame, contactscf: DataFrame,
    *, as_of: dt.datetime, limit: int | None = None,
) -> DataFrame:
    """Address-work events per stage, counted back 1, 7 and 30 days from midnight of ``as_of``.

    Every stage has its row; a dashboard may ask for the first ``limit`` only.
    """
    m = midnight(as_of)
    cutoffs = (m - dt.timedelta(days=1), m - dt.timedelta(days=7), m - dt.timedelta(days=30))
    events = address_events(freetagged_objects, accountscf, contactscf)
    stages = (
        events.groupBy("metric_type")
        .agg(*recency_counts(F.col("event_at"), cutoffs)[:3], F.count(F.lit(1)).alias("total"))
        .select(F.col("metric_type").alias("module"), "last_24h", "last_7d", "last_30d", "total")
        .orderBy(stage_rank(F.col("module")), F.asc("module"))
    )
    return stages if limit is None else stages.limit(limit)


def email_verification_recency(
    contactscf: DataFrame, *, as_of: dt.datetime, limit: int = SCORECARD_LIMIT
) -> DataFrame:
    """Contacts per exact email verdict, by verdict date; null dates count in ``total`` only."""
    month_back = _minus_month(as_of)
    cutoffs = (as_of - dt.timedelta(hours=24), as_of - dt.timedelta(days=7), month_back)
    rows = contactscf.where(F.col("cf_907").isNotNull() & (F.col("cf_907") != ""))
    at = as_midnight(F.col("cf_923"))
    return (
        rows.groupBy(F.col("cf_907").alias("email_status"))
        .agg(*recency_counts(at, cutoffs)[:3], F.count(F.lit(1)).alias("total"))
        .orderBy(F.desc("total"), F.asc("email_status"))
        .limit(limit)
    )


def _minus_month(t: dt.datetime) -> dt.datetime:
    """The same wall time one calendar month earlier, clamped to the month's last day."""
    year, month = (t.year, t.month - 1) if t.month > 1 else (t.year - 1, 12)
    return t.replace(year=year, month=month, day=min(t.day, calendar.monthrange(year, month)[1]))


def phone_success(c: Column | None = None) -> Column:
    """A phone lookup succeeded when ``Phone`` is not null, ``''`` or ``'None'``."""
    c = F.col("Phone") if c is None else c
    return c.isNotNull() & ~c.isin("", "None")


def phone_enrichment_recency(
    phone_enrichment_logs: DataFrame, *, as_of: dt.datetime, limit: int = SCORECARD_LIMIT
) -> DataFrame:
    """Successful lookups per raw platform; platforms without a success appear with zeros.

    Groups are raw values (null its own group), labelled afterwards with null and
    ``''`` shown as ``'Unknown'``.
    """
    cutoffs = (as_of - dt.timedelta(hours=24), as_of - dt.timedelta(days=7), as_of - dt.timedelta(days=30))
    return (
        phone_enrichment_logs.groupBy("Platform")
        .agg(*recency_counts(F.col("Datetime"), cutoffs, phone_success()))
        .select(
            F.coalesce(F.nullif(F.col("Platform"), F.lit("")), F.lit("Unknown")).alias("platform"),
            F.col("Platform").alias("raw_platform"),
            "last_24h", "last_7d", "last_30d", "total",
        )
        .orderBy(F.desc("total"), F.asc_nulls_first("raw_platform"))
        .limit(limit)
        .drop("raw_platform")
    )


def account_type_label(c: Column | None = None) -> Column:
    """Account type with null or ``''`` shown as ``'Unclassified'``."""
    c = F.col("account_type") if c is None else c
    return F.coalesce(F.nullif(c, F.lit("")), F.lit("Unclassified"))


def classified_accounts(accounts: DataFrame, accountscf: DataFrame) -> DataFrame:
    """Accounts with a classification date after the 1970-01-01 'never' marker, labelled by type."""
    cf = accountscf.where(F.col("cf_925") > F.lit(CLASSIFICATION_NEVER.isoformat()).cast("date"))
    return cf.select("accountid", "cf_925").join(
        accounts.select("accountid", "account_type"), "accountid", "inner"
    ).withColumn("label", account_type_label())


def classification_recency(
    accounts: DataFrame, accountscf: DataFrame, *, as_of: dt.datetime
) -> DataFrame:
    """Classified accounts per type label with recency counts, oldest and newest dates.

    ``overall_oldest_date`` is the oldest classification over all custom-field rows,
    with or without an account row; one left join gives both figures, and the window
    runs over aggregated rows only.
    """
    cutoffs = (as_of - dt.timedelta(hours=24), as_of - dt.timedelta(days=7), as_of - dt.timedelta(days=30))
    never = F.lit(CLASSIFICATION_NEVER.isoformat()).cast("date")
    cf = accountscf.where(F.col("cf_925") > never).select("accountid", "cf_925")
    joined = cf.join(
        accounts.select("accountid", "account_type", F.lit(True).alias("has_account")),
        "accountid", "left",
    )
    at = as_midnight(F.col("cf_925"))
    grouped = joined.groupBy(
        F.coalesce(F.col("has_account"), F.lit(False)).alias("has_account"),
        F.when(F.col("has_account"), account_type_label()).alias("account_type"),
    ).agg(
        *recency_counts(at, cutoffs)[:3],
        F.count(F.lit(1)).alias("total"),
        F.min("cf_925").alias("oldest_date"),
        F.max("cf_925").alias("newest_date"),
    )
    return (
        grouped.withColumn("overall_oldest_date", F.min("oldest_date").over(Window.partitionBy()))
        .where(F.col("has_account"))
        .drop("has_account")
        .orderBy("account_type")
    )
