"""Report jobs over a tables folder: engagement reports, scorecards and weekly pivots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crmlake import settings
from crmlake.operators import interactions as I
from crmlake.operators import pivots as P
from crmlake.operators import scorecards as S
from crmlake.sources.tables import CrmTables


def _log(spark: SparkSession, tables_dir: str):
    t = CrmTables(spark, tables_dir)
    return t.interactions, t.interaction_types


def executive_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.executive_summary(_log(spark, tables_dir)[0])


def interaction_type_breakdown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.interaction_type_breakdown(*_log(spark, tables_dir))


def weekly_trends_dashboard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.weekly_trends_dashboard(*_log(spark, tables_dir), as_of=settings.as_of(spark))


def daily_trends_30d_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.daily_trends_30d(_log(spark, tables_dir)[0], as_of=settings.as_of(spark))


def hourly_patterns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.hourly_patterns(_log(spark, tables_dir)[0])


def day_of_week_analysis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.day_of_week_analysis(_log(spark, tables_dir)[0])


def user_segmentation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.user_segmentation(_log(spark, tables_dir)[0])


def top_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.top_users(*_log(spark, tables_dir))


def status_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.status_distribution(*_log(spark, tables_dir))


def post_performance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.post_performance(*_log(spark, tables_dir))


def monthly_trends_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.monthly_trends(_log(spark, tables_dir)[0])


def retention_analysis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.retention_analysis(_log(spark, tables_dir)[0])


def recent_activity_7d_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.recent_activity_7d(*_log(spark, tables_dir), as_of=settings.as_of(spark))


def engagement_velocity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.engagement_velocity(_log(spark, tables_dir)[0])


def inactive_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.inactive_users(_log(spark, tables_dir)[0], as_of=settings.as_of(spark))


# Scorecards -------------------------------------------------------------------------

def contacts_by_account_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CrmTables(spark, tables_dir)
    return S.contacts_by_account_type(t.contactdetails, t.accounts)


def address_recency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CrmTables(spark, tables_dir)
    return S.address_recency(t.freetagged_objects, t.accountscf, t.contactscf, as_of=settings.as_of(spark))


def email_verification_recency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CrmTables(spark, tables_dir)
    return S.email_verification_recency(t.contactscf, as_of=settings.as_of(spark))


def phone_enrichment_recency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CrmTables(spark, tables_dir)
    return S.phone_enrichment_recency(t.phone_enrichment_logs, as_of=settings.as_of(spark))


def classification_recency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CrmTables(spark, tables_dir)
    return S.classification_recency(t.accounts, t.accountscf, as_of=settings.as_of(spark))


# Weekly pivots ----------------------------------------------------------------------

def address_weekly_pivot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CrmTables(spark, tables_dir)
    start, end = settings.pivot_range(spark)
    return P.address_weekly_pivot(t.freetagged_objects, t.accountscf, t.contactscf, start=start, end=end)


def address_calendar_pivot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CrmTables(spark, tables_dir)
    start, end = settings.pivot_range(spark)
    return P.address_calendar_pivot(t.freetagged_objects, t.accountscf, t.contactscf, start=start, end=end)


def email_verification_weekly_pivot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CrmTables(spark, tables_dir)
    start, end = settings.pivot_range(spark)
    return P.email_verification_weekly_pivot(t.contactscf, start=start, end=end)


def classification_weekly_pivot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CrmTables(spark, tables_dir)
    start, end = settings.pivot_range(spark)
    return P.classification_weekly_pivot(t.accounts, t.accountscf, start=start, end=end)


def phone_enrichment_weekly_pivot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CrmTables(spark, tables_dir)
    start, end = settings.pivot_range(spark)
    return P.phone_enrichment_weekly_pivot(t.phone_enrichment_logs, start=start, end=end)


def interaction_weekly_pivot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CrmTables(spark, tables_dir)
    start, end = settings.pivot_range(spark)
    return P.interaction_weekly_pivot(t.interactions, t.interaction_types, start=start, end=end)


def weekly_enrichment_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CrmTables(spark, tables_dir)
    start, end = settings.pivot_range(spark)
    return P.weekly_enrichment_report(
        t.accounts, t.accountscf, t.contactdetails, t.contactscf, t.phone_enrichment_logs,
        t.freetagged_objects, start=start, end=end)
