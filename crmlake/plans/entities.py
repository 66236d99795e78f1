"""Lookups and overviews over a tables folder, for all its accounts and contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.operators import lookups as L
from crmlake.operators import overviews as O
from crmlake.sources.tables import CrmTables


def users_by_name_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user name with its live staff user, nulls where none is live."""
    users = CrmTables(spark, tables_dir).users
    return L.users_by_name(L.distinct_keys(F.col("user_name"), "user_name", users), users)


def accounts_by_id_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CrmTables(spark, tables_dir)
    return L.accounts_by_id(t.crmentity.select("crmid"), t.crmentity, t.accounts, t.accountbillads,
                            t.accountshipads, t.accountscf)


def contacts_by_id_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CrmTables(spark, tables_dir)
    return L.contacts_by_id(t.crmentity.select("crmid"), t.crmentity, t.contactdetails, t.contactscf)


def account_phones_by_domain_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CrmTables(spark, tables_dir)
    keys = L.distinct_keys(F.col("cf_869"), "domain", t.accountscf)
    return L.account_phones_by_domain(keys, t.crmentity, t.accounts, t.accountscf)


def contact_phones_by_email_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CrmTables(spark, tables_dir)
    keys = L.distinct_keys(F.col("email"), "email", t.contactdetails)
    return L.contact_phones_by_email(keys, t.crmentity, t.contactdetails)


def account_profiles_by_domain_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CrmTables(spark, tables_dir)
    keys = L.distinct_keys(F.col("cf_869"), "domain_key", t.accountscf, lower=True)
    return L.account_profiles_by_domain(keys, t.crmentity, t.accounts, t.accountbillads, t.accountshipads,
                                        t.accountscf)


def contact_profiles_by_email_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CrmTables(spark, tables_dir)
    keys = L.distinct_keys(F.col("email"), "email_key", t.contactdetails, lower=True)
    return L.contact_profiles_by_email(keys, t.crmentity, t.contactdetails, t.contactscf)


def account_engagement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CrmTables(spark, tables_dir)
    return O.account_engagement(t.interactions, t.crmentity, t.accounts, t.contactdetails)


def enrichment_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CrmTables(spark, tables_dir)
    return O.enrichment_status(t.crmentity, t.accounts, t.accountscf, t.contactdetails, t.contactscf,
                               t.phone_enrichment_logs, t.freetagged_objects)
