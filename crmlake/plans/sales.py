"""Jobs for sales: corporate groups, new leads, what led to purchases, and who may buy next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake import settings
from crmlake.operators import groups as G
from crmlake.operators import leads as L
from crmlake.sources.store import new_run_dir, read_run_table, staged, write_run
from crmlake.sources.tables import CrmTables


def account_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every corporate group of live accounts, by the account at its top."""
    t = CrmTables(spark, tables_dir)
    return G.account_groups(t.crmentity, t.accounts, t.accountscf, t.contactdetails)


def new_leads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everyone who engages but is no live contact."""
    t = CrmTables(spark, tables_dir)
    return L.new_leads(t.interactions, t.email_clicks, t.crmentity, t.contactdetails, t.accountscf)


def purchase_attribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The part that each kind of interaction and each campaign has in first purchases."""
    t = CrmTables(spark, tables_dir)
    return L.purchase_attribution(t.interactions, t.interaction_types, t.email_clicks, t.crmentity, t.contactdetails, t.contactscf)


def score_leads(spark: SparkSession, tables: CrmTables, as_of: dt.date) -> str:
    """Learn from the last 90 days who buys, score all who haven't yet, and return the run that holds it all.

    The run has the ``scores``, the ``quality`` on contacts that a trial model did not learn from, and the ``model``
    (a Spark ML pipeline) for later runs.  If there was nobody to learn from, there is no model and every score is 0.5.
    """
    contacts = L.live_contacts(tables.crmentity, tables.contactdetails).select("contactid", "email").join(
        tables.contactscf.select("contactid", F.col("cf_929").alias("bought")), "contactid", "left")
    then = as_of - dt.timedelta(days=L.HORIZON_DAYS)
    past = staged(L.with_label(L.score_inputs(contacts, tables.interactions, tables.email_clicks, then), as_of), "lead_inputs")
    now = L.score_inputs(contacts, tables.interactions, tables.email_clicks, as_of)
    run = new_run_dir(spark, "lead_scores")
    if past.isEmpty():
        scores = now.withColumn("score", F.lit(0.5))
    else:
        model = L.learn_scores(past)
        model.write().save(f"{run}/model")
        scores = L.scored(model, now)
    return write_run(spark, "lead_scores", {"quality": L.score_quality(past), "scores": scores.select("contactid", "score")}, run_dir=run)


def lead_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each contact that hasn't bought yet is to do so within 90 days."""
    run = score_leads(spark, CrmTables(spark, tables_dir), settings.as_of(spark).date())
    return read_run_table(spark, run, "scores")
