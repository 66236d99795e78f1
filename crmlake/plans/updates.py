"""One update of the CRM tables from a feed: each step works on what the one before it left.

The finished run holds every entity table under the name a tables folder gives it, so the next
update can start from that folder, and so can every other job that reads entities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake import settings
from crmlake.operators import customer_status as CS
from crmlake.operators import email_status as E
from crmlake.operators import records as R
from crmlake.plans import changes as ch
from crmlake.sources.schemas import whole_schema
from crmlake.sources.store import complete_run, new_run_dir, read_run_table, write_tables
from crmlake.sources.tables import CrmTables

#: Tables of every CRM folder that an update may change, and two that only earlier updates leave.
ENTITY_TABLES = ("crmentity", "accounts", "accountscf", "accountbillads", "accountshipads", "contactdetails", "contactscf")
EXTRA_TABLES = ("contactsubdetails", "contactaddress")
#: Custom fields change in nearly every step.  The other tables are final after the patches, but for entities created later.
CUSTOM_TABLES = ("accountscf", "contactscf")
PATCHED_TABLES = tuple(name for name in ENTITY_TABLES if name not in CUSTOM_TABLES)
STEP_OF = "crm_update_steps/"


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def update_run(spark: SparkSession, feed_dir: str, start: str | None = None) -> str:
    """Insert, patch, set email verdicts and apply customer statuses, in this order; returns the run folder.

    ``feed_dir`` holds the feed, and the tables too unless ``start`` names the run of an earlier
    update.  Every created entity keeps its header row, so ids go on after the highest of them.
    Beside the tables the run holds the id ``counter``, the rejected inserts (``quarantine``),
    patches without a target (``not_found``) and patch values that don't fit (``not_stored``).
    Steps write what they change; each table takes the changes of all steps in one go.
    """
    t = CrmTables(spark, start or feed_dir, whole=True)
    if start is None:
        t = t.replaced({name: spark.createDataFrame([], whole_schema(name)) for name in EXTRA_TABLES})
    quarantine, not_found, not_stored = [], [], []
    for kind, names in ch.INSERT_TABLES.items():
        step = ch._insert_run(t, feed_dir, kind, STEP_OF)
        t = t.replaced({n: t[n].unionByName(read_run_table(spark, step, n)) for n in names})
        quarantine.append(read_run_table(spark, step, "quarantine"))
    # No later step changes a key, so steps that only ask which ids exist read the tables as the inserts left them.
    inserted = t
    for entity, targets in ch.PATCH_TABLES.items():
        step = ch._patch_run(inserted, feed_dir, entity, STEP_OF, versions=False)
        changes = read_run_table(spark, step, "changes")
        touched = ch.touched_sections(changes)
        t = t.replaced({table: R.apply_changes(t[table], table, key, changes, section)
                        for section, (table, key) in targets.items() if section in touched})
        not_found.append(read_run_table(spark, step, "not_found").withColumn("entity", F.lit(entity)))
        not_stored.append(read_run_table(spark, step, "not_stored").withColumn("entity", F.lit(entity)))

    run = new_run_dir(spark, "crm_update")
    written = write_tables(run, {f"{name}.parquet": t[name] for name in PATCHED_TABLES})
    t = t.replaced({name: read_run_table(spark, run, f"{name}.parquet") for name in PATCHED_TABLES})
    known = t.replaced({"contactscf": inserted.contactscf})
    step = ch._email_status_run(known, feed_dir, STEP_OF, versions=False)
    t = t.replaced({"contactscf": E.updated_custom_fields(t.contactscf, read_run_table(spark, step, "updates"))})
    types = (CS.CONTACT, CS.ACCOUNT)
    step = ch.status_run(spark, feed_dir, types, (CS.ACTIVE, CS.INACTIVE), STEP_OF + "customer_status", known, versions=False)
    changes, as_of = read_run_table(spark, step, "changes"), settings.as_of(spark)
    t = t.replaced({CS.CUSTOM[d][0]: CS.apply_to_custom_fields(t[CS.CUSTOM[d][0]], changes, d, as_of=as_of) for d in types})
    created = {n: read_run_table(spark, step, f"new_{n}") for n in sorted({n for d in types for n in ch.CREATED_TABLES[d]})}
    write_tables(run, {f"{n}.parquet": rows for n, rows in created.items() if n in PATCHED_TABLES}, mode="append")
    written += write_tables(run, {
        **{f"{n}.parquet": t[n].unionByName(created[n]) for n in (*CUSTOM_TABLES, *EXTRA_TABLES)},
        "counter": lambda r: read_run_table(spark, r, "crmentity.parquet").agg(F.max("crmid").alias("counter")),
        "quarantine": _union(quarantine), "not_found": _union(not_found), "not_stored": _union(not_stored),
    })
    complete_run(spark, run, "crm_update", written)
    return run


def update_crm_tables_job(spark: SparkSession, tables_dir: str, start: str | None = None) -> DataFrame:
    """Every entity after an update, with the fields that its steps set; ``created`` marks the new ones."""
    counter = R.issued_id_counter(CrmTables(spark, start or tables_dir).crmentity)
    t = CrmTables(spark, update_run(spark, tables_dir, start))
    accounts = t.accountscf.select(F.col("accountid").alias("crmid"), "cf_869", "cf_933", "cf_935", "cf_937")
    contacts = t.contactdetails.select(F.col("contactid").alias("crmid"), "email")
    custom = t.contactscf.select(F.col("contactid").alias("crmid"), "cf_907", "cf_923", "cf_927", "cf_929", "cf_931")
    found = t.crmentity.select("crmid", (F.col("crmid") > counter).alias("created"))
    for part in (accounts, contacts, custom):
        found = found.join(part, "crmid", "left")
    return found
