"""Upkeep jobs: merge duplicates, and bring stored contact documents in line with the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.operators import groups as G
from crmlake.operators import merging as M
from crmlake.operators.records import number_by_seq
from crmlake.sources.store import read_run_table, staged, write_run
from crmlake.sources.tables import CrmTables

MERGED = ("crmentity", *M.ACCOUNT_TABLES, *M.CONTACT_TABLES, "freetagged_objects", "phone_enrichment_logs")


def merge_run(spark: SparkSession, tables: CrmTables) -> str:
    """Merge all duplicates; the run returned holds every changed table and the ``report``."""
    before = {name: tables[name] for name in MERGED}
    accounts = staged(G.shared_key_groups(M.account_keys(before["crmentity"], before["accounts"], before["accountscf"])), "account_groups")
    contacts = staged(G.shared_key_groups(M.contact_keys(before["crmentity"], before["contactdetails"])), "contact_groups")

    def report(run: str) -> DataFrame:
        return M.merge_report(before, {name: read_run_table(spark, run, name) for name in MERGED}, accounts, contacts)
    return write_run(spark, "merged_entities", {**M.merged_tables(before, accounts, contacts), "report": report})


def merge_duplicate_entities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every live account and contact was merged into."""
    return read_run_table(spark, merge_run(spark, CrmTables(spark, tables_dir, whole=True)), "report")


def rebuild_documents_run(spark: SparkSession, tables: CrmTables) -> str:
    """Rebuild the store of contact documents; the run returned holds it as ``contact_documents``.

    New documents get ids after the highest stored one, in order of their addresses' contacts.  ``unreadable`` lists
    stored documents that are no JSON objects, and ``changes`` what happened to each address.
    """
    stored = tables.contact_documents
    contacts = M.contacts_by_address(tables.crmentity, tables.contactdetails, tables.contactscf)

    def store(run: str) -> DataFrame:
        changes = read_run_table(spark, run, "changes")
        kept = changes.where("change = 'renewed'").select("document_id", F.col("address").alias("email"), "document")
        new = changes.where("change = 'created'").withColumn("seq", F.get_json_object("document", "$.crmentity.crmid").cast("long"))
        highest = stored.agg(F.max("document_id")).first()[0] or 0
        return kept.union(number_by_seq(new, highest).select("new_id", "address", "document"))
    return write_run(spark, "rebuilt_documents", {
        "changes": M.rebuilt_documents(contacts, stored),
        "unreadable": stored.where(F.try_variant_get(F.try_parse_json("document"), "$", M.JSON_OBJECT).isNull()),
        "contact_documents": store,
    })


def rebuild_contact_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of the document of every address."""
    run = rebuild_documents_run(spark, CrmTables(spark, tables_dir))
    return M.document_report(read_run_table(spark, run, "changes"))
