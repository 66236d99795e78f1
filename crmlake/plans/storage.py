"""Storage jobs over a tables folder: load checks, complete-run saves and JSON export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.sources import store
from crmlake.sources.store import new_run_dir
from crmlake.sources.tables import CrmTables, load_crm_tables, read_jdbc_table

#: What an import copies, beside the feed and the logs, which arrive as files.
IMPORTED_TABLES = ("crmentity", "accounts", "accountscf", "accountbillads", "accountshipads", "contactdetails",
                   "contactsubdetails", "contactaddress", "contactscf", "users")
SAVED_TABLES = ("crmentity", "accounts", "accountscf", "contactdetails", "contactscf")
EXPORT_COLUMNS = ("accountid", "accountname", "annualrevenue", "website", "createdtime", "cf_869", "cf_925", "cf_933")


def load_crm_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load checks per CRM table: rows, null and repeated keys, not-null breaches."""
    return load_crm_tables(spark, tables_dir)


def write_crm_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the entity tables as one complete run, read them back and compare."""
    t = CrmTables(spark, tables_dir)
    return store.save_and_verify(spark, {name: t[name] for name in SAVED_TABLES})


def import_crm_database(spark: SparkSession, url: str, *, names: dict[str, str] | None = None, parts: int = 64,
                        properties: dict[str, str] | None = None) -> str:
    """Copy a live CRM database into a complete run of Parquet tables with all declared columns; returns its folder.

    ``names`` gives the database's name of a table where it differs.  Every job can read the folder.
    """
    return store.write_run(spark, "crm_import", {
        f"{name}.parquet": read_jdbc_table(spark, url, name, source=(names or {}).get(name), parts=parts, properties=properties)
        for name in IMPORTED_TABLES})


def account_records(accounts: DataFrame, accountscf: DataFrame, crmentity: DataFrame) -> DataFrame:
    """``accountid, record``: each account with a header and custom-field row as one JSON object.

    Keys in a fixed order, nulls written as JSON null, ``createdtime`` as
    ``yyyy-MM-ddTHH:mm:ss``, dates as ``yyyy-MM-dd``, decimals unchanged.
    """
    joined = (accounts.select("accountid", "accountname", "annualrevenue", "website")
              .join(crmentity.select(F.col("crmid").alias("accountid"), "createdtime"), "accountid")
              .join(accountscf.select("accountid", "cf_869", "cf_925", "cf_933"), "accountid"))
    return joined.select("accountid", store.to_json_record(joined, list(EXPORT_COLUMNS)).alias("record"))


def export_json_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account records written as JSON lines into a new run folder, and read back."""
    t = CrmTables(spark, tables_dir)
    out = new_run_dir(spark, "account_records")
    account_records(t.accounts, t.accountscf, t.crmentity).select("record").write.mode("errorifexists").text(out)
    lines = spark.read.text(out)
    return lines.select(F.get_json_object("value", "$.accountid").cast("long").alias("accountid"),
                        F.col("value").alias("record"))
