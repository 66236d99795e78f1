"""Jobs that change the CRM tables, over a tables folder.

Each job computes new rows or new table versions, writes them as one complete run
under the session's output root (:mod:`crmlake.sources.store`) and returns its
report read back from that run, so the caller's action does not recompute the
job.  Inputs are never written over: an insert or append run holds the rows to
add, a patch or status run holds new versions of the tables it changes (and only
of those; a table it leaves alone keeps its input version).

Steps a later step reads twice are written once inside the run (``_staged``) and
read back, which cuts their lineage; nothing passes through the driver but single
numbers (the id counter, row counts, bounds of the ``seq`` buckets) and the names of the
sections a patch run touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake import settings
from crmlake.functions.expressions import date_lit
from crmlake.operators import cleaning as C
from crmlake.operators import customer_status as CS
from crmlake.operators import email_status as E
from crmlake.operators import ingest as ING
from crmlake.operators import overviews as O
from crmlake.operators import records as R
from crmlake.sources import feed as fd
from crmlake.sources.store import read_run_table, write_run
from crmlake.sources.tables import CrmTables


def _feed(spark: SparkSession, tables_dir: str, kinds: tuple[str, ...] | None = None) -> DataFrame:
    feed = fd.read_inbound_feed(spark, tables_dir)
    return feed if kinds is None else feed.where(F.col("feed").isin(*kinds))


def _reader(spark: SparkSession, name: str):
    return lambda run_dir: read_run_table(spark, run_dir, name)


def once_per_run(build):
    """``build(run_dir)`` computed once per run folder, for several tables built together."""
    cache: dict[str, object] = {}

    def get(run_dir: str):
        if run_dir not in cache:
            cache[run_dir] = build(run_dir)
        return cache[run_dir]
    return get


def advanced_counter(ids: DataFrame, id_col: str, counter: int) -> DataFrame:
    """One row ``counter``: the largest issued id, or the old counter when none was issued."""
    return ids.agg(F.greatest(F.coalesce(F.max(id_col), F.lit(counter)), F.lit(counter))
                   .cast("long").alias("counter"))


# Ids and headers ---------------------------------------------------------------------

def assign_entity_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids for accepted account and contact inserts, numbered together; the counter advances."""
    t = CrmTables(spark, tables_dir)
    counter = R.issued_id_counter(t.crmentity)
    judged = C.judge_entity_items(_feed(spark, tables_dir, ("account_insert", "contact_insert")))
    run = write_run(spark, "entity_ids", {
        "_judged": judged.select("seq", "entity", "accepted"),
        "ids": lambda r: R.assign_entity_ids(read_run_table(spark, r, "_judged"), counter),
        "counter": lambda r: advanced_counter(read_run_table(spark, r, "ids"), "new_id", counter),
    })
    return read_run_table(spark, run, "ids")


def build_entity_headers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header rows of accepted account and contact inserts, with defaults for absent keys."""
    t = CrmTables(spark, tables_dir)
    counter = R.issued_id_counter(t.crmentity)
    judged = C.judge_entity_items(_feed(spark, tables_dir, ("account_insert", "contact_insert")))
    as_of = settings.as_of(spark)
    run = write_run(spark, "entity_headers", {
        "_accepted": judged.where("accepted").select("seq", "entity", "doc"),
        "crmentity": lambda r: R.build_entity_headers(
            R.number_by_seq(read_run_table(spark, r, "_accepted"), counter), as_of=as_of),
        "counter": lambda r: advanced_counter(read_run_table(spark, r, "crmentity"), "crmid", counter),
    })
    return read_run_table(spark, run, "crmentity").drop("status", "viewedtime")


# Inserts -----------------------------------------------------------------------------

INSERT_TABLES = {
    "account_insert": ("crmentity", "accounts", "accountbillads", "accountshipads", "accountscf"),
    "contact_insert": ("crmentity", "contactdetails", "contactsubdetails", "contactaddress", "contactscf"),
}

INSERT_STEPS = {
    "account_insert": (R.account_insert_rows, R.account_insert_tables, R.account_insert_report),
    "contact_insert": (R.contact_insert_rows, R.contact_insert_tables, R.contact_insert_report),
}


def _insert_run(t: CrmTables, feed_dir: str, kind: str, step_of: str = "") -> str:
    """Validate, number and split insert messages of one kind; returns the run folder."""
    spark = t.spark
    rows_of, tables_of, report_of = INSERT_STEPS[kind]
    counter = R.issued_id_counter(t.crmentity)
    judged = C.judge_entity_items(_feed(spark, feed_dir, (kind,)))
    staged, verdicts = _reader(spark, "_staged"), _reader(spark, "_judged")
    as_of = settings.as_of(spark)
    tables = once_per_run(lambda r: tables_of(staged(r), as_of=as_of))
    plan = {
        "_judged": judged.withColumn("body", F.when(~F.col("accepted"), F.col("body"))),
        "_staged": lambda r: rows_of(R.number_by_seq(verdicts(r).where("accepted").select("seq", "doc"), counter)),
    }
    for name in INSERT_TABLES[kind]:
        plan[name] = (lambda n: lambda r: tables(r)[n])(name)
    plan["report"] = lambda r: report_of(staged(r))
    plan["counter"] = lambda r: advanced_counter(read_run_table(spark, r, "crmentity"), "crmid", counter)
    plan["quarantine"] = lambda r: verdicts(r).where(~F.col("accepted")).select(
        "seq", "entity", "feed", "received_at", "channel", "body", "reject_reason")
    return write_run(spark, step_of + kind, plan)


def insert_accounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load new account messages: header, account and custom rows, address rows when sent."""
    run = _insert_run(CrmTables(spark, tables_dir), tables_dir, "account_insert")
    return read_run_table(spark, run, "report")


def insert_contacts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load new contact messages into all five contact tables."""
    run = _insert_run(CrmTables(spark, tables_dir), tables_dir, "contact_insert")
    return read_run_table(spark, run, "report")


# Patches -----------------------------------------------------------------------------

PATCH_TABLES = {"account": R.ACCOUNT_PATCH_TABLES, "contact": R.CONTACT_PATCH_TABLES}


def touched_sections(changes: DataFrame) -> set[str]:
    """The sections that received changes: at most one row per section reaches the driver."""
    return {row.section for row in changes.select("section").distinct().collect()}


def _patch_run(t: CrmTables, feed_dir: str, entity: str, step_of: str = "", versions: bool = True) -> str:
    """Apply the patches of one kind of entity; returns the run folder.

    Without ``versions`` the run holds the changes but no new versions of the tables; only keys of ``t`` are read then.
    """
    spark = t.spark
    kind = f"{entity}_patch"
    targets = PATCH_TABLES[entity]
    tables = {table: t[table] for table, _ in targets.values()}
    items = fd.feed_items(_feed(spark, feed_dir, (kind,)), kind)
    patches, staged, as_of = _reader(spark, "_patches"), _reader(spark, "changes"), settings.as_of(spark)
    found = once_per_run(lambda r: R.patch_changes(patches(r), tables, entity=entity, as_of=as_of))
    touched = once_per_run(lambda r: touched_sections(staged(r)))
    plan = {"_patches": items.select("seq", "doc"), "changes": lambda r: found(r)[0]}
    for section, (table, key) in targets.items() if versions else ():
        plan[table] = (lambda s, tb, k: lambda r: R.apply_changes(tables[tb], tb, k, staged(r), s)
                       if s in touched(r) else None)(section, table, key)
    plan["not_found"] = lambda r: found(r)[1]
    plan["not_stored"] = lambda r: R.unstored_values(staged(r), targets)
    return write_run(spark, step_of + kind, plan)


def _patch_report(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    run = _patch_run(CrmTables(spark, tables_dir, whole=True), tables_dir, entity)
    id_col = "accountid" if entity == "account" else "contactid"
    return read_run_table(spark, run, "changes").select(F.col("id").alias(id_col), "section", "field", "value")


def patch_accounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial account updates across the five account tables; unknown ids reported."""
    return _patch_report(spark, tables_dir, "account")


def patch_contacts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial contact updates across header, details and custom fields; unknown ids reported."""
    return _patch_report(spark, tables_dir, "contact")


# Email verdicts ----------------------------------------------------------------------

def _judged_delivery_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    items = fd.feed_items(_feed(spark, tables_dir, ("delivery_log",)), "delivery_log")
    return C.judge_delivery_logs(items, as_of=settings.as_of(spark))


def _email_status_run(t: CrmTables, feed_dir: str, step_of: str = "", versions: bool = True) -> str:
    """Find the contacts whose verdict the delivery logs set; ``versions`` as in :func:`_patch_run`."""
    spark = t.spark
    judged = _reader(spark, "_staged")
    return write_run(spark, step_of + "email_status", {
        "_staged": _judged_delivery_logs(spark, feed_dir),
        "updates": lambda r: E.apply_email_status(judged(r), t.contactdetails, t.contactscf),
        "contactscf": lambda r: E.updated_custom_fields(t.contactscf, read_run_table(spark, r, "updates"))
        if versions else None,
        "audit": lambda r: E.email_status_audit(judged(r), t.contactdetails, t.contactscf),
    })


def apply_email_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts whose email verdict the delivery logs set; a new ``contactscf`` and the audit are written."""
    return read_run_table(spark, _email_status_run(CrmTables(spark, tables_dir, whole=True), tables_dir), "updates")


def email_status_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery log: updated or skipped, why, and how many contacts it touched."""
    t = CrmTables(spark, tables_dir)
    judged = _reader(spark, "_staged")
    run = write_run(spark, "email_status_audit", {
        "_staged": _judged_delivery_logs(spark, tables_dir),
        "audit": lambda r: E.email_status_audit(judged(r), t.contactdetails, t.contactscf)})
    return read_run_table(spark, run, "audit")


def refresh_contact_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored contact documents with each address's latest verdict and its date."""
    documents = CrmTables(spark, tables_dir).contact_documents
    refreshed = E.refresh_contact_documents(documents, _judged_delivery_logs(spark, tables_dir))
    run = write_run(spark, "contact_documents", {"contact_documents": refreshed})
    return read_run_table(spark, run, "contact_documents")


# Customer status ---------------------------------------------------------------------

def _status_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    items = fd.feed_items(_feed(spark, tables_dir, ("customer_status",)), "customer_status")
    return CS.status_messages(items)


def _live(t: CrmTables, data_types: tuple[str, ...]) -> DataFrame:
    parts = []
    if CS.CONTACT in data_types:
        parts.append(CS.live_contacts(t.crmentity, t.contactdetails, t.contactscf))
    if CS.ACCOUNT in data_types:
        parts.append(CS.live_accounts(t.crmentity, t.accounts, t.accountscf))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CREATED_TABLES = {
    CS.CONTACT: ("crmentity", "contactdetails", "contactsubdetails", "contactaddress", "contactscf"),
    CS.ACCOUNT: ("crmentity", "accounts", "accountscf"),
}


def status_run(spark: SparkSession, tables_dir: str, data_types: tuple[str, ...],
               statuses: tuple[str, ...], kind: str, tables: CrmTables | None = None, versions: bool = True) -> str:
    """Apply customer-status messages of the given kinds and statuses; returns the run folder.

    The run holds ``changes`` (one row per changed or created entity), new versions of
    the custom-field tables, the unmatched and rejected messages and, when
    activations are applied, the rows of created entities (``new_<table>``) and the
    advanced counter.  ``tables`` stands in for those of ``tables_dir``, which then gives the feed only.
    Without ``versions`` the custom-field tables are left to the caller.
    """
    t = tables or CrmTables(spark, tables_dir, whole=True)
    as_of = settings.as_of(spark)
    counter = R.issued_id_counter(t.crmentity)
    live = _live(t, data_types)
    messages, matched, targets, changes = (_reader(spark, n) for n in ("_messages", "_matched", "_targets", "changes"))

    def usable(r: str) -> DataFrame:
        return messages(r).where(F.col("data_type").isin(*data_types) & F.col("status").isin(*statuses)
                                 & F.col("reject_reason").isNull())

    plan = {
        "_messages": _status_messages(spark, tables_dir),
        "_matched": lambda r: CS.matched_entities(usable(r), live),
        "_targets": lambda r: CS.key_targets(usable(r), matched(r)),
        "changes": lambda r: CS.target_changes(targets(r), matched(r), counter, create=CS.ACTIVE in statuses),
    }
    for data_type in data_types if versions else ():
        table = CS.CUSTOM[data_type][0]
        plan[table] = (lambda d, tb: lambda r: CS.apply_to_custom_fields(t[tb], changes(r), d, as_of=as_of))(
            data_type, table)
    if CS.ACTIVE in statuses:
        # Only activations create entities (and so advance the id counter).
        created_names = sorted({n for d in data_types for n in CREATED_TABLES[d]})
        created = once_per_run(lambda r: CS.created_entity_tables(changes(r), as_of=as_of, names=created_names))
        for name in created_names:
            plan[f"new_{name}"] = (lambda n: lambda r: created(r)[n])(name)
        plan["counter"] = lambda r: advanced_counter(changes(r).where("created"), "crmid", counter)
    plan["unmatched"] = lambda r: CS.unmatched_keys(usable(r), matched(r))
    plan["rejected"] = lambda r: messages(r).where(F.col("reject_reason").isNotNull()).select(
        "seq", "status", "data_type", "reject_reason")
    return write_run(spark, kind, plan)


def activate_contacts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activations by email: the lowest live match per key, or a new contact."""
    run = status_run(spark, tables_dir, (CS.CONTACT,), (CS.ACTIVE,), "contact_activations")
    today = date_lit(settings.as_of(spark).date())
    return read_run_table(spark, run, "changes").select(
        F.col("match_key").alias("email_key"), F.col("crmid").alias("contactid"), "created",
        F.col("name1").alias("firstname"), F.col("name2").alias("lastname"),
        F.lit("1").alias("cf_927"), today.alias("cf_929"))


def activate_accounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activations by domain: the lowest live match per key, or a new account."""
    run = status_run(spark, tables_dir, (CS.ACCOUNT,), (CS.ACTIVE,), "account_activations")
    today = date_lit(settings.as_of(spark).date())
    return read_run_table(spark, run, "changes").select(
        F.col("match_key").alias("domain_key"), F.col("crmid").alias("accountid"), "created",
        F.col("name1").alias("accountname"), F.lit("1").alias("cf_933"), today.alias("cf_935"))


def _deactivation_report(spark: SparkSession, tables_dir: str, data_type: str, kind: str) -> DataFrame:
    run = status_run(spark, tables_dir, (data_type,), (CS.INACTIVE,), kind)
    table, key, flag, purchase, ex = CS.CUSTOM[data_type]
    return read_run_table(spark, run, table).join(
        read_run_table(spark, run, "changes").select(F.col("crmid").alias(key)), key, "left_semi"
    ).select(key, flag, ex, purchase)


def deactivate_contacts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deactivations by email: every live match becomes an ex-customer dated today."""
    return _deactivation_report(spark, tables_dir, CS.CONTACT, "contact_deactivations")


def deactivate_accounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deactivations by domain: every live match becomes an ex-customer dated today."""
    return _deactivation_report(spark, tables_dir, CS.ACCOUNT, "account_deactivations")


def apply_customer_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mixed status feed applied in arrival order to contacts and accounts.

    One row per changed or created entity: ``data_type, match_key, crmid, created,
    active_flag, first_purchase_date, ex_customer_date`` (values after the job).
    """
    t = CrmTables(spark, tables_dir)
    types = (CS.CONTACT, CS.ACCOUNT)
    run = status_run(spark, tables_dir, types, (CS.ACTIVE, CS.INACTIVE), "customer_status")
    return with_dates(read_run_table(spark, run, "changes"), t, settings.as_of(spark))


def with_dates(changes: DataFrame, t: CrmTables, as_of) -> DataFrame:
    """Status changes with the first-purchase and ex-customer dates after the change."""
    today = date_lit(as_of.date())
    old = None
    for data_type in (CS.CONTACT, CS.ACCOUNT):
        table, key, flag, purchase, ex = CS.CUSTOM[data_type]
        part = t[table].select(F.lit(data_type).alias("data_type"), F.col(key).alias("crmid"),
                               F.col(purchase).alias("_old_purchase"), F.col(ex).alias("_old_ex"))
        old = part if old is None else old.unionByName(part)
    return changes.join(old, ["data_type", "crmid"], "left").select(
        "data_type", "match_key", "crmid", "created", "active_flag",
        F.when(F.col("purchase_set"), today).otherwise(F.col("_old_purchase")).alias("first_purchase_date"),
        F.when(F.col("ex_set"), today).otherwise(F.col("_old_ex")).alias("ex_customer_date"),
    )


# Ingest ------------------------------------------------------------------------------

def highest_id(table: DataFrame) -> int:
    """The highest ``id``, 0 for an empty table."""
    top = table.agg(F.max("id").alias("m")).first()["m"]
    return int(top or 0)


def ingest_form_submissions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web-form interactions to append, numbered after the highest interaction id."""
    t = CrmTables(spark, tables_dir)
    items = fd.feed_items(_feed(spark, tables_dir, ("web_form",)), "web_form")
    judged = ING.judge_form_submissions(items, as_of=settings.as_of(spark))
    counter = highest_id(t.interactions)
    staged = _reader(spark, "_staged")
    run = write_run(spark, "form_submissions", {
        "_staged": judged,
        "interactions": lambda r: ING.form_interactions(staged(r), counter),
        "rejected": lambda r: staged(r).where(F.col("reject_reason").isNotNull()).select("seq", "reject_reason"),
    })
    return read_run_table(spark, run, "interactions")


def ingest_click_events_job(spark: SparkSession, tables_dir: str, existing: DataFrame | None = None) -> DataFrame:
    """Campaign clicks to append: normalized, first arrival per key, stored keys left out."""
    items = fd.feed_items(_feed(spark, tables_dir, ("click",)), "click")
    normalized = C.normalize_click_events(items, as_of=settings.as_of(spark))
    staged = _reader(spark, "_staged")
    run = write_run(spark, "click_events", {
        "_staged": normalized,
        "email_clicks": lambda r: ING.new_clicks(ING.click_rows(staged(r)), existing),
        "rejected": lambda r: staged(r).where(~F.col("accepted")).select("seq", F.lit("missing_field")
                                                                          .alias("reject_reason")),
    })
    return read_run_table(spark, run, "email_clicks")


def campaign_performance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the feed's new clicks to the click table and report every campaign's reach.

    The run holds the rows to append under their new ids, and the report over both.
    """
    t = CrmTables(spark, tables_dir)
    clicks = ingest_click_events_job(spark, tables_dir, t.email_clicks)
    added = _reader(spark, "email_clicks")
    run = write_run(spark, "campaign_performance", {
        "email_clicks": ING.numbered_clicks(clicks, highest_id(t.email_clicks)),
        "report": lambda r: O.campaign_performance(t.email_clicks, added(r), t.crmentity, t.contactdetails, t.contactscf),
    })
    return read_run_table(spark, run, "report")
