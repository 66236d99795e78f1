"""Merging duplicates, and contact documents kept in line with the contacts.

Duplicates are live accounts with a common domain and live contacts with a common address, directly or through
others.  The lowest id survives and takes over what it lacks; the others stay in the tables, marked deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmlake.functions.expressions import address_key
from crmlake.operators.leads import live_contacts
from crmlake.operators.overviews import live_ids
from crmlake.sources.schemas import KEYS

ACCOUNT_TABLES = ("accounts", "accountscf", "accountbillads", "accountshipads")
CONTACT_TABLES = ("contactdetails", "contactscf")
# Customer flags: set if any of the merged entities has them set.
ACTIVE = {"accountscf": "cf_933", "contactscf": "cf_927"}
# Columns that name an account or contact, by table.
POINTERS = {"accounts": "parentid", "contactdetails": "accountid", "freetagged_objects": "object_id", "phone_enrichment_logs": "crmid"}


def account_keys(crmentity: DataFrame, accounts: DataFrame, accountscf: DataFrame) -> DataFrame:
    """``id, key`` of live accounts with a domain."""
    live = accounts.select("accountid").join(live_ids(crmentity), F.col("accountid") == F.col("crmid"), "left_semi")
    return accountscf.join(live, "accountid", "left_semi").select(
        F.col("accountid").alias("id"), address_key(F.col("cf_869")).alias("key")).where("key is not null")


def contact_keys(crmentity: DataFrame, contactdetails: DataFrame) -> DataFrame:
    """``id, key`` of live contacts, a row for each of their addresses."""
    return live_contacts(crmentity, contactdetails).select(
        F.col("contactid").alias("id"), F.explode(F.array("email", "secondaryemail")).alias("key")).select(
        "id", address_key(F.col("key")).alias("key")).where("key is not null").distinct()


def filled(c: str, kind: T.DataType) -> Column:
    """Whether a column holds something: not null, and not blank if it is text."""
    return address_key(F.col(c)).isNotNull() if kind == T.StringType() else F.col(c).isNotNull()


def merged_rows(table: DataFrame, key: str, groups: DataFrame, active: str | None = None) -> DataFrame:
    """``table`` with one row a survivor that holds, per column, its own value or the lowest member's that has one.

    A survivor without a row gets one if another member has.  Rows of other entities stay as they are.
    """
    members = table.join(groups.withColumnRenamed("id", key), key)

    def value(field: T.StructField) -> Column:
        c = field.name
        if c == key:
            return F.col("survivor_id").alias(c)
        if c == active:
            return F.max(F.when(F.col(c) == "1", "1").otherwise("0")).alias(c)
        found = F.min(F.when(filled(c, field.dataType), F.struct(key, c)))[c]
        return F.coalesce(found, F.max(F.when(F.col(key) == F.col("survivor_id"), F.col(c)))).cast(field.dataType).alias(c)
    survivors = members.groupBy("survivor_id").agg(*[value(f) for f in table.schema if f.name != key]).withColumnRenamed("survivor_id", key)
    rest = table.join(groups.select(F.col("survivor_id").alias(key)).distinct(), key, "left_anti")
    return rest.select(table.columns).union(survivors.select(table.columns))


def pointing_to_survivors(table: DataFrame, column: str, groups: DataFrame) -> DataFrame:
    """``table`` with ids of merged entities in ``column`` replaced by their survivors'."""
    moved = groups.where("id <> survivor_id").select(F.col("id").alias("_old"), F.col("survivor_id").alias("_new"))
    return table.join(moved, F.col(column) == F.col("_old"), "left").withColumn(
        column, F.coalesce("_new", column)).select(table.columns)


def merged_tables(tables: dict[str, DataFrame], accounts: DataFrame, contacts: DataFrame) -> dict[str, DataFrame]:
    """New versions of all tables that a merge of the ``(id, survivor_id)`` groups of accounts and contacts changes."""
    both = accounts.union(contacts)
    out = {name: merged_rows(tables[name], KEYS[name], groups, ACTIVE.get(name))
           for names, groups in ((ACCOUNT_TABLES, accounts), (CONTACT_TABLES, contacts)) for name in names}
    gone = both.where("id <> survivor_id").select(F.col("id").alias("crmid"), F.lit(1).alias("_gone"))
    headers = merged_rows(tables["crmentity"], "crmid", both)
    out["crmentity"] = headers.join(gone, "crmid", "left").withColumn("deleted", F.coalesce("_gone", "deleted")).select(headers.columns)
    for name, column in POINTERS.items():
        groups = accounts if name in ("accounts", "contactdetails") else both
        out[name] = pointing_to_survivors(out.get(name, tables[name]), column, groups)
    return out


def merge_report(before: dict[str, DataFrame], after: dict[str, DataFrame], accounts: DataFrame, contacts: DataFrame) -> DataFrame:
    """Every account and contact that was live, the one it is now part of, and that one's phone, account and customer flag."""
    live = live_ids(before["crmentity"])

    def part(entity: str, table: str, custom: str, groups: DataFrame, account: Column) -> DataFrame:
        key = KEYS[table]
        ids = before[table].select(F.col(key).alias("crmid")).join(live, "crmid", "left_semi")
        kept = ids.join(groups.withColumnRenamed("id", "crmid"), "crmid", "left").withColumn("survivor_id", F.coalesce("survivor_id", "crmid"))
        values = after[table].select(F.col(key).alias("survivor_id"), "phone", account.cast("long").alias("accountid"))
        flags = after[custom].where(F.col(ACTIVE[custom]) == "1").select(F.col(KEYS[custom]).alias("survivor_id"), F.lit("1").alias("active"))
        return kept.join(values, "survivor_id", "left").join(flags, "survivor_id", "left").select(
            F.lit(entity).alias("entity"), "crmid", "survivor_id", "phone", "accountid", F.coalesce("active", F.lit("0")).alias("active"))
    return part("account", "accounts", "accountscf", accounts, F.lit(None)).union(
        part("contact", "contactdetails", "contactscf", contacts, F.col("accountid")))


# Contact documents ------------------------------------------------------------------------

SECTIONS = ("crmentity", "contact_details", "custom_fields")
JSON_OBJECT = "map<string,variant>"


def contacts_by_address(crmentity: DataFrame, contactdetails: DataFrame, contactscf: DataFrame) -> DataFrame:
    """Per address, the document sections of the lowest-id live contact that has it and a custom-field row."""
    sections = F.struct(
        F.struct("crmid", "smownerid", "deleted").alias("crmentity"),
        F.struct("firstname", "lastname", "email", F.col("phone").alias("contactphone")).alias("contact_details"),
        F.struct("cf_853", "cf_907", F.date_format("cf_923", "yyyy-MM-dd").alias("cf_923")).alias("custom_fields"))
    whole = (contactdetails.join(crmentity.where("deleted = 0").select("crmid", "smownerid", "deleted"), F.col("contactid") == F.col("crmid"))
             .join(contactscf.select("contactid", "cf_853", "cf_907", "cf_923"), "contactid"))
    return whole.select(address_key(F.col("email")).alias("address"), F.struct("contactid", sections.alias("now")).alias("contact")).where(
        "address is not null").groupBy("address").agg(F.min("contact").alias("contact")).select("address", "contact.now")


def rebuilt_documents(contacts: DataFrame, documents: DataFrame) -> DataFrame:
    """``address, document_id, document, change`` for every address with a contact or a stored document.

    Of several documents of an address, the lowest id that is a JSON object is renewed.  The contact's values replace
    those stored in the three sections; all else in the document stays.  ``document`` is null where no contact is left,
    and ``document_id`` where no document was.
    """
    parsed = documents.select(address_key(F.col("email")).alias("address"), "document_id", "document",
                              F.try_variant_get(F.try_parse_json("document"), "$", JSON_OBJECT).isNotNull().alias("readable"))
    stored = parsed.where("address is not null").groupBy("address").agg(
        F.min_by(F.struct("document_id", F.when(F.col("readable"), F.col("document")).alias("document")),
                 F.struct(~F.col("readable"), "document_id")).alias("old"))
    joined = contacts.join(stored, "address", "full")
    nothing = F.create_map().cast(JSON_OBJECT)
    old = F.coalesce(F.try_variant_get(F.try_parse_json("old.document"), "$", JSON_OBJECT), nothing)

    def merged(section: str) -> Column:
        now = F.col(f"now.{section}")
        new = F.try_variant_get(F.parse_json(F.to_json(now, {"ignoreNullFields": "false"})), "$", JSON_OBJECT)
        before = F.coalesce(F.try_variant_get(F.col("was")[section], "$", JSON_OBJECT), nothing)
        names = joined.schema["now"].dataType[section].dataType.names
        return F.to_variant_object(F.map_concat(F.map_filter(before, lambda k, _: ~k.isin(names)), new))
    sections = F.create_map(*[x for s in SECTIONS for x in (F.lit(s), merged(s))])
    others = F.map_filter("was", lambda k, _: ~k.isin(*SECTIONS))
    return joined.withColumn("was", old).select(
        "address", "old.document_id", F.when(F.col("now").isNotNull(), F.to_json(F.map_concat(sections, others))).alias("document"),
        F.when(F.col("now").isNull(), "removed").when(F.col("old").isNull(), "created").otherwise("renewed").alias("change"))


def document_report(rebuilt: DataFrame) -> DataFrame:
    """What became of every address's document, with values read back from it."""
    doc = F.parse_json("document")

    def text(path: str, kind: str = "string") -> Column:
        return F.try_variant_get(doc, f"$.{path}", kind).alias(path.split(".")[1])
    keys = F.map_keys(F.try_variant_get(doc, "$", JSON_OBJECT))
    return rebuilt.select(
        F.col("address").alias("email"), "change", text("crmentity.crmid", "bigint"), text("crmentity.smownerid", "bigint"),
        *[text(f"contact_details.{c}") for c in ("firstname", "lastname", "contactphone")],
        *[text(f"custom_fields.{c}") for c in ("cf_907", "cf_923")],
        F.array_sort(F.array_except(keys, F.array(*map(F.lit, SECTIONS)))).alias("other_keys"))
