"""Bulk inserts and partial updates of accounts and contacts.

New entities arrive as insert messages in the inbound feed.  They are validated,
numbered after the highest issued id and split into rows of the header table and
the entity's own tables.  Patch messages overwrite only the fields they name.

Numbering never funnels the whole feed through one task: items are cut into buckets of
about equal size by quantiles of ``seq`` and counted per bucket, and each item's id is the
counter plus the sizes of all earlier buckets plus its rank inside its bucket.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmlake.functions.expressions import date_lit, ts_lit, unicode_strip
from crmlake.operators.cleaning import (
    ACCOUNT_PHONE_ALIAS,
    CONTACT_PHONE_ALIAS,
    FIRSTNAME_MAX,
    SHIPPING_NAMES,
    clean_website,
)
from crmlake.sources import feed as fd
from crmlake.sources.schemas import REQUIRED, whole_schema

# Rows that one task numbers, and then builds table rows from, which takes far longer than the numbering.
BUCKET_ROWS = 1 << 13
# At most this many buckets, so their bounds and the broadcast table of offsets stay small.
MAX_BUCKETS = 1 << 12
# Header defaults for keys a message leaves out (and for nulls in not-null columns).
HEADER_DEFAULTS = {"smcreatorid": 1, "smownerid": 1, "modifiedby": 1}
HEADER_FIXED = {"version": 0, "presence": 1, "deleted": 0}
SETYPES = {"account": "Accounts", "contact": "Contacts"}
NEVER_CLASSIFIED = dt.date(1970, 1, 1)
# accountscf text columns whose declared default is '' (a blank value is stored as '').
ACCOUNT_CF_TEXT_DEFAULT_BLANK = tuple(f.name for f in whole_schema("accountscf") if f.dataType == T.StringType() and f.name != "cf_933")


# Ids --------------------------------------------------------------------------------

def issued_id_counter(crmentity: DataFrame) -> int:
    """The highest issued id; a job that issues ids fails when there is none or it is not positive."""
    counter = crmentity.agg(F.max("crmid").alias("m")).first()["m"]
    if counter is None or counter <= 0:
        raise ValueError(f"no positive id counter in crmentity (found {counter!r})")
    return int(counter)


def number_by_seq(rows: DataFrame, base: int, *, seq_col: str = "seq", out_col: str = "new_id",
                  bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Give ``rows`` the consecutive ids ``base + 1, base + 2, ...`` in ascending ``seq`` order.

    The result does not depend on partitioning.  ``rows`` is evaluated several times, so pass
    a written table.  Only its row count and the bucket bounds reach the driver.
    """
    order = F.asc_nulls_last(seq_col)
    n_buckets = min(-(-rows.count() // bucket_rows), MAX_BUCKETS)
    if n_buckets <= 1:
        return rows.withColumn(out_col, F.lit(base).cast("long") + F.row_number().over(Window.orderBy(order)))
    shares = [i / n_buckets for i in range(1, n_buckets)]
    bounds = sorted(set(rows.approxQuantile(seq_col, shares, 0.25 / n_buckets)))
    bucketed = Bucketizer(splits=[-math.inf, *bounds, math.inf], inputCol=seq_col, outputCol="_bucket",
                          handleInvalid="keep").transform(rows)
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # One row per bucket, at most MAX_BUCKETS + 1 rows: safe to order in one task and to broadcast.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    rank = F.row_number().over(Window.partitionBy("_bucket").orderBy(order))
    return (bucketed.join(F.broadcast(offsets), "_bucket")
            .withColumn(out_col, F.lit(base) + F.col("_offset") + rank)
            .drop("_bucket", "_offset"))


def assign_entity_ids(verdicts: DataFrame, counter: int) -> DataFrame:
    """``seq, entity, new_id`` for every accepted item, accounts and contacts numbered together."""
    accepted = verdicts.where("accepted").select("seq", "entity")
    return number_by_seq(accepted, counter).select("seq", "entity", "new_id")


# Headers ----------------------------------------------------------------------------

def build_entity_headers(items: DataFrame, *, as_of: dt.datetime) -> DataFrame:
    """Header rows for numbered items (``seq, entity, new_id, doc``), one per item.

    Absent keys take their defaults; a present null keeps null except in the
    columns declared not null, which take the default as well.
    """
    header = fd.section(F.col("doc"), "crmentity")
    now = ts_lit(as_of)
    setype = F.when(F.col("entity") == "account", F.lit(SETYPES["account"])).otherwise(F.lit(SETYPES["contact"]))
    cols = [F.col("new_id").alias("crmid"), setype.alias("setype")]
    for name, default in HEADER_DEFAULTS.items():
        cols.append(F.coalesce(header[name].try_cast("bigint"), F.lit(default).cast("bigint")).alias(name))
    cols += [header["source"].alias("source"), header["description"].alias("description"),
             header["label"].alias("label"), header["status"].alias("status"),
             typed(header["viewedtime"], T.TimestampNTZType()).alias("viewedtime")]
    for name in ("createdtime", "modifiedtime"):
        cols.append(F.coalesce(header[name].try_cast("timestamp_ntz"), now).alias(name))
    for name, default in HEADER_FIXED.items():
        value = F.coalesce(header[name].try_cast("int"), F.lit(default))
        if name not in REQUIRED["crmentity"]:  # an explicit null stays
            value = F.when(F.map_contains_key(header, name) & header[name].isNull(), None).otherwise(value)
        cols.append(value.alias(name))
    return items.select(*cols)


def as_table(df: DataFrame, table: str) -> DataFrame:
    """``df`` shaped as ``table``: every declared column, in order and type; missing ones null."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in whole_schema(table).fields
    ])


def typed(value: Column, kind: T.DataType) -> Column:
    """Text as a column's type, null where it doesn't fit; dates must be written yyyy-MM-dd."""
    cast = value.try_cast(kind)
    return F.when(value.rlike(r"^\d{4}-\d{2}-\d{2}\z"), cast) if isinstance(kind, T.DateType) else cast


def _fits(value: Column, field: T.StructField, table: str) -> Column:
    """Whether a patch may store ``value`` in a column of ``table``."""
    fits = typed(value, field.dataType).isNotNull()
    return fits if field.name in REQUIRED[table] else fits | value.isNull()


def _section_values(section: Column, table: str, skip: tuple[str, ...] = ()) -> list[Column]:
    """Every declared column of ``table`` (but the key) taken from a section, cast leniently."""
    out = []
    for f in whole_schema(table).fields[1:]:
        if f.name in skip:
            continue
        out.append(typed(section[f.name], f.dataType).alias(f.name))
    return out


def _blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def _non_empty(m: Column) -> Column:
    return F.coalesce(F.size(m) > 0, F.lit(False))


# Account inserts --------------------------------------------------------------------

def account_insert_rows(items: DataFrame) -> DataFrame:
    """Cleaned, numbered account items (``seq, new_id, doc``) as one wide row with a struct per table."""
    doc = F.col("doc")
    detail = fd.section(doc, "account_detail")
    bill = fd.section(doc, "account_billads")
    ship = fd.first_section(doc, SHIPPING_NAMES)
    custom = F.coalesce(fd.section(doc, "account_custom_fields"), F.create_map().cast("map<string,string>"))
    accountid = F.col("new_id")

    phone = F.when(F.map_contains_key(detail, ACCOUNT_PHONE_ALIAS), detail[ACCOUNT_PHONE_ALIAS]).otherwise(
        detail["phone"])
    account = F.struct(
        accountid.alias("accountid"),
        F.coalesce(detail["account_no"], F.concat(F.lit("ACC"), accountid.cast("string"))).alias("account_no"),
        *[c for c in _section_values(detail, "accounts", skip=("account_no", "phone", "otherphone", "website",
                                                               "employees"))],
        _blank_to_null(phone).alias("phone"),
        _blank_to_null(detail["otherphone"]).alias("otherphone"),
        clean_website(detail["website"]).alias("website"),
        F.when(detail["employees"] != "", detail["employees"]).try_cast("int").alias("employees"),
    )

    def address(section: Column, table: str) -> Column:
        return F.struct(accountid.alias("accountaddressid"),
                        *[_blank_to_null(section[f.name]).alias(f.name) for f in whole_schema(table).fields[1:]])

    # Custom fields: numbers leniently, blank text to null, then the column defaults.
    def cf(name: str, kind: str | T.DataType) -> Column:
        v = custom[name]
        blank = v.isNull() | (unicode_strip(v) == "")
        if kind == "string":
            value = F.when(~blank, v)
            return (F.coalesce(value, F.lit("")) if name in ACCOUNT_CF_TEXT_DEFAULT_BLANK else value).alias(name)
        return typed(F.when(~blank, v), kind).alias(name)

    cf_fields = []
    for f in whole_schema("accountscf").fields[1:]:
        kind = f.dataType.simpleString()
        if f.name == "cf_925":
            cf_fields.append(F.coalesce(F.when(unicode_strip(custom["cf_925"]) != "", custom["cf_925"])
                                        .try_cast("date"), date_lit(NEVER_CLASSIFIED)).alias("cf_925"))
        elif f.name == "cf_933":
            cf_fields.append(F.coalesce(F.when(unicode_strip(custom["cf_933"]) != "", custom["cf_933"]),
                                        F.lit("0")).alias("cf_933"))
        else:
            cf_fields.append(cf(f.name, "string" if kind == "string" else f.dataType))
    return items.select(
        "seq", "new_id", "doc",
        account.alias("account"),
        address(bill, "accountbillads").alias("billing"),
        address(ship, "accountshipads").alias("shipping"),
        _non_empty(bill).alias("has_billing"),
        _non_empty(ship).alias("has_shipping"),
        F.struct(accountid.alias("accountid"), *cf_fields).alias("custom"),
    )


def account_insert_tables(rows: DataFrame, *, as_of: dt.datetime) -> dict[str, DataFrame]:
    """The rows each account table gains, from :func:`account_insert_rows`."""
    headers = build_entity_headers(rows.withColumn("entity", F.lit("account")), as_of=as_of)
    return {
        "crmentity": as_table(headers, "crmentity"),
        "accounts": as_table(rows.select("account.*"), "accounts"),
        "accountbillads": as_table(rows.where("has_billing").select("billing.*"), "accountbillads"),
        "accountshipads": as_table(rows.where("has_shipping").select("shipping.*"), "accountshipads"),
        "accountscf": as_table(rows.select("custom.*"), "accountscf"),
    }


def account_insert_report(rows: DataFrame) -> DataFrame:
    return rows.select(
        "seq", F.col("account.accountid").alias("accountid"), "account.account_no", "account.accountname",
        "account.website", "account.phone", "account.employees", "custom.cf_869", "custom.cf_889",
        "custom.cf_891", "custom.cf_925", "has_billing", "has_shipping",
    )


# Contact inserts --------------------------------------------------------------------

def contact_insert_rows(items: DataFrame) -> DataFrame:
    """Numbered contact items as one wide row with a struct per contact table; all five are written."""
    doc = F.col("doc")
    empty = F.create_map().cast("map<string,string>")
    details = F.coalesce(fd.section(doc, "contact_details"), empty)
    sub = F.coalesce(fd.section(doc, "contact_subdetails"), empty)
    addr = F.coalesce(fd.section(doc, "contact_address"), empty)
    custom = F.coalesce(fd.section(doc, "custom_fields"), empty)
    contactid = F.col("new_id")
    phone = F.when(F.map_contains_key(details, CONTACT_PHONE_ALIAS), details[CONTACT_PHONE_ALIAS]).otherwise(
        details["phone"])
    contact = F.struct(
        contactid.alias("contactid"),
        F.coalesce(details["contact_no"], F.concat(F.lit("CON"), contactid.cast("string"))).alias("contact_no"),
        *_section_values(details, "contactdetails", skip=("contact_no", "phone", "firstname")),
        F.substring(details["firstname"], 1, FIRSTNAME_MAX).alias("firstname"),
        phone.alias("phone"),
    )
    return items.select(
        "seq", "new_id", "doc",
        contact.alias("contact"),
        F.struct(contactid.alias("contactsubscriptionid"), *_section_values(sub, "contactsubdetails")).alias("sub"),
        F.struct(contactid.alias("contactaddressid"), *_section_values(addr, "contactaddress")).alias("address"),
        F.struct(contactid.alias("contactid"), *_section_values(custom, "contactscf", skip=("cf_927",)),
                 F.coalesce(custom["cf_927"], F.lit("0")).alias("cf_927")).alias("custom"),
    )


def contact_insert_tables(rows: DataFrame, *, as_of: dt.datetime) -> dict[str, DataFrame]:
    headers = build_entity_headers(rows.withColumn("entity", F.lit("contact")), as_of=as_of)
    return {
        "crmentity": as_table(headers, "crmentity"),
        "contactdetails": as_table(rows.select("contact.*"), "contactdetails"),
        "contactsubdetails": as_table(rows.select("sub.*"), "contactsubdetails"),
        "contactaddress": as_table(rows.select("address.*"), "contactaddress"),
        "contactscf": as_table(rows.select("custom.*"), "contactscf"),
    }


def contact_insert_report(rows: DataFrame) -> DataFrame:
    return rows.select(
        "seq", F.col("contact.contactid").alias("contactid"), "contact.contact_no", "contact.firstname",
        "contact.lastname", "contact.email", "contact.phone", "contact.accountid", "custom.cf_907",
        "custom.cf_927",
    )


# Patches ----------------------------------------------------------------------------

ACCOUNT_PATCH_SECTIONS = {
    "crmentity": ("crmentity",),
    "account_detail": ("account_detail", "account_details"),
    "account_billads": ("account_billads",),
    "account_shipads": SHIPPING_NAMES,
    "account_custom_fields": ("account_custom_fields",),
}
ACCOUNT_PATCH_TABLES = {
    "crmentity": ("crmentity", "crmid"),
    "account_detail": ("accounts", "accountid"),
    "account_billads": ("accountbillads", "accountaddressid"),
    "account_shipads": ("accountshipads", "accountaddressid"),
    "account_custom_fields": ("accountscf", "accountid"),
}
CONTACT_PATCH_SECTIONS = {
    "crmentity": ("crmentity",),
    "contact_details": ("contact_details",),
    "custom_fields": ("custom_fields",),
}
CONTACT_PATCH_TABLES = {
    "crmentity": ("crmentity", "crmid"),
    "contact_details": ("contactdetails", "contactid"),
    "custom_fields": ("contactscf", "contactid"),
}


def _patch_entries(items: DataFrame, id_key: str, sections: dict[str, tuple[str, ...]], fix) -> DataFrame:
    """One row per (item, section, field) a patch sends: ``id, seq, section, field, value``."""
    doc = F.col("doc")
    parts = []
    for out_name, names in sections.items():
        m = fix(out_name, fd.first_section(doc, names))
        parts.append(F.struct(F.lit(out_name).alias("section"), m.alias("fields")))
    exploded = items.select(
        fd.text(doc, id_key).try_cast("bigint").alias("id"), "seq",
        F.explode(F.array(*parts)).alias("s"),
    )
    entries = exploded.select("id", "seq", "s.section", F.explode("s.fields").alias("field", "value"))
    # A message with a non-empty header section also stamps modifiedtime.
    stamped = exploded.where((F.col("s.section") == "crmentity") & (F.size("s.fields") > 0)).select(
        "id", "seq", F.lit("crmentity").alias("section"), F.lit("modifiedtime").alias("field"),
        F.lit(None).cast("string").alias("value"), F.lit(True).alias("_stamp"))
    return entries.withColumn("_stamp", F.lit(False)).unionByName(stamped).where(F.col("id").isNotNull())


def _fix_account_section(name: str, m: Column) -> Column:
    if name != "account_detail":
        return m
    has_alias = F.map_contains_key(m, ACCOUNT_PHONE_ALIAS)
    m = F.transform_values(m, lambda k, v: F.when(k == "website", clean_website(v)).otherwise(v))
    m = F.map_filter(m, lambda k, v: ~F.coalesce((k == "employees") & (v == ""), F.lit(False)) & ~((k == "phone") & has_alias))
    return F.transform_keys(m, lambda k, v: F.when(k == ACCOUNT_PHONE_ALIAS, F.lit("phone")).otherwise(k))


def _fix_contact_section(name: str, m: Column) -> Column:
    if name != "contact_details":
        return m
    has_alias = F.map_contains_key(m, CONTACT_PHONE_ALIAS)
    m = F.transform_values(m, lambda k, v: F.when(k == "firstname", F.substring(v, 1, FIRSTNAME_MAX))
                           .otherwise(v))
    m = F.map_filter(m, lambda k, v: ~((k == "phone") & has_alias))
    return F.transform_keys(m, lambda k, v: F.when(k == CONTACT_PHONE_ALIAS, F.lit("phone")).otherwise(k))


def final_field_values(entries: DataFrame, *, as_of: dt.datetime) -> DataFrame:
    """Per (id, section, field), the value of the highest ``seq`` that sent the key.

    ``max_by`` aggregates partially before the shuffle, so a hot id costs nothing extra.
    A header section stamps ``modifiedtime`` with ``as_of`` over any sent value.
    """
    stamp = as_of.strftime("%Y-%m-%d %H:%M:%S")
    won = entries.groupBy("id", "section", "field").agg(
        F.max_by(F.struct("value"), "seq").alias("w"), F.max("_stamp").alias("stamped"))
    return won.select("id", "section", "field",
                      F.when(F.col("stamped"), F.lit(stamp)).otherwise(F.col("w.value")).alias("value"))


def _existing(tables: dict[str, DataFrame], targets: dict[str, tuple[str, str]]) -> DataFrame:
    parts = None
    for section, (table, key) in targets.items():
        ids = tables[table].select(F.col(key).alias("id"), F.lit(section).alias("section"))
        parts = ids if parts is None else parts.unionByName(ids)
    return parts


def patch_changes(items: DataFrame, tables: dict[str, DataFrame], *, entity: str,
                  as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """``(changes, not_found)`` for patch items (``seq, doc``) of one entity kind.

    ``changes`` holds ``id, section, field, value`` for targets that exist;
    ``not_found`` the items whose id matches no header row.
    """
    if entity == "account":
        entries = _patch_entries(items, "account_id", ACCOUNT_PATCH_SECTIONS, _fix_account_section)
        targets = ACCOUNT_PATCH_TABLES
    else:
        entries = _patch_entries(items, "contact_id", CONTACT_PATCH_SECTIONS, _fix_contact_section)
        targets = CONTACT_PATCH_TABLES
    values = final_field_values(entries, as_of=as_of)
    changes = values.join(_existing(tables, targets), ["id", "section"], "left_semi")
    id_key = "account_id" if entity == "account" else "contact_id"
    sent = items.select("seq", fd.text(F.col("doc"), id_key).try_cast("bigint").alias("id"))
    not_found = sent.join(tables["crmentity"].select(F.col("crmid").alias("id")), "id", "left_anti")
    return changes, not_found.select("seq", "id", F.lit("not_found").alias("outcome"))


def apply_changes(table: DataFrame, table_name: str, key: str, changes: DataFrame, section: str) -> DataFrame:
    """A new version of ``table``: each row overwritten only in the fields a change names.

    Changes are folded into one map per id (bounded by the table's column count)
    and left-joined on the key; rows without changes pass through unchanged.  A value that
    doesn't fit the column's type, or a null for a column declared not null, keeps the stored one.
    """
    per_id = (changes.where(F.col("section") == section)
              .groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("_m")))
    joined = table.join(per_id.withColumnRenamed("id", key), key, "left")
    out = []
    for f in whole_schema(table_name).fields:
        if f.name == key:
            out.append(F.col(key))
            continue
        sent = F.coalesce(F.map_contains_key(F.col("_m"), f.name), F.lit(False))
        value = F.col("_m")[f.name]
        stored = F.col(f.name) if f.name in table.columns else F.lit(None).cast(f.dataType)
        out.append(F.when(sent & _fits(value, f, table_name), typed(value, f.dataType)).otherwise(stored).alias(f.name))
    return joined.select(*out)


def unstored_values(changes: DataFrame, targets: dict[str, tuple[str, str]]) -> DataFrame:
    """The changes that :func:`apply_changes` leaves out: no such column, or a value that doesn't fit it."""
    stored = F.lit(False)
    for section, (table, _) in targets.items():
        own = F.lit(False)
        for f in whole_schema(table).fields:
            own = own | ((F.col("field") == f.name) & _fits(F.col("value"), f, table))
        stored = stored | ((F.col("section") == section) & own)
    return changes.where(~F.coalesce(stored, F.lit(False)))
