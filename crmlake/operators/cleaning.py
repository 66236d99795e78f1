"""Feed-cleaning jobs: per-message rules applied to whole feeds with native expressions.

Every job takes the inbound feed (or a parsed slice of it) and returns one row per
item; nothing is dropped silently, a rejected item carries a reason.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmlake.functions.expressions import date_lit, remove_whitespace, ts_lit, unicode_strip
from crmlake.functions.urls import base_url
from crmlake.sources import feed as fd
from crmlake.sources.schemas import TEXT_LENGTHS, known_fields

# Delivery verdicts: lower-cased bounce type or status -> verdict.
DELIVERY_VERDICTS = {
    "good": ("delivered", "good", "ok", "success"),
    "bad": ("bounced", "bounce", "failed", "undeliverable", "bad"),
    "risky": ("spam", "complaint", "risky"),
}
DELIVERED_STATUS = "delivered"
# Text layouts tried, in order, for a delivery-log date: (whole-text pattern, Spark format).
DATE_LAYOUTS = (
    (r"^\d{4}-\d{1,2}-\d{1,2}$", "yyyy-M-d"),
    (r"^\d{4}/\d{1,2}/\d{1,2}$", "yyyy/M/d"),
    (r"^\d{1,2}-\d{1,2}-\d{4}$", "d-M-yyyy"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "d/M/yyyy"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),
    (r"^\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}$", "yyyy-M-d'T'H:m:s"),
    (r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$", "yyyy-M-d H:m:s"),
)
DELIVERY_DATE_FIELDS = ("date", "timestamp", "time")
# Epoch seconds from 0001-01-01 to 9999-12-31 23:59:59; others fall back to today.
EPOCH_MIN, EPOCH_MAX = -62135596800, 253402300799
CLICK_ZONE = "Asia/Karachi"
CLICK_REQUIRED = ("campaign_id", "email", "timestamp", "event_type", "Campaign_name")

# Section names of entity messages -> target table; shipping has three spellings.
ACCOUNT_SECTIONS = {
    "crmentity": "crmentity",
    "account_detail": "accounts",
    "account_billads": "accountbillads",
    "account_shipad": "accountshipads",
    "account_ship_address": "accountshipads",
    "account_shipads": "accountshipads",
    "account_custom_fields": "accountscf",
}
CONTACT_SECTIONS = {
    "crmentity": "crmentity",
    "contact_details": "contactdetails",
    "contact_subdetails": "contactsubdetails",
    "contact_address": "contactaddress",
    "custom_fields": "contactscf",
}
SHIPPING_NAMES = ("account_shipad", "account_ship_address", "account_shipads")
ACCOUNT_PHONE_ALIAS = "accountphone"
CONTACT_PHONE_ALIAS = "contactphone"
FIRSTNAME_MAX = 40


def _blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)


# Websites ------------------------------------------------------------------------

def normalize_account_websites(accounts: DataFrame) -> DataFrame:
    """Each account with a non-empty website, and its base URL (scheme and authority)."""
    return (accounts.where(F.col("website").isNotNull() & (F.col("website") != ""))
            .select("accountid", "website", base_url(F.col("website")).alias("base_url")))


# Account inserts -----------------------------------------------------------------

def clean_website(value: Column) -> Column:
    """A non-empty website becomes its base URL; other values stay as sent."""
    return F.when(value.isNotNull() & (value != ""), base_url(value)).otherwise(value)


def clean_account_feed(items: DataFrame) -> DataFrame:
    """Cleaned fields of new-account messages (``items`` from :func:`feed_items`)."""
    detail = fd.section(F.col("doc"), "account_detail")
    custom = fd.section(F.col("doc"), "account_custom_fields")
    phone = F.when(F.map_contains_key(detail, ACCOUNT_PHONE_ALIAS), detail[ACCOUNT_PHONE_ALIAS]).otherwise(
        detail["phone"])
    employees = detail["employees"]
    cf_879 = custom["cf_879"]
    cf_925 = custom["cf_925"]
    return items.select(
        "seq",
        clean_website(detail["website"]).alias("website"),
        _blank_to_null(phone).alias("phone"),
        _blank_to_null(detail["otherphone"]).alias("otherphone"),
        employees.try_cast("int").alias("employees"),
        custom["cf_871"].try_cast("bigint").alias("cf_871"),
        custom["cf_889"].try_cast("int").alias("cf_889"),
        custom["cf_891"].try_cast("decimal(23,5)").alias("cf_891"),
        F.when(cf_879.isNotNull() & (unicode_strip(cf_879) != ""), cf_879).alias("cf_879"),
        F.when(cf_925.isNull() | (cf_925 == ""), date_lit(dt.date(1970, 1, 1)))
        .otherwise(cf_925.try_cast("date")).alias("cf_925"),
    )


# Contact messages ----------------------------------------------------------------

def clean_contact_feed(items: DataFrame) -> DataFrame:
    """Phone alias and first-name cut for contact messages that have a details section."""
    details = fd.section(F.col("doc"), "contact_details")
    has_alias = F.map_contains_key(details, CONTACT_PHONE_ALIAS)
    return items.where(details.isNotNull()).select(
        "seq",
        (has_alias | F.map_contains_key(details, "phone")).alias("phone_present"),
        F.when(has_alias, details[CONTACT_PHONE_ALIAS]).otherwise(details["phone"]).alias("phone"),
        F.substring(details["firstname"], 1, FIRSTNAME_MAX).alias("firstname"),
        details["lastname"].alias("lastname"),
        details["email"].alias("email"),
    )


# Validation ----------------------------------------------------------------------

def _known_keys(table: str, extra: tuple[str, ...] = ()) -> Column:
    return F.array(*[F.lit(k) for k in sorted(set(known_fields(table)) | set(extra))])


def _lengths(table: str, extra: dict[str, int] | None = None, skip: tuple[str, ...] = ()) -> Column:
    limits = {k: v for k, v in {**TEXT_LENGTHS.get(table, {}), **(extra or {})}.items() if k not in skip}
    pairs = []
    for k, v in sorted(limits.items()):
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)


def _has_unknown(m: Column, known: Column) -> Column:
    return F.coalesce(F.size(F.array_except(F.map_keys(m), known)) > 0, F.lit(False))


def _has_too_long(m: Column, limits: Column) -> Column:
    over = F.exists(F.map_entries(m), lambda e: F.length(e["value"]) > F.try_element_at(limits, e["key"]))
    return F.coalesce(over, F.lit(False))


def _section_checks(doc: Column, sections: dict[str, str], entity: str):
    unknown, too_long = F.lit(False), F.lit(False)
    for name, table in sections.items():
        m = fd.section(doc, name)
        if table == "accounts":
            known = _known_keys(table, (ACCOUNT_PHONE_ALIAS,))
            # After cleaning the website is at most 100 characters.
            limits = _lengths(table, {ACCOUNT_PHONE_ALIAS: TEXT_LENGTHS["accounts"]["phone"]}, skip=("website",))
        elif table == "contactdetails":
            known = _known_keys(table, (CONTACT_PHONE_ALIAS, "leadsource"))
            limits = _lengths(table, {CONTACT_PHONE_ALIAS: TEXT_LENGTHS["contactdetails"]["phone"]},
                              skip=("firstname",))
        else:
            extra = ("cf_941",) if table == "contactscf" else ()
            known = _known_keys(table, extra)
            limits = _lengths(table)
        if table == "accountscf":
            # Only-white-space cf_879 is cleaned to null before storing.
            m = F.map_filter(m, lambda k, v: ~((k == "cf_879") & (unicode_strip(v) == "")))
        unknown = unknown | _has_unknown(m, known)
        too_long = too_long | _has_too_long(m, limits)
    return unknown, too_long


def judge_entity_items(feed: DataFrame) -> DataFrame:
    """Account and contact insert messages with their verdict and parsed body.

    One row per item: ``seq, entity, accepted, reject_reason, feed, received_at,
    channel, body, doc``.  The first failing rule gives the reason: unparsable,
    missing_source, missing_details, missing_name, unknown_field, too_long.
    """
    items = fd.parse_bodies(feed.where(F.col("feed").isin("account_insert", "contact_insert")))
    doc = F.col("doc")
    is_account = F.col("feed") == "account_insert"
    header = fd.section(doc, "crmentity")
    missing_source = ~F.coalesce(F.map_contains_key(header, "source"), F.lit(False))
    acc_details = fd.section(doc, "account_detail")
    con_details = fd.section(doc, "contact_details")
    details = F.when(is_account, acc_details).otherwise(con_details)
    missing_details = details.isNull() | (F.size(details) == 0)
    missing_name = ~F.coalesce(
        F.when(is_account, F.map_contains_key(acc_details, "accountname"))
        .otherwise(F.map_contains_key(con_details, "lastname")), F.lit(False))
    acc_unknown, acc_long = _section_checks(doc, ACCOUNT_SECTIONS, "account")
    con_unknown, con_long = _section_checks(doc, CONTACT_SECTIONS, "contact")
    reason = (
        F.when(~F.col("accepted"), F.lit(fd.UNPARSABLE))
        .when(missing_source, F.lit("missing_source"))
        .when(missing_details, F.lit("missing_details"))
        .when(missing_name, F.lit("missing_name"))
        .when(F.when(is_account, acc_unknown).otherwise(con_unknown), F.lit("unknown_field"))
        .when(F.when(is_account, acc_long).otherwise(con_long), F.lit("too_long"))
    )
    return items.select(
        "seq", F.when(is_account, F.lit("account")).otherwise(F.lit("contact")).alias("entity"),
        reason.alias("reject_reason"), "feed", "received_at", "channel", "body", "doc",
    ).withColumn("accepted", F.col("reject_reason").isNull())


def validate_entity_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split account and contact insert messages into verdicts and a quarantine of rejected bodies.

    Returns ``(verdicts, quarantine)``: ``verdicts`` has ``seq, entity, accepted,
    reject_reason`` for every item; ``quarantine`` the rejected items with their body.
    """
    judged = judge_entity_items(feed)
    verdicts = judged.select("seq", "entity", "accepted", "reject_reason")
    quarantine = judged.where(~F.col("accepted")).select(
        "seq", "entity", "feed", "received_at", "channel", "body", "reject_reason")
    return verdicts, quarantine


# Delivery verdicts ---------------------------------------------------------------

def verdict_of(value: Column, verdicts: dict[str, tuple[str, ...]] = DELIVERY_VERDICTS) -> Column:
    """Map a lower-cased status or bounce type to its verdict; null when unmapped."""
    out = None
    for verdict, words in verdicts.items():
        cond = value.isin(*words)
        out = F.when(cond, F.lit(verdict)) if out is None else out.when(cond, F.lit(verdict))
    return out


def delivery_fields(items: DataFrame) -> DataFrame:
    """The fields of delivery-log bodies the rules read, pulled out of ``doc`` once.

    Reading each key once, into plain columns, keeps the rules below small enough
    for whole-stage code generation.
    """
    doc = F.col("doc")
    cols = [
        F.col("seq"),
        fd.text(doc, "recipient").alias("_recipient"),
        fd.is_text(doc, "recipient").alias("_recipient_is_text"),
        fd.text(doc, "email").alias("_email"),
        fd.text(doc, "delivery_log.status").alias("_status"),
        fd.text(doc, "delivery_log.bounce_type").alias("_bounce"),
    ]
    for field in DELIVERY_DATE_FIELDS:
        path = f"delivery_log.{field}"
        cols += [fd.text(doc, path).alias(f"_{field}_text"), fd.kind_of(doc, path).alias(f"_{field}_kind")]
    return items.select(*cols)


def delivery_verdict_columns(verdicts: dict[str, tuple[str, ...]] = DELIVERY_VERDICTS):
    """``(email, verdict, skip_reason)`` over :func:`delivery_fields` columns."""
    recipient = F.col("_recipient")
    raw_email = F.when(F.col("_recipient_is_text") & (recipient != ""), recipient).otherwise(F.col("_email"))
    email = F.lower(unicode_strip(raw_email))
    email = F.when(email != "", email)
    status = F.coalesce(unicode_strip(F.col("_status")), F.lit(""))
    bounce = F.coalesce(unicode_strip(F.col("_bounce")), F.lit(""))
    judged = F.when(F.lower(status) == DELIVERED_STATUS, F.lit("good")).otherwise(
        verdict_of(F.lower(F.when(bounce != "", bounce).otherwise(status)), verdicts))
    incomplete = email.isNull() | ((status == "") & (bounce == ""))
    skip = F.when(incomplete, F.lit("incomplete")).when(judged.isNull(), F.lit("unmappable"))
    return email, F.when(skip.isNull(), judged), skip


def classify_delivery_logs(items: DataFrame, verdicts: dict[str, tuple[str, ...]] = DELIVERY_VERDICTS) -> DataFrame:
    """Address and verdict of each delivery log, or why it is skipped.

    ``items`` are delivery-log messages from :func:`crmlake.sources.feed.feed_items`.
    """
    email, verdict, skip = delivery_verdict_columns(verdicts)
    return delivery_fields(items).select("seq", email.alias("email"), verdict.alias("verdict"),
                                         skip.alias("skip_reason"))


# Delivery dates ------------------------------------------------------------------

def _is_numeric_kind(kind: Column) -> Column:
    return F.coalesce(kind.rlike(fd._NUMERIC_TYPES), F.lit(False))


def _usable(field: str) -> Column:
    value, kind = F.col(f"_{field}_text"), F.col(f"_{field}_kind")
    zero = _is_numeric_kind(kind) & (value.try_cast("double") == 0)
    bool_false = F.coalesce(kind == "BOOLEAN", F.lit(False)) & (value == "false")
    return value.isNotNull() & (value != "") & ~F.coalesce(zero, F.lit(False)) & ~bool_false


def _text_date(text: Column) -> tuple[Column, Column]:
    parsed = None
    for pattern, fmt in DATE_LAYOUTS:
        attempt = F.when(text.rlike(pattern), F.to_date(F.try_to_timestamp(text, F.lit(fmt))))
        parsed = attempt if parsed is None else F.coalesce(parsed, attempt)
    head = F.substring(text, 1, 8)
    digits = F.when(head.rlike(r"^\d{8}$"), F.to_date(F.try_to_timestamp(head, F.lit("yyyyMMdd"))))
    return parsed, digits


def delivery_date_columns(*, as_of: dt.datetime):
    """``(log_date, date_rule)`` over :func:`delivery_fields` columns."""
    chosen_text, chosen_is_num = None, None
    for field in DELIVERY_DATE_FIELDS:
        ok = _usable(field)
        t = F.when(ok, F.col(f"_{field}_text"))
        n = F.when(ok, _is_numeric_kind(F.col(f"_{field}_kind")))
        chosen_text = t if chosen_text is None else F.coalesce(chosen_text, t)
        chosen_is_num = n if chosen_is_num is None else F.coalesce(chosen_is_num, n)
    return chosen_text, chosen_is_num


def _dated(fields: DataFrame, *, as_of: dt.datetime) -> DataFrame:
    """Add ``log_date`` and ``date_rule`` to :func:`delivery_fields` rows."""
    chosen_text, chosen_is_num = delivery_date_columns(as_of=as_of)
    chosen = fields.withColumns({"_chosen": chosen_text, "_chosen_num": chosen_is_num})
    text = F.col("_chosen")
    seconds = text.try_cast("double")
    in_range = (seconds >= EPOCH_MIN) & (seconds <= EPOCH_MAX)
    epoch_date = F.when(F.col("_chosen_num") & in_range,
                        F.date_add(date_lit(dt.date(1970, 1, 1)), F.floor(seconds / 86400).cast("int")))
    by_format, by_digits = _text_date(F.when(~F.col("_chosen_num"), text))
    dated = chosen.withColumns({"_epoch": epoch_date, "_format": by_format, "_digits": by_digits})
    log_date = F.coalesce(F.col("_epoch"), F.col("_format"), F.col("_digits"), date_lit(as_of.date()))
    rule = (F.when(F.col("_epoch").isNotNull(), F.lit("epoch")).when(F.col("_format").isNotNull(), F.lit("format"))
            .when(F.col("_digits").isNotNull(), F.lit("digits")).otherwise(F.lit("today")))
    return dated.withColumns({"log_date": log_date, "date_rule": rule})


def date_delivery_logs(items: DataFrame, *, as_of: dt.datetime) -> DataFrame:
    """Date of each delivery log from its first usable date field, with the rule that gave it."""
    return _dated(delivery_fields(items), as_of=as_of).select("seq", "log_date", "date_rule")


def judge_delivery_logs(items: DataFrame, *, as_of: dt.datetime,
                        verdicts: dict[str, tuple[str, ...]] = DELIVERY_VERDICTS) -> DataFrame:
    """Address, verdict, skip reason and date of each delivery log in one pass over the items."""
    email, verdict, skip = delivery_verdict_columns(verdicts)
    return _dated(delivery_fields(items), as_of=as_of).select(
        "seq", email.alias("email"), verdict.alias("verdict"), skip.alias("skip_reason"), "log_date", "date_rule")


# Clicks --------------------------------------------------------------------------

def karachi_wall_time(utc: Column, zone: str = CLICK_ZONE) -> Column:
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def normalize_click_events(items: DataFrame, *, as_of: dt.datetime, zone: str = CLICK_ZONE) -> DataFrame:
    """Cleaned campaign clicks; an item missing a required field is rejected on its own.

    Epoch nanoseconds (an integer or all-digit text) are divided as integers and
    shown as wall time in ``zone``; any other timestamp becomes ``as_of`` (UTC) there.
    """
    doc = F.col("doc")
    complete = F.lit(True)
    for key in CLICK_REQUIRED:
        complete = complete & fd.present(doc, key)
    complete = complete & fd.has_value(doc, "email")
    raw_ts = fd.text(doc, "timestamp")
    integer_ts = fd.is_integer(doc, "timestamp") | (fd.is_text(doc, "timestamp") & raw_ts.rlike(r"^\d+$"))
    nanos = F.when(integer_ts, raw_ts.try_cast("decimal(38,0)"))
    secs = F.call_function("div", nanos, F.lit(1_000_000_000).cast("decimal(38,0)"))
    utc = F.when((secs >= EPOCH_MIN) & (secs <= EPOCH_MAX),
                 F.timestamp_add("SECOND", secs.cast("long"), ts_lit(dt.datetime(1970, 1, 1))))
    wall = F.coalesce(karachi_wall_time(utc, zone), karachi_wall_time(ts_lit(as_of), zone))
    link = F.coalesce(remove_whitespace(fd.text(doc, "link")), F.lit(""))
    fields = [
        (fd.text(doc, "campaign_id"), "campaign_id"),
        (F.lower(unicode_strip(fd.text(doc, "email"))), "email"),
        (link, "link"),
        (wall.cast("timestamp_ntz"), "timestamp"),
        (fd.text(doc, "event_type"), "event_type"),
        (fd.text(doc, "Campaign_name"), "campaign_name"),
    ]
    return items.select("seq", complete.alias("accepted"),
                        *[F.when(complete, c).alias(name) for c, name in fields])
