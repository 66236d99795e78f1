"""Entity lookups, in bulk: a table of keys in, one row per key out.

Each lookup left-joins the matching entity onto its keys, so a miss gives a row of
nulls.  Where several entities match a key the lowest id wins, picked with a
``min`` over a struct led by the id, which aggregates partially before the shuffle
and so copes with a key shared by many rows.

*Live* means ``crmentity.deleted = 0``.  Lookups by id include deleted entities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCOUNT_PHONES = ("phone", "otherphone", "cf_909", "cf_911", "cf_913", "cf_915", "cf_917", "cf_919", "cf_921")
CONTACT_PHONES = ("phone", "mobile", "homephone", "otherphone", "assistantphone")


def _live(crmentity: DataFrame) -> DataFrame:
    return crmentity.where(F.col("deleted") == 0).select("crmid")


def _present(df: DataFrame, names) -> list[str]:
    return [c for c in names if c in df.columns]


def _lowest_id_per_key(rows: DataFrame, key: str, id_col: str, value_cols: list[str]) -> DataFrame:
    """Per key, the row with the lowest id: ``min(struct(id, values...))``."""
    best = rows.groupBy(key).agg(F.min(F.struct(id_col, *value_cols)).alias("best"))
    return best.select(key, *[F.col(f"best.{c}").alias(c) for c in [id_col, *value_cols]])


def users_by_name(keys: DataFrame, users: DataFrame) -> DataFrame:
    """Live staff users by ``user_name``, without credential columns.

    ``keys`` has a ``user_name`` column; a name held by several live users gives the
    lowest id.
    """
    cols = ["first_name", "last_name", "title", "email1", "email2", "secondaryemail"]
    live = users.where(F.col("deleted") == 0).select("id", "user_name", *cols)
    best = _lowest_id_per_key(live, "user_name", "id", cols)
    return keys.select("user_name").join(best, "user_name", "left").select("id", "user_name", *cols)


def assembled_accounts(
    crmentity: DataFrame, accounts: DataFrame, accountbillads: DataFrame,
    accountshipads: DataFrame, accountscf: DataFrame,
) -> DataFrame:
    """Accounts whose header, account, billing, shipping and custom-field rows all exist.

    Every input is joined on the same id, so the planner shuffles each once on it.
    """
    return (
        crmentity.withColumnRenamed("crmid", "accountid")
        .join(accounts, "accountid", "inner")
        .join(accountbillads.withColumnRenamed("accountaddressid", "accountid"), "accountid", "inner")
        .join(accountshipads.withColumnRenamed("accountaddressid", "accountid"), "accountid", "inner")
        .join(accountscf, "accountid", "inner")
    )


ACCOUNT_BY_ID_COLUMNS = (
    "setype", "deleted", "accountname", "account_type", "annualrevenue", "website", "bill_country",
    "bill_city", "ship_country", "ship_city", "cf_869", "cf_925", "cf_933",
)


def accounts_by_id(
    keys: DataFrame, crmentity: DataFrame, accounts: DataFrame, accountbillads: DataFrame,
    accountshipads: DataFrame, accountscf: DataFrame, columns=ACCOUNT_BY_ID_COLUMNS,
) -> DataFrame:
    """For each ``crmid`` key: ``found`` and the assembled account's columns (deleted ones included)."""
    full = assembled_accounts(crmentity, accounts, accountbillads, accountshipads, accountscf).select(
        F.col("accountid").alias("crmid"), F.lit(True).alias("found"), *columns)
    return keys.select("crmid").join(full, "crmid", "left").select(
        "crmid", F.coalesce(F.col("found"), F.lit(False)).alias("found"), *columns)


def assembled_contacts(
    crmentity: DataFrame, contactdetails: DataFrame, contactscf: DataFrame,
    contactsubdetails: DataFrame | None = None, contactaddress: DataFrame | None = None,
) -> DataFrame:
    """Contacts whose header, details and custom-field rows exist (and subdetail and
    address rows, when those tables are given)."""
    out = (crmentity.withColumnRenamed("crmid", "contactid")
           .join(contactdetails, "contactid", "inner")
           .join(contactscf, "contactid", "inner"))
    if contactsubdetails is not None:
        sub = contactsubdetails.withColumnRenamed("contactsubscriptionid", "contactid")
        sub = sub.select("contactid", *[F.col(c).alias(f"sub_{c}") if c in out.columns else F.col(c)
                                        for c in sub.columns if c != "contactid"])
        out = out.join(sub, "contactid", "inner")
    if contactaddress is not None:
        out = out.join(contactaddress.withColumnRenamed("contactaddressid", "contactid"), "contactid", "inner")
    return out


CONTACT_BY_ID_COLUMNS = (
    "setype", "deleted", "firstname", "lastname", "email", "phone", "mobile", "accountid",
    "cf_907", "cf_923", "cf_927", "cf_929", "cf_931",
)


def contacts_by_id(
    keys: DataFrame, crmentity: DataFrame, contactdetails: DataFrame, contactscf: DataFrame,
    contactsubdetails: DataFrame | None = None, contactaddress: DataFrame | None = None,
    columns=CONTACT_BY_ID_COLUMNS,
) -> DataFrame:
    """For each ``crmid`` key: ``found`` and the assembled contact's columns (deleted ones included)."""
    full = assembled_contacts(crmentity, contactdetails, contactscf, contactsubdetails, contactaddress)
    cols = [c for c in columns if c in full.columns]
    full = full.select(F.col("contactid").alias("crmid"), F.lit(True).alias("found"), *cols)
    return keys.select("crmid").join(full, "crmid", "left").select(
        "crmid", F.coalesce(F.col("found"), F.lit(False)).alias("found"), *cols)


def distinct_keys(values: Column, alias: str, source: DataFrame, lower: bool = False) -> DataFrame:
    """Distinct non-null, non-empty key values (lower-cased when asked)."""
    v = F.lower(values) if lower else values
    return source.select(v.alias(alias)).where(F.col(alias).isNotNull() & (F.col(alias) != "")).distinct()


def account_phones_by_domain(
    keys: DataFrame, crmentity: DataFrame, accounts: DataFrame, accountscf: DataFrame
) -> DataFrame:
    """For each exact ``domain`` key, the lowest-id live account with that ``cf_869`` and its phones."""
    phones = _present(accountscf, ACCOUNT_PHONES[2:])
    live = (accountscf.select(F.col("cf_869").alias("domain"), "accountid", *phones)
            .join(accounts.select("accountid", "accountname", "phone", "otherphone"), "accountid", "inner")
            .join(_live(crmentity).withColumnRenamed("crmid", "accountid"), "accountid", "left_semi"))
    value_cols = ["accountname", "phone", "otherphone", *phones]
    best = _lowest_id_per_key(live, "domain", "accountid", value_cols)
    return keys.select("domain").join(best, "domain", "left").select("domain", "accountid", *value_cols)


def contact_phones_by_email(
    keys: DataFrame, crmentity: DataFrame, contactdetails: DataFrame,
    contactsubdetails: DataFrame | None = None,
) -> DataFrame:
    """For each exact ``email`` key, the lowest-id live contact with that email, names and phones."""
    live = (contactdetails.select("email", "contactid", "firstname", "lastname", "phone", "mobile")
            .join(_live(crmentity).withColumnRenamed("crmid", "contactid"), "contactid", "left_semi"))
    value_cols = ["firstname", "lastname", "phone", "mobile"]
    if contactsubdetails is not None:
        sub = contactsubdetails.select(F.col("contactsubscriptionid").alias("contactid"),
                                       "homephone", "otherphone", "assistantphone")
        live = live.join(sub, "contactid", "left")
        value_cols += ["homephone", "otherphone", "assistantphone"]
    best = _lowest_id_per_key(live, "email", "contactid", value_cols)
    return keys.select("email").join(best, "email", "left").select("email", "contactid", *value_cols)


def _zero_as_null_double(c: Column) -> Column:
    return F.when(c != 0, c.cast("double"))


def account_profiles_by_domain(
    keys: DataFrame, crmentity: DataFrame, accounts: DataFrame, accountbillads: DataFrame,
    accountshipads: DataFrame, accountscf: DataFrame,
) -> DataFrame:
    """For each lower-cased ``domain_key``, the profile of the lowest-id live, fully assembled account.

    Dates are written as ``yyyy-MM-dd`` text; revenue and funding become doubles,
    with 0 shown as null.
    """
    full = assembled_accounts(crmentity, accounts, accountbillads, accountshipads, accountscf).where(
        F.col("deleted") == 0)
    rows = full.select(
        F.lower("cf_869").alias("domain_key"), "accountid", "accountname", "account_type", "website",
        _zero_as_null_double(F.col("annualrevenue")).alias("annualrevenue"), "bill_country", "ship_country",
        F.date_format("cf_885", "yyyy-MM-dd").alias("cf_885"),
        _zero_as_null_double(F.col("cf_891")).alias("cf_891"),
    )
    value_cols = ["accountname", "account_type", "website", "annualrevenue", "bill_country", "ship_country",
                  "cf_885", "cf_891"]
    best = _lowest_id_per_key(rows, "domain_key", "accountid", value_cols)
    return keys.select("domain_key").join(best, "domain_key", "left").select(
        "domain_key", "accountid", *value_cols)


def contact_profiles_by_email(
    keys: DataFrame, crmentity: DataFrame, contactdetails: DataFrame, contactscf: DataFrame,
    contactsubdetails: DataFrame | None = None, contactaddress: DataFrame | None = None,
) -> DataFrame:
    """For each lower-cased ``email_key``, the profile of the lowest-id live, fully assembled contact.

    ``phone`` is returned as ``contactphone`` and dates as ``yyyy-MM-dd`` text.
    """
    full = assembled_contacts(crmentity, contactdetails, contactscf, contactsubdetails, contactaddress).where(
        F.col("deleted") == 0)
    rows = full.select(
        F.lower("email").alias("email_key"), "contactid", "salutation", "firstname", "lastname", "email",
        F.col("phone").alias("contactphone"), "mobile", "title", "department", "accountid", "cf_907",
        F.date_format("cf_923", "yyyy-MM-dd").alias("cf_923"),
    )
    value_cols = [c for c in rows.columns if c not in ("email_key", "contactid")]
    best = _lowest_id_per_key(rows, "email_key", "contactid", value_cols)
    return keys.select("email_key").join(best, "email_key", "left").select("email_key", "contactid", *value_cols)
