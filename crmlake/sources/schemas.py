"""Declared schemas of the CRM tables.

``SCHEMAS`` has the columns that every copy of a table holds, :func:`whole_schema` also those
that only a live database and tables written by inserts have.

Ids are 64-bit, times are wall-clock ``timestamp_ntz``.  ``KEYS`` names each table's
key column (``None`` for logs without one) and ``REQUIRED`` the columns declared not
null.  ``TEXT_LENGTHS`` holds the declared ``varchar`` lengths that inserts enforce.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "ts": T.TimestampNTZType(),
    "rev": T.DecimalType(25, 8),
    "amt": T.DecimalType(23, 5),
}


def _struct(spec: str) -> T.StructType:
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    "crmentity": _struct(
        "crmid bigint, smcreatorid bigint, smownerid bigint, modifiedby bigint, setype string,"
        " description string, createdtime ts, modifiedtime ts, viewedtime ts, status string,"
        " version int, presence int, deleted int, source string, label string"
    ),
    "accounts": _struct(
        "accountid bigint, account_no string, accountname string, parentid bigint, account_type string,"
        " industry string, annualrevenue rev, rating string, ownership string, phone string,"
        " otherphone string, email1 string, website string, employees int, emailoptout string,"
        " isconvertedfromlead string"
    ),
    "accountscf": _struct(
        "accountid bigint, cf_869 string, cf_871 bigint, cf_879 string, cf_885 date, cf_889 int,"
        " cf_891 amt, cf_909 string, cf_911 string, cf_913 string, cf_925 date, cf_933 string,"
        " cf_935 date, cf_937 date, cf_943 date"
    ),
    "accountbillads": _struct(
        "accountaddressid bigint, bill_city string, bill_code string, bill_country string,"
        " bill_state string, bill_street string, bill_pobox string"
    ),
    "accountshipads": _struct(
        "accountaddressid bigint, ship_city string, ship_code string, ship_country string,"
        " ship_state string, ship_street string, ship_pobox string"
    ),
    "contactdetails": _struct(
        "contactid bigint, contact_no string, accountid bigint, salutation string, firstname string,"
        " lastname string, email string, phone string, mobile string, title string, department string,"
        " secondaryemail string, donotcall string, emailoptout string, leadsource string"
    ),
    "contactscf": _struct(
        "contactid bigint, cf_853 string, cf_907 string, cf_923 date, cf_927 string, cf_929 date,"
        " cf_931 date, cf_939 date, cf_941 date"
    ),
    "contactsubdetails": _struct(
        "contactsubscriptionid bigint, homephone string, otherphone string, assistant string,"
        " assistantphone string, birthday date, leadsource string"
    ),
    "contactaddress": _struct(
        "contactaddressid bigint, mailingcity string, mailingstreet string, mailingcountry string,"
        " othercountry string, mailingstate string, mailingpobox string, othercity string,"
        " otherstate string, mailingzip string, otherzip string, otherstreet string, otherpobox string"
    ),
    "users": _struct(
        "id bigint, user_name string, first_name string, last_name string, title string,"
        " email1 string, email2 string, secondaryemail string, deleted int"
    ),
    "interactions": _struct(
        "id bigint, interaction_type_id int, occurred_at ts, email string, description string,"
        " status string, post_url string"
    ),
    "interaction_types": _struct("id int, name string, description string"),
    "freetagged_objects": _struct(
        "tag_id int, tagger_id bigint, object_id bigint, module string, tagged_on ts"
    ),
    "phone_enrichment_logs": _struct("Platform string, Datetime ts, Phone string, crmid bigint"),
    "inbound_feed": _struct("seq bigint, feed string, received_at ts, channel string, body string"),
    "contact_documents": _struct("document_id bigint, email string, document string"),
    "email_clicks": _struct(
        "id bigint, event_type string, campaign_id string, email string, link string, timestamp ts,"
        " processed int, campaignName string, platform string, salesforceID string, lead_owner_id string"
    ),
}

# Tables that every CRM database holds; the rest are optional extras.
CORE_TABLES = (
    "crmentity", "accounts", "accountscf", "accountbillads", "accountshipads",
    "contactdetails", "contactscf", "interactions", "interaction_types",
    "freetagged_objects", "phone_enrichment_logs",
)

KEYS: dict[str, str | None] = {
    "crmentity": "crmid",
    "accounts": "accountid",
    "accountscf": "accountid",
    "accountbillads": "accountaddressid",
    "accountshipads": "accountaddressid",
    "contactdetails": "contactid",
    "contactscf": "contactid",
    "contactsubdetails": "contactsubscriptionid",
    "contactaddress": "contactaddressid",
    "users": "id",
    "interactions": "id",
    "interaction_types": "id",
    "freetagged_objects": None,
    "phone_enrichment_logs": None,
    "inbound_feed": "seq",
    "contact_documents": "document_id",
    "email_clicks": "id",
}

# Columns declared NOT NULL.
REQUIRED: dict[str, tuple[str, ...]] = {
    "crmentity": ("crmid", "smcreatorid", "smownerid", "modifiedby", "createdtime",
                  "modifiedtime", "version", "deleted"),
    "accounts": ("accountid", "account_no", "accountname"),
    "accountscf": ("accountid", "cf_933"),
    "accountbillads": ("accountaddressid",),
    "accountshipads": ("accountaddressid",),
    "contactdetails": ("contactid", "contact_no", "lastname"),
    "contactscf": ("contactid", "cf_927"),
    "contactsubdetails": ("contactsubscriptionid",),
    "contactaddress": ("contactaddressid",),
    "users": ("id", "deleted"),
    "interactions": ("id",),
    "interaction_types": ("id",),
    "freetagged_objects": (),
    "phone_enrichment_logs": (),
    "inbound_feed": ("seq", "feed", "received_at", "channel", "body"),
    "contact_documents": ("document_id",),
    "email_clicks": ("id",),
}

# Declared varchar lengths of the columns an insert writes (the CRM's DDL).
TEXT_LENGTHS: dict[str, dict[str, int]] = {
    "crmentity": {"setype": 100, "description": 64000, "status": 50, "source": 100, "label": 255},
    "accounts": {
        "account_no": 100, "accountname": 100, "account_type": 200, "industry": 200,
        "rating": 200, "ownership": 50, "siccode": 50, "tickersymbol": 30, "phone": 30,
        "otherphone": 30, "email1": 100, "email2": 100, "website": 100, "fax": 30,
        "emailoptout": 3, "notify_owner": 3, "isconvertedfromlead": 3, "tags": 1,
    },
    "accountbillads": {"bill_city": 30, "bill_code": 30, "bill_country": 30, "bill_state": 30,
                       "bill_street": 250, "bill_pobox": 30},
    "accountshipads": {"ship_city": 30, "ship_code": 30, "ship_country": 30, "ship_state": 30,
                       "ship_pobox": 30, "ship_street": 250},
    "accountscf": {
        "cf_869": 255, "cf_879": 255, "cf_881": 255, "cf_883": 255, "cf_887": 255,
        "cf_893": 255, "cf_895": 255, "cf_897": 85, "cf_899": 255, "cf_901": 55, "cf_903": 255,
        "cf_905": 55, "cf_909": 25, "cf_911": 25, "cf_913": 25, "cf_915": 25, "cf_917": 25,
        "cf_919": 25, "cf_921": 25, "cf_933": 3,
    },
    "contactdetails": {
        "contact_no": 100, "salutation": 200, "firstname": 40, "lastname": 80, "email": 100,
        "phone": 50, "mobile": 50, "title": 255, "department": 30, "fax": 50, "reportsto": 30,
        "training": 50, "usertype": 50, "contacttype": 50, "otheremail": 100,
        "secondaryemail": 100, "donotcall": 3, "emailoptout": 3, "imagename": 150,
        "reference": 3, "notify_owner": 3, "isconvertedfromlead": 3, "tags": 1,
    },
    "contactsubdetails": {"homephone": 50, "otherphone": 50, "assistant": 30,
                          "assistantphone": 50, "leadsource": 200},
    "contactaddress": {
        "mailingcity": 40, "mailingstreet": 250, "mailingcountry": 40, "othercountry": 30,
        "mailingstate": 30, "mailingpobox": 30, "othercity": 40, "otherstate": 50,
        "mailingzip": 30, "otherzip": 30, "otherstreet": 250, "otherpobox": 30,
    },
    "contactscf": {"cf_853": 255, "cf_855": 20, "cf_859": 20, "cf_863": 20, "cf_867": 20,
                   "cf_875": 255, "cf_877": 255, "cf_907": 255, "cf_927": 3},
}

# Non-text columns a section may carry (known fields beyond TEXT_LENGTHS).
OTHER_FIELDS: dict[str, tuple[str, ...]] = {
    "crmentity": ("crmid", "smcreatorid", "smownerid", "modifiedby", "createdtime",
                  "modifiedtime", "viewedtime", "version", "presence", "deleted"),
    "accounts": ("accountid", "parentid", "annualrevenue", "employees"),
    "accountbillads": ("accountaddressid",),
    "accountshipads": ("accountaddressid",),
    "accountscf": ("accountid", "cf_871", "cf_885", "cf_889", "cf_891", "cf_925", "cf_935",
                   "cf_937", "cf_943"),
    "contactdetails": ("contactid", "accountid"),
    "contactsubdetails": ("contactsubscriptionid", "birthday", "laststayintouchrequest",
                          "laststayintouchsavedate"),
    "contactaddress": ("contactaddressid",),
    "contactscf": ("contactid", "cf_857", "cf_923", "cf_929", "cf_931", "cf_939", "cf_941"),
}


def known_fields(table: str) -> list[str]:
    """All column names a write payload may name for ``table``."""
    return sorted(set(TEXT_LENGTHS.get(table, {})) | set(OTHER_FIELDS.get(table, ())))


def whole_schema(table: str) -> T.StructType:
    """Every declared column of ``table``: those of ``SCHEMAS`` first, then the others by name."""
    common = SCHEMAS[table].fields
    whole_numbers = ("laststayintouchrequest", "laststayintouchsavedate")
    more = [T.StructField(name, T.IntegerType() if name in whole_numbers else T.StringType())
            for name in known_fields(table) if name not in SCHEMAS[table].names]
    return T.StructType([*common, *more])
