"""Plain-Python versions of the feed rules, replayed message by message in arrival order.

They read the same Parquet files as the jobs, with pandas and ``json``, and follow
the rules one message at a time, the way a single client applying the feed would.
The jobs must produce the same rows without replaying anything.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re

import pandas as pd

AS_OF = dt.datetime(2025, 6, 28, 12, 0, 0)
TODAY = AS_OF.date()
EPOCH_MIN, EPOCH_MAX = -62135596800, 253402300799
KARACHI = dt.timedelta(hours=5)


def table(tables_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(tables_dir, f"{name}.parquet"))


def messages(tables_dir: str, kind: str) -> list[tuple[int, dict]]:
    """``(seq, body)`` of feed messages of one kind whose body is a JSON object, in ``seq`` order."""
    feed = table(tables_dir, "inbound_feed")
    feed = feed[feed["feed"] == kind].sort_values("seq")
    out = []
    for seq, body in zip(feed["seq"], feed["body"]):
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if isinstance(doc, dict):
            out.append((int(seq), doc))
    return out


def text(v):
    """A JSON value as the text the jobs see: strings as they are, numbers as written."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return repr(v)
    return json.dumps(v, separators=(",", ":"))


def is_null(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v))


# Delivery logs ---------------------------------------------------------------------------

VERDICTS = {
    **{w: "good" for w in ("delivered", "good", "ok", "success")},
    **{w: "bad" for w in ("bounced", "bounce", "failed", "undeliverable", "bad")},
    **{w: "risky" for w in ("spam", "complaint", "risky")},
}


def classify(doc: dict):
    rec = doc.get("recipient")
    raw = rec if isinstance(rec, str) and rec != "" else text(doc.get("email"))
    email = raw.strip().lower() if raw is not None else None
    email = email or None
    dl = doc.get("delivery_log") if isinstance(doc.get("delivery_log"), dict) else {}
    status = (text(dl.get("status")) or "").strip()
    bounce = (text(dl.get("bounce_type")) or "").strip()
    if email is None or (status == "" and bounce == ""):
        return email, None, "incomplete"
    if status.lower() == "delivered":
        return email, "good", None
    verdict = VERDICTS.get((bounce or status).lower())
    return (email, verdict, None) if verdict else (email, None, "unmappable")


_LAYOUTS = (
    (r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", "ymd"),
    (r"([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})", "ymd"),
    (r"([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})", "dmy"),
    (r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", "dmy"),
    (r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", "mdy"),
    (r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})", "ymdhms"),
    (r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})", "ymdhms"),
)


def _valid(y, m, d, hh=0, mm=0, ss=0):
    try:
        dt.datetime(y, m, d, hh, mm, ss)
        return dt.date(y, m, d)
    except ValueError:
        return None


def date_of(doc: dict):
    dl = doc.get("delivery_log") if isinstance(doc.get("delivery_log"), dict) else {}
    value = None
    for field in ("date", "timestamp", "time"):
        v = dl.get(field)
        if v is None or v == "" or v is False:
            continue
        if isinstance(v, (int, float)) and not isinstance(v, bool) and v == 0:
            continue
        value = v
        break
    if value is None:
        return TODAY, "today"
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        if EPOCH_MIN <= value <= EPOCH_MAX:
            return dt.date(1970, 1, 1) + dt.timedelta(days=math.floor(value / 86400)), "epoch"
        return TODAY, "today"
    if not isinstance(value, str):
        return TODAY, "today"
    for pattern, order in _LAYOUTS:
        m = re.fullmatch(pattern, value)
        if not m:
            continue
        g = [int(x) for x in m.groups()]
        if order == "ymd":
            d = _valid(g[0], g[1], g[2])
        elif order == "dmy":
            d = _valid(g[2], g[1], g[0])
        elif order == "mdy":
            d = _valid(g[2], g[0], g[1])
        else:
            d = _valid(*g)
        if d:
            return d, "format"
    head = value[:8]
    if re.fullmatch(r"[0-9]{8}", head):
        d = _valid(int(head[:4]), int(head[4:6]), int(head[6:8]))
        if d:
            return d, "digits"
    return TODAY, "today"


def contacts_with_custom(tables_dir: str) -> pd.DataFrame:
    cd = table(tables_dir, "contactdetails")
    cf = table(tables_dir, "contactscf")
    cd = cd[cd["contactid"].isin(set(cf["contactid"]))]
    return cd[cd["email"].notna()]


def email_status(tables_dir: str):
    """``(updates, audit)``: contact verdicts after the feed, and the per-item audit rows."""
    contacts = contacts_with_custom(tables_dir)
    by_key: dict[str, list[int]] = {}
    for cid, email in zip(contacts["contactid"], contacts["email"]):
        by_key.setdefault(email.lower(), []).append(int(cid))
    latest, audit = {}, []
    for seq, doc in messages(tables_dir, "delivery_log"):
        email, verdict, skip = classify(doc)
        day, _ = date_of(doc)
        n = len(by_key.get(email, [])) if email else 0
        if verdict:
            latest[email] = (verdict, day)
        status = "updated" if verdict and n > 0 else "skipped"
        reason = skip if skip else (None if n > 0 else "no_contact")
        audit.append((seq, email, status, reason, n))
    updates = {}
    for email, (verdict, day) in latest.items():
        for cid in by_key.get(email, []):
            updates[cid] = (verdict, day)
    return updates, audit


# Customer status -------------------------------------------------------------------------

def live_entities(tables_dir: str):
    """``{(type, key): [ids]}`` of live contacts and accounts, and their custom dates."""
    header = table(tables_dir, "crmentity")
    live_ids = set(header.loc[header["deleted"] == 0, "crmid"])
    index: dict[tuple[str, str], list[int]] = {}
    dates: dict[tuple[str, int], tuple] = {}
    cd, cf = table(tables_dir, "contactdetails"), table(tables_dir, "contactscf")
    cf_ids = set(cf["contactid"])
    for cid, email, first, last in zip(cd["contactid"], cd["email"], cd["firstname"], cd["lastname"]):
        if cid in live_ids and cid in cf_ids and not is_null(email):
            index.setdefault(("contact", email.lower()), []).append(int(cid))
    for cid, p, e in zip(cf["contactid"], cf["cf_929"], cf["cf_931"]):
        dates[("contact", int(cid))] = (p, e)
    acf = table(tables_dir, "accountscf")
    for aid, dom, p, e in zip(acf["accountid"], acf["cf_869"], acf["cf_935"], acf["cf_937"]):
        if aid in live_ids and not is_null(dom):
            index.setdefault(("account", dom.lower()), []).append(int(aid))
        dates[("account", int(aid))] = (p, e)
    return index, dates


def replay_customer_status(tables_dir: str, types=("contact", "account"), statuses=("active", "inactive")):
    """Apply customer-status messages one at a time; returns ``{(type, id): state}``.

    A state holds the key, whether the entity was created, its flag and whether the
    purchase and ex-customer dates were set.
    """
    index, _ = live_entities(tables_dir)
    counter = int(table(tables_dir, "crmentity")["crmid"].max())
    state: dict[tuple[str, int], dict] = {}
    for seq, doc in messages(tables_dir, "customer_status"):
        status = text(doc.get("status"))
        status = status.strip().lower() if status is not None else None
        dtype = doc.get("dataType")
        if status not in statuses or dtype not in types:
            continue
        key_text = text(doc.get("email" if dtype == "contact" else "domain"))
        if key_text is None or key_text == "":
            continue
        key = key_text.lower()
        ids = index.get((dtype, key), [])
        if status == "active":
            if ids:
                target = min(ids)
                s = state.setdefault((dtype, target), {"key": key, "created": False, "purchase": False, "ex": False})
            else:
                counter += 1
                target = counter
                index[(dtype, key)] = [target]
                if dtype == "contact":
                    names = ((text(doc.get("firstname")) or "Valued")[:40], (text(doc.get("lastname")) or "Customer")[:80])
                else:
                    names = ((text(doc.get("accountname")) or key_text)[:100], None)
                s = state.setdefault((dtype, target), {"key": key, "created": True, "purchase": False, "ex": False,
                                                       "names": names})
            s["flag"], s["purchase"] = "1", True
        else:
            for target in ids:
                s = state.setdefault((dtype, target), {"key": key, "created": False, "purchase": False, "ex": False})
                s["flag"], s["ex"] = "0", True
    return state


# Ingest ----------------------------------------------------------------------------------

def click_rows(tables_dir: str) -> list[tuple]:
    """Clicks kept after normalizing and keeping the first arrival per (campaign, email, link)."""
    seen, out = set(), []
    for seq, doc in messages(tables_dir, "click"):
        if any(k not in doc for k in ("campaign_id", "email", "timestamp", "event_type", "Campaign_name")):
            continue
        if doc["email"] is None:
            continue
        email = text(doc["email"]).strip().lower()
        link = re.sub(r"\s+", "", text(doc.get("link")) or "")
        ts = doc["timestamp"]
        digits = (isinstance(ts, int) and not isinstance(ts, bool)) or (
            isinstance(ts, str) and re.fullmatch(r"[0-9]+", ts))
        when = AS_OF + KARACHI
        if digits:
            secs = int(ts) // 1_000_000_000
            if EPOCH_MIN <= secs <= EPOCH_MAX:
                when = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=secs) + KARACHI
        campaign = text(doc["campaign_id"])
        if campaign is not None:
            if (campaign, email, link) in seen:
                continue
            seen.add((campaign, email, link))
        out.append((seq, text(doc["event_type"]), campaign, email, link, when, 0, text(doc["Campaign_name"]),
                    "sendx", "", ""))
    return out


def form_rows(tables_dir: str) -> list[tuple]:
    """Web-form interactions without their ids: ``(seq, type, time, email, description, status, post_url)``."""
    out = []
    for seq, doc in messages(tables_dir, "web_form"):
        email = text(doc.get("email"))
        if email is None or email == "":
            continue
        if "Description" in doc and doc["Description"] is None:
            continue
        description = (text(doc["Description"]) or "")[:255] if "Description" in doc else ""
        post_url = text(doc["FormName"]) if "FormName" in doc else ""
        out.append((seq, 42, AS_OF, email, description, "Web Form Submitted", post_url))
    return out


# Feed cleaning -----------------------------------------------------------------------------

def _reject_constant(name):
    raise ValueError(name)


def parse_verdicts(tables_dir: str) -> dict[int, bool]:
    """Per delivery: does the whole body parse as one JSON object?"""
    feed = table(tables_dir, "inbound_feed")
    out = {}
    for seq, body in zip(feed["seq"], feed["body"]):
        try:
            doc = json.loads(body, parse_constant=_reject_constant)
            out[int(seq)] = isinstance(doc, dict)
        except ValueError:
            out[int(seq)] = False
    return out


def normalized_clicks(tables_dir: str) -> dict[int, tuple]:
    """Per click message: ``(accepted, campaign_id, email, link, timestamp, event_type, campaign_name)``."""
    out = {}
    for seq, doc in messages(tables_dir, "click"):
        required = ("campaign_id", "email", "timestamp", "event_type", "Campaign_name")
        if any(k not in doc for k in required) or doc["email"] is None:
            out[seq] = (False, None, None, None, None, None, None)
            continue
        ts = doc["timestamp"]
        digits = (isinstance(ts, int) and not isinstance(ts, bool)) or (
            isinstance(ts, str) and re.fullmatch(r"[0-9]+", ts))
        when = AS_OF + KARACHI
        if digits:
            secs = int(ts) // 1_000_000_000
            if EPOCH_MIN <= secs <= EPOCH_MAX:
                when = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=secs) + KARACHI
        out[seq] = (True, text(doc["campaign_id"]), text(doc["email"]).strip().lower(),
                    re.sub(r"\s+", "", text(doc.get("link")) or ""), when, text(doc["event_type"]),
                    text(doc["Campaign_name"]))
    return out


def cleaned_contacts(tables_dir: str) -> dict[int, tuple]:
    """Per contact message with a details object: ``(phone_present, phone, firstname, lastname, email)``."""
    out = {}
    for kind in ("contact_insert", "contact_patch"):
        for seq, doc in messages(tables_dir, kind):
            d = doc.get("contact_details")
            if not isinstance(d, dict):
                continue
            phone = text(d["contactphone"]) if "contactphone" in d else text(d.get("phone"))
            first = text(d.get("firstname"))
            out[seq] = ("contactphone" in d or "phone" in d, phone, first[:40] if first is not None else None,
                        text(d.get("lastname")), text(d.get("email")))
    return out


def base_url(website: str) -> str:
    m = re.match(r"([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)", website)
    if not m or m.group(2) == "":
        return ""
    return (m.group(1).lower() + "://" + m.group(2))[:100]


def _int_or_none(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and re.fullmatch(r"\s*[+-]?[0-9]+\s*", v):
        return int(v)
    return None


def _decimal_or_none(v):
    import decimal
    if isinstance(v, bool) or v is None:
        return None
    try:
        d = decimal.Decimal(str(v).strip())
    except decimal.InvalidOperation:
        return None
    return d.quantize(decimal.Decimal("0.00001")) if d.is_finite() else None


def cleaned_accounts(tables_dir: str) -> dict[int, tuple]:
    """Per account insert: ``(website, phone, otherphone, employees, cf_871, cf_889, cf_891, cf_879, cf_925)``."""
    out = {}
    for seq, doc in messages(tables_dir, "account_insert"):
        d = doc.get("account_detail") if isinstance(doc.get("account_detail"), dict) else {}
        c = doc.get("account_custom_fields") if isinstance(doc.get("account_custom_fields"), dict) else {}
        site = text(d.get("website"))
        phone = text(d["accountphone"]) if "accountphone" in d else text(d.get("phone"))
        other = text(d.get("otherphone"))
        cf_879 = text(c.get("cf_879"))
        cf_925 = text(c.get("cf_925"))
        if cf_925 is None or cf_925 == "":
            day = dt.date(1970, 1, 1)
        else:
            try:
                day = dt.date.fromisoformat(cf_925)
            except ValueError:
                day = None
        out[seq] = (
            base_url(site) if site else site,
            phone or None, other or None,
            _int_or_none(d.get("employees")),
            _int_or_none(c.get("cf_871")), _int_or_none(c.get("cf_889")), _decimal_or_none(c.get("cf_891")),
            cf_879 if cf_879 is not None and cf_879.strip() != "" else None,
            day,
        )
    return out


def entity_verdicts(tables_dir: str) -> dict[int, tuple]:
    """Per account or contact insert: ``(entity, accepted, reject_reason)``.

    Known fields and declared lengths are the tables' declared schema.
    """
    from crmlake.sources.schemas import TEXT_LENGTHS, known_fields
    sections = {
        "account": {"crmentity": "crmentity", "account_detail": "accounts", "account_billads": "accountbillads",
                    "account_shipad": "accountshipads", "account_ship_address": "accountshipads",
                    "account_shipads": "accountshipads", "account_custom_fields": "accountscf"},
        "contact": {"crmentity": "crmentity", "contact_details": "contactdetails",
                    "contact_subdetails": "contactsubdetails", "contact_address": "contactaddress",
                    "custom_fields": "contactscf"},
    }
    extra_known = {"accounts": {"accountphone"}, "contactdetails": {"contactphone", "leadsource"},
                   "contactscf": {"cf_941"}}
    extra_len = {"accounts": {"accountphone": TEXT_LENGTHS["accounts"]["phone"]},
                 "contactdetails": {"contactphone": TEXT_LENGTHS["contactdetails"]["phone"]}}
    cleaned_away = {"accounts": {"website"}, "contactdetails": {"firstname"}}
    feed = table(tables_dir, "inbound_feed")
    feed = feed[feed["feed"].isin(["account_insert", "contact_insert"])]
    out = {}
    for seq, kind, body in zip(feed["seq"], feed["feed"], feed["body"]):
        entity = "account" if kind == "account_insert" else "contact"
        seq = int(seq)
        try:
            doc = json.loads(body, parse_constant=_reject_constant)
        except ValueError:
            doc = None
        if not isinstance(doc, dict):
            out[seq] = (entity, False, "unparsable")
            continue

        def sec(name):
            v = doc.get(name)
            return v if isinstance(v, dict) else None
        header = sec("crmentity")
        details = sec("account_detail" if entity == "account" else "contact_details")
        name_key = "accountname" if entity == "account" else "lastname"
        unknown = too_long = False
        for name, tbl in sections[entity].items():
            m = sec(name)
            if not m:
                continue
            known = set(known_fields(tbl)) | extra_known.get(tbl, set())
            limits = {**TEXT_LENGTHS.get(tbl, {}), **extra_len.get(tbl, {})}
            for k, v in m.items():
                if tbl == "accountscf" and k == "cf_879" and isinstance(v, str) and v.strip() == "":
                    continue
                unknown |= k not in known
                t = text(v)
                if t is not None and k in limits and k not in cleaned_away.get(tbl, set()):
                    too_long |= len(t) > limits[k]
        if not header or "source" not in header:
            reason = "missing_source"
        elif not details:
            reason = "missing_details"
        elif name_key not in details:
            reason = "missing_name"
        elif unknown:
            reason = "unknown_field"
        elif too_long:
            reason = "too_long"
        else:
            reason = None
        out[seq] = (entity, reason is None, reason)
    return out


# Patches -----------------------------------------------------------------------------------

def _fix_details(entity: str, m: dict) -> dict:
    m = dict(m)
    if entity == "account":
        if "website" in m:
            site = text(m["website"])
            m["website"] = base_url(site) if site else site
        if "employees" in m and text(m["employees"]) == "":
            del m["employees"]
        alias = "accountphone"
    else:
        if "firstname" in m and m["firstname"] is not None:
            m["firstname"] = text(m["firstname"])[:40]
        alias = "contactphone"
    if alias in m:
        m["phone"] = m.pop(alias)
    return m


def patches(tables_dir: str, entity: str) -> dict[tuple, str | None]:
    """``{(id, section, field): final text}`` after replaying the patch messages in arrival order."""
    header = set(table(tables_dir, "crmentity")["crmid"])
    if entity == "account":
        sections = [
            ("crmentity", ("crmentity",), header),
            ("account_detail", ("account_detail", "account_details"), set(table(tables_dir, "accounts")["accountid"])),
            ("account_billads", ("account_billads",), set(table(tables_dir, "accountbillads")["accountaddressid"])),
            ("account_shipads", ("account_shipad", "account_ship_address", "account_shipads"),
             set(table(tables_dir, "accountshipads")["accountaddressid"])),
            ("account_custom_fields", ("account_custom_fields",), set(table(tables_dir, "accountscf")["accountid"])),
        ]
        details, id_key = "account_detail", "account_id"
    else:
        sections = [
            ("crmentity", ("crmentity",), header),
            ("contact_details", ("contact_details",), set(table(tables_dir, "contactdetails")["contactid"])),
            ("custom_fields", ("custom_fields",), set(table(tables_dir, "contactscf")["contactid"])),
        ]
        details, id_key = "contact_details", "contact_id"
    final, stamped = {}, set()
    for seq, doc in messages(tables_dir, f"{entity}_patch"):
        eid = _int_or_none(doc.get(id_key))
        if eid is None or eid not in header:
            continue
        for section, names, existing in sections:
            m = next((doc[n] for n in names if isinstance(doc.get(n), dict)), None)
            if m is None or eid not in existing:
                continue
            if section == details:
                m = _fix_details(entity, m)
            for k, v in m.items():
                final[(eid, section, k)] = text(v)
            if section == "crmentity" and m:
                stamped.add(eid)
    for eid in stamped:
        final[(eid, "crmentity", "modifiedtime")] = AS_OF.strftime("%Y-%m-%d %H:%M:%S")
    return final
