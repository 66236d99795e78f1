"""Feed parsing and cleaning jobs against a plain-Python reading of the same bodies."""

from __future__ import annotations

import decimal
import os

import pytest

SCALES = ("sf0.01", "odd")


def folder(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def test_validation_reasons_on_made_up_messages(spark):
    # Made-up insert messages, one per rejection rule, plus two that pass.
    import json
    from crmlake.operators.cleaning import validate_entity_feed
    bodies = [
        ("account_insert", '{"crmentity": {"source": "api"}, "account_detail": {"accountname": "A"}'),
        ("account_insert", json.dumps({"crmentity": {}, "account_detail": {"accountname": "A"}})),
        ("account_insert", json.dumps({"crmentity": {"source": None}, "account_detail": {}})),
        ("contact_insert", json.dumps({"crmentity": {"source": ""}, "contact_details": {"email": "x@y.test"}})),
        ("contact_insert", json.dumps({"crmentity": {"source": "x"}, "contact_details": {"lastname": "L"},
                                       "custom_fields": {"cf_999": "1"}})),
        ("account_insert", json.dumps({"crmentity": {"source": "x"},
                                       "account_detail": {"accountname": "A", "accountphone": "9" * 31}})),
        ("account_insert", json.dumps({"crmentity": {"source": "x"},
                                       "account_detail": {"accountname": "A", "website": "http://" + "a" * 200},
                                       "account_custom_fields": {"cf_879": "   "}})),
        ("contact_insert", json.dumps({"crmentity": {"source": "x"},
                                       "contact_details": {"lastname": "L", "firstname": "F" * 60}})),
    ]
    feed = spark.createDataFrame([(i + 1, k, None, "api", b) for i, (k, b) in enumerate(bodies)],
                                 "seq bigint, feed string, received_at timestamp_ntz, channel string, body string")
    verdicts, quarantine = validate_entity_feed(feed)
    got = {r.seq: r.reject_reason for r in verdicts.collect()}
    assert got == {1: "unparsable", 2: "missing_source", 3: "missing_details", 4: "missing_name",
                   5: "unknown_field", 6: "too_long", 7: None, 8: None}
    assert {r.seq for r in quarantine.collect()} == {1, 2, 3, 4, 5, 6}


def test_only_whole_json_objects_are_accepted(spark):
    from crmlake.sources.feed import parse_bodies
    bodies = {  # made up for the test
        '{"a":1}': True, ' {"a":1}\n': True, '{"a":1,"a":2}': True, "{}": True, '{"a":[1,{"b":null}]}': True,
        '{"a":1} xyz': False, '{"a":1}{"b":2}': False, '{"a":1}]': False, '{"a":1}}': False, '{"a":1},{"b":2}': False,
        "[1]": False, "1": False, "": False, '{"a":1': False, "null": False,
    }
    rows = parse_bodies(spark.createDataFrame([(b,) for b in bodies], "body string")).collect()
    assert {r.body: r.accepted for r in rows} == bodies


def test_fingerprint_tells_shifted_nulls_apart(spark):
    from crmlake.sources.store import content_fingerprint
    one, other = (content_fingerprint(spark.createDataFrame([r], "a string, b string")).first() for r in ((None, "x"), ("x", None)))
    assert one.content_hash != other.content_hash


def test_every_address_stage_has_a_row(spark):
    import datetime as dt

    from crmlake.operators.scorecards import address_recency
    tags = spark.range(101).selectExpr("12 as tag_id", "16L as tagger_id", "concat('Module', id) as module",
                                       "timestamp_ntz'2025-06-01' as tagged_on")
    none = spark.createDataFrame([], "cf_943 date, cf_941 date")
    assert address_recency(tags, none, none, as_of=dt.datetime(2025, 6, 28)).count() == 101
