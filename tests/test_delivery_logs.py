"""Delivery-log address, verdict and date rules against a plain-Python reading of the bodies."""

from __future__ import annotations

import os

import pytest
from tests import bruteforce as B


def test_date_rules_on_made_up_bodies(spark):
    # Made-up delivery logs covering each date layout and fallback.
    import json
    bodies = [
        {"email": "a@x.test", "delivery_log": {"status": "delivered", "date": "03/04/2024"}},
        {"email": "a@x.test", "delivery_log": {"status": "bounced", "bounce_type": "hard", "timestamp": 1704412800}},
        {"email": "a@x.test", "delivery_log": {"status": "ok", "date": "1704412800"}},
        {"email": "a@x.test", "delivery_log": {"status": "ok", "date": 0, "time": "2024-02-30"}},
        {"email": "a@x.test", "delivery_log": {"status": "ok", "date": "", "timestamp": "20240115-batch"}},
        {"email": "a@x.test", "delivery_log": {"status": "ok", "time": "2024-1-5T7:08:09"}},
        {"email": "a@x.test", "delivery_log": {"status": "ok", "date": 1e300}},
    ]
    feed = spark.createDataFrame(
        [(i + 1, "delivery_log", None, "api", json.dumps(b)) for i, b in enumerate(bodies)],
        "seq bigint, feed string, received_at timestamp_ntz, channel string, body string")
    from crmlake.operators.cleaning import date_delivery_logs
    from crmlake.sources.feed import feed_items
    got = {r.seq: (r.log_date, r.date_rule) for r in date_delivery_logs(feed_items(feed, "delivery_log"),
                                                                         as_of=B.AS_OF).collect()}
    assert got == {i + 1: B.date_of(b) for i, b in enumerate(bodies)}
    assert got[1][0].isoformat() == "2024-04-03" and got[2][0].isoformat() == "2024-01-05"
    assert got[3] == (B.TODAY, "today") and got[5][1] == "digits"
