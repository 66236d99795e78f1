"""Engagement reports over odd rows, and how often they deal their rows out."""

from __future__ import annotations

import datetime as dt

from crmlake.operators import interactions as I

LOG = "id long, interaction_type_id int, occurred_at timestamp_ntz, email string, status string, post_url string"
DAY = dt.datetime(2025, 6, 1, 9)
# Made up for the test: one event twice, unknown and missing types, and missing times, users, statuses and posts.
ROWS = [
    (1, 1, DAY, "a@x.example", "Liked", "p"),
    (1, 1, DAY, "a@x.example", "Liked", "p"),
    (2, 2, DAY + dt.timedelta(hours=5), "a@x.example", "Shared", "p"),
    (3, 9, DAY + dt.timedelta(days=3), "a@x.example", None, "p"),
    (4, None, None, "a@x.example", None, None),
    (5, 1, None, "", None, "p"),
    (6, 2, DAY, None, "", ""),
]


def tables(spark):
    types = spark.createDataFrame([(1, "View", None), (2, "Social", None)], "id int, name string, description string")
    return spark.createDataFrame(ROWS, LOG), types


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_users_and_posts_of_odd_rows(spark):
    log, types = tables(spark)
    users = {r.email: (r.n, r.days, r.types_used) for r in I.per_user(log).collect()}
    assert users == {"a@x.example": (5, 2, 3), "": (1, 0, 1)}
    top = [(r.email, r.total_interactions, r.interaction_types_used, r.days_active, r.interaction_types)
           for r in I.top_users(log, types).collect()]
    assert top == [("a@x.example", 3, 2, 1, "Social, View"), ("", 1, 1, 0, "View")]
    posts = [(r.post_url, r.total_interactions, r.unique_engagers, r.interaction_types, r.unique_statuses)
             for r in I.post_performance(log, types).collect()]
    assert posts == [("p", 4, 2, 2, 2), ("", 1, 0, 1, 1)]


def test_users_are_dealt_out_once(spark):
    log, types = tables(spark)
    assert shuffles(I.per_user(log)) == 1
    assert shuffles(I.top_users(log, types)) == 1
    assert "Expand" not in I.post_performance(log, types)._jdf.queryExecution().executedPlan().toString()
