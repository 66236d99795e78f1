"""Corporate groups, leads, attribution and purchase scores."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from crmlake.operators import groups as G
from crmlake.operators import reference_sql
from crmlake.plans import catalog, sales
from crmlake.sources.store import read_run_table
from crmlake.sources.tables import CrmTables
from tests.oracle import assert_same

DATA = os.environ["TEST_DATA_DIR"]
TODAY = dt.date(2025, 6, 28)


@pytest.mark.parametrize("name", ["account_groups", "new_leads", "purchase_attribution"])
def test_odd_tables_match_reference_sql(spark, name):
    assert_same(catalog.JOBS[name](spark, f"{DATA}/odd"), reference_sql(name), f"{DATA}/odd")


def test_tops_of_long_chains_and_loops(spark):
    # Made-up parents: a chain of 40, a loop of 5 with a chain leading into it, and a loop of 2.
    chain = {i: i - 1 for i in range(101, 141)}
    loop = {205: 201, 201: 204, 204: 202, 202: 203, 203: 205}
    tail = {1: 2, 2: 3, 3: 204}
    parents = {**chain, **loop, **tail, 301: 302, 302: 301}
    found = {r.id: (r.top, r.steps) for r in G.tops(spark.createDataFrame(list(parents.items()), "id long, parent long")).collect()}
    expected = {i: (100, i - 100) for i in chain} | {205: (201, 1), 203: (201, 2), 202: (201, 3), 204: (201, 4)}
    assert found == expected | {3: (201, 5), 2: (201, 6), 1: (201, 7), 302: (301, 1)}
    assert G.tops(spark.createDataFrame([], "id long, parent long")).count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_shared_key_groups_equal_a_search(spark, seed):
    # Made-up keys: sparse random links, one long chain in random order, and one key that many share.
    draw = random.Random(seed)
    keys = {(draw.randrange(200), f"k{draw.randrange(180)}") for _ in range(220)} | {(i, "hot") for i in range(300, 400)}
    order = draw.sample(range(1000, 1060), 60)
    keys |= {(order[i + step], f"c{i}") for i in range(59) for step in (0, 1)}
    holders, own = {}, {}
    for i, key in keys:
        holders.setdefault(key, set()).add(i)
        own.setdefault(i, set()).add(key)
    expected, seen = {}, set()
    for i in sorted(own):
        if i in seen:
            continue
        group, todo = {i}, [i]
        while todo:
            for other in set().union(*(holders[k] for k in own[todo.pop()])) - group:
                group.add(other)
                todo.append(other)
        seen |= group
        if len(group) > 1:
            expected |= dict.fromkeys(group, i)
    rows = G.shared_key_groups(spark.createDataFrame(sorted(keys), "id long, key string")).collect()
    assert len(rows) == len(expected) and {r.id: r.survivor_id for r in rows} == expected


def with_purchases(spark, bought):
    """The small tables with made-up purchase dates: 2025-05-01 for the contacts that ``bought`` selects, else none."""
    t = CrmTables(spark, f"{DATA}/sf0.01")
    day = F.lit("2025-05-01").cast("date")
    return t, t.replaced({"contactscf": t.contactscf.join(bought.withColumn("_hit", F.lit(True)), "contactid", "left")
                          .withColumn("cf_929", F.when(F.col("_hit"), day)).drop("_hit")})


def active(t, day):
    """Contacts with an interaction in the 90 days before ``day``."""
    recent = t.interactions.where((F.col("occurred_at") < F.lit(day)) & (F.col("occurred_at") >= F.lit(day - dt.timedelta(days=90))))
    return t.contactdetails.join(recent.select(F.lower(F.trim("email")).alias("e")).distinct(), F.lower(F.trim("email")) == F.col("e")).select("contactid")


def test_scores_of_unrelated_purchases_keep_their_share(spark):
    t = CrmTables(spark, f"{DATA}/sf0.01")
    _, changed = with_purchases(spark, t.contactdetails.where(F.pmod(F.xxhash64("contactid", F.lit(7)), F.lit(10)) < 3).select("contactid"))
    # Everybody is still open on the earlier day, so scores for it cover buyers too.
    run = sales.score_leads(spark, changed, TODAY)
    quality = read_run_table(spark, run, "quality").first()
    mean = read_run_table(spark, run, "scores").agg(F.avg("score")).first()[0]
    assert abs(mean - 0.3) < 0.05 and 0.4 < quality.ranking < 0.6 and quality.contacts > 100
    assert os.path.isdir(f"{run}/model")


def test_scores_find_what_purchases_depend_on(spark):
    t = CrmTables(spark, f"{DATA}/sf0.01")
    then = TODAY - dt.timedelta(days=90)
    _, changed = with_purchases(spark, active(t, then))
    scores = read_run_table(spark, sales.score_leads(spark, changed, TODAY), "scores").collect()
    now = {r.contactid for r in active(t, TODAY).collect()}
    high = [r.score for r in scores if r.contactid in now]
    low = [r.score for r in scores if r.contactid not in now]
    assert len(high) > 20 and len(low) > 20
    assert sum(a > b for a in high for b in low) >= 0.95 * len(high) * len(low)


def test_scores_without_anyone_to_learn_from(spark):
    t = CrmTables(spark, f"{DATA}/sf0.01")
    empty = t.replaced({"contactdetails": t.contactdetails.limit(0)})
    assert read_run_table(spark, sales.score_leads(spark, empty, TODAY), "scores").count() == 0
