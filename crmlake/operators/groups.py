"""Groups of entities: accounts under a common parent, and entities that share a key.

Both follow chains of any length.  Each pass doubles the distance covered, so their number grows with
the logarithm of the longest chain; every pass is a join of written tables, and no group has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlake.operators.overviews import live_ids
from crmlake.sources.store import staged


def loop_heads(parents: DataFrame) -> DataFrame:
    """``id`` of the lowest member of every loop in ``parents(id, parent)``.

    A row looks ever further ahead and keeps the lowest id met on its way.  Rows whose way ends drop out of the
    join.  A row that meets itself as the lowest is a loop's head; the search ends when all ways left lead to known heads.
    """
    ways = staged(parents.select("id", F.col("parent").alias("to"), F.col("parent").alias("low"),
                                 F.lit(None).cast("long").alias("ahead")), "ways")
    while True:
        heads = ways.where("id = low").select("id")
        lost = ways.join(heads.select(F.col("id").alias("ahead")), "ahead", "left_anti")
        if lost.isEmpty():
            return heads
        on = ways.select(F.col("id").alias("to"), F.col("to").alias("next"), F.col("low").alias("next_low"))
        ways = staged(ways.join(on, "to").select("id", F.col("next").alias("to"), F.least("low", "next_low").alias("low"),
                                                 F.col("next_low").alias("ahead")), "ways")


def tops(parents: DataFrame) -> DataFrame:
    """``id, top, steps`` for every row of ``parents(id, parent)``, which has one row an id.

    The top is the ancestor without a parent, ``steps`` away.  A loop's lowest member counts as having none
    and is not returned.
    """
    parents = staged(parents, "parents")
    ways = staged(parents.join(loop_heads(parents), "id", "left_anti")
                  .select("id", F.col("parent").alias("top"), F.lit(1).alias("steps"), F.lit(True).alias("moved")), "ways")
    while not ways.where("moved").isEmpty():
        on = ways.select(F.col("id").alias("top"), F.col("top").alias("next"), F.col("steps").alias("more"))
        ways = staged(ways.join(on, "top", "left").select(
            "id", F.coalesce("next", "top").alias("top"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.col("next").isNotNull().alias("moved")), "ways")
    return ways.drop("moved")


def account_groups(crmentity: DataFrame, accounts: DataFrame, accountscf: DataFrame, contactdetails: DataFrame) -> DataFrame:
    """Per account without a live parent: the size, depth, customers, contacts and revenue of all below it, itself included.

    Accounts whose parents run in a loop belong to the loop's lowest id.
    """
    live = live_ids(crmentity)
    own = accounts.join(live, F.col("accountid") == F.col("crmid"), "left_semi").select(
        F.col("accountid").alias("id"), "accountname", F.col("parentid").alias("parent"), "annualrevenue")
    parents = own.where("parent <> id").select("id", "parent").join(own.select(F.col("id").alias("parent")), "parent", "left_semi")
    buying = accountscf.where("cf_933 = '1'").select(F.col("accountid").alias("id"), F.lit(1).alias("customer")).distinct()
    people = (contactdetails.join(live, F.col("contactid") == F.col("crmid"), "left_semi")
              .groupBy(F.col("accountid").alias("id")).agg(F.count("*").alias("people")))
    found = own.join(tops(parents.select("id", "parent")), "id", "left").join(buying, "id", "left").join(people, "id", "left")
    return found.groupBy(F.coalesce("top", "id").alias("top_accountid")).agg(
        F.max(F.when(F.col("top").isNull(), F.col("accountname"))).alias("accountname"),
        F.count("*").alias("accounts"),
        (F.max(F.coalesce("steps", F.lit(0))) + 1).cast("int").alias("levels"),
        F.count("customer").alias("customers"),
        F.coalesce(F.sum("people"), F.lit(0)).cast("long").alias("contacts"),
        F.sum(F.coalesce("annualrevenue", F.lit(0).cast("decimal(25,8)"))).cast("decimal(35,8)").alias("total_revenue"))


def shared_key_groups(keys: DataFrame) -> DataFrame:
    """``id, survivor_id`` for the ids of ``keys(id, key)`` that share a key with another, directly or through others.

    The survivor is the lowest id of the group.  Every id is linked to the lowest one that has its key; links are then
    rewritten until each group is a star: larger neighbours move to a node's lowest neighbour, then smaller ones do.
    """
    def lowest(links: DataFrame) -> DataFrame:
        return links.groupBy("a").agg(F.min("b").alias("low"))

    first = keys.groupBy("key").agg(F.min("id").alias("low"))
    links = staged(keys.join(first, "key").where("id > low").select(F.col("id").alias("a"), F.col("low").alias("b")).distinct(), "links")
    while True:
        repeated = links.groupBy("a").count().where("count > 1")
        chained = links.join(links.select(F.col("a").alias("b")), "b", "left_semi")
        if repeated.isEmpty() and chained.isEmpty():
            return links.select(F.col("a").alias("id"), F.col("b").alias("survivor_id")).union(links.select("b", "b").distinct())
        both = links.union(links.select("b", "a"))
        large = staged(both.join(lowest(both), "a").where("b > a").select(
            F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct(), "links")
        small = large.join(lowest(large), "a")
        links = staged(small.select("a", F.col("low").alias("b")).union(
            small.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct(), "links")
