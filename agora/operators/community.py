"""How deeply users are embedded among users who answer one another.

Two users are partners if either answered the other.  A user's core number is
the largest k for which the user belongs to a set of users who each have at
least k partners within the set.  It is found without removing users one by
one: everyone starts with the number of partners, and in each round takes the
largest h for which h partners have a value of h or more.  The values only
fall, and they stop at the core numbers.

A round joins partners with values and counts equal values per user before it
orders them, so a user who talks to everybody is no large group: the counts of
partners in a network of m pairs take less than 2 * sqrt(m) different values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.joins import join_hot
from agora.functions.lineage import cut, cut_by

# Pairs of one user that a task gets at most; those of busier users are dealt to several.
PART_PAIRS = 100_000


def partners(users: DataFrame, questions: DataFrame, replies: DataFrame) -> DataFrame:
    """(user_id, partner_id) for users who answered each other, in both directions and once each.

    A reply answers the writer of its parent reply, or the question's author
    if it has no parent.  A reply to a missing row answers nobody.
    """
    parents = replies.select(F.col("id").alias("parent_id"), F.col("user_id").alias("partner_id"))
    authors = questions.select(F.col("id").alias("question_id"), F.col("author_id").alias("partner_id"))
    below = join_hot(replies.where("parent_id IS NOT NULL").select("id", "user_id", "parent_id"), parents, "parent_id", "id")
    # One question may have a large share of all replies; who answered it counts once.
    direct = replies.where("parent_id IS NULL").select("user_id", "question_id").distinct()
    answers = below.select("user_id", "partner_id").unionByName(join_hot(direct, authors, "question_id", "user_id").select("user_id", "partner_id"))
    pair = F.array_sort(F.array("user_id", "partner_id"))
    pairs = answers.where("user_id != partner_id").select(pair[0].alias("user_id"), pair[1].alias("partner_id")).distinct()
    known = users.select(F.col("id").alias("user_id")).distinct()
    pairs = join_hot(pairs, known, "user_id", "partner_id")
    pairs = join_hot(pairs, known.withColumnRenamed("user_id", "partner_id"), "partner_id", "user_id")
    ways = F.explode(F.array(F.struct("user_id", "partner_id"), F.struct(F.col("partner_id").alias("user_id"), F.col("user_id").alias("partner_id"))))
    return pairs.select(ways.alias("way")).select("way.*")


def core_numbers(pairs: DataFrame) -> DataFrame:
    """(user_id, num_partners, core) for every user in ``pairs`` (user_id, partner_id; both directions, no repeats).

    The number of rounds is small where people talk in circles, and grows with
    the length of chains of users who have two partners each.
    """
    pairs = cut(pairs)
    state = cut(pairs.groupBy("user_id").agg(F.count("*").alias("num_partners")).withColumn("core", F.col("num_partners")))
    parts = F.ceil(F.col("num_partners") / PART_PAIRS)
    # At most one row for every PART_PAIRS pairs.
    busy = F.broadcast(state.where(parts > 1).select(F.col("user_id").alias("partner_id"), parts.alias("parts")))
    dealt = pairs.join(busy, "partner_id", "left").select("user_id", "partner_id", F.pmod(F.xxhash64("user_id"), F.coalesce("parts", F.lit(1))).alias("part"))
    # Every round needs all pairs again, so they stay where the values of partners are brought to.
    pairs = cut_by(dealt, "partner_id", "part")
    downwards = Window.partitionBy("user_id").orderBy(F.desc("value"))
    while True:
        values = state.select(F.col("user_id").alias("partner_id"), F.col("core").alias("value"), F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"))
        counts = pairs.join(values, ["partner_id", "part"]).groupBy("user_id", "value").agg(F.count("*").alias("n"))
        reached = counts.select("user_id", F.least("value", F.sum("n").over(downwards)).alias("h"))
        lower = reached.groupBy("user_id").agg(F.max("h").alias("lower"))
        after = cut(state.join(lower, "user_id").select("user_id", "num_partners", F.col("lower").alias("core"), (F.col("lower") < F.col("core")).alias("fell")))
        state = after.drop("fell")
        if after.where("fell").isEmpty():
            return state


def community_core(users: DataFrame, questions: DataFrame, replies: DataFrame) -> DataFrame:
    """Every user with the number of partners and the core number, 0 for users without partners."""
    found = core_numbers(partners(users, questions, replies))
    return users.select(F.col("id").alias("user_id")).join(found, "user_id", "left").na.fill(0, ["num_partners", "core"])
