"""Joins on columns that hold some values, or NULL, in very many rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The most frequent keys are dealt out; any other key has less than this share of all rows: 1 / HOT_KEYS.
HOT_KEYS = 200

# Parts that the rows of one frequent key are dealt to.
PARTS = 64


def left_join_sparse(left: DataFrame, right: DataFrame, key: str, spread: str) -> DataFrame:
    """``left.join(right, key, "left")`` for a ``key`` that is NULL in many rows of ``left``.

    NULL matches nothing, but a plain join still sends all these rows to one
    task.  Here they are dealt out by ``spread``, a column with many values.
    ``key`` must have the same type on both sides.
    """
    # A constant for all other keys would not do: Spark drops a constant column from the join, and deals by the key alone.
    dealt = left.withColumn("_deal", F.when(F.col(key).isNull(), F.xxhash64(spread)).otherwise(F.xxhash64(key)))
    return dealt.join(right.withColumn("_deal", F.xxhash64(key)), [key, "_deal"], "left").drop("_deal")


def is_broadcast(df: DataFrame) -> bool:
    """Whether Spark expects ``df`` to be small enough to be sent to all tasks."""
    limit = df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= limit


def join_hot(left: DataFrame, right: DataFrame, key: str, spread: str, how: str = "inner") -> DataFrame:
    """``left.join(right, key, how)`` where some keys hold a large share of ``left``'s rows.

    The rows of the most frequent keys are dealt to ``PARTS`` parts each by
    ``spread``, a column with many values within a key, and the matching rows
    of ``right`` are copied to every part.  So no task gets all rows of a key,
    whether or not adaptive execution runs.  A small ``right`` side goes to all
    tasks as it is, and nothing has to be dealt.
    """
    if is_broadcast(right):
        return left.join(right, key, how)
    hot = left.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_n")).orderBy(F.desc("_n"), key).limit(HOT_KEYS)
    # HOT_KEYS rows at most.
    hot = F.broadcast(hot.select(key, F.lit(True).alias("_hot")))
    dealt = F.when(F.col("_hot") | F.col(key).isNull(), F.pmod(F.xxhash64(spread), F.lit(PARTS))).otherwise(0)
    parts = F.when(F.col("_hot"), F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))).otherwise(F.array(F.lit(0).cast("long")))
    left = left.join(hot, key, "left").withColumn("_part", dealt.cast("long")).drop("_hot")
    right = right.join(hot, key, "left").withColumn("_part", F.explode(parts)).drop("_hot")
    return left.join(right, [key, "_part"], how).drop("_part")
