"""Questions to suggest following, learned from follows and likes with implicit-feedback ALS.

Every (user, question) engagement is a signal: a follow weighs ``FOLLOW_WEIGHT``
and each like ``LIKE_WEIGHT``.  Spark ML's alternating least squares factors
the sparse engagement matrix in a distributed, blocked way.  Suggestions
leave out questions the user already follows or wrote, and are the best of all
others by the model.  Users are compared only with questions that users of
similar taste may choose, which gives the same suggestions as all questions.
Users whom the model knows nothing about get the most popular questions.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.joins import join_hot
from agora.functions.lineage import cut
from agora.functions.products import best_products
from agora.functions.ranking import numbered

FOLLOW_WEIGHT = 2.0
LIKE_WEIGHT = 1.0
FACTORS = 4
ITERATIONS = 10
REGULARISATION = 0.5
ALPHA = 2.0
SEED = 7


def engagement(follows: DataFrame, likes: DataFrame, users: DataFrame, questions: DataFrame) -> DataFrame:
    """(user_id, question_id, strength) between known users and known questions."""
    signals = follows.select("user_id", "question_id", F.lit(FOLLOW_WEIGHT).alias("s")).unionByName(
        likes.select("user_id", "question_id", F.lit(LIKE_WEIGHT).alias("s"))
    )
    return (
        signals.groupBy("user_id", "question_id").agg(F.sum("s").alias("strength"))
        .join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
        .join(questions.select(F.col("id").alias("question_id")), "question_id", "left_semi")
    )


def with_small_ids(signals: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """``signals`` with whole numbers from 1 in place of the ids in ``column``, and the table of both.

    The factorisation takes 32-bit ids only.
    """
    small = cut(numbered(signals.select(column).distinct(), [F.col(column)], "_small").withColumn("_small", F.col("_small").cast("int")))
    return signals.join(small, column).drop(column).withColumnRenamed("_small", f"{column}_small"), small.withColumnRenamed("_small", f"{column}_small")


def popular_unseen(users: DataFrame, seen: DataFrame, signals: DataFrame, questions: DataFrame, k: int) -> DataFrame:
    """The k questions with the most engagement for each of ``users``, without those that the user has seen.

    Ties, and questions without any engagement, go by id.  A user is offered
    only as many questions as it takes: k, and as many as the user has seen.
    """
    liked = signals.groupBy("question_id").agg(F.sum("strength").alias("score"))
    ranked = questions.select(F.col("id").alias("question_id")).join(liked, "question_id", "left").na.fill(0.0, ["score"])
    ranked = cut(numbered(ranked, [F.desc("score"), F.col("question_id")], "place"))
    own = users.join(seen.groupBy("user_id").agg(F.count("*").alias("n_seen")), "user_id", "left")
    places = F.sequence(F.lit(1).cast("long"), F.lit(k) + F.coalesce("n_seen", F.lit(0)))
    # All users are offered the first places.
    offered = join_hot(own.select("user_id", F.explode(places).alias("place")), ranked, "place", "user_id")
    fresh = offered.join(seen, ["user_id", "question_id"], "left_anti")
    order = Window.partitionBy("user_id").orderBy("place")
    return fresh.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("user_id", "rank", "question_id", "score")


def recommend_questions_to_follow(
    users: DataFrame, questions: DataFrame, follows: DataFrame, likes: DataFrame, k: int = 10
) -> DataFrame:
    """Up to k suggested questions for every user: user_id, rank, question_id, score.

    The score of users who have followed or liked nothing yet is how much
    others engage with the question.
    """
    signals = cut(engagement(follows, likes, users, questions))
    seen = follows.select("user_id", "question_id").unionByName(
        questions.select(F.col("author_id").alias("user_id"), F.col("id").alias("question_id"))
    ).distinct()
    new = users.select(F.col("id").alias("user_id")).join(signals.select("user_id").distinct(), "user_id", "left_anti")
    if signals.isEmpty():
        return popular_unseen(new, seen, signals, questions, k).select("user_id", F.col("rank").cast("bigint"), "question_id", F.col("score").cast("double"))

    coded, user_ids = with_small_ids(signals, "user_id")
    coded, question_ids = with_small_ids(coded, "question_id")
    model = ALS(
        rank=FACTORS, maxIter=ITERATIONS, regParam=REGULARISATION, alpha=ALPHA, implicitPrefs=True,
        userCol="user_id_small", itemCol="question_id_small", ratingCol="strength", coldStartStrategy="drop", seed=SEED,
        nonnegative=True,
    ).fit(coded)
    vectors = model.userFactors.withColumnRenamed("id", "user_id_small").join(user_ids, "user_id_small").select("user_id", F.col("features").alias("vector"))
    left_out = seen.groupBy("user_id").agg(F.collect_list("question_id").alias("seen"))
    asked = cut(vectors.join(left_out, "user_id", "left").select(F.col("user_id").alias("user"), "vector", F.coalesce("seen", F.array().cast("array<long>")).alias("seen")))
    known = F.exists("vector", lambda x: x > 0)
    items = model.itemFactors.withColumnRenamed("id", "question_id_small").join(question_ids, "question_id_small").select(F.col("question_id").alias("item"), F.col("features").alias("vector"))
    learned = best_products(asked.where(known), items, k)
    new = new.unionByName(asked.where(~known).select(F.col("user").alias("user_id")))
    out = popular_unseen(new, seen, signals, questions, k).unionByName(
        learned.select(F.col("user").alias("user_id"), "rank", F.col("item").alias("question_id"), "score")
    )
    return out.select("user_id", F.col("rank").cast("bigint"), "question_id", F.col("score").cast("double"))
