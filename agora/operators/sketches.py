"""Approximate answers in bounded memory: distinct counts, heavy hitters, quantiles.

* Distinct counts use Spark's HyperLogLog aggregates, merged map-side, so a
  question holding a third of all likes costs one small sketch per task.
* Heavy hitters use mergeable Misra-Gries summaries: each partition keeps at
  most ``k`` counters while it streams its rows (Arrow batches, counted with
  pandas), and the partial summaries are summed by a shuffle on question id.
  Each estimate undercounts by at most T / (k + 1) over all T rows.
* Quantiles of per-question like counts use Spark's Greenwald-Khanna based
  ``percentile_approx`` over the exact per-question counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.lineage import cut
from agora.operators.metrics import counts_by, with_count

# Relative standard deviation of the estimate over all users.
DISTINCT_RSD = 0.01
# Logarithm of the buckets of a question's sketch; the standard deviation is 0.8%.
SKETCH_BITS = 14
# Counters kept per partition by the heavy-hitter summary.
HEAVY_COUNTERS = 2000
# Heavy-hitter support: report ids with at least this share of all rows.
HEAVY_SHARE = 0.01
# Quantiles reported, and the accuracy parameter of percentile_approx (1/accuracy relative rank error).
QUANTILES = (0.5, 0.9, 0.99, 0.999)
QUANTILE_ACCURACY = 10_000


def approx_distinct_likers_per_question(likes: DataFrame) -> DataFrame:
    """Estimated distinct likers of each question id present in the likes table.

    These sketches start as short lists, so questions with few likes take little memory.
    """
    return likes.groupBy("question_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", SKETCH_BITS)).cast("bigint").alias("approx_likers"))


def approx_distinct_active_users(
    questions: DataFrame, replies: DataFrame, follows: DataFrame, likes: DataFrame, rsd: float = DISTINCT_RSD / 2
) -> DataFrame:
    """Estimated distinct ids among authors, repliers, followers and likers."""
    ids = (
        questions.select(F.col("author_id").alias("uid"))
        .unionByName(replies.select(F.col("user_id").alias("uid")))
        .unionByName(follows.select(F.col("user_id").alias("uid")))
        .unionByName(likes.select(F.col("user_id").alias("uid")))
    )
    return ids.agg(F.approx_count_distinct("uid", rsd).cast("bigint").alias("active_users"))


def _misra_gries(k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict[int, int] = {}
        total = 0
        for pdf in batches:
            ids = pdf["question_id"].dropna()
            total += len(pdf)
            for key, n in ids.value_counts().items():
                counters[key] = counters.get(key, 0) + int(n)
            if len(counters) > k:
                # Subtract the (k+1)-th largest count from all counters and drop the non-positive ones.
                cut = sorted(counters.values(), reverse=True)[k]
                counters = {q: c - cut for q, c in counters.items() if c > cut}
        rows = [(int(q), int(c), 0) for q, c in counters.items()] + [(None, 0, total)]
        yield pd.DataFrame(rows, columns=["question_id", "count", "rows"]).astype(
            {"question_id": "Int64", "count": "int64", "rows": "int64"}
        )

    return summarise


def approx_most_liked_questions(
    likes: DataFrame, share: float = HEAVY_SHARE, counters: int = HEAVY_COUNTERS
) -> DataFrame:
    """Question ids holding at least ``share`` of all like rows, with estimated counts.

    Each summed estimate e satisfies c - T/(k+1) <= e <= c for exact count c.
    Reporting ids with e >= (share - slack) T, slack = T/(k+1)/T, keeps every
    id with c >= share T; the midpoint correction e + T/(2(k+1)) is reported.
    """
    partial = cut(
        likes.select("question_id").mapInPandas(_misra_gries(counters), "question_id bigint, count bigint, rows bigint")
    )
    total = partial.agg(F.sum("rows")).first()[0] or 0
    slack = total / (counters + 1)
    summed = partial.where(F.col("question_id").isNotNull()).groupBy("question_id").agg(F.sum("count").alias("est"))
    return summed.where(F.col("est") >= F.lit(share * total - slack)).select(
        "question_id", F.round(F.col("est") + F.lit(slack / 2)).cast("bigint").alias("est_likes")
    )


def approx_like_count_quantiles(questions: DataFrame, likes: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of the like count per question, zeros included."""
    counts = with_count(questions.select("id"), counts_by(likes, "question_id", "id", "n"), "n")
    qs = counts.agg(F.percentile_approx("n", list(QUANTILES), accuracy).alias("v"))
    return qs.select(
        F.posexplode("v").alias("i", "value")
    ).select(
        F.element_at(F.array(*[F.lit(p) for p in QUANTILES]), F.col("i") + 1).alias("p"), F.col("value").cast("bigint")
    )
