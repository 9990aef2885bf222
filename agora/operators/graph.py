"""Influence rank of users: PageRank over the graph where a like points from the liker to the author.

Edges are like rows aggregated to (liker, author, weight), excluding self
edges and ids that are not users, and laid out by liker.  Each iteration is one join of the rank
table with the edge table and one aggregate by target; the mass of users
without out-edges is spread evenly.  The rank table is checkpointed every
iteration, so the plan does not grow with the number of iterations, and
iteration stops when no rank moves by more than ``tol`` relative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.lineage import cut, cut_by

DAMPING = 0.85
# Stop when no rank moves by more than this, relative; the error left is about
# tol x d / (1 - d), well inside 1e-3 relative.
TOLERANCE = 1e-5
MAX_ITERATIONS = 200


def like_edges(users: DataFrame, questions: DataFrame, likes: DataFrame) -> DataFrame:
    """(src, dst, share): share = w(src, dst) / W(src) over edges between distinct known users."""
    people = users.select(F.col("id").alias("src"))
    pairs = (
        likes.groupBy("question_id", F.col("user_id").alias("src")).agg(F.count(F.lit(1)).alias("w"))
        .join(questions.select(F.col("id").alias("question_id"), F.col("author_id").alias("dst")), "question_id")
        .groupBy("src", "dst").agg(F.sum("w").alias("w"))
        .where(F.col("src") != F.col("dst"))
        .join(people, "src", "left_semi")
        .join(people.select(F.col("src").alias("dst")), "dst", "left_semi")
    )
    out_weight = pairs.groupBy("src").agg(F.sum("w").alias("out_weight"))
    return pairs.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("out_weight")).alias("share"))


def user_influence_rank(
    users: DataFrame, questions: DataFrame, likes: DataFrame, damping: float = DAMPING, tol: float = TOLERANCE,
    max_iter: int = MAX_ITERATIONS,
) -> DataFrame:
    """(user_id, rank_score) with scores summing to 1."""
    nodes = users.select(F.col("id").alias("user_id"))
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank_score", F.lit(None).cast("double"))
    # Dealt by liker once; the iterations only move ranks.
    edges = cut_by(cut(like_edges(users, questions, likes)), "src")
    has_out = edges.select(F.col("src").alias("user_id")).distinct().withColumn("_out", F.lit(True))
    ranks = cut(nodes.join(has_out, "user_id", "left").select(
        "user_id", F.col("_out").isNotNull().alias("_out"), F.lit(1.0 / n).alias("r")
    ))
    dangling = ranks.where(~F.col("_out")).agg(F.coalesce(F.sum("r"), F.lit(0.0))).first()[0]
    for _ in range(max_iter):
        inflow = (
            edges.join(ranks.select(F.col("user_id").alias("src"), "r"), "src")
            .groupBy(F.col("dst").alias("user_id"))
            .agg(F.sum(F.col("r") * F.col("share")).alias("_in"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        nxt = cut(ranks.join(inflow, "user_id", "left").select(
            "user_id", "_out", (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("r"),
            F.col("r").alias("_prev"),
        ))
        # One pass gives both the largest relative move and the next dangling mass.
        stats = nxt.agg(
            F.max(F.abs(F.col("r") - F.col("_prev")) / F.col("_prev")).alias("moved"),
            F.coalesce(F.sum(F.when(~F.col("_out"), F.col("r"))), F.lit(0.0)).alias("dangling"),
        ).first()
        ranks, dangling = nxt.drop("_prev"), stats["dangling"]
        if stats["moved"] is not None and stats["moved"] < tol:
            return ranks.select("user_id", F.col("r").alias("rank_score"))
    raise RuntimeError(f"ranks still move by {stats['moved']} after {max_iter} iterations")
