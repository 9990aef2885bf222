"""Positions and rankings that stay distributed under skew.

A plain ``row_number()`` over a window without a partition, or over a
partition holding a hot key, moves all of those rows into one task.  These
helpers split the ordering into ranges, rank inside each range in parallel, and
add the running total of the (small) table of range sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.lineage import cut

# Rows per bucket at most, for a column whose values are unique within a group.
BUCKET_WIDTH = 1 << 20

# Largest n for which a top-n report is taken with a bounded top-k sort.
TOP_K_LIMIT = 100_000


def positions_within(
    df: DataFrame, group_cols: Sequence[str], order_col: str, out: str = "position", width: int | None = None
) -> DataFrame:
    """Add ``out``, the 1-based position of ``order_col`` within its group.

    ``order_col`` must be an integer column, unique within each group.  Work is
    spread over (group, order_col div width) buckets, so a group holding a
    third of all rows is still ranked by many tasks.
    """
    group_cols = list(group_cols)
    width = width or BUCKET_WIDTH
    tagged = df.withColumn("_bucket", F.expr(f"`{order_col}` div {int(width)}"))
    sizes = tagged.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*group_cols, "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*group_cols, "_bucket").orderBy(order_col)
    ranked = tagged.withColumn("_rn", F.row_number().over(inside))
    return (
        ranked.join(offsets, [*group_cols, "_bucket"], "inner")
        .withColumn(out, (F.col("_offset") + F.col("_rn")).cast("bigint"))
        .drop("_bucket", "_rn", "_offset")
    )


def numbered(df: DataFrame, order: Sequence[Column], out: str) -> DataFrame:
    """Add ``out``: the place of every row in ``order``, from 1.

    A sort deals the rows to tasks by ranges.  A row's place is its place in
    its range plus the sizes of the ranges before, so only one number for each
    range is brought together.
    """
    # This function numbers the rows of each range from zero, below bit 33, and the ranges above it.
    # The ranges come from a sample, so they are written down before they are counted.
    placed = cut(df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()))
    placed = placed.withColumns({"_range": F.shiftright("_place", 33), "_inside": F.col("_place").bitwiseAND((1 << 33) - 1)})
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("_range").agg(F.count("*").alias("_n"))
    starts = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    found = placed.join(F.broadcast(starts), "_range").withColumn(out, (F.col("_start") + F.col("_inside") + 1).cast("bigint"))
    return found.drop("_place", "_range", "_inside", "_start")


def rank_by_key(df: DataFrame, key_col: str, id_col: str, out: str = "rank") -> DataFrame:
    """Rank all rows by ``key_col`` descending, then unique ``id_col`` ascending."""
    return numbered(df, [F.col(key_col).desc(), F.col(id_col).asc()], out)


def top_n(df: DataFrame, n: int | None, key_col: str, id_col: str, out: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``key_col`` descending then ``id_col`` ascending, ranked 1..n.

    ``n = 0`` gives no rows and a negative ``n`` ranks every row.  Small ``n``
    uses a top-k sort (each task keeps n rows); large or negative ``n`` uses
    the rank over all rows.
    """
    if n is None:
        n = 10
    n = int(n)
    order: list[Column] = [F.col(key_col).desc(), F.col(id_col).asc()]
    if n == 0:
        return df.where(F.lit(False)).withColumn(out, F.lit(None).cast("bigint"))
    if 0 < n <= TOP_K_LIMIT:
        top = df.orderBy(*order).limit(n)
        return top.withColumn(out, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    ranked = rank_by_key(df, key_col, id_col, out)
    return ranked if n < 0 else ranked.where(F.col(out) <= n)


# Hash buckets per group for the first round of a top-k per group.
TOP_K_SPREAD = 64


def top_k_per_group(
    df: DataFrame, group_col: str, key_col: str, id_col: str, k: int, out: str = "rank", spread: int | None = None
) -> DataFrame:
    """The k rows of each group with the largest ``key_col``, ties to the lower ``id_col``, ranked 1..k.

    Round one ranks inside (group, hash(id) mod spread) buckets and keeps k rows
    per bucket; round two ranks the at most spread x k survivors per group.  The
    exact top k of a group is among the survivors, and no task ever holds a
    whole hot group.
    """
    spread = spread or TOP_K_SPREAD
    order = [F.col(key_col).desc(), F.col(id_col).asc()]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(id_col), F.lit(spread)))
    first = salted.withColumn("_r", F.row_number().over(Window.partitionBy(group_col, "_salt").orderBy(*order)))
    survivors = first.where(F.col("_r") <= k).drop("_salt", "_r")
    final = survivors.withColumn(out, F.row_number().over(Window.partitionBy(group_col).orderBy(*order)).cast("bigint"))
    return final.where(F.col(out) <= k)
