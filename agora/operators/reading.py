"""The order in which a reader sees a question's replies: each followed at once by those that it received."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions import lineage
from agora.functions.joins import join_hot, left_join_sparse
from agora.functions.lineage import cut, tasks_for
from agora.functions.ranking import BUCKET_WIDTH
from agora.operators.metrics import counts_by, with_count
from agora.operators.relations import prefixed
from agora.operators.threads import _cycle_labels, _cycle_members, _forest_descendants, _jump_to_roots

REPLIES_OF_PAGE = "array<struct<id: bigint, depth: bigint, user_id: bigint, fname: string, lname: string, body: string>>"

INTERVALS = "id long, question_id long, position long, depth long, last_position long"

# A question with more than this share of a task's rows, 1 / LARGE, has its replies placed by many tasks.
LARGE = 10


def _hung(replies: DataFrame) -> DataFrame:
    """id, question_id and up: the reply of the same question that each hangs under, NULL at the top.

    The lowest id of a circle is at the top.
    """
    above = replies.select(F.col("id").alias("parent_id"), F.col("question_id").alias("_asked"))
    linked = left_join_sparse(replies.select("id", "question_id", "parent_id"), above, "parent_id", "id")
    links = cut(linked.select("id", "question_id", F.when(F.col("_asked") == F.col("question_id"), F.col("parent_id")).alias("parent_id")))
    circling = _jump_to_roots(links).where("NOT done").select("id", "anc")
    if circling.isEmpty():
        return links.withColumnRenamed("parent_id", "up")
    members, _ = _cycle_members(circling)
    tops = _cycle_labels(members, links).where("id = label").select("id", F.lit(True).alias("_top"))
    return links.join(tops, "id", "left").select("id", "question_id", F.when(F.col("_top").isNull(), F.col("parent_id")).alias("up"))


def reply_intervals(replies: DataFrame, width: int = BUCKET_WIDTH) -> DataFrame:
    """For every reply, its position in its question's discussion, from 1, its depth, from 0, and last_position.

    All that hangs below a reply, at any depth, and nothing else stands after
    it up to last_position.

    A task walks through all discussions of its questions.  Those of the few
    questions with very many replies are shared by all tasks instead.
    """
    links = replies.select("id", "question_id", "parent_id")
    with tasks_for(replies.sparkSession, replies.count()):
        sizes = links.groupBy(F.col("question_id").alias("_large")).agg(F.count("*").alias("_n"))
        # At most LARGE questions for each task.
        large = cut(sizes.where(F.col("_n") > lineage.ROWS_PER_TASK // LARGE).select("_large"))
        if large.isEmpty():
            return cut(_walked(links))
        is_large = F.col("question_id").eqNullSafe(F.col("_large"))
        walked = _walked(links.join(F.broadcast(large), is_large, "left_anti"))
        return cut(walked.unionByName(_intervals(links.join(F.broadcast(large), is_large, "left_semi"), width)))


def _cut_circles(up: list[int]) -> None:
    """Put the first row of every circle at the top; ``up`` holds the row above each row, or -1."""
    seen = [-1] * len(up)
    for start in range(len(up)):
        at = start
        while at >= 0 and seen[at] < 0:
            seen[at] = start
            at = up[at]
        if at >= 0 and seen[at] == start:
            first, step = at, up[at]
            while step != at:
                first, step = min(first, step), up[step]
            up[first] = -1


def _walk(up: list[int]) -> tuple[list[int], list[int], list[int]]:
    """For every row of a forest: its place in reading order, its depth and the number of rows from it down."""
    below, tops = {}, []
    for i in range(len(up) - 1, -1, -1):
        (below.setdefault(up[i], []) if up[i] >= 0 else tops).append(i)
    order, place, depth, size = [], [0] * len(up), [0] * len(up), [1] * len(up)
    while tops:
        i = tops.pop()
        place[i] = len(order)
        order.append(i)
        if up[i] >= 0:
            depth[i] = depth[up[i]] + 1
        tops += below.get(i, ())
    for i in reversed(order):
        if up[i] >= 0:
            size[up[i]] += size[i]
    return place, depth, size


def _walked(links: DataFrame) -> DataFrame:
    """The intervals of replies, each question in one task."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if not rows:
            return
        ids, questions, parents = (c.combine_chunks() for c in pa.Table.from_batches(rows).columns)
        found = pc.index_in(parents, value_set=ids, skip_nulls=True)
        same = pc.fill_null(pc.equal(questions.take(found), questions), False)
        up = pc.if_else(same, found, -1).to_pylist()
        _cut_circles(up)
        place, depth, size = (np.array(x, dtype=np.int64) for x in _walk(up))
        # Questions follow each other in reading order as they do here.
        ends = pc.run_end_encode(questions).run_ends.to_numpy()
        lengths = np.diff(ends, prepend=0)
        position = place - np.repeat(ends - lengths, lengths) + 1
        yield pa.record_batch([ids, questions, position, depth, position + size - 1], names=["id", "question_id", "position", "depth", "last_position"])

    return links.repartition("question_id").sortWithinPartitions("question_id", "id").mapInArrow(walk, INTERVALS)


def _intervals(replies: DataFrame, width: int) -> DataFrame:
    """The intervals of replies, each question in many tasks.

    A reply comes after the one it hangs under and after all that hangs under
    its earlier siblings.  These distances are summed up along the way to the
    top, over pointers that double in length each round.  Siblings are summed
    in blocks of ``width`` ids, so no task holds all replies of a question.
    """
    hung = cut(_hung(replies))
    sized = hung.join(_forest_descendants(hung.select("id", "up")), "id").withColumn("size", F.col("descendants") + 1)
    sized = cut(sized.withColumn("block", F.expr(f"id div {int(width)}")))
    siblings = ["question_id", "up"]
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    blocks = sized.groupBy(*siblings, "block").agg(F.sum("size").alias("_sum"))
    before = F.sum("_sum").over(earlier.partitionBy(*siblings).orderBy("block"))
    blocks = blocks.select(F.col("question_id").alias("_q"), F.col("up").alias("_u"), F.col("block").alias("_b"), F.coalesce(before, F.lit(0)).alias("_before"))
    inside = F.coalesce(F.sum("size").over(earlier.partitionBy(*siblings, "block").orderBy("id")), F.lit(0))
    same = F.col("question_id").eqNullSafe(F.col("_q")) & F.col("up").eqNullSafe(F.col("_u")) & (F.col("block") == F.col("_b"))
    state = sized.withColumn("_inside", inside).join(blocks, same).select(
        "id", "question_id", "up", "size", (F.col("_before") + F.col("_inside") + 1).alias("position"),
        F.col("up").isNotNull().cast("long").alias("depth"),
    )
    state = cut(state)
    while not state.where("up IS NOT NULL").isEmpty():
        above = state.select(F.col("id").alias("up"), F.col("up").alias("_up"), F.col("position").alias("_position"), F.col("depth").alias("_depth"))
        stepped = state.where("up IS NOT NULL").join(above, "up").select(
            "id", "question_id", F.col("_up").alias("up"), "size", (F.col("position") + F.col("_position")).alias("position"),
            (F.col("depth") + F.col("_depth")).alias("depth"),
        )
        state = cut(state.where("up IS NULL").unionByName(stepped))
    return state.select("id", "question_id", "position", "depth", (F.col("position") + F.col("size") - 1).alias("last_position"))


def thread_reading_order(replies: DataFrame, width: int = BUCKET_WIDTH) -> DataFrame:
    """For every reply, its position in its question's discussion and its depth."""
    return reply_intervals(replies, width).drop("last_position")


def placed_replies(replies: DataFrame) -> DataFrame:
    """The replies with their intervals, in reading order: what lies below a reply lies behind it."""
    placed = replies.join(reply_intervals(replies).drop("question_id"), "id")
    return placed.repartitionByRange("question_id", "position").sortWithinPartitions("question_id", "position")


def replies_below(placed: DataFrame, k: int) -> DataFrame:
    """Everything that hangs below reply ``k`` of ``placed_replies``, at any depth; depth counts from ``k``.

    The reply's own interval is looked up first.  One range of positions then
    holds the answer, so a stored table is read only where it has that range.
    """
    top = placed.where(F.col("id") == k).select("question_id", "position", "last_position", "depth").first()
    columns = ["id", "question_id", "parent_id", "user_id", "body"]
    if top is None:
        return placed.where(F.lit(False)).select(*columns, "depth")
    below = placed.where((F.col("question_id") == top["question_id"]) & F.col("position").between(top["position"] + 1, top["last_position"]))
    return below.select(*columns, (F.col("depth") - top["depth"]).alias("depth"))


def question_pages(
    questions: DataFrame, users: DataFrame, replies: DataFrame, follows: DataFrame, likes: DataFrame
) -> DataFrame:
    """Every question as one document: its author, its counts and its whole discussion in reading order."""
    people = users.select(F.col("id").alias("user_id"), "fname", "lname")
    # Replies to unknown questions are left out before any text is moved.
    order = join_hot(thread_reading_order(replies), questions.select(F.col("id").alias("question_id")), "question_id", "id", "left_semi")
    entry = F.struct("position", F.struct("id", "depth", "user_id", "fname", "lname", "body").alias("reply"))
    listed = replies.drop("question_id").join(order, "id").join(people, "user_id", "left").groupBy(F.col("question_id").alias("id")).agg(F.array_sort(F.collect_list(entry)).alias("_placed"))

    authors = prefixed(users, "author", "author_id", ["fname", "lname"])
    out = questions.join(authors, "author_id", "left").join(listed, "id", "left")
    out = with_count(out, counts_by(likes, "question_id", "id", "num_likes"), "num_likes")
    out = with_count(out, counts_by(follows, "question_id", "id", "num_follows"), "num_follows")
    page = F.coalesce(F.col("_placed.reply"), F.array().cast(REPLIES_OF_PAGE))
    return out.select("id", "title", "body", "author_id", "author_fname", "author_lname", "num_likes", "num_follows", page.alias("replies"))


# Expected-result SQL (DuckDB): the replies below reply 6, by following parents within its question.
REPLIES_BELOW_SQL = """
WITH RECURSIVE below AS (
    SELECT r.*, 1 AS depth FROM replies r JOIN replies t ON t.id = 6 AND r.parent_id = 6 AND r.question_id = t.question_id AND r.id <> 6
    UNION ALL SELECT r.*, b.depth + 1 FROM replies r JOIN below b ON r.parent_id = b.id AND r.question_id = b.question_id AND r.id <> 6
)
SELECT b.id, b.question_id, b.parent_id, b.user_id, b.body, b.depth FROM below b
"""
