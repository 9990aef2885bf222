"""Reply threads: parents across questions, child counts, roots, depths and subtree sizes.

Parent links form a functional graph over replies: each reply points to at
most one other reply, chains may be long, may cross questions, and may close
into cycles (a reply can be its own parent).  Roots, depths and subtree sizes
are found by pointer jumping: every round replaces each pointer with the
pointer of its target, so a chain of length d is resolved in about log2(d)
rounds of one distributed join each, instead of d rounds of one step.  Every
round is checkpointed, so the plan never grows with the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.joins import left_join_sparse
from agora.functions.lineage import cut, tasks_for
from agora.functions.ranking import TOP_K_LIMIT, top_k_per_group, top_n


def cross_question_replies(replies: DataFrame) -> DataFrame:
    """Replies whose parent reply exists but belongs to another question."""
    parents = replies.select(F.col("id").alias("parent_id"), F.col("question_id").alias("parent_question_id"))
    return (
        replies.select("id", "question_id", "parent_id")
        .join(parents, "parent_id", "inner")
        .where(F.col("parent_question_id") != F.col("question_id"))
        .select("id", "question_id", "parent_id", "parent_question_id")
    )


def reply_child_counts(replies: DataFrame) -> DataFrame:
    """Direct children of every reply in the same question; a self-parent counts itself."""
    children = (
        replies.where(F.col("parent_id").isNotNull())
        .groupBy(F.col("parent_id").alias("id"), "question_id")
        .agg(F.count(F.lit(1)).alias("num_children"))
    )
    return (
        replies.select("id", "question_id")
        .join(children, ["id", "question_id"], "left")
        .select("id", F.coalesce("num_children", F.lit(0)).cast("bigint").alias("num_children"))
    )


def top_repliers_per_question(replies: DataFrame, users: DataFrame, k: int = 3) -> DataFrame:
    """The k users with the most replies in each question, ties to the lower user id.

    Replies are counted per (question, user) with map-side partial counts, then
    ranked with a two-round top-k per question, so a question holding a third
    of all replies is still ranked by many tasks.  Unknown users keep their id
    with NULL names.
    """
    per_user = replies.groupBy("question_id", "user_id").agg(F.count(F.lit(1)).alias("num_replies"))
    top = top_k_per_group(per_user, "question_id", "num_replies", "user_id", k)
    names = users.select(F.col("id").alias("user_id"), F.col("fname").alias("user_fname"),
                         F.col("lname").alias("user_lname"))
    return top.join(names, "user_id", "left").select(
        "question_id", "rank", "user_id", "user_fname", "user_lname", "num_replies"
    )


def _initial_pointers(replies: DataFrame) -> DataFrame:
    """id, anc (parent if it exists, else itself), dist, done (is a root), detached."""
    known = replies.select(F.col("id").alias("parent_id"), F.lit(True).alias("_has"))
    linked = left_join_sparse(replies.select("id", "parent_id"), known, "parent_id", "id")
    has = F.col("_has").isNotNull()
    return linked.select(
        "id",
        F.when(has, F.col("parent_id")).otherwise(F.col("id")).alias("anc"),
        F.when(has, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("dist"),
        (~has).alias("done"),
        F.when(~has, F.col("parent_id").isNotNull()).alias("detached"),
    )


def _jump_to_roots(replies: DataFrame) -> DataFrame:
    """Pointer jumping until no pointer newly reaches a root.

    The shallowest unresolved reply whose chain ends at a root always resolves
    in the next round, so a round that resolves nothing leaves only replies
    whose chains run into a cycle.
    """
    state = cut(_initial_pointers(replies))
    done_before = state.where("done").count()
    while True:
        look = state.select(
            F.col("id").alias("anc"), F.col("anc").alias("_anc"), F.col("dist").alias("_dist"),
            F.col("done").alias("_done"), F.col("detached").alias("_detached"),
        )
        stepped = state.where(~F.col("done")).join(look, "anc", "inner").select(
            "id", F.col("_anc").alias("anc"), (F.col("dist") + F.col("_dist")).alias("dist"),
            F.col("_done").alias("done"), F.col("_detached").alias("detached"),
        )
        state = cut(state.where("done").unionByName(stepped))
        done_now = state.where("done").count()
        if done_now == done_before:
            return state
        done_before = done_now


def reply_thread_roots(replies: DataFrame) -> DataFrame:
    """For every reply: the root of its thread, its depth, and whether the root's parent is missing.

    NULLs for replies whose chain returns to a reply already visited.
    """
    with tasks_for(replies.sparkSession, replies.count()):
        state = _jump_to_roots(replies)
    done = F.col("done")
    return state.select(
        "id",
        F.when(done, F.col("anc")).alias("root_id"),
        F.when(done, F.col("dist")).alias("depth"),
        F.when(done, F.col("detached")).alias("detached"),
    )


def first_responders(replies: DataFrame, users: DataFrame, n: int | None = 10) -> DataFrame:
    """The n users with the most direct answers (replies without a parent), ties to the lower user id.

    Alongside: every reply the user wrote and the average depth of those whose
    thread reaches a root (NULL when none does), telling users who open
    discussions from those who join them late.  Per-user counts are partially
    aggregated in every map task, so a user writing a third of all replies
    costs no hot shuffle partition; the ranking keeps n rows per task.
    Replies without a user are left out; unknown users keep NULL names.
    """
    # A repeated reply id may reach several depths; the shallowest one counts.
    depths = reply_thread_roots(replies).groupBy("id").agg(F.min("depth").alias("depth"))
    per_user = (
        replies.where(F.col("user_id").isNotNull()).select("id", "user_id", "parent_id")
        .join(depths, "id", "left")
        .groupBy("user_id")
        .agg(
            F.count(F.when(F.col("parent_id").isNull(), F.lit(1))).cast("bigint").alias("direct_answers"),
            F.count(F.lit(1)).cast("bigint").alias("num_replies"),
            F.avg("depth").alias("average_depth"),
        )
    )
    top = top_n(per_user, n, "direct_answers", "user_id")
    names = users.select(F.col("id").alias("user_id"), "fname", "lname")
    if n is None or 0 <= int(n) <= TOP_K_LIMIT:
        # At most n ranked users, computed once: narrow the users table to them
        # with a broadcast semi-join, so the large side is neither shuffled nor broadcast.
        top = cut(top)
        names = names.join(F.broadcast(top.select("user_id")), "user_id", "left_semi")
    return top.join(names, "user_id", "left").select(
        "rank", "user_id", "fname", "lname", "direct_answers", "num_replies", "average_depth"
    ).orderBy("rank")


def _cycle_members(basin: DataFrame) -> DataFrame:
    """Ids on a cycle, from (id, anc) pointers of replies whose chains end in a cycle.

    The image of the pointer map only shrinks as pointers double; once it stops
    shrinking, the map is a bijection on it, so every member lies on a cycle.
    """
    ptr = cut(basin.select("id", "anc"))
    size = ptr.select("anc").distinct().count()
    while True:
        look = ptr.select(F.col("id").alias("anc"), F.col("anc").alias("_anc"))
        ptr = cut(ptr.join(look, "anc", "inner").select("id", F.col("_anc").alias("anc")))
        new_size = ptr.select("anc").distinct().count()
        if new_size == size:
            return ptr.select(F.col("anc").alias("id")).distinct(), ptr
        size = new_size


def _cycle_labels(members: DataFrame, replies: DataFrame) -> DataFrame:
    """(id, label): every cycle member labelled with the smallest id on its cycle."""
    step = members.join(replies.select("id", F.col("parent_id").alias("nxt")), "id", "inner")
    state = cut(step.select("id", "nxt", F.least("id", "nxt").alias("label")))
    while True:
        look = state.select(F.col("id").alias("nxt"), F.col("nxt").alias("_nxt"), F.col("label").alias("_label"))
        moved = state.join(look, "nxt", "inner").select(
            "id", F.col("_nxt").alias("nxt"), F.least("label", "_label").alias("label"), F.col("label").alias("_old")
        )
        moved = cut(moved)
        changed = moved.where(F.col("label") != F.col("_old")).count()
        state = moved.drop("_old")
        if changed == 0:
            return state.select("id", "label")


def _forest_descendants(edges: DataFrame) -> DataFrame:
    """Descendant counts in a forest given (id, up) with up NULL at roots.

    F(B) counts descendants within distance 2^k; with q the 2^k-th ancestor,
    F'(B) = F(B) + sum of F(y) over y with q(y) = B, and q' = q(q).
    """
    children = edges.where(F.col("up").isNotNull()).groupBy(F.col("up").alias("id")).agg(F.count(F.lit(1)).alias("_c"))
    state = cut(
        edges.join(children, "id", "left").select("id", "up", F.coalesce("_c", F.lit(0)).cast("bigint").alias("f"))
    )
    while state.where(F.col("up").isNotNull()).limit(1).count() > 0:
        add = state.where(F.col("up").isNotNull()).groupBy(F.col("up").alias("id")).agg(F.sum("f").alias("_add"))
        look = state.select(F.col("id").alias("up"), F.col("up").alias("_up"))
        state = cut(
            left_join_sparse(state.join(add, "id", "left"), look, "up", "id")
            .select("id", F.col("_up").alias("up"), (F.col("f") + F.coalesce("_add", F.lit(0))).alias("f"))
        )
    return state.select("id", F.col("f").alias("descendants"))


def reply_subtree_sizes(replies: DataFrame) -> DataFrame:
    """For every reply, the number of distinct other replies whose parent chain reaches it.

    Replies whose chains end at a root form a forest.  Replies whose chains end
    in a cycle form a basin: every basin reply reaches every cycle member, so a
    cycle member's count is the basin size minus one, and the rest of the basin
    is a forest rooted at the cycle members.
    """
    with tasks_for(replies.sparkSession, replies.count()):
        state = _jump_to_roots(replies)
        basin = state.where(~F.col("done")).select("id", "anc")
        members, landed = _cycle_members(basin)
        labels = _cycle_labels(members, replies)
        basin_label = landed.join(labels.select(F.col("id").alias("anc"), "label"), "anc", "inner")
        basin_sizes = basin_label.groupBy("label").agg((F.count(F.lit(1)) - 1).cast("bigint").alias("_cycle_desc"))
        member_desc = labels.join(basin_sizes, "label", "inner").select("id", "_cycle_desc")

        known = replies.select(F.col("id").alias("parent_id"), F.lit(True).alias("_has"))
        edges = (
            left_join_sparse(replies.select("id", "parent_id"), known, "parent_id", "id")
            .join(members.select("id", F.lit(True).alias("_member")), "id", "left")
            .select("id", F.when(F.col("_has").isNotNull() & F.col("_member").isNull(), F.col("parent_id")).alias("up"))
        )
        forest = _forest_descendants(edges)
        return cut(forest.join(member_desc, "id", "left").select(
            "id", F.coalesce("_cycle_desc", "descendants").cast("bigint").alias("descendants")
        ))


# Expected-result SQL (DuckDB).  Thread roots and subtree sizes use recursive CTEs,
# which are fine for a test oracle on small tables.
CROSS_QUESTION_REPLIES_SQL = """
SELECT c.id, c.question_id, c.parent_id, p.question_id AS parent_question_id
FROM replies c JOIN replies p ON c.parent_id = p.id WHERE p.question_id <> c.question_id
"""
REPLY_CHILD_COUNTS_SQL = """
SELECT p.id, (SELECT COUNT(*) FROM replies c WHERE c.parent_id = p.id AND c.question_id = p.question_id) AS num_children
FROM replies p
"""
TOP_REPLIERS_PER_QUESTION_SQL = """
WITH c AS (SELECT question_id, user_id, COUNT(*) AS num_replies FROM replies GROUP BY question_id, user_id),
     r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY question_id ORDER BY num_replies DESC, user_id) AS rank FROM c)
SELECT r.question_id, r.rank, r.user_id, u.fname AS user_fname, u.lname AS user_lname, r.num_replies
FROM r LEFT JOIN users u ON u.id = r.user_id WHERE r.rank <= 3
"""
REPLY_THREAD_ROOTS_SQL = """
WITH RECURSIVE walk(id, cur, depth, seen) AS (
  SELECT id, id, 0, [id] FROM replies
  UNION ALL
  SELECT w.id, r.parent_id, w.depth + 1, list_append(w.seen, r.parent_id)
  FROM walk w JOIN replies r ON r.id = w.cur
  WHERE r.parent_id IS NOT NULL AND r.parent_id IN (SELECT id FROM replies) AND NOT list_contains(w.seen, r.parent_id)
),
last AS (SELECT id, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY id)
SELECT l.id,
       CASE WHEN NOT ok THEN NULL ELSE l.cur END AS root_id,
       CASE WHEN NOT ok THEN NULL ELSE l.depth END AS depth,
       CASE WHEN NOT ok THEN NULL ELSE r.parent_id IS NOT NULL END AS detached
FROM (SELECT l.*, NOT EXISTS (SELECT 1 FROM replies r2 JOIN replies r3 ON r3.id = r2.parent_id WHERE r2.id = l.cur) AS ok
      FROM last l) l
JOIN replies r ON r.id = l.cur
"""
REPLY_SUBTREE_SIZES_SQL = """
WITH RECURSIVE up(start, cur, seen) AS (
  SELECT id, id, [id] FROM replies
  UNION ALL
  SELECT u.start, r.parent_id, list_append(u.seen, r.parent_id)
  FROM up u JOIN replies r ON r.id = u.cur
  WHERE r.parent_id IS NOT NULL AND r.parent_id IN (SELECT id FROM replies) AND NOT list_contains(u.seen, r.parent_id)
)
SELECT r.id, (SELECT COUNT(DISTINCT start) FROM up WHERE up.cur = r.id AND up.start <> r.id) AS descendants
FROM replies r
"""
FIRST_RESPONDERS_SQL = f"""
WITH depths AS (SELECT id, MIN(depth) AS depth FROM ({REPLY_THREAD_ROOTS_SQL}) GROUP BY id),
per_user AS (
  SELECT r.user_id, COUNT(*) FILTER (WHERE r.parent_id IS NULL) AS direct_answers, COUNT(*) AS num_replies,
         AVG(d.depth) AS average_depth
  FROM replies r LEFT JOIN depths d ON d.id = r.id WHERE r.user_id IS NOT NULL GROUP BY r.user_id
),
ranked AS (SELECT *, ROW_NUMBER() OVER (ORDER BY direct_answers DESC, user_id) AS rank FROM per_user)
SELECT k.rank, k.user_id, u.fname, u.lname, k.direct_answers, k.num_replies, k.average_depth
FROM ranked k LEFT JOIN users u ON u.id = k.user_id WHERE k.rank <= 10 ORDER BY k.rank
"""
