"""Follow and like actions arriving as a stream: appends, like counts and the top ten.

Copies of a delivery share a seq.  The streams drop them with
``dropDuplicates(["seq"])``, whose seen-seq set lives in the stream's state
store and survives restarts with the checkpoint, so each action counts once
however late its copy comes.  No watermark is applied: late actions still
count.  Sinks are ``foreachBatch`` handlers that record the epoch in every
commit and skip an epoch already committed, so a replayed micro-batch after a
restart writes nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from agora import schema as S
from agora.functions.ranking import top_k_per_group
from agora.operators.metrics import counts_by, with_count
from agora.operators.names import links
from agora.plans.layout import StoredTable
from agora.plans.store import SnapshotStore
from agora.sources import read_table
from agora.streaming.sources import read_stream

TOP = 10


def _epoch_done(store: SnapshotStore, table: str, epoch: int) -> bool:
    version = store.current(table)
    return version is not None and version.meta.get("epoch", -1) >= epoch


def _actions(spark: SparkSession, root: str, max_files: int | None) -> DataFrame:
    return read_stream(spark, root, "link_appends", max_files).dropDuplicates(["seq"])


def start(stream: DataFrame, handler, checkpoint: str, mode: str = "append",
          processing_time: str | None = "1 minute") -> StreamingQuery:
    """Start a foreachBatch stream; ``processing_time=None`` drains what is available and stops."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def _run(stream: DataFrame, handler, checkpoint: str, mode: str = "append") -> None:
    start(stream, handler, checkpoint, mode, processing_time=None).awaitTermination()


def stream_append_links(spark: SparkSession, source_root: str, store_root: str, max_files: int | None = None) -> DataFrame:
    """Append streamed actions to question_follows and question_likes; return both as one multiset."""
    store = SnapshotStore(spark, store_root)

    def handle(batch: DataFrame, epoch: int) -> None:
        for table, kind in S.LINK_KINDS.items():
            if not _epoch_done(store, table, epoch):
                new = batch.where(F.col("link") == kind).select("question_id", "user_id")
                StoredTable.current(store, table, source_root).appended(new).commit({"epoch": epoch})

    _run(_actions(spark, source_root, max_files), handle, f"{store_root}/_streams/append_links")
    return links(*[StoredTable.current(store, t, source_root).read() for t in S.LINK_TABLES])


def like_totals_stream(store: SnapshotStore, source_root: str, max_files: int | None) -> DataFrame:
    """The likes of every question so far (question_id, total), as a stream of new totals.

    The stored likes are counted once, when the stream first starts.  Their
    counts are the first rows of the stream, so the totals live in its state,
    and no micro-batch has to look at the stored likes again.
    """
    spark, counted = store.spark, "question_id bigint, n bigint"
    if store.current("counted_likes") is None:
        store.commit("counted_likes", counts_by(read_table(spark, source_root, "question_likes"), "question_id", "question_id", "n"))
    first = spark.readStream.schema(counted).parquet(store.current("counted_likes").folders[0])
    likes = _actions(spark, source_root, max_files).where("link = 'like'").select("question_id", F.lit(1).cast("bigint").alias("n"))
    return first.unionByName(likes).groupBy("question_id").agg(F.sum("n").alias("total"))


TOTALS = "question_id bigint, total bigint"

# New totals are added to a table in folders; after so many, one row for each question is left.
FOLDERS = 100


def latest_totals(store: SnapshotStore) -> DataFrame:
    """The last total of every liked question.  Totals only grow, so it is the largest."""
    return store.read("like_totals", TOTALS).groupBy("question_id").agg(F.max("total").alias("total"))


def _keep_totals(store: SnapshotStore, changed: DataFrame, epoch: int) -> None:
    if _epoch_done(store, "like_totals", epoch):
        return
    store.commit("like_totals", changed.select("question_id", "total"), append=True, meta={"epoch": epoch})
    if len(store.current("like_totals").folders) > FOLDERS:
        store.commit("like_totals", latest_totals(store), meta={"epoch": epoch})


def stream_question_num_likes(
    spark: SparkSession, source_root: str, store_root: str, max_files: int | None = None
) -> DataFrame:
    """Keep per-question like counts current; return every question's total."""
    store = SnapshotStore(spark, store_root)
    _run(like_totals_stream(store, source_root, max_files), lambda b, e: _keep_totals(store, b, e),
         f"{store_root}/_streams/num_likes", mode="update")
    questions = read_table(spark, source_root, "questions").select("id")
    if store.current("like_totals") is None:
        return questions.withColumn("num_likes", F.lit(0).cast("bigint"))
    counts = latest_totals(store).select(F.col("question_id").alias("id"), F.col("total").alias("num_likes"))
    return with_count(questions, counts, "num_likes")


def _ranked(candidates: DataFrame) -> DataFrame:
    order = Window.orderBy(F.desc("num_likes"), F.asc("id"))
    return candidates.orderBy(F.desc("num_likes"), F.asc("id")).limit(TOP).withColumn(
        "rank", F.row_number().over(order).cast("bigint")
    )


def stream_most_liked_questions(
    spark: SparkSession, source_root: str, store_root: str, max_files: int | None = None
) -> DataFrame:
    """Keep the ten most liked questions current as likes stream in.

    Counts only grow, so after a micro-batch the new top ten lies among the
    previous top ten and the questions whose totals changed.  Of these, only
    those that reach the last place are looked up.
    """
    store = SnapshotStore(spark, store_root)
    questions = read_table(spark, source_root, "questions").select("id", "title", "author_id")
    if store.current("top_liked") is None:
        store.commit("top_liked", _ranked(questions.withColumn("num_likes", F.lit(0).cast("bigint"))), meta={"epoch": -1})
    top_schema = "id bigint, title string, author_id bigint, num_likes bigint, rank bigint"

    def handle(changed: DataFrame, epoch: int) -> None:
        if _epoch_done(store, "top_liked", epoch):
            return
        previous = store.read("top_liked", top_schema).drop("rank")
        last = [r["num_likes"] for r in previous.collect()]
        least = min(last) if len(last) == TOP else 0
        moved = changed.where(F.col("total") >= least).select(F.col("question_id").alias("id"), F.col("total").alias("num_likes"))
        moved = questions.join(moved, "id").select("id", "title", "author_id", "num_likes")
        store.commit("top_liked", _ranked(previous.join(moved.select("id"), "id", "left_anti").unionByName(moved)), meta={"epoch": epoch})

    _run(like_totals_stream(store, source_root, max_files), handle, f"{store_root}/_streams/top_liked", mode="update")
    return store.read("top_liked", top_schema).select("rank", "id", "title", "author_id", "num_likes")


TRENDING = "day date, rank bigint, question_id bigint, title string, num_likes bigint"


def stream_trending_questions(
    spark: SparkSession, source_root: str, store_root: str, max_files: int | None = None
) -> DataFrame:
    """Keep the ten most liked questions of every UTC day current, however late a like of that day arrives.

    A day's counts only grow too, so its new top ten lies among the previous
    one and the questions with new likes of that day.
    """
    store = SnapshotStore(spark, store_root)
    questions = read_table(spark, source_root, "questions").select(F.col("id").alias("question_id"), "title")
    day = F.expr("date_from_unix_date(cast(unix_micros(saved_at) div 86400000000 - if(unix_micros(saved_at) % 86400000000 < 0, 1, 0) as int))")
    likes = _actions(spark, source_root, max_files).where("link = 'like'")
    counts = likes.groupBy(day.alias("day"), "question_id").agg(F.count("*").alias("num_likes"))
    if store.current("trending") is None:
        store.commit("trending", spark.createDataFrame([], TRENDING), meta={"epoch": -1})

    def handle(changed: DataFrame, epoch: int) -> None:
        if _epoch_done(store, "trending", epoch):
            return
        # Ten rows for each day at most.
        previous = store.read("trending", TRENDING).drop("rank")
        moved = changed.join(questions, "question_id").select(*previous.columns)
        kept = previous.join(moved.select("day", "question_id"), ["day", "question_id"], "left_anti")
        ranked = top_k_per_group(kept.unionByName(moved), "day", "num_likes", "question_id", TOP)
        store.commit("trending", ranked.select("day", "rank", "question_id", "title", "num_likes"), meta={"epoch": epoch})

    _run(counts, handle, f"{store_root}/_streams/trending", mode="update")
    return store.read("trending", TRENDING)


# Expected-result SQL (DuckDB) for the state after the whole stream.
STREAMED_LIKE_COUNTS_SQL = """
WITH l AS (SELECT question_id FROM question_likes
           UNION ALL SELECT question_id FROM (SELECT DISTINCT ON (seq) * FROM link_appends) WHERE link = 'like'),
     c AS (SELECT question_id, COUNT(*) AS n FROM l GROUP BY question_id)
SELECT q.id, COALESCE(c.n, 0) AS num_likes FROM questions q LEFT JOIN c ON q.id = c.question_id
"""
STREAMED_MOST_LIKED_SQL = f"""
WITH t AS ({STREAMED_LIKE_COUNTS_SQL})
SELECT ROW_NUMBER() OVER (ORDER BY t.num_likes DESC, t.id) AS rank, t.id, q.title, q.author_id, t.num_likes
FROM t JOIN questions q ON q.id = t.id ORDER BY t.num_likes DESC, t.id LIMIT 10
"""
STREAMED_TRENDING_SQL = """
WITH n AS (SELECT CAST(saved_at AT TIME ZONE 'UTC' AS DATE) AS day, question_id, COUNT(*) AS num_likes
           FROM (SELECT DISTINCT ON (seq) * FROM link_appends) WHERE link = 'like' GROUP BY ALL)
SELECT day, ROW_NUMBER() OVER (PARTITION BY day ORDER BY num_likes DESC, question_id) AS rank, question_id, title, num_likes
FROM n JOIN questions q ON q.id = n.question_id QUALIFY rank <= 10
"""
