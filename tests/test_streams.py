"""Streaming jobs end in the same state as their batch counterparts, also split over many
micro-batches and across a restart."""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from agora import entrypoints as E
from agora.plans.saves import apply_saves
from agora.sources import read_table
from agora.streaming import links as stream_links
from agora.streaming import saves as stream_saves


def _split_copy(src_root: str, dst_root: str, names: list[str], feed: str, parts: int = 5, by_seq: bool = False) -> None:
    """Copy tables, writing ``feed`` as a folder of ``parts`` files in shuffled (or seq) arrival order."""
    os.makedirs(dst_root, exist_ok=True)
    for n in names:
        os.symlink(f"{src_root}/{n}.parquet", f"{dst_root}/{n}.parquet")
    table = pq.read_table(f"{src_root}/{feed}.parquet")
    df = table.to_pandas().sample(frac=1.0, random_state=11).reset_index(drop=True)
    if by_seq:
        df = df.sort_values("seq", kind="stable").reset_index(drop=True)
    os.makedirs(f"{dst_root}/{feed}.parquet")
    step = (len(df) + parts - 1) // parts
    for i in range(parts):
        chunk = pa.Table.from_pandas(df.iloc[i * step:(i + 1) * step], schema=table.schema, preserve_index=False)
        pq.write_table(chunk, f"{dst_root}/{feed}.parquet/part-{i:03d}.parquet")


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_stream_user_saves_equals_batch(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    got = E.stream_apply_user_saves(spark, root)
    want = apply_saves(read_table(spark, root, "users"), read_table(spark, root, "user_saves"), "users").state
    assert _rows(got) == _rows(want)


def test_stream_reply_saves_in_pieces_and_restart(spark, data_dir, scratch):
    src = f"{data_dir}/odd"
    root = f"{scratch}/data"
    _split_copy(src, root, ["replies", "reply_save_batches"], "reply_saves")
    store = f"{scratch}/store"
    first = stream_saves.stream_apply_saves(spark, root, store, "reply_saves", max_files_per_trigger=1)
    again = stream_saves.stream_apply_saves(spark, root, store, "reply_saves", max_files_per_trigger=1)
    want = apply_saves(read_table(spark, src, "replies"), read_table(spark, src, "reply_saves"), "replies").state
    assert _rows(first) == _rows(want)
    assert _rows(again) == _rows(want)


def test_rows_of_a_batch_may_arrive_in_a_later_run(spark, data_dir, scratch):
    src, root, store = f"{data_dir}/sf0.01", f"{scratch}/data", f"{scratch}/store"
    _split_copy(src, root, ["users", "user_save_batches"], "user_saves")
    late = [f"{root}/user_saves.parquet/part-{i:03d}.parquet" for i in (1, 3)]
    for f in late:
        os.rename(f, f"{scratch}/{os.path.basename(f)}")
    # Rows come shuffled, so the first run sees hardly a whole batch.
    stream_saves.stream_apply_saves(spark, root, store, "user_saves")
    for f in late:
        os.rename(f"{scratch}/{os.path.basename(f)}", f)
    got = stream_saves.stream_apply_saves(spark, root, store, "user_saves")
    want = apply_saves(read_table(spark, src, "users"), read_table(spark, src, "user_saves"), "users").state
    assert _rows(got) == _rows(want)


def test_stream_links_count_each_seq_once(spark, data_dir, scratch):
    src = f"{data_dir}/odd"
    root = f"{scratch}/data"
    _split_copy(src, root, ["questions", "question_follows", "question_likes"], "link_appends")
    feed = pd.read_parquet(f"{src}/link_appends.parquet").drop_duplicates("seq")
    got = stream_links.stream_append_links(spark, root, f"{scratch}/a", max_files=1)
    again = stream_links.stream_append_links(spark, root, f"{scratch}/a", max_files=1)
    base = Counter()
    for t, kind in (("question_follows", "follow"), ("question_likes", "like")):
        for q, u in pd.read_parquet(f"{src}/{t}.parquet")[["question_id", "user_id"]].itertuples(index=False):
            base[(kind, q, u)] += 1
    for k, q, u in feed[["link", "question_id", "user_id"]].itertuples(index=False):
        base[(k, q, u)] += 1
    assert _rows(got) == base
    assert _rows(again) == base

    likes = pd.read_parquet(f"{src}/question_likes.parquet")
    liked = feed[feed["link"] == "like"]
    total = likes.groupby("question_id").size().add(liked.groupby("question_id").size(), fill_value=0)
    questions = pd.read_parquet(f"{src}/questions.parquet")
    want = {int(i): int(total.get(i, 0)) for i in questions["id"]}
    counts = stream_links.stream_question_num_likes(spark, root, f"{scratch}/c", max_files=1)
    assert {r["id"]: r["num_likes"] for r in counts.collect()} == want

    top = stream_links.stream_most_liked_questions(spark, root, f"{scratch}/t", max_files=1).orderBy("rank").collect()
    expect = sorted(want.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert [(r["id"], r["num_likes"]) for r in top] == expect
    assert [r["rank"] for r in top] == list(range(1, 11))


def test_like_counts_go_on_without_the_stored_likes(spark, data_dir, scratch):
    src, root = f"{data_dir}/sf0.01", f"{scratch}/data"
    _split_copy(src, root, ["questions", "question_likes"], "link_appends", parts=4)
    late = [f"{root}/link_appends.parquet/part-{i:03d}.parquet" for i in (2, 3)]
    for f in late:
        os.rename(f, f"{scratch}/{os.path.basename(f)}")
    runs = {"counts": stream_links.stream_question_num_likes, "top": stream_links.stream_most_liked_questions}
    first = {name: _rows(run(spark, root, f"{scratch}/{name}")) for name, run in runs.items()}
    # The stored likes are not read again: a later run works without them.
    os.unlink(f"{root}/question_likes.parquet")
    for f in late:
        os.rename(f"{scratch}/{os.path.basename(f)}", f)
    want = {"counts": E.stream_question_num_likes(spark, src), "top": E.stream_most_liked_questions(spark, src)}
    for name, run in runs.items():
        assert _rows(run(spark, root, f"{scratch}/{name}", max_files=1)) == _rows(want[name]) != first[name]


def test_trending_questions_with_late_likes_and_a_restart(spark, data_dir, scratch):
    from tests.helpers import assert_same_rows, duck

    src, root, store = f"{data_dir}/odd", f"{scratch}/data", f"{scratch}/store"
    _split_copy(src, root, ["questions"], "link_appends")
    last = f"{root}/link_appends.parquet/part-004.parquet"
    os.rename(last, f"{scratch}/late.parquet")
    stream_links.stream_trending_questions(spark, root, store, max_files=1)
    os.rename(f"{scratch}/late.parquet", last)
    want = duck(src).execute(stream_links.STREAMED_TRENDING_SQL).fetchall()
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert_same_rows(stream_links.stream_trending_questions(spark, root, store), want)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_stream_results_match_sql(spark, data_dir):
    from agora.plans.links import APPEND_LINKS_SQL
    from agora.streaming.links import STREAMED_LIKE_COUNTS_SQL, STREAMED_MOST_LIKED_SQL
    from tests.helpers import assert_same_rows, duck

    root = f"{data_dir}/sf0.01"
    con = duck(root)
    assert_same_rows(E.stream_append_links(spark, root), con.execute(APPEND_LINKS_SQL).fetchall())
    assert_same_rows(E.append_links(spark, root), con.execute(APPEND_LINKS_SQL).fetchall())
    assert_same_rows(E.stream_question_num_likes(spark, root), con.execute(STREAMED_LIKE_COUNTS_SQL).fetchall())
    assert_same_rows(
        E.stream_most_liked_questions(spark, root).orderBy("rank"), con.execute(STREAMED_MOST_LIKED_SQL).fetchall(),
        ordered=True,
    )


def test_continuous_save_stream(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.01"
    store = f"{scratch}/store"
    query, applier = stream_saves.start_save_stream(spark, src, store, "question_saves", processing_time="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    want = apply_saves(read_table(spark, src, "questions"), read_table(spark, src, "question_saves"), "questions").state
    assert _rows(applier.store.read("questions")) == _rows(want)
