"""Suggestions for import values that name no user or no question.

One wrong value blocks its whole batch.  A first name is matched again without
regard to case, Unicode form and outer blanks.  A question body is matched to
the question that shares most of its words.

To find that question without comparing all pairs, only some words of a body
are looked up.  A question that shares at least half of all words has half of
the body's words, so it has at least one of any larger half.  The rarest words
are taken, as few questions have them.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from agora.functions.feeds import distinct_seq
from agora.functions.lineage import cut


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """Text in Unicode form NFC."""
    return text.str.normalize("NFC")


def plain_name(name: Column) -> Column:
    return F.trim(F.lower(composed(name)))


def words_of(text: Column) -> Column:
    """The distinct words of a text; white space separates them."""
    return F.array_remove(F.array_distinct(F.split(text, "[ \\t\\n\\r]+")), "")


def closest_names(names: DataFrame, users: DataFrame) -> DataFrame:
    """For each fname of ``names`` that no user has: the lowest id of a user with the same plain name, or NULL."""
    held = users.groupBy("fname").agg(F.min("id").alias("id"))
    missing = names.select("fname").distinct().join(held, "fname", "left_anti").withColumn("plain", plain_name(F.col("fname")))
    by_plain = held.groupBy(plain_name(F.col("fname")).alias("plain")).agg(F.min("id").alias("suggested_id"))
    return missing.join(by_plain, "plain", "left").select("fname", "suggested_id")


def closest_questions(bodies: DataFrame, questions: DataFrame) -> DataFrame:
    """For each question_body of ``bodies`` that no question has: the question with the most similar words.

    Similarity is the number of shared distinct words over the number of all
    distinct words of both; below one half, suggested_id and similarity are NULL.
    """
    held = questions.select(F.col("body").alias("question_body"))
    missing = bodies.select("question_body").distinct().join(held, "question_body", "left_anti")
    missing = cut(missing.withColumn("text", F.monotonically_increasing_id()))
    texts = missing.select("text", words_of(F.col("question_body")).alias("words")).withColumn("n_words", F.size("words"))

    # Of questions with the same body, only the lowest id can be suggested.
    first = questions.groupBy(F.sha2("body", 256)).agg(F.min("id").alias("id"))
    sets = questions.join(first, "id", "left_semi").select("id", words_of(F.col("body")).alias("held")).withColumn("n_held", F.size("held"))

    wanted = texts.select("text", "n_words", F.explode("words").alias("word"))
    places = sets.select("id", "n_held", F.explode("held").alias("word")).join(wanted.select("word").distinct(), "word", "left_semi")
    holders = places.groupBy("word").agg(F.count("*").alias("holders"))
    rarest = Window.partitionBy("text").orderBy("holders", "word")
    looked_up = wanted.join(holders, "word").withColumn("place", F.row_number().over(rarest))
    # Words that no question has are missing here; they are the rarest, and find nothing.
    known = looked_up.withColumn("known", F.count("*").over(Window.partitionBy("text")))
    looked_up = known.where("place <= known - ceil(n_words / 2) + 1")

    pairs = looked_up.join(places, "word").where("2 * n_held >= n_words and n_held <= 2 * n_words").select("text", "id").distinct()
    compared = pairs.join(texts, "text").join(sets, "id").withColumn("shared", F.size(F.array_intersect("words", "held")))
    compared = compared.withColumn("all_words", F.expr("n_words + n_held - shared")).where("2 * shared >= all_words")
    best = compared.groupBy("text").agg(F.max(F.struct((F.col("shared") / F.col("all_words")).alias("similarity"), (-F.col("id")).alias("id"))).alias("best"))
    return missing.join(best, "text", "left").select("question_body", (-F.col("best.id")).alias("suggested_id"), "best.similarity")


def suggest_import_fixes(users: DataFrame, questions: DataFrame, question_imports: DataFrame, reply_imports: DataFrame) -> DataFrame:
    """One row for each import value without an exact match: feed, seq, column_name, suggested_id and similarity.

    Similarity is NULL for names.
    """
    feeds = {"question_imports": distinct_seq(question_imports), "reply_imports": distinct_seq(reply_imports)}
    named = [rows.select(F.lit(feed).alias("feed"), "seq", "fname") for feed, rows in feeds.items()]
    named = named[0].unionByName(named[1])
    by_name = named.join(closest_names(named, users), "fname").withColumns({"column_name": F.lit("fname"), "similarity": F.lit(None).cast("double")})
    bodies = feeds["reply_imports"].select("seq", "question_body")
    by_body = bodies.join(closest_questions(bodies, questions), "question_body").withColumns({"feed": F.lit("reply_imports"), "column_name": F.lit("question_body")})
    columns = ["feed", "seq", "column_name", "suggested_id", "similarity"]
    return by_name.select(*columns).unionByName(by_body.select(*columns))


# Expected-result SQL (DuckDB); it compares every body with every question.
SUGGEST_IMPORT_FIXES_SQL = r"""
WITH names AS (SELECT 'question_imports' AS feed, seq, fname FROM question_imports
               UNION ALL SELECT 'reply_imports', seq, fname FROM reply_imports),
     bodies AS (SELECT seq, list_filter(list_distinct(regexp_split_to_array(question_body, '[ \t\n\r]+')), lambda x: x <> '') AS w
                FROM reply_imports WHERE question_body NOT IN (SELECT body FROM questions)),
     held AS (SELECT id, list_filter(list_distinct(regexp_split_to_array(body, '[ \t\n\r]+')), lambda x: x <> '') AS w FROM questions),
     scored AS (SELECT b.seq, h.id, len(list_intersect(b.w, h.w)) / len(list_distinct(list_concat(b.w, h.w))) AS similarity
                FROM bodies b, held h WHERE len(b.w) > 0),
     best AS (SELECT DISTINCT ON (seq) seq, id, similarity FROM scored WHERE similarity >= 0.5 ORDER BY seq, similarity DESC, id)
SELECT feed, seq, 'fname' AS column_name,
       (SELECT min(id) FROM users u WHERE trim(lower(nfc_normalize(u.fname)), ' ') = trim(lower(nfc_normalize(n.fname)), ' ')) AS suggested_id,
       CAST(NULL AS DOUBLE) AS similarity
FROM names n WHERE fname NOT IN (SELECT fname FROM users)
UNION ALL SELECT 'reply_imports', b.seq, 'question_body', best.id, best.similarity FROM bodies b LEFT JOIN best USING (seq)
"""
