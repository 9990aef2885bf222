"""Robust multivariate outliers among documents, per language and source.

Every text gets a vector of transformed statistics.  Languages and sources
with few documents are judged in wider groups.  For each group, the
minimum covariance determinant (MCD) finds the three quarters of its documents
whose covariance is tightest, so that junk does not shape the estimate of what
is normal.  Documents far from their group's centre, by Mahalanobis distance,
are rejected.

All work is done by DataFrame functions.  Texts are read once.  The rounds
that refine the estimates join a few numbers per document with one row per
group, and sum them up before they are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.functions.lineage import cut
from agora.llm.text import WORD_PATTERN

WINDOW = 8
CORE_SHARE = 0.75

# Dimensions of the vector, and the spread that counts as normal where a group hardly varies.
SPREAD = (0.3, 0.3, 0.03, 0.1, 0.1, 0.1)
DIMS = len(SPREAD)
X = [f"x{i}" for i in range(DIMS)]

# With ten documents per dimension, hardly any usual document falls outside the estimates.
LEAST_GROUP = 10 * DIMS


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts of every whole text of ``docs`` (doc_id, text, lang, source); null texts have no words.

    word_chars: characters in words.  n_symbols: characters of ``#*$%&|<>``.
    n_dup_lines: lines with a word that equal an earlier line.
    n_repeat_words: words inside 8-word windows that occur twice or more in the
    text.  n_distinct: distinct words.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source"), text.alias("text"))
    rows = rows.select("*", F.regexp_extract_all("text", F.lit(WORD_PATTERN), F.lit(0)).alias("words"), F.filter(F.split("text", "\n", -1), lambda line: line.rlike(WORD_PATTERN)).alias("lines"))
    rows = rows.select(
        "doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"),
        F.aggregate("words", F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    ahead = lambda i: [F.get("hashes", i + k) for k in range(1, WINDOW)]
    whole = F.slice("hashes", F.lit(1), F.greatest(F.size("hashes") - (WINDOW - 1), F.lit(0)))
    rows = rows.withColumn("windows", F.transform(whole, lambda h, i: F.xxhash64(h, *ahead(i)))).withColumn("n_distinct", F.size(F.array_distinct("hashes")).cast("long")).drop("hashes")
    # Only texts with a repeated window are sorted.
    numbered = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn("sorted", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), numbered)).drop("windows")
    twice = lambda s, i: (s["h"] == F.get("sorted", i + 1)["h"]) | F.coalesce(s["h"] == F.get("sorted", i - 1)["h"], F.lit(False))
    again = F.filter("sorted", lambda s, i: F.coalesce(twice(s, i), F.coalesce(s["h"] == F.get("sorted", i - 1)["h"], F.lit(False))))
    rows = rows.withColumn("starts", F.sort_array(F.transform(again, lambda s: s["i"]))).drop("sorted")
    covers = F.transform("starts", lambda s, i: F.least(F.coalesce(F.get("starts", i + 1) - s, F.lit(WINDOW)), F.lit(WINDOW)))
    return rows.withColumn("n_repeat_words", F.coalesce(F.aggregate(covers, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long")).drop("starts")


def _vector() -> list[Column]:
    """Length, word length, variety, and shares of symbols, repeated lines and repeated words."""
    n = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    share = lambda c: F.sqrt(F.col(c) / n)
    return [F.log(n), F.col("word_chars") / n, F.log(F.greatest("n_distinct", F.lit(1))) / F.log(n + 1), share("n_symbols"), share("n_dup_lines"), share("n_repeat_words")]


def _chi2_cdf(x: float, k: int) -> float:
    """Distribution function of chi-squared with an even number k of degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(k // 2))


def _chi2_quantile(p: float, k: int) -> float:
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if _chi2_cdf(middle, k) < p else (low, middle)
    return low


def _estimates(core: DataFrame, correction: float) -> DataFrame:
    """Centre m, inverse Cholesky factor w and log determinant of the covariance of each group's rows."""
    pairs = [(i, j) for i in range(DIMS) for j in range(i + 1)]
    t = core.groupBy("group").agg(*[F.avg(x).alias(f"m{i}") for i, x in enumerate(X)], *[F.covar_pop(X[i], X[j]).alias(f"c{i}{j}") for i, j in pairs])
    t = t.select("group", *[f"m{i}" for i in range(DIMS)], *[(F.col(f"c{i}{j}") * correction + (SPREAD[i] ** 2 if i == j else 0)).alias(f"c{i}{j}") for i, j in pairs])
    dot = lambda terms: sum(terms, F.lit(0.0))
    for j in range(DIMS):
        t = t.withColumn(f"l{j}{j}", F.sqrt(F.col(f"c{j}{j}") - dot(F.col(f"l{j}{k}") ** 2 for k in range(j))))
        t = t.select("*", *[((F.col(f"c{i}{j}") - dot(F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j))) / F.col(f"l{j}{j}")).alias(f"l{i}{j}") for i in range(j + 1, DIMS)])
    for gap in range(DIMS):
        t = t.select("*", *[((F.lit(1.0) if not gap else -dot(F.col(f"l{j + gap}{k}") * F.col(f"w{k}{j}") for k in range(j, j + gap))) / F.col(f"l{j + gap}{j + gap}")).alias(f"w{j + gap}{j}") for j in range(DIMS - gap)])
    log_det = dot(2 * F.log(F.col(f"l{i}{i}")) for i in range(DIMS))
    return t.select("group", *[f"m{i}" for i in range(DIMS)], *[f"w{i}{j}" for i, j in pairs], log_det.alias("log_det"))


def _distance() -> Column:
    """Squared Mahalanobis distance of a row from its group's estimates."""
    terms = [sum((F.col(f"w{i}{j}") * (F.col(X[j]) - F.col(f"m{j}")) for j in range(i + 1)), F.lit(0.0)) for i in range(DIMS)]
    return sum((F.pow(z, F.lit(2)) for z in terms), F.lit(0.0))


def _core(rows: DataFrame, distance: Column) -> DataFrame:
    """The nearest three quarters of each group."""
    near = rows.withColumn("d2", distance)
    reach = near.groupBy("group").agg(F.percentile_approx("d2", CORE_SHARE, 10_000).alias("reach"))
    return near.join(reach, "group").where("d2 <= reach")


def mcd(rows: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """MCD estimates of ``rows`` (group, x0, x1, ...): one row per group.

    The first core is nearest to the medians, each dimension scaled by its
    median deviation.  Every round estimates the core's covariance and takes
    the nearest rows by it as the next core.  This never widens the
    covariance, so rounds end when no determinant shrinks by ``tolerance``.
    """
    correction = CORE_SHARE / _chi2_cdf(_chi2_quantile(CORE_SHARE, DIMS), DIMS + 2)
    centre = rows.groupBy("group").agg(*[F.percentile_approx(x, 0.5, 10_000).alias(f"m{i}") for i, x in enumerate(X)])
    off = [F.abs(F.col(x) - F.col(f"m{i}")) for i, x in enumerate(X)]
    scale = rows.join(centre, "group").groupBy("group").agg(*[F.percentile_approx(d, 0.5, 10_000).alias(f"s{i}") for i, d in enumerate(off)], *[F.first(f"m{i}").alias(f"m{i}") for i in range(DIMS)])
    scaled = sum((F.pow(d / (1.4826 * F.col(f"s{i}") + SPREAD[i]), F.lit(2)) for i, d in enumerate(off)), F.lit(0.0))
    best = cut(_estimates(_core(rows.join(scale, "group"), scaled).select("group", *X), correction))
    while True:
        found = _estimates(_core(rows.join(best, "group"), _distance()).select("group", *X), correction)
        found = cut(found.join(best.select("group", F.col("log_det").alias("was")), "group"))
        shrunk = found.where(F.col("log_det") < F.col("was") - tolerance).isEmpty()
        best = found.drop("was")
        if shrunk:
            return best


def _groups(sizes: DataFrame, least: int) -> DataFrame:
    """Where the documents of each row of ``sizes`` (lang, source, n) are judged (group), and which estimates they enter (enters).

    The group is the first of these with ``least`` documents: the source in
    its language, all smaller sources of the language, the whole language, all
    smaller languages, and at last all documents, however few.
    """
    small = F.col("n") < least
    langs = sizes.groupBy("lang").agg(F.sum("n").alias("in_lang"), F.sum(F.when(small, F.col("n")).otherwise(0)).alias("in_small"), F.max(small).alias("has_small"))
    langs = cut(langs)
    rest = langs.where(F.col("in_lang") < least).agg(F.count(F.lit(1)).alias("langs"), F.sum("in_lang").alias("n")).first()
    all_needed = rest["langs"] > 0 and rest["n"] < least
    name = lambda kind, *columns: F.to_json(F.struct(F.lit(kind).alias("of"), *columns))
    whole = name("language", "lang")
    last = F.lit("all") if all_needed else F.lit("small languages")
    group = F.when(~small, name("source", "lang", "source")).when(F.col("in_small") >= least, name("small sources", "lang")).when(F.col("in_lang") >= least, whole).otherwise(last)
    whole_needed = F.col("has_small") & (F.col("in_small") < least) & (F.col("in_lang") >= least)
    enters = F.array_distinct(F.array_compact(F.array("group", F.when(whole_needed, whole), F.lit("all" if all_needed else None).cast("string"))))
    langs = langs.withColumnRenamed("lang", "_lang")
    return sizes.join(langs, sizes["lang"].eqNullSafe(langs["_lang"])).withColumn("group", group).select("lang", "source", "group", enters.alias("enters"))


def judge_documents(docs: DataFrame, least_group: int = LEAST_GROUP, outlier_share: float = 1e-5) -> DataFrame:
    """The statistics of each document, whether it fails the base rules, and whether it is kept.

    Base rules fail texts of fewer than 20 words, and texts with more than 30%
    of their words in repeated windows.  The others are judged within their
    language and source, or in a wider group where these have fewer than
    ``least_group`` such documents.  A group following a normal distribution
    would lose ``outlier_share`` of its documents.  Only if all documents fail
    the base rules is there nothing to measure a distance from; it is 0 then.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    stats = text_statistics(docs).withColumn("base_failed", failed)
    stats = cut(stats.select("*", *[x.alias(name) for x, name in zip(_vector(), X, strict=True)]))
    sizes = stats.groupBy("lang", "source").agg(F.count_if(~F.col("base_failed")).alias("n"))
    names = cut(_groups(sizes, least_group).withColumnsRenamed({"lang": "_lang", "source": "_source"}))
    grouped = stats.join(names, stats["lang"].eqNullSafe(names["_lang"]) & stats["source"].eqNullSafe(names["_source"])).drop("_lang", "_source")
    limits = mcd(grouped.where("not base_failed").select(F.explode("enters").alias("group"), *X))
    far = F.coalesce(_distance(), F.lit(0.0))
    judged = grouped.join(limits, "group", "left").withColumn("distance", F.sqrt(far))
    kept = ~F.col("base_failed") & (far <= _chi2_quantile(1 - outlier_share, DIMS))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "distance")
