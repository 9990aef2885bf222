"""Judging URLs by rules, and hosts without a rule by the links between hosts.

A personalised PageRank carries trust from trusted hosts along links.  The
same walk over reversed links carries distrust from blocked hosts to those
that link to them.  A host is blocked where distrust outweighs trust.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.functions.joins import join_hot
from agora.functions.lineage import cut

# Verdict, host and path of each rule.
RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"), ("block", "net", "/fr/"))

LINKED_HOST = r"""(?i)<a\s[^>]*?href\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def _lower(column: Column) -> Column:
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both empty for null and for a URL without ``://``."""
    text = F.coalesce(url, F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return _lower(F.regexp_extract(text, pattern, 1)), F.regexp_extract(text, pattern, 2)


def rule_for(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits a host and path, as a struct of its text and verdict; null if none fits.

    A rule fits its host and all subdomains, if the path starts with the rule's.
    """
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, on, under in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == on) | host.endswith("." + on)) & path.startswith(under)
        out = F.when(fits, F.struct(F.lit(on + under).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def spread(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """Personalised PageRank of trust and of distrust, for hosts that either reaches.

    ``edges`` are distinct (src, dst, weight); ``seeds`` are (host, trust,
    distrust), the amounts of each that start at a host and return to it.
    Trust runs from src to dst, distrust from dst to src.  What reaches a host
    without a further link returns to the seeds, so both amounts stay as they
    are.  Rounds go on until the scores move by less than ``tolerance`` in total.
    """
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("w"))
    in_w = edges.groupBy("dst").agg(F.sum("weight").alias("w"))
    ahead = edges.join(out_w, "src").select(F.col("src").alias("host"), F.col("dst").alias("to"), (F.col("weight") / F.col("w")).alias("t"), F.lit(0.0).alias("d"))
    back = edges.join(in_w, "dst").select(F.col("dst").alias("host"), F.col("src").alias("to"), F.lit(0.0).alias("t"), (F.col("weight") / F.col("w")).alias("d"))
    steps = cut(ahead.unionByName(back).groupBy("host", "to").agg(F.sum("t").alias("t"), F.sum("d").alias("d")))
    start = cut(seeds.select("host", "trust", "distrust"))
    if steps.isEmpty():
        return start
    scores, amounts = start, ("trust", "distrust", "was_t", "was_d")
    total = start.agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust")).first()
    while True:
        moved = scores.join(steps, "host").select(F.col("to").alias("host"), (damping * F.col("trust") * F.col("t")).alias("trust"), (damping * F.col("distrust") * F.col("d")).alias("distrust"), F.lit(0.0).alias("was_t"), F.lit(0.0).alias("was_d"))
        again = start.select("host", ((1 - damping) * F.col("trust")).alias("trust"), ((1 - damping) * F.col("distrust")).alias("distrust"), F.lit(0.0).alias("was_t"), F.lit(0.0).alias("was_d"))
        was = scores.select("host", F.lit(0.0).alias("trust"), F.lit(0.0).alias("distrust"), F.col("trust").alias("was_t"), F.col("distrust").alias("was_d"))
        passed = cut(moved.unionByName(again).unionByName(was).groupBy("host").agg(*[F.sum(c).alias(c) for c in amounts]))
        left = passed.agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust")).first()
        shares = [F.lit((total[c] - left[c]) / total[c] if total[c] else 0.0) * F.col(c) for c in ("trust", "distrust")]
        returned = start.select("host", shares[0].alias("trust"), shares[1].alias("distrust"), F.lit(0.0).alias("was_t"), F.lit(0.0).alias("was_d"))
        summed = cut(passed.unionByName(returned).groupBy("host").agg(*[F.sum(c).alias(c) for c in amounts]))
        scores = summed.select("host", "trust", "distrust")
        change = summed.agg(F.sum(F.abs(F.col("trust") - F.col("was_t")) + F.abs(F.col("distrust") - F.col("was_d")))).first()[0] or 0.0
        if change < tolerance:
            return scores


def judge_pages(pages: DataFrame, rules=RULES, damping: float = 0.85, margin: float = 1.0) -> DataFrame:
    """A verdict for every row of ``pages`` (page_id, url, html).

    Rules decide first.  Hosts of which rules allow (or block) more than half
    of the pages are the seeds of trust (or distrust).  Every seed has the same
    weight, so that both scores can be compared.  A page without a rule is blocked if its host's distrust exceeds ``margin`` times its trust.
    Pages without a host, and hosts that neither reaches, are allowed.
    """
    host, path = host_and_path(F.col("url").cast("string"))
    judged = pages.select(F.col("page_id").cast("long").alias("page_id"), host.alias("host"), path.alias("path"), F.col("html").cast("string").alias("html")).withColumn("found", rule_for(F.col("host"), F.col("path"), rules))
    shares = judged.groupBy("host").agg(*[F.avg((F.coalesce(F.col("found.verdict"), F.lit("")) == v).cast("int")).alias(v) for v in ("allow", "block")]).where("host != ''")
    seeds = cut(shares.select("host", (F.col("allow") > 0.5).cast("double").alias("trust"), (F.col("block") > 0.5).cast("double").alias("distrust")).where("trust + distrust > 0"))
    n_seeds = max(1, seeds.count())
    seeds = seeds.select("host", (F.col("trust") / n_seeds).alias("trust"), (F.col("distrust") / n_seeds).alias("distrust"))
    links = judged.select(F.col("host").alias("src"), F.explode(F.regexp_extract_all("html", F.lit(LINKED_HOST), F.lit(1))).alias("dst"))
    edges = links.select("src", _lower(F.col("dst")).alias("dst")).where("src != dst and src != ''").groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))
    scores = spread(edges, seeds, damping).withColumn("blocked", F.col("distrust") > margin * F.col("trust"))
    by_links = F.when(F.coalesce("blocked", F.lit(False)), "block").otherwise("allow")
    return join_hot(judged.drop("html"), scores, "host", "page_id", "left").select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", by_links).alias("verdict"), "trust", "distrust")
