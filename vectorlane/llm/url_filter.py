"""URL filter: rules for hosts and paths, and trust spread over the link graph for all other hosts.

A rule fits its host and all subdomains if the path starts with the rule's
path; the longest fitting rule decides.  Pages without a rule are judged by
their host.  Trust starts at hosts with allowed pages and flows along links as
personalised PageRank: a host passes its score on in equal parts to the links it
has.  Distrust starts at hosts with blocked pages and flows the same way against the
links, to the hosts that lead there.  Both are divided by the score that flows if
every host starts with one, so that popular hosts are not judged by their size.  A
host whose distrust exceeds its trust by ``LIMIT`` is blocked.

A host without links in one direction keeps its score there, as if it linked to
itself.  Scores pass on until none changes by more than ``TOLERANCE``.

Only counts per host and host pair enter the iteration, so a host that holds
much of the crawl weighs no more than a small one.

URLs without ``://`` have an empty host, no links and no rule, and are allowed.
NULL pages have no links.  Every row is judged by itself, so repeated rows
agree.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from vectorlane.llm.common import broadcast_if_small, read_table, stage


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)

#: Share of a score that links pass on, and distrust beyond trust that blocks a host.
DAMPING, LIMIT = 0.85, 0.5

#: What a host without any ruled page starts with, so that a single link to a blocked host seldom decides.
UNKNOWN = 0.1

#: Rounds between two writes of the scores, and the largest change that ends the rounds.
STAGED, TOLERANCE = 4, 1e-3

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def longest_rule(rules: tuple[Rule, ...], host: Column, path: Column) -> Column:
    """The longest fitting rule as (rule, verdict), or NULL."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """``(src, dst, links)``: how many links lead from one host to another; relative links stay on their host."""
    linked = pages.where("host <> ''").select("host", F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("link"))
    absolute = F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link")).otherwise(F.col("link"))
    target = F.when(absolute.contains("://"), host_of(absolute)).otherwise(F.col("host"))
    return linked.select(F.col("host").alias("src"), target.alias("dst")).where("dst <> ''").groupBy("src", "dst").agg(F.count("*").alias("links"))


def spread(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Trust and distrust of each host from 0 to 1, as ``(host, trust, distrust)``.

    ``seeds`` has a row (host, trust, distrust, weight) for each host with pages.
    Direction 0 carries trust along the links, direction 1 distrust against them.
    """
    seed = lambda way, name: F.struct(F.lit(way).alias("way"), F.col(name).alias("score"), F.col("weight").alias("whole"))
    start = stage(seeds.select("host", F.explode(F.array(seed(0, "trust"), seed(1, "distrust"))).alias("s")).select("host", "s.*"), "seeds")
    ends = lambda way, src, dst: F.struct(F.lit(way).alias("way"), F.col(src).alias("src"), F.col(dst).alias("dst"))
    both = links.select(F.explode(F.array(ends(0, "src", "dst"), ends(1, "dst", "src"))).alias("e"), "links").select("e.*", "links")
    hosts = start.select("way", F.col("host").alias("src")).union(both.select("way", "dst")).distinct()
    lonely = hosts.join(both.select("way", "src").distinct(), ["way", "src"], "left_anti")
    both = both.unionByName(lonely.select("way", "src", F.col("src").alias("dst"), F.lit(1).alias("links")))
    total = both.groupBy("way", "src").agg(F.sum("links").alias("total"))
    flow = stage(both.join(total, ["way", "src"]).select("way", "src", "dst", (F.col("links") / F.col("total")).alias("share")), "flow")
    parts = lambda factor: [(F.col(name) * factor).alias(name) for name in ("score", "whole")]
    kept = start.select("way", "host", *parts(1 - DAMPING))
    score, change = start, 1.0
    while change > TOLERANCE:
        before = score
        for _ in range(STAGED):
            passed = flow.join(score.withColumnRenamed("host", "src"), ["way", "src"]).select("way", F.col("dst").alias("host"), *parts(F.col("share") * DAMPING))
            score = passed.unionByName(kept).groupBy("way", "host").agg(F.sum("score").alias("score"), F.sum("whole").alias("whole"))
        score = stage(score, "scores")
        old = before.select("way", "host", F.col("whole").alias("old"), F.col("score").alias("old_score"))
        moved = [F.abs(F.col(now) - F.coalesce(then, F.lit(0.0))) for now, then in (("whole", "old"), ("score", "old_score"))]
        change = score.join(old, ["way", "host"], "left").agg(F.max(F.greatest(*moved))).first()[0] or 0.0
    relative = F.when(F.col("whole") > 0, F.col("score") / F.col("whole")).otherwise(0.0)
    one = lambda way, name: F.coalesce(F.max(F.when(F.col("way") == way, relative)), F.lit(0.0)).alias(name)
    return score.groupBy("host").agg(one(0, "trust"), one(1, "distrust"))


def judge_pages(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add host, path, rule and verdict to every page (url, html); columns of these names are replaced."""
    placed = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    ruled = placed.withColumn("_found", longest_rule(rules, F.col("host"), F.col("path")))
    share = lambda verdict: F.avg(F.coalesce((F.col("_found.verdict") == verdict).cast("double"), F.lit(0.0)))
    seeds = ruled.where("host <> ''").groupBy("host").agg(
        share("allow").alias("trust"), share("block").alias("distrust"),
        F.when(F.count("_found") > 0, 1.0).otherwise(UNKNOWN).alias("weight"),
    )
    scores = spread(seeds, stage(host_links(placed), "host-links"))
    blocked = stage(scores.where(F.coalesce("distrust", F.lit(0.0)) - F.coalesce("trust", F.lit(0.0)) > LIMIT).select(F.col("host").alias("_host")), "blocked")
    judged = ruled.join(broadcast_if_small(blocked, 100), F.col("host") == F.col("_host"), "left")
    by_host = F.when(F.col("_host").isNotNull(), "block").otherwise("allow")
    return judged.withColumns({"rule": F.col("_found.rule"), "verdict": F.coalesce("_found.verdict", by_host)}).drop("_found", "_host")


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict for every page of the crawl."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return judge_pages(pages).select("page_id", "host", "path", "rule", "verdict")
