"""Url verdicts from rules, and for the rest from trust that spreads over links between hosts.

Trust starts at hosts whose pages the rules allow and follows their links, as in personalised
PageRank. Distrust starts at hosts whose pages are blocked and goes the other way, to the hosts
that link to them. Everything is a join or an aggregation over the narrow table of host links.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersmith.session import checkpoint_root

#: Rounds of the walks between two checkpoints.
ROUNDS_AT_ONCE = 5
DAMPING = 0.85
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """A host with a path prefix, such as `example.com/de/`, and what to do with its urls."""

    text: str
    verdict: str  # allow or block

    @property
    def host(self) -> str:
        return self.text.partition("/")[0]

    @property
    def path(self) -> str:
        return "/" + self.text.partition("/")[2]


def host_of(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?` or `#`, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to `?` or `#`; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Text of the longest rule for the host or a domain above it whose path begins the url's; else null.

    The rules become one expression, so they should be some hundred at most.
    """
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.text), r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        out = F.when(fits, F.lit(rule.text)).otherwise(out)
    return out


def host_links(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """(source, target) pairs of different hosts with a link between them in the html."""
    linked = pages.select(
        F.col("host").alias("source"),
        F.explode(F.regexp_extract_all(F.col(html_col), F.lit(LINK), F.lit(1))).alias("target"),
    ).withColumn("target", F.translate("target", _UPPER, _LOWER))
    return linked.where("source <> '' AND target <> '' AND source <> target").distinct()


def spread(links: DataFrame, seeds: DataFrame, tolerance: float = 1e-5, damping: float = DAMPING) -> DataFrame:
    """(host, trust, distrust) of both walks, which restart at the seeds, once they have converged.

    `seeds` has the same columns, each summing to 1 or less. Each round adds what moves one link
    further. The walks end when no host gains more than the share `tolerance` of its score, so
    every host that a seed leads to is reached.
    """
    checkpoint_root(links.sparkSession)
    seeds = seeds.selectExpr("host", *[f"{c} * {1 - damping} AS {c}" for c in ("trust", "distrust")]).checkpoint()
    out_degree = links.groupBy("source").agg(F.count("*").alias("leaving"))
    in_degree = links.groupBy("target").agg(F.count("*").alias("entering"))
    weighted = links.join(out_degree, "source").join(in_degree, "target").checkpoint()
    # A host's step to itself keeps its score; the other steps pass on what it gained last.
    hosts = seeds.select("host").union(weighted.select("source")).union(weighted.select("target")).distinct()
    none = F.lit(0.0)
    itself = hosts.select(
        F.col("host").alias("from"), F.col("host").alias("to"), none.alias("ahead"), none.alias("back"), F.lit(1.0).alias("kept")
    )
    forward = weighted.select("source", "target", damping / F.col("leaving"), none, none)
    back = weighted.select("target", "source", none, damping / F.col("entering"), none)
    steps = itself.union(forward).union(back).checkpoint()
    state = seeds.select("host", "trust", "distrust", F.col("trust").alias("new_trust"), F.col("distrust").alias("new_distrust"))
    gain = (F.col("new_trust") + F.col("new_distrust")) / (F.col("trust") + F.col("distrust"))
    while True:
        for _ in range(ROUNDS_AT_ONCE):
            moved = steps.join(state, steps["from"] == state["host"]).select(
                F.col("to").alias("host"),
                *[(F.col("kept") * F.col(c)).alias(c) for c in ("trust", "distrust")],
                (F.col("ahead") * F.col("new_trust")).alias("new_trust"),
                (F.col("back") * F.col("new_distrust")).alias("new_distrust"),
            )
            state = moved.groupBy("host").agg(
                *[F.sum(F.col(c) + F.col(f"new_{c}")).alias(c) for c in ("trust", "distrust")],
                *[F.sum(c).alias(c) for c in ("new_trust", "new_distrust")],
            )
        state = state.checkpoint()
        if not state.where("trust + distrust > 0").where(gain > tolerance).head(1):
            return state.select("host", "trust", "distrust")


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    threshold: float = 0.5,
    least: float = 0.1,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """The rows without html, with host, path, `rule`, `distrust_share` and `verdict` behind them.

    A url that a rule fits gets the rule's verdict. Another is blocked if distrust makes up more than
    `threshold` of what links have brought to its host, and is at least `least` times the share that each
    host would have if all had the same. What the host's own urls are judged does not count, so without
    links every such url is allowed. A null url,
    or one without `://`, has an empty host and path. Columns of these names are replaced.
    """
    new = ("host", "path", "rule", "distrust_share", "verdict")
    url = F.col(url_col).cast("string")
    kept = pages.select("*", host_of(url).alias("__host"), path_of(url).alias("__path"))
    kept = kept.drop(*new).withColumnsRenamed({"__host": "host", "__path": "path"})
    named = kept.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    verdicts = {v: [r.text for r in rules if r.verdict == v] for v in ("allow", "block")}
    counts = named.groupBy("host").agg(
        F.count_if(F.col("rule").isin(verdicts["allow"])).alias("allowed"), F.count_if(F.col("rule").isin(verdicts["block"])).alias("blocked")
    )
    total = counts.agg(F.sum("allowed").alias("all_allowed"), F.sum("blocked").alias("all_blocked"), F.count(F.lit(1)).alias("hosts"))
    seeds = counts.where("host <> ''").join(F.broadcast(total)).selectExpr(
        "host", "allowed / greatest(all_allowed, 1) AS trust", "blocked / greatest(all_blocked, 1) AS distrust", "hosts"
    )
    start = 1 - DAMPING
    brought = spread(host_links(named, html_col), seeds.drop("hosts")).join(seeds.toDF("host", "own_trust", "own_distrust", "hosts"), "host").selectExpr(
        "host", f"greatest(trust - {start} * own_trust, 0) AS trust", f"distrust - {start} * own_distrust AS distrust", "hosts"
    )
    share = brought.selectExpr("host", f"CASE WHEN distrust >= {least} / hosts THEN distrust / (trust + distrust) ELSE 0 END AS distrust_share")
    by_rule = F.when(F.col("rule").isin(verdicts["allow"]), "allow").when(F.col("rule").isin(verdicts["block"]), "block")
    by_host = F.when(F.col("distrust_share") > threshold, "block").otherwise("allow")
    return named.drop(html_col).join(share, "host", "left").withColumn("verdict", F.coalesce(by_rule, by_host))
