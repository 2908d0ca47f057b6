"""URL filtering by rules and by trust that spreads over the link graph of hosts.

Rules allow or block a host with its subdomains under a path; the longest that
fits a URL decides.  For other URLs the host decides: trust starts at hosts with
allowed pages and follows links, distrust starts at hosts with blocked pages and
goes against them, since linking to a blocked host is a bad sign.  Both are
personalised PageRanks over host-to-host edges.  A subdomain counts as linking
to its parent domain.  A host with more distrust than trust is blocked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.llm.common import ascii_lower, materialize

FOLLOWED = 0.85  # part of a score that moves on over links
TOLERANCE = 1e-6  # summed change of all scores in a round below which they count as settled
ALLOW, BLOCK = "allow", "block"
LINK = r"""(?i)href\s*=\s*["']?([a-z][a-z0-9+.-]*://[^"'\s>]+)"""
#: Before the first "://", the host up to "/", "?" or "#", and the path up to "?" or "#".
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def host_of(url: Column) -> Column:
    """Host with A-Z in lower case; empty for null and for a text without ``://``."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, PARTS, 1)), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def _edges(pages: DataFrame) -> DataFrame:
    """``kind, source, target, share``: links for trust, and against their direction for distrust."""
    links = pages.select(F.col("host").alias("a"), F.explode(F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(LINK), 1), host_of))).alias("b"))
    labels = F.split("host", r"\.")
    parent = F.array_join(F.slice(labels, 2, F.greatest(F.size(labels) - 1, F.lit(0))), ".")
    parents = pages.select("host").distinct().filter(F.size(labels) > 2).select(F.col("host").alias("a"), parent.alias("b"))
    both = links.union(parents).filter("a <> b AND a <> '' AND b <> ''").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    def way(kind: str, source: str, target: str) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.col(source).alias("source"), F.col(target).alias("target"))

    ways = F.explode(F.array(way(ALLOW, "a", "b"), way(BLOCK, "b", "a")))
    ways = both.select(ways.alias("way"), "n").select("way.*", "n")
    totals = ways.groupBy("kind", "source").agg(F.sum("n").alias("all"))
    return ways.join(totals, ["kind", "source"]).select("kind", "source", "target", (F.col("n") / F.col("all")).alias("share"))


def _ranks(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """``kind, host, score`` after spreading the seeds' scores over the edges until they settle.

    Scores only grow from round to round, so their summed change is that of
    their sum.  Rounds also go on while they reach new hosts, however little
    arrives there: far from all seeds, it still decides between trust and distrust.
    """
    start = seeds.select("kind", "host", (F.col("score") * (1 - FOLLOWED)).alias("score"))
    scores, reached, total = start, -1, 0.0
    while True:
        moved = scores.withColumnRenamed("host", "source").join(edges, ["kind", "source"])
        moved = moved.select("kind", F.col("target").alias("host"), (F.col("score") * F.col("share") * FOLLOWED).alias("score"))
        scores = materialize(moved.union(start).groupBy("kind", "host").agg(F.sum("score").alias("score")), "host-scores")
        before = reached, total
        reached, total = scores.agg(F.count(F.lit(1)), F.coalesce(F.sum("score"), F.lit(0.0))).first()
        if reached == before[0] and total - before[1] < TOLERANCE:
            return scores


def judge(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id, host, path, rule, verdict, trust, distrust`` for every row of ``pages`` (``page_id, url, html``).

    ``rule`` is null where none fits; the host's trust and distrust then give
    the verdict, and a host that neither reaches, like the empty one, is
    allowed.  Repeated rows stay.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html")
    rule, ruling = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.name)):  # the longest is asked first
        fits = r.fits(F.col("host"), F.col("path"))
        rule, ruling = F.when(fits, r.name).otherwise(rule), F.when(fits, r.verdict).otherwise(ruling)
    ruled = parts.select("page_id", "host", "path", rule.alias("rule"), ruling.alias("ruling"))
    counts = ruled.filter("ruling IS NOT NULL AND host <> ''").groupBy(F.col("ruling").alias("kind"), "host").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("kind").agg(F.sum("n").alias("all"))
    seeds = materialize(counts.join(totals, "kind").select("kind", "host", (F.col("n") / F.col("all")).alias("score")), "host-seeds")
    scores = _ranks(materialize(_edges(parts), "host-edges"), seeds)
    score = [F.sum(F.when(F.col("kind") == kind, F.col("score"))).alias(name) for kind, name in ((ALLOW, "trust"), (BLOCK, "distrust"))]
    result = ruled.join(scores.groupBy("host").agg(*score), "host", "left").fillna(0.0, ["trust", "distrust"])
    verdict = F.coalesce("ruling", F.when(F.col("distrust") > F.col("trust"), BLOCK).otherwise(ALLOW))
    return result.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust")
