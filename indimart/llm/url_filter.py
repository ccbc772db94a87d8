"""Allows or blocks pages by url rules, and other pages by their host's place in the link graph.

Trust spreads from hosts with allowed pages along links; distrust spreads from
hosts with blocked pages against the direction of links, to the hosts that point
at them. Both are damped random walks over the graph of hosts, seen from the host
that is judged: its distrust is the chance that a walk from it along links ends on
a blocked page, its trust the chance that a walk back along links ends on an
allowed one. So a host's distrust depends on where its own links lead, not on how
many others link there too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indimart.storage import save

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"(?i)(?:href|src)\s*=\s*[\"']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#\"'\s>]+)"


def host_of(url: str) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, in ASCII lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, AFTER_SCHEME, 1), F.lit("")), UPPER, LOWER)


def path_of(url: str) -> Column:
    return F.coalesce(F.regexp_extract(url, AFTER_SCHEME, 2), F.lit(""))


def matching_rule(rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, and its verdict; nulls if none fits."""
    longest = sorted(rules, key=lambda rule: -len(rule[0] + rule[1]))
    fits = [
        ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(path))
        for host, path, _ in longest
    ]
    none = F.lit(None).cast("string")
    names = [F.when(fit, host + path) for fit, (host, path, _) in zip(fits, longest, strict=True)]
    verdicts = [F.when(fit, verdict) for fit, (_, _, verdict) in zip(fits, longest, strict=True)]
    return F.coalesce(*names, none), F.coalesce(*verdicts, none)


def host_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``source``, ``target`` and number of links ``n`` between different hosts."""
    target = F.explode(F.array_distinct(F.regexp_extract_all(html, F.lit(LINK), 1)))
    links = pages.select(host_of(url).alias("source"), target.alias("target"))
    links = links.withColumn("target", F.translate("target", UPPER, LOWER))
    return links.filter("source != target AND source != ''").groupBy("source", "target").agg(F.count("*").alias("n"))


def propagate(seeds: DataFrame, links: DataFrame, rounds: int = 20, damping: float = 0.85) -> DataFrame:
    """Trust and distrust of every host that either reaches.

    ``seeds`` has ``host``, ``trust`` and ``distrust``, the shares of its pages with
    a verdict of their own. The rest of its pages take the damped mean score of the
    host's neighbours, weighted by links. All scores are between 0 and 1.
    """
    ahead = links.select(F.lit("trust").alias("kind"), "source", "target", "n")
    back = links.select(F.lit("distrust").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "n")
    edges = ahead.union(back)
    totals = edges.groupBy("kind", "target").agg(F.sum("n").alias("total"))
    open_ = seeds.select(F.col("host").alias("target"), (1 - F.col("trust") - F.col("distrust")).alias("open"))
    totals = totals.join(open_, "target", "left").select("kind", "target", (F.coalesce("open", F.lit(1.0)) / F.col("total")).alias("weight"))
    edges = edges.join(totals, ["kind", "target"]).select("kind", "source", "target", (F.col("n") * F.col("weight")).alias("share"))
    edges = save(edges, "host-links")
    kinds = [seeds.select(F.lit(kind).alias("kind"), "host", F.col(kind).alias("score")) for kind in ("trust", "distrust")]
    start = save(reduce(DataFrame.union, kinds).filter("score > 0"), "host-seeds")
    scores = start
    if not edges.isEmpty():
        for i in range(1, rounds + 1):
            moved = edges.join(scores.withColumnRenamed("host", "source"), ["kind", "source"])
            moved = moved.select("kind", F.col("target").alias("host"), (damping * F.col("score") * F.col("share")).alias("score"))
            scores = moved.union(start).groupBy("kind", "host").agg(F.sum("score").alias("score"))
            if i % 5 == 0:  # keeps plans short
                scores = save(scores, "host-scores")
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
    return scores.groupBy("host").agg(of("trust"), of("distrust"))


def judge(
    pages: DataFrame,
    rules: list[tuple[str, str, str]],
    id: str = "page_id",
    url: str = "url",
    html: str = "html",
    threshold: float = 0.5,
) -> DataFrame:
    """Allow or block each page.

    ``rules`` lists (host, path, "allow" or "block"); a rule fits its host and all
    subdomains if the page's path starts with the rule's, and the longest one that
    fits decides. Other pages are blocked if their host's distrust exceeds its trust
    by more than ``threshold``. A host's own seeds are the shares of its pages that
    rules allow and block.

    Returns ``id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and
    ``distrust``. A null url, or one without ``://``, has an empty host and path,
    which only a rule for the empty host fits, and is allowed otherwise. Repeated
    rows each get a row.
    """
    rule, verdict = matching_rule(rules)
    parts = pages.select(F.col(id).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"))
    parts = save(parts.select("*", rule.alias("rule"), verdict.alias("ruled")), "page-hosts")
    share = lambda of: F.avg(F.coalesce((F.col("ruled") == of).cast("double"), F.lit(0.0)))
    seeds = parts.filter("host != ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    hosts = propagate(seeds, host_links(pages, url, html))
    judged = parts.join(hosts, "host", "left").fillna(0.0, ["trust", "distrust"])
    bad = F.col("distrust") - F.col("trust") > threshold
    return judged.select(
        F.col("id").alias(id), "host", "path", "rule",
        F.coalesce("ruled", F.when(bad, "block").otherwise("allow")).alias("verdict"),
        "trust", "distrust",
    )
