"""URL filtering by rules, and by trust and distrust that spread over links between hosts.

A page under a listed rule gets the rule's verdict. The others are judged by
their host. Hosts with allowed pages are seeds of trust, hosts with blocked
pages seeds of distrust. Trust follows links, as in personalised PageRank: whom
trusted hosts link to is trusted. Distrust runs backwards: who links to blocked
hosts is distrusted.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources.storage import stored

# Share of a host's score that it passes on.
DAMPING = 0.85
# Scores spread at least until what is still on its way falls below this share of all trust and distrust.
TOLERANCE = 0.01
# A host this close to the limit, as a share of its score, is on it.
TIE = 1e-9


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def _lower_ascii(c: Column) -> Column:
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for a null or one without ``://``."""
    known = F.coalesce(url, F.lit(""))
    return _lower_ascii(F.regexp_extract(known, r"://([^/?#]*)", 1)), F.regexp_extract(known, r"://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """Text (host and path) and verdict of the longest rule that fits; both null if none does."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        text, verdict = F.when(fits, rule.host + rule.path).otherwise(text), F.when(fits, rule.verdict).otherwise(verdict)
    return text, verdict


def host_links(pages: DataFrame) -> DataFrame:
    """Links from host to another host, with the number of pages that carry them: source, target, pages."""
    links = F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(r"""(?i)\bhref\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""), 1)
    found = pages.select(F.col("host").alias("source"), F.explode(F.array_distinct(F.transform(links, _lower_ascii))).alias("target"))
    return found.where("source != '' AND source != target").groupBy("source", "target").agg(F.count("*").alias("pages"))


def _settled(state: DataFrame, block_from: float) -> bool:
    """Whether nothing still on its way can take a host that has both trust and distrust across the limit."""
    ahead = {r["kind"]: r["ahead"] * DAMPING / (1 - DAMPING) for r in state.groupBy("kind").agg(F.sum("moving").alias("ahead")).collect()}
    trust, distrust = (F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)) for kind in ("allow", "block"))
    hosts = state.groupBy("host").agg(trust.alias("trust"), distrust.alias("distrust")).where("trust > 0 AND distrust > 0")
    above = (1 - block_from) * F.col("distrust") - block_from * F.col("trust")
    change = F.when(above >= 0, block_from * ahead.get("allow", 0.0)).otherwise((1 - block_from) * ahead.get("block", 0.0))
    return hosts.where(change > F.greatest(F.abs(above), TIE * (F.col("trust") + F.col("distrust")))).isEmpty()


def spread_scores(links: DataFrame, seeds: DataFrame, block_from: float) -> DataFrame:
    """Trust and distrust of every host they reach: host, kind, score.

    ``seeds`` has host, kind (allow or block) and score. Each round passes on
    what the round before brought, shared out by links. The rounds end when
    little is left, no host is newly reached and no host can still cross
    ``block_from``: however small its scores are, only their ratio counts.
    """
    forward = links.select(F.lit("allow").alias("kind"), F.col("source").alias("host"), F.col("target").alias("next"), "pages")
    backward = links.select(F.lit("block").alias("kind"), F.col("target").alias("host"), F.col("source").alias("next"), "pages")
    both = forward.unionAll(backward)
    totals = both.groupBy("kind", "host").agg(F.sum("pages").alias("of"))
    shares = stored(both.join(totals, ["kind", "host"]).select("kind", "host", "next", (F.col("pages") / F.col("of")).alias("share")), "link-shares")
    state, reached = seeds.select("host", "kind", "score", F.col("score").alias("moving")), 0
    while True:
        n, left = state.agg(F.count("*"), F.coalesce(F.sum("moving"), F.lit(0.0))).first()
        if not left or (left <= TOLERANCE and n == reached and _settled(state, block_from)):
            return state.select("host", "kind", "score")
        reached = n
        passed = state.where("moving > 0").join(shares, ["kind", "host"]).select(
            F.col("next").alias("host"), "kind", F.lit(0.0).alias("score"), (DAMPING * F.col("moving") * F.col("share")).alias("moving"))
        kept = state.select("host", "kind", "score", F.lit(0.0).alias("moving"))
        state = stored(kept.unionAll(passed).groupBy("host", "kind").agg(
            (F.sum("score") + F.sum("moving")).alias("score"), F.sum("moving").alias("moving")), "host-trust")


def judge_urls(pages: DataFrame, rules: list[Rule], *, block_from: float = 0.75) -> DataFrame:
    """A verdict, allow or block, for every page's URL.

    Needs page_id, url and html; other columns are ignored. Returns page_id,
    host, path, rule (the text of the longest rule that fits, or null), verdict,
    and the host's trust and distrust. Without a rule, a page is blocked if at
    least ``block_from`` of what its host has of both is distrust, so a host that
    neither reaches is allowed. A null URL has an empty host, which has no
    links; each repeated row gets its own verdict.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", "html", host.alias("host"), path.alias("path"))
    text, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    ruled = parts.withColumns({"rule": text, "ruled": verdict})
    per_host = stored(ruled.where("ruled IS NOT NULL AND host != ''").groupBy("host", F.col("ruled").alias("kind")).agg(F.count("*").alias("pages")), "seed-hosts")
    totals = per_host.groupBy("kind").agg(F.sum("pages").alias("of"))
    seeds = per_host.join(F.broadcast(totals), "kind").select("host", "kind", (F.col("pages") / F.col("of")).alias("score"))
    scores = spread_scores(host_links(parts), seeds, block_from).groupBy("host").agg(
        F.sum(F.when(F.col("kind") == "allow", F.col("score")).otherwise(0.0)).alias("trust"),
        F.sum(F.when(F.col("kind") == "block", F.col("score")).otherwise(0.0)).alias("distrust"),
    )
    blocked = (F.col("distrust") > 0) & (F.col("distrust") >= block_from * (F.col("trust") + F.col("distrust")))
    return ruled.drop("html").join(scores, "host", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(blocked, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )
