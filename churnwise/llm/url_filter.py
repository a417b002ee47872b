"""URL filtering by host and path rules, and by trust and distrust that spread over links between hosts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.session import materialize

BLOCK, ALLOW = "block", "allow"
# Where page authors may link to another host.
_LINK = r"""(?i)(?:href|src|action)\s*=\s*["']?\s*((?:[a-z][a-z0-9+.-]*:)?//[^\s"'<>]+)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _host(url: Column) -> Column:
    return F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def _path(url: Column) -> Column:
    return F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def match_rules(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (like ``example.net/en/``) that fits a URL, else null.

    A rule fits its host and all subdomains, if the path starts with the rule's.
    """
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        own, slash, rest = rule.partition("/")
        fits = F.when(((host == own) | host.endswith("." + own)) & path.startswith(slash + rest), rule).otherwise(fits)
    return fits


def host_edges(pages: DataFrame) -> DataFrame:
    """Links between different hosts: source, target and how many, from ``pages`` (host, html).

    Links are counted per page partition before they are shuffled, so one site with most of the
    pages costs no more than its different targets.
    """
    links = pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(_LINK), 1)).alias("link"))
    target = _host(F.when(F.col("link").startswith("//"), F.concat(F.lit(":"), "link")).otherwise(F.col("link")))
    return links.select("source", target.alias("target")).where(
        "source <> '' AND target <> '' AND source <> target").groupBy("source", "target").agg(F.count("*").alias("links"))


def propagate(seeds: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3,
              most_rounds: int = 60) -> DataFrame:
    """Personalised PageRank: ``rank`` of each host that weight from ``seeds`` (host, seed) reaches.

    Each round a host keeps 1 - damping of its seed and passes damping of its rank on over
    ``edges`` (source, target, links). Ends when all ranks together move by less than
    ``tolerance`` of the seeds' weight.
    """
    total = seeds.agg(F.sum("seed")).first()[0]
    if not total or edges.isEmpty():
        return seeds.select("host", (F.col("seed") * (1 - damping)).alias("rank"))
    out = edges.groupBy("source").agg(F.sum("links").alias("out"))
    shares = materialize(edges.join(out, "source").select("source", "target", (F.col("links") / F.col("out")).alias("share")))
    start = seeds.select("host", (F.col("seed") * (1 - damping)).alias("rank"))
    ranks = start.withColumn("before", F.lit(0.0))
    for _ in range(most_rounds):
        passed = ranks.join(shares, F.col("host") == F.col("source")).select(
            F.col("target").alias("host"), (F.col("rank") * F.col("share") * damping).alias("rank"), F.lit(0.0).alias("before"))
        old = ranks.select("host", F.lit(0.0).alias("rank"), F.col("rank").alias("before"))
        ranks = materialize(start.withColumn("before", F.lit(0.0)).union(passed).union(old).groupBy("host").agg(
            F.sum("rank").alias("rank"), F.sum("before").alias("before")))
        if ranks.agg(F.sum(F.abs(F.col("rank") - F.col("before")))).first()[0] < tolerance * total:
            break
    return ranks.select("host", "rank")


def filter_urls(pages: DataFrame, rules: dict[str, str], threshold: float = 0.5) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url, html): page_id, host, path, rule, verdict, trust, distrust.

    ``rules`` map host and path prefixes to ``allow`` or ``block``; the longest that fits decides.
    Other pages are judged by host. The share of a host's pages that rules allow or block is its
    seed of trust or distrust. Trust flows along links, distrust against them, to those who
    link to bad hosts. A host is blocked if its distrust is above its trust and above
    ``threshold`` times what a host would have that rules block altogether. URLs that are null or
    have no ``://`` get an empty host and path, no rule, and are allowed.
    """
    damping = 0.85
    url = F.col("url").cast("string")
    judged = pages.select(
        "page_id", F.coalesce(_host(url), F.lit("")).alias("host"), F.coalesce(_path(url), F.lit("")).alias("path"),
        F.col("html").cast("string").alias("html"),
    ).withColumn("rule", match_rules(F.col("host"), F.col("path"), rules))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, verdict).otherwise(by_rule)
    judged = judged.withColumn("ruled", by_rule)
    seeds = materialize(judged.where("host <> ''").groupBy("host").agg(
        F.avg((F.coalesce("ruled", F.lit("")) == ALLOW).cast("double")).alias("trusted"),
        F.avg((F.coalesce("ruled", F.lit("")) == BLOCK).cast("double")).alias("blocked")))
    edges = materialize(host_edges(judged))
    trust = propagate(seeds.where("trusted > 0").select("host", F.col("trusted").alias("seed")), edges, damping)
    back = edges.select(F.col("target").alias("source"), F.col("source").alias("target"), "links")
    distrust = propagate(seeds.where("blocked > 0").select("host", F.col("blocked").alias("seed")), back, damping)
    hosts = trust.withColumnRenamed("rank", "trust").join(distrust.withColumnRenamed("rank", "distrust"), "host", "full")
    by_host = F.when((F.col("distrust") > F.col("trust")) & (F.col("distrust") > threshold * (1 - damping)), BLOCK).otherwise(ALLOW)
    return judged.drop("html").join(hosts, "host", "left").na.fill(0.0, ["trust", "distrust"]).select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", by_host).alias("verdict"), "trust", "distrust")


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge the whole ``pages`` table: .net is blocked but for English pages, German pages of one .com site too."""
    rules = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}
    return filter_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), rules)
