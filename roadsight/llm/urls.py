"""Judge page URLs by rules and, where no rule applies, by the company their host keeps.

Trust starts at hosts whose pages the rules allow and flows along links, as in
personalised PageRank.  Distrust starts at hosts whose pages the rules block and
flows against the links: a host that points to blocked ones is suspect.  Hosts are
linked by absolute links in their pages, and a subdomain with its parent domain.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsight.session import ensure_checkpoint_dir

#: Share of its score that a host passes on in each round.
DAMPING = 0.7
ROUNDS = 12
#: A host is blocked from this distrust on, in shares of what a host with blocked pages alone starts with.
DISTRUST = 0.5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """(name, verdict) of the longest rule that fits, or null.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), r))
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(r.host + r.path).alias("name"), F.lit(r.verdict).alias("verdict"))) for r in ordered]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<name:string,verdict:string>")


def host_links(pages: DataFrame) -> DataFrame:
    """(src, dst, weight) between different hosts, from ``host`` and ``html``."""
    found = F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""), F.lit(1))
    links = pages.select(F.col("host").alias("src"), F.explode(found).alias("dst")).select(
        "src", F.translate("dst", _UPPER, _LOWER).alias("dst"))
    hosts = pages.select("host").distinct()
    parents = hosts.select("host", F.regexp_replace("host", r"^[^.]*\.", "").alias("parent")).join(
        hosts.select(F.col("host").alias("parent")), "parent")
    family = parents.select(F.explode(F.array(F.struct(F.col("host").alias("src"), F.col("parent").alias("dst")),
                                              F.struct(F.col("parent").alias("src"), F.col("host").alias("dst"))))).select("col.*")
    return (links.unionByName(family).where("src != dst and src != '' and dst != ''").groupBy("src", "dst")
            .agg(F.count(F.lit(1)).alias("weight")))


def spread(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """(host, trust, distrust) after both have flowed over the links.

    ``seeds`` has ``host``, ``trusted`` and ``blocked``, the shares of its pages
    that rules allow and block.
    """
    start = (seeds.select("host", F.explode(F.array(F.struct(F.lit(1).alias("kind"), F.col("trusted").alias("seed")),
                                                    F.struct(F.lit(-1).alias("kind"), F.col("blocked").alias("seed")))).alias("s"))
             .select("host", "s.*").where("seed > 0").checkpoint())
    ways = links.select(F.lit(1).alias("kind"), "src", "dst", "weight").unionByName(
        links.select(F.lit(-1).alias("kind"), F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    total = ways.groupBy("kind", "src").agg(F.sum("weight").alias("total"))
    ways = ways.join(total, ["kind", "src"]).select("kind", "src", "dst", (F.col("weight") / F.col("total")).alias("share")).checkpoint()
    teleport = start.select("kind", "host", (F.col("seed") * (1 - DAMPING)).alias("score"))
    scores = teleport
    for number in range(1, ROUNDS + 1):
        flow = scores.withColumnRenamed("host", "src").join(ways, ["kind", "src"]).select(
            "kind", F.col("dst").alias("host"), (F.col("score") * F.col("share") * DAMPING).alias("score"))
        scores = teleport.unionByName(flow).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if number % 4 == 0:
            scores = scores.checkpoint()
    own = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0))
    return scores.groupBy("host").agg(own(1).alias("trust"), own(-1).alias("distrust"))


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the host's ``trust`` and ``distrust`` of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``.  The longest fitting rule
    decides.  Other pages are blocked if their host's distrust reaches the
    threshold and exceeds its trust, and allowed if not; so are pages without a
    host.  Null html has no links; repeated rows are judged alike.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    url = F.col("url").cast("string")
    parsed = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), "html")
    ruled = parsed.withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules))
    share = lambda verdict: F.avg(F.when(F.col("fit.verdict") == verdict, 1.0).otherwise(0.0))
    seeds = ruled.where("host != ''").groupBy("host").agg(share("allow").alias("trusted"), share("block").alias("blocked"))
    known = spread(seeds, host_links(parsed)).checkpoint()
    bad = (F.col("distrust") >= DISTRUST * (1 - DAMPING)) & (F.col("distrust") > F.col("trust"))
    return ruled.drop("html").join(known, "host", "left").select(
        "page_id", "host", "path", F.col("fit.name").alias("rule"),
        F.coalesce("fit.verdict", F.when(bad, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), RULES)
