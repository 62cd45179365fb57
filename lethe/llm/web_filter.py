"""Verdicts on web addresses: written rules first, then what links between hosts say.

Trust starts at pages that a rule allows and follows links; distrust starts at pages that a rule
blocks and goes back to the hosts that link to them. Both are personalised PageRank in units of
pages: each round, a host passes on a share of what it got, split over its links. A host on which
distrust outweighs everything else by the given limit is blocked, with all pages that no rule
names.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lethe.operators.joins import flag, key_set
from lethe.session import work_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
# The host of a link that names one.
_LINK = r"""(?i)<a\s[^>]*?\bhref\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""

PASSED_ON = 0.85
ROUNDS = 30
# Rounds end once this share of what the rules gave is still on its way.
STILL_MOVING = 0.01
# A host is blocked if more than this share of its weight is distrust.
LIMIT = 0.75


def host(url: str | Column) -> Column:
    """What stands between ``://`` and the path, with A-Z lower-cased; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")), UPPER, LOWER)


def path(url: str | Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def matching_rule(rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest of the rules ``(verdict, host/path)`` that fits ``host`` and ``path``, and its verdict.

    A rule fits its host and all subdomains if the path starts with the rule's. Without a fitting
    rule both columns are null. Rules are meant to be written by hand: each is one test per page.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((F.col("host") == name) | F.col("host").endswith("." + name)) & F.col("path").startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found["rule"], found["verdict"]


def host_links(pages: DataFrame, html: str = "html") -> DataFrame:
    """``(source, target, pages)``: how many pages of one host link to another; needs ``host``."""
    named = F.regexp_extract_all(html, F.lit(_LINK), F.lit(1))
    targets = F.array_distinct(F.transform(named, lambda x: F.translate(x, UPPER, LOWER)))
    return pages.select(F.col("host").alias("source"), F.explode(targets).alias("target")).where(
        "source <> '' and source <> target").groupBy("source", "target").agg(F.count("*").alias("pages"))


def spread(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """``(kind, host, weight)``: the seeds of each ``kind`` after trust has followed the links and
    distrust has gone back along them."""
    def shares(kind: str, start: str, end: str) -> DataFrame:
        total = links.groupBy(start).agg(F.sum("pages").alias("total"))
        return links.join(total, start).select(F.lit(kind).alias("kind"), F.col(start).alias("host"),
                                               F.col(end).alias("to"), (F.col("pages") / F.col("total")).alias("share"))

    ways = shares("trust", "source", "target").unionByName(shares("distrust", "target", "source")).checkpoint()
    wave = seeds.select("kind", "host", "weight").checkpoint()
    given = wave.agg(F.coalesce(F.sum("weight"), F.lit(0.0))).first()[0]
    waves = [wave]
    for _ in range(ROUNDS):
        wave = wave.join(ways, ["kind", "host"]).groupBy("kind", F.col("to").alias("host")).agg(
            (F.sum(F.col("weight") * F.col("share")) * PASSED_ON).alias("weight")).checkpoint()
        moving = wave.agg(F.coalesce(F.sum("weight"), F.lit(0.0))).first()[0]
        if not moving:
            break
        waves.append(wave)
        if moving <= STILL_MOVING * given:
            break
    return reduce(DataFrame.unionByName, waves).groupBy("kind", "host").agg(F.sum("weight").alias("weight"))


def host_weights(judged: DataFrame, html: str = "html") -> DataFrame:
    """``(host, trust, distrust, undecided)`` from pages with ``host`` and the ``verdict`` of a rule."""
    kind = F.when(F.col("verdict") == "allow", "trust").when(F.col("verdict") == "block", "distrust").otherwise("undecided")
    seeds = judged.where("host <> ''").groupBy(kind.alias("kind"), "host").agg(F.count("*").cast("double").alias("weight")).checkpoint()
    moved = spread(seeds.where("kind <> 'undecided'"), host_links(judged, html))
    every = moved.unionByName(seeds.where("kind = 'undecided'"))
    return every.groupBy("host").agg(*(
        F.coalesce(F.sum(F.when(F.col("kind") == name, F.col("weight"))), F.lit(0.0)).alias(name)
        for name in ("trust", "distrust", "undecided")))


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]], url: str = "url", html: str = "html",
          limit: float = LIMIT) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) to every page.

    The longest fitting rule decides. Without one, the page goes if its host is blocked for its
    links. An address without ``://``, or a null one, has an empty host, which nothing is held
    against. Repeated pages count each time; columns of the four names are replaced.
    """
    work_dir(pages.sparkSession)
    kept = pages.select([c for c in pages.columns if c not in ("host", "path", "rule", "verdict")])
    rule, verdict = matching_rule(rules)
    judged = kept.withColumns({"host": host(url), "path": path(url)}).withColumns({"rule": rule, "verdict": verdict})
    weights = host_weights(judged, html)
    everything = F.col("trust") + F.col("distrust") + F.col("undecided")
    bad = key_set(weights.where(F.col("distrust") > limit * everything).select("host"), "host", distinct=False)
    judged = flag(judged, bad, "host", "__bad")
    return judged.withColumn("verdict", F.coalesce("verdict", F.when(F.col("__bad"), "block").otherwise("allow"))).drop("__bad")
