"""URL filters: fixed rules first, then the reputation of a page's host.

A host's rate of bad pages is shrunk towards that of its registered domain, the
domain's towards its public suffix and the suffix's towards the rate of all
labelled pages.  How strongly, comes from the data: the less the rates within a
level differ beyond chance, the stronger the pull.  A host is blocked only if the
lower bound of its posterior rate is above the limit, so few labels never block.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from kopilka.llm.tables import corpus_table
from kopilka.plans.common import materialize

# Common public suffixes of several labels under which names are registered; any other suffix is a host's last label.
SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.jp", "ne.jp", "co.nz",
                      "com.br", "com.cn", "com.mx", "com.tr", "co.in", "co.kr", "co.za")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Blocks or allows the pages of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"),
         Rule("allow", "org", "/fr/"))


def with_url_parts(pages: DataFrame) -> DataFrame:
    """(page_id, host, path) of pages (page_id, url); both parts are empty for a null url or one without ://."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract("url", pattern, k), F.lit(""))
    return pages.select("page_id", F.translate(part(1), UPPER, LOWER).alias("host"), part(2).alias("path"))


def matching_rule(rules: tuple[Rule, ...]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits ``host`` and ``path``, or null."""
    chosen = F.lit(None).cast("struct<rule: string, verdict: string>")
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host), r.host)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        chosen = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def _with_levels(hosts: DataFrame, suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """Adds a host's public ``suffix`` and registered ``domain``; a host that is no more than a suffix is both."""
    labels = F.split("host", r"\.")
    suffix = F.element_at(labels, -1)
    by_length = defaultdict(list)
    for known in suffixes:
        by_length[known.count(".") + 1].append(known)
    for length, known in sorted(by_length.items()):  # the longest wins
        ending = F.array_join(F.slice(labels, -F.least(F.size(labels), F.lit(length)), length), ".")
        suffix = F.when(ending.isin(*known), ending).otherwise(suffix)
    size = F.least(F.size(labels), F.size(F.split("suffix", r"\.")) + 1)
    return hosts.withColumn("suffix", suffix).withColumn("domain", F.array_join(F.slice(labels, -size, size), "."))


def _pull(level: DataFrame) -> float:
    """How many pages the parent's rate counts for, by the moments of the rates (n, bad, parent) in a level."""
    expected = F.col("parent") * (1 - F.col("parent"))
    row = level.agg(F.sum("n").alias("n"), F.count("*").alias("groups"),
                    F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - F.col("parent"), 2)).alias("spread"),
                    F.sum(expected).alias("by_chance"), F.sum(F.col("n") * expected).alias("within")).first()
    if not row.n or row.within <= row.by_chance:
        return 1000.0
    share = (row.spread - row.by_chance) / (row.within - row.by_chance)  # of the variance that is between groups
    return min(1000.0, max(1.0, 1 / max(share, 1e-9) - 1))


def host_reputation(parts: DataFrame, outcomes: DataFrame, suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """(host, bad_rate, bad_rate_low) for every host of ``parts`` (page_id, host).

    ``outcomes`` (page_id, bad) has 1 for a bad page and 0 for a good one; pages
    without an outcome, or with null, don't count.  bad_rate_low is 1.645
    posterior standard deviations below the mean, about its 5 % quantile.
    Without any outcome every host gets the rate 0.  ``suffixes`` are the public
    suffixes of several labels; a full list can be given.
    """
    rated = outcomes.where("bad is not null").groupBy("page_id").agg(F.max("bad").alias("bad"))
    hosts = materialize(_with_levels(
        parts.join(rated, "page_id", "left").groupBy("host")
        .agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")), suffixes))
    total = hosts.agg(F.sum("n"), F.sum("bad")).first()
    overall = total[1] / total[0] if total[0] else 0.0

    def shrunk(level: DataFrame) -> DataFrame:
        pull = _pull(level.where("n > 0"))
        return (level.withColumn("a", F.col("bad") + pull * F.col("parent")).withColumn("weight", F.col("n") + pull)
                .withColumn("rate", F.col("a") / F.col("weight")))

    def grouped(key: str, *more: str) -> DataFrame:
        return hosts.groupBy(key, *more).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))

    suffixes = shrunk(grouped("suffix").withColumn("parent", F.lit(overall))).select("suffix", F.col("rate").alias("parent"))
    domains = shrunk(grouped("domain", "suffix").join(suffixes, "suffix")).select("domain", F.col("rate").alias("parent"))
    found = shrunk(hosts.join(domains, "domain"))
    deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("weight") + 1))
    return found.select("host", F.col("rate").alias("bad_rate"),
                        F.greatest(F.lit(0.0), F.col("rate") - 1.645 * deviation).alias("bad_rate_low"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: tuple[Rule, ...] = RULES, most_bad: float = 0.5,
               suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """(page_id, host, path, rule, verdict, bad_rate, bad_rate_low) for every row of ``pages`` (page_id, url).

    The longest fitting rule decides.  Without one the page is blocked if
    bad_rate_low is above ``most_bad``.  Other columns of the inputs are ignored.
    """
    parts = with_url_parts(pages)
    reputation = materialize(host_reputation(parts, outcomes, suffixes))
    by_host = F.when(F.col("bad_rate_low") > most_bad, "block").otherwise("allow")
    return (parts.join(reputation, "host", "left").withColumn("fit", matching_rule(rules))
            .select("page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", by_host).alias("verdict"),
                    "bad_rate", "bad_rate_low"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the url of every page; a page is bad if its label says low quality or toxic."""
    labels = corpus_table(spark, data_dir, "labels")
    bad = F.greatest(1 - F.col("quality"), F.col("toxic"))
    return judge_urls(corpus_table(spark, data_dir, "pages"), labels.select(F.col("doc_id").alias("page_id"), bad.alias("bad")))
