"""URL filtering: fixed rules first, then the reputation of the host.

A host's reputation is the share of its pages that were labelled good. Few hosts have many labels, so
each level of names shrinks towards the one above: hosts towards their registered domain, domains
towards their suffix, suffixes towards all pages. The strength of each level's beta prior is estimated
from how much the shares of its members differ. A page is blocked if even the upper bound of its
host's good share is too low. Everything runs as SQL expressions.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.sources.tables import read_table


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str


RULES = [Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"),
         Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/")]
#: Common suffixes under which names are registered one level deeper.
TWO_PART_SUFFIXES = ["co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "co.nz", "com.br", "co.in", "co.za"]
MIN_GOOD_SHARE = 0.5
BOUND_DEVIATIONS = 1.645


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or NULL."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        named = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, named).otherwise(found)
    return found


def _shrunk(groups: DataFrame, name: str) -> DataFrame:
    """Add the prior ``strength`` and the shrunken share ``<name>_share`` of groups (good, labelled, parent_share).

    With a beta prior of strength M, a share's squared distance from its parent, times the labels n, is
    expected to be v + v (n - 1) / (M + 1) with v = parent * (1 - parent). That gives M.
    """
    spread = F.col("parent_share") * (1 - F.col("parent_share"))
    distance = F.col("labelled") * (F.col("good") / F.col("labelled") - F.col("parent_share")) ** 2
    excess, weight = (groups.where("labelled > 0")
                      .agg(F.sum(distance - spread), F.sum(spread * (F.col("labelled") - 1))).first())
    alike = min(max(excess / weight, 0.001), 0.9) if weight else 0.5
    strength = 1 / alike - 1
    return groups.withColumn("strength", F.lit(strength)).withColumn(
        f"{name}_share", (F.col("good") + strength * F.col("parent_share")) / (F.col("labelled") + strength))


def host_reputations(outcomes: DataFrame) -> DataFrame:
    """Posterior mean and upper bound of the good share of every host.

    ``outcomes`` has a row for each page with ``host`` and ``good`` (1, 0, or NULL if not labelled). A host without labels has
    the reputation of its domain. Without any labels all shares are one half.
    """
    labels = F.split("host", r"\.")
    two = F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), ".")
    three = F.array_join(F.slice(labels, F.greatest(F.size(labels) - 2, F.lit(1)), 3), ".")
    deep = two.isin(TWO_PART_SUFFIXES)
    sums = [F.sum("good").alias("good"), F.sum("labelled").alias("labelled")]
    hosts = (outcomes.groupBy("host")
             .agg(F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.count("good").alias("labelled"))
             .withColumn("domain", F.when(deep, three).otherwise(two))
             .withColumn("suffix", F.when(deep, two).otherwise(F.element_at(labels, -1))))
    domains = hosts.groupBy("domain", "suffix").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums)
    good, labelled = suffixes.agg(*sums).first()
    overall = ((good or 0) + 1) / ((labelled or 0) + 2)
    suffixes = _shrunk(suffixes.withColumn("parent_share", F.lit(overall)), "suffix")
    domains = _shrunk(domains.join(suffixes.select("suffix", F.col("suffix_share").alias("parent_share")), "suffix"),
                      "domain")
    hosts = _shrunk(hosts.join(domains.select("domain", F.col("domain_share").alias("parent_share")), "domain"),
                    "host")
    share, size = F.col("host_share"), F.col("labelled") + F.col("strength")
    upper = share + BOUND_DEVIATIONS * F.sqrt(share * (1 - share) / (size + 1))
    return hosts.select("host", share.alias("good_share"), F.least(upper, F.lit(1.0)).alias("good_share_bound"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[Rule] = RULES,
               min_good_share: float = MIN_GOOD_SHARE) -> DataFrame:
    """Allow or block every page by its url.

    Reads ``page_id`` and ``url`` of ``pages``; ``outcomes`` has ``page_id`` and ``good`` (1 or 0). Other columns are ignored,
    and repeated rows are judged alike. A url that is missing or has no ``://`` has an empty host and path. Returns ``page_id``, ``host``,
    ``path``, ``rule``, ``verdict``, ``good_share`` and ``good_share_bound``.
    """
    named = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    known = outcomes.groupBy("page_id").agg(F.min("good").alias("good"))
    reputations = host_reputations(named.join(known, "page_id", "left"))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    earned = F.when(F.col("good_share_bound") < min_good_share, "block").otherwise("allow")
    return (named.join(reputations, "host").withColumn("found", rule)
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", earned).alias("verdict"), "good_share", "good_share_bound"))


def labelled_outcomes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Good or bad for pages whose path ends in the number of a labelled document. Toxic documents are bad."""
    number = F.regexp_extract(url_path(F.col("url")), r"/(\d{1,18})(?:\.\w+)?/?$", 1)
    named = pages.select("page_id", F.when(number != "", number).cast("long").alias("doc_id"))
    good = F.when(F.col("toxic") == 1, 0).otherwise(F.col("quality"))
    return named.join(labels.select("doc_id", good.alias("good")), "doc_id").select("page_id", "good")


def url_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on all urls of the pages table, with outcomes from the labels table."""
    pages = read_table(spark, data_dir, "pages")
    return judge_urls(pages, labelled_outcomes(pages, read_table(spark, data_dir, "labels")))
