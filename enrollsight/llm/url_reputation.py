"""URL filter: fixed rules first, then the reputation of the page's host.

Hosts are judged by the share of their labelled pages that turned out bad.  Few
hosts have many labels, so the share is shrunk: a suffix towards all pages, a
registered domain towards its suffix, a host towards its domain.  Each level's
beta prior gets the strength that the spread between its members suggests.  A
host is blocked once the lower bound of its posterior exceeds the limit, that
is, when it is bad beyond reasonable doubt.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Second-level names under which country suffixes register domains, as in example.co.uk.
SHARED_SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "org")
#: Prior strengths, in pages, where the members' spread says nothing or too much.
LEAST_STRENGTH, MOST_STRENGTH = 1.0, 1000.0


class UrlRule(NamedTuple):
    """``verdict`` for pages of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; NULL if none does."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name = F.when(fits, F.lit(rule.host + rule.path)).otherwise(name)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return name, verdict


def registered_domain(host: Column) -> Column:
    """The last two labels of a host, or three below a shared second level such as ``co.uk``."""
    labels = F.split(host, r"\.")
    shared = (F.size(labels) > 2) & (F.length(F.element_at(labels, -1)) == 2) & F.try_element_at(labels, F.lit(-2)).isin(*SHARED_SECOND_LEVEL)
    return F.when(shared, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def prior_strength(members: DataFrame) -> float:
    """Strength of the beta prior that members with ``bad`` of ``labelled`` pages seem drawn from.

    The members' shares, weighed by their pages, vary more than chance would
    have it; the excess is the prior's variance (analysis of variance).
    """
    members, pages, bad, squares, fit = members.filter("labelled > 0").agg(
        F.count("*"), F.sum("labelled"), F.sum("bad"), F.sum(F.col("labelled") * F.col("labelled")),
        F.sum(F.col("bad") * F.col("bad") / F.col("labelled"))).first()
    if members < 2:
        return LEAST_STRENGTH
    mean = bad / pages
    chance = mean * (1 - mean)
    between = (fit - pages * mean ** 2 - (members - 1) * chance) / (pages - squares / pages)
    return MOST_STRENGTH if between <= 0 else min(MOST_STRENGTH, max(LEAST_STRENGTH, chance / between - 1))


def host_reputation(outcomes: DataFrame, limit: float = 0.5, deviations: float = 1.64) -> DataFrame:
    """Judge every host from page outcomes ``host, is_bad`` (true, false or NULL if unlabelled).

    Returns ``host, labelled, bad_share, bad_at_least, blocked``: the posterior
    mean, its lower bound and whether that exceeds ``limit``.  A host without
    labels has its domain's reputation, one without any related label that of
    all pages.  With no labels at all every share is a half and nothing is blocked.
    """
    hosts = outcomes.groupBy("host").agg(F.count("is_bad").alias("labelled"), F.count_if("is_bad").alias("bad"))
    hosts = hosts.withColumn("domain", registered_domain(F.col("host")))
    total = lambda rows, by: rows.groupBy(*by).agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
    domains = total(hosts, ["domain"]).withColumn("suffix", F.expr("substr(domain, instr(domain, '.') + 1)"))
    suffixes = total(domains, ["suffix"])
    every = suffixes.agg(F.sum("bad"), F.sum("labelled")).first()
    overall = ((every[0] or 0) + 0.5) / ((every[1] or 0) + 1)

    def mean(prior: Column, strength: float) -> Column:
        return (prior * strength + F.col("bad")) / (F.col("labelled") + strength)

    suffixes = suffixes.select("suffix", mean(F.lit(overall), prior_strength(suffixes)).alias("of_suffix"))
    of_domain = mean(F.col("of_suffix"), prior_strength(domains))
    strength = prior_strength(hosts)
    domains = domains.join(suffixes, "suffix").select("domain", of_domain.alias("of_domain"))
    share, pages = F.col("bad_share"), F.col("labelled") + strength
    judged = hosts.join(domains, "domain").withColumn("bad_share", mean(F.col("of_domain"), strength))
    bound = share - deviations * F.sqrt(share * (1 - share) / (pages + 1))
    return judged.select("host", "labelled", "bad_share", bound.alias("bad_at_least"), (bound > limit).alias("blocked"))


def judge_pages(pages: DataFrame, outcomes: DataFrame, rules: Sequence[UrlRule], limit: float = 0.5) -> DataFrame:
    """Allow or block every page of ``pages(page_id, url)``.

    ``outcomes(page_id, is_bad)`` labels some pages; several labels of one page
    count as bad if any is.  Returns ``page_id, host, path, rule, verdict,
    bad_share``.  The longest fitting rule decides; without one the host's
    reputation does.  A missing or malformed url has an empty host, which is
    judged like a host of that name.  Repeated rows are returned as often as
    they come; an id that is missing has no label.
    """
    known = pages.select(F.col("page_id").cast("long").alias("page_id"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labels = outcomes.filter("page_id IS NOT NULL").groupBy("page_id").agg(F.max("is_bad").alias("is_bad"))
    hosts = host_reputation(known.join(labels, "page_id", "left").select("host", "is_bad"), limit)
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    return known.join(hosts, "host").select(
        "page_id", "host", "path", rule.alias("rule"),
        F.coalesce(verdict, F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict"), "bad_share")
