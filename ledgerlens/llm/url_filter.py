"""Judge URLs by explicit rules, and otherwise by the reputation of their hosts.

A host's share of bad pages has a beta prior around that of its registered domain, the domain's
around that of its public suffix, and the suffix's around that of all pages. The strength of each
level's prior is estimated from how much its members differ, so a host with few labels borrows from
its relatives, and one with many speaks for itself. Only built-in functions are used.
"""

import math
from collections.abc import Collection, Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    least,
    length,
    lit,
    pi,
    regexp_extract,
    regexp_replace,
    sin,
    sqrt,
    struct,
    substring_index,
    translate,
    when,
    xxhash64,
)

from ledgerlens.functions.columns import union_all
from ledgerlens.operators.joins import skew_aware_join
from ledgerlens.runtime.scratch import Scratch

ALLOW, BLOCK = "allow", "block"
# Common public suffixes of more than one label. Any last label counts as a suffix too.
COMPOUND_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "gov.uk",
    "org.uk",
)
_LEVELS = ["suffix", "domain", "site"]
# A prior counts as so many labelled pages at least and at most, and if a level cannot tell.
_WEAKEST_PRIOR = 1.0
_STRONGEST_PRIOR = 10_000.0
_DEFAULT_PRIOR = 10.0


class Rule(NamedTuple):
    """A verdict for a host and its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def host_reputations(
    outcomes: DataFrame, suffixes: Collection[str] = COMPOUND_SUFFIXES
) -> DataFrame:
    """The beta posterior of the share of bad pages, for every suffix, domain and site labelled.

    ``outcomes`` has a ``url`` and a boolean ``bad`` per labelled page; rows with a null outcome or
    without a host are ignored, and repeated rows count again. The result has ``level``, ``name``,
    the counts ``pages`` and ``bad``, and the posterior's ``mean`` and ``strength`` (alpha + beta).
    ``unseen_strength`` is that of a site below it about which nothing else is known.
    """
    scratch = Scratch(outcomes.sparkSession, "reputations")
    nodes = (
        _with_url_parts(outcomes.select("url", "bad"), suffixes)
        .filter("bad IS NOT NULL AND site <> ''")
        .groupBy(_LEVELS)
        .agg(F.count("*").alias("pages"), count_if("bad").alias("bad"))
        .selectExpr("*", "double(pages) AS evidence", "bad / pages AS share")
    )
    # Going up, a node tells its parent no more than its own prior is worth, however many pages it
    # has. So one huge host does not decide for its siblings.
    levels, strengths = [], []
    for depth in reversed(range(len(_LEVELS))):
        levels.insert(0, scratch.keep(nodes))
        siblings = levels[0].groupBy(_LEVELS[:depth])
        strengths.insert(0, _prior_strength(siblings))
        passed_on = (
            col("evidence") * (strengths[0] + 1) / (col("evidence") + strengths[0])
        )
        nodes = siblings.agg(
            *(F.sum(name).alias(name) for name in ("pages", "bad")),
            F.sum(passed_on).alias("evidence"),
            (F.sum(passed_on * col("share")) / F.sum(passed_on)).alias("share"),
        )
    overall = nodes.selectExpr(
        "coalesce((evidence * share + 1) / (evidence + 2), 0.5D)"
    ).first()[0]

    reputations, parents = [], None
    for depth, (level, nodes) in enumerate(zip(_LEVELS, levels, strict=True)):
        if parents is None:
            nodes = nodes.withColumn("prior", lit(overall))
        else:
            nodes = nodes.join(parents, _LEVELS[:depth])
        strength = col("evidence") + strengths[depth]
        mean = (
            col("evidence") * col("share") + strengths[depth] * col("prior")
        ) / strength
        posterior = scratch.keep(
            nodes.withColumns({"mean": mean, "strength": strength})
        )
        parents = posterior.select(*_LEVELS[: depth + 1], col("mean").alias("prior"))
        # Each level below adds its spread: the shares k / (k + 1) of certainty multiply.
        certainty = math.prod(
            k / (k + 1) for k in [col("strength"), *strengths[depth + 1 :]]
        )
        reputations.append(
            posterior.select(
                lit(level).alias("level"),
                col(level).alias("name"),
                *("pages", "bad", "mean", "strength"),
                (certainty / (1 - certainty)).alias("unseen_strength"),
            )
        )
    scratch.release(*levels)
    return union_all(reputations)


def classify_urls(
    pages: DataFrame,
    reputations: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Per row: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, and the host's reputation.

    The host follows the first ``://`` and is given with A to Z in lower case. Of the rules that
    fit, the longest decides, and of equally long ones the first. Without one, a page is blocked if
    its host's ``bad_share`` is above ``max_bad_share`` with the given ``confidence``, that is, if
    the posterior's ``lower_bound`` is. An unlabelled host inherits from its domain or suffix.

    A URL that is null or has no ``://`` has an empty host and path. It is allowed, with no
    reputation, as is a host of an unknown suffix. Repeated rows and null ids are judged like any.
    """
    parts = _with_url_parts(pages.select("page_id", "url"), suffixes).drop("url")
    parts = parts.withColumn("site_hash", xxhash64("site"))
    # Inheritance is settled once per site, so that pages are never shuffled by domain or suffix.
    sites = _with_nearest_reputation(
        parts.select("site_hash", *_LEVELS).distinct(), reputations
    )
    sites = Scratch(pages.sparkSession, "sites").keep(
        sites.select("site_hash", "site", "nearest")
    )
    judged = skew_aware_join(parts, sites, ["site_hash", "site"], "left")
    nearest = col("nearest")
    bound = _beta_quantile(
        nearest.mean, nearest.strength, NormalDist().inv_cdf(1 - confidence)
    )
    by_reputation = when(col("lower_bound") > max_bad_share, BLOCK).otherwise(ALLOW)
    return judged.withColumns(
        {
            "fitting": _match_longest_rule(rules),
            "bad_share": nearest.mean,
            "lower_bound": bound,
        }
    ).select(
        "page_id",
        "host",
        "path",
        "fitting.rule",
        coalesce("fitting.verdict", by_reputation).alias("verdict"),
        "bad_share",
        "lower_bound",
    )


def _with_nearest_reputation(sites: DataFrame, reputations: DataFrame) -> DataFrame:
    """Add the ``mean`` and ``strength`` of the ``nearest`` level that is labelled, if any is."""
    for level in _LEVELS:
        strength = "strength" if level == _LEVELS[-1] else "unseen_strength"
        known = reputations.filter(col("level") == level).select(
            col("name").alias(level),
            struct("mean", col(strength).alias("strength")).alias(f"of_{level}"),
        )
        sites = sites.join(known, level, "left")
    return sites.withColumn(
        "nearest", coalesce(*(f"of_{level}" for level in reversed(_LEVELS)))
    )


def _with_url_parts(rows: DataFrame, suffixes: Collection[str]) -> DataFrame:
    """Add ``host`` and ``path``, and the ``site`` (no user or port), ``domain`` and ``suffix``."""
    url, parts = coalesce(col("url").cast("string"), lit("")), "://([^/?#]*)([^?#]*)"
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = translate(regexp_extract(url, parts, 1), capitals, capitals.lower())
    site = col("site")
    labels = lit(1)
    for count in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        is_suffix = substring_index(site, ".", -count).isin(list(suffixes))
        labels = when(is_suffix, count).otherwise(labels)
    # An address has no relatives: it is its own domain and suffix.
    is_address = site.rlike(r"^(\[.*|[0-9.]+)\z")
    return (
        rows.withColumns({"host": host, "path": regexp_extract(url, parts, 2)})
        .withColumn("site", regexp_replace("host", r"^.*@|\.?(:[0-9]*)?\z", ""))
        .withColumn("labels", when(is_address, length(site)).otherwise(labels))
        .withColumn("suffix", expr("substring_index(site, '.', -labels)"))
        .withColumn("domain", expr("substring_index(site, '.', -labels - 1)"))
        .drop("labels")
    )


def _prior_strength(siblings: GroupedData) -> float:
    """Alpha + beta of a level's prior, by the method of moments.

    Around a mean m, a beta-binomial share of n pages has the variance m (1 - m) (r + (1 - r) / n),
    where r = 1 / (alpha + beta + 1). That is matched with the variance among siblings.
    """
    families = siblings.agg(
        expr("count(*) - 1 AS freedom"),
        expr("var_samp(share) AS observed"),
        expr(
            "avg(share) * (1 - avg(share)) + var_samp(share) / count(*) AS of_one_page"
        ),
        expr("avg(1 / evidence) AS by_chance"),
    )
    (spread,) = families.selectExpr(
        """try_divide(sum(freedom * (observed - of_one_page * by_chance)),
                      sum(freedom * of_one_page * (1 - by_chance)))"""
    ).first()
    if spread is None:
        return _DEFAULT_PRIOR
    return max(1 / max(spread, 1 / (_STRONGEST_PRIOR + 1)) - 1, _WEAKEST_PRIOR)


def _beta_quantile(mean: Column, strength: Column, z: float) -> Column:
    """A beta distribution's quantile at the normal score ``z``, by the arcsine approximation.

    The arcsine of the root of a beta variable is close to normal, with a variance that does not
    depend on the mean.
    """
    angle = asin(sqrt(mean)) + z / (2 * sqrt(strength))
    return when(mean.isNotNull(), sin(least(greatest(angle, lit(0)), pi() / 2)) ** 2)


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """The ``rule`` that fits a row's ``host`` and ``path``, with its ``verdict``, or null."""
    host, path = col("host"), col("path")
    fits = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*fits, lit(None)).cast("struct<rule: string, verdict: string>")
