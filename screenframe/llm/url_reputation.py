"""Filtering URLs by the reputation of their hosts.

Labelled pages say how often a host's pages are good.  Most hosts have few
labelled pages or none, so each host's rate is shrunk towards that of its
registered domain, the domain's towards its suffix, and the suffix's towards
the rate of all pages.  Every step is a beta-binomial model whose prior
strength is estimated from how much the groups differ.  A URL is blocked when
even the upper posterior bound of its host's rate is below a minimum.
Explicit rules come first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenframe.llm.storage import stored

MIN_GOOD_RATE = 0.5
BOUND_SDS = 1.645  # one-sided 95% of a normal distribution

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Second-level labels under two-letter suffixes that registries sell names below, as in example.co.uk.
SHARED_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host with all its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def suffix_of(host: Column) -> Column:
    """The last label of a host, or the last two under a shared second-level label; empty for addresses."""
    shared = F.regexp_extract(host, rf"(?:^|\.)((?:{'|'.join(SHARED_LABELS)})\.[a-z]{{2}})$", 1)
    last = F.regexp_extract(host, r"([^.:\]]*[^.:\]0-9][^.:\]]*)$", 1)
    return F.when(shared != "", shared).otherwise(last)


def domain_of(host: Column, suffix: Column) -> Column:
    """The suffix and the label before it; hosts without a suffix or a further label stand for themselves."""
    registered = F.when(F.contains(suffix, F.lit(".")), F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))
    return F.when(suffix == "", host).otherwise(registered)


def _strength(groups: DataFrame) -> float:
    """Prior strength (pseudo-observations) by the method of moments.

    ``groups`` has n, good and prior, the mean each group is expected to have.
    The more the groups' rates spread beyond binomial noise, the weaker the
    prior.  Without groups of two or more there is nothing to learn: strong.
    """
    noise = F.col("n") * F.col("prior") * (1 - F.col("prior"))
    row = groups.where("n > 0").agg(
        F.sum(F.pow(F.col("good") - F.col("n") * F.col("prior"), F.lit(2)) - noise), F.sum((F.col("n") - 1) * noise)
    ).first()
    spread = row[0] / row[1] if row[1] else 0.0
    return 1 / min(max(spread, 0.001), 0.5) - 1


def host_reputation(pages: DataFrame) -> DataFrame:
    """``host``, ``good_rate`` and ``bound`` for every host of ``pages`` (host, good).

    ``good`` is true or false for labelled pages, else null.  Hosts without a
    labelled page get their domain's rate.  With no labels at all every rate
    is one half.
    """
    counts = pages.groupBy("host").agg(F.count("good").alias("n"), F.coalesce(F.count_if("good"), F.lit(0)).alias("good"))
    hosts = stored(counts.withColumn("suffix", suffix_of(F.col("host"))).withColumn("domain", domain_of(F.col("host"), F.col("suffix"))))
    overall = hosts.agg((F.sum("good") + 1) / (F.sum("n") + 2)).first()[0]
    prior = None
    for level, above in (("suffix", None), ("domain", "suffix"), ("host", "domain")):
        keys = [level, above] if above else [level]
        groups = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        groups = groups.withColumn("prior", F.lit(overall if overall is not None else 0.5)) if prior is None else groups.join(prior, above)
        strength = _strength(groups)
        size = F.col("n") + strength
        groups = groups.withColumn("rate", (F.col("good") + strength * F.col("prior")) / size)
        prior = groups.select(level, F.col("rate").alias("prior"))
    deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (size + 1))
    return groups.select("host", F.col("rate").alias("good_rate"), (F.col("rate") + BOUND_SDS * deviation).alias("bound"))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits, both null if none does."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        text, verdict = F.when(fits, rule.host + rule.path).otherwise(text), F.when(fits, rule.verdict).otherwise(verdict)
    return text, verdict


def judge_urls(
    pages: DataFrame, outcomes: DataFrame, rules: tuple[Rule, ...] = RULES, min_good_rate: float = MIN_GOOD_RATE
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``good_rate`` for every row of ``pages``.

    ``outcomes`` (page_id, good) labels some pages; null outcomes say nothing,
    and a page labelled more than once is good only if all its labels are.
    Null urls and urls without ``://`` have an empty host, which is a host
    like any other.  Repeated pages each get their row.
    """
    rows = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    labels = outcomes.groupBy("page_id").agg(F.min("good").alias("good"))
    reputation = host_reputation(rows.select("page_id", "host").join(labels, "page_id", "left"))
    text, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("bound") < min_good_rate, "block").otherwise("allow")
    return rows.join(reputation, "host").select(
        "page_id", "host", "path", text.alias("rule"), F.coalesce(verdict, learned).alias("verdict"), "good_rate"
    )
