"""Judging urls by host rules, and by the reputation of hosts learned from labelled pages.

Labelled pages give every host good and bad outcomes. A suffix such as ``com`` starts
from the rate of all pages, a registered domain from its suffix, and a host from its
domain: each level's outcomes are added to a beta prior around the level above, whose
weight is fitted to how much the level's members differ. A host without labels has the rate
of its domain, or of the nearest level above with labels. A page is blocked when even the
lower bound of its host's bad rate is high, so that hosts of which little is known are let pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earworm.llm.quality import base_failed, measure
from earworm.llm.tables import saved

# Hosts and path starts, longest match first: a rule holds for the host and all below it.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# Suffixes of more than one label under which anyone can register a domain.
SUFFIXES = tuple(f"{kind}.{country}" for country, kinds in {
    "ar": "com", "au": "com net org edu gov id", "br": "com net org gov", "cn": "com net org gov edu", "hk": "com org",
    "id": "co or ac go", "il": "co org ac", "in": "co net org ac gov", "jp": "co ne or ac go", "kr": "co or ac go",
    "mx": "com org gob", "my": "com org", "nz": "co net org ac govt", "sg": "com org edu", "th": "co ac go",
    "tr": "com org edu gov", "tw": "com org edu", "ua": "com org", "uk": "co org me ltd plc net ac gov sch",
    "za": "co org ac gov"}.items() for kind in kinds.split())
BLOCK_ABOVE = 0.5
BOUND_WIDTH = 1.64
LEAST_WEIGHT, MOST_WEIGHT = 2.0, 1000.0
# Scripts, styles, comments and tags; what is never closed ends with the page.
MARKUP = r"(?is)<(script|style|noscript|template)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|</?[a-z!?][^>]*(?:>|\z)"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1), F.lit("")), CAPITALS, SMALL)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule for the columns host and path, or null."""
    def fits(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        return (((F.col("host") == host) | F.endswith("host", F.lit("." + host)))
                & F.startswith("path", F.lit(slash + path)))

    return F.coalesce(*[F.when(fits(r), F.lit(r)) for r in sorted(rules, key=lambda r: (-len(r), r))],
                      F.lit(None).cast("string"))


def _shrink(level: DataFrame, own: str, above: DataFrame | None, parent: str | None) -> DataFrame:
    """``level`` (own, parent, pages, bad) with rate and weight: its posterior mean and the pages that stand behind it."""
    if above is None:
        total = F.struct(F.sum("bad").alias("bad"), F.sum("pages").alias("pages"))
        whole = level.agg(total.alias("t")).first().t
        joined = level.withColumn("prior", F.lit(((whole.bad or 0) + 1) / ((whole.pages or 0) + 2)))
    else:
        joined = level.join(above.select(parent, F.col("rate").alias("prior")), parent)
    # Method of moments: members' rates vary by p(1-p)/pages from chance alone; what is more
    # comes from the members themselves, and the less of it, the heavier the prior.
    noise = F.col("prior") * (1 - F.col("prior"))
    spread = joined.where("pages > 1").agg(
        F.sum(F.col("pages") * (F.col("bad") / F.col("pages") - F.col("prior")) ** 2 - noise).alias("extra"),
        F.sum((F.col("pages") - 1) * noise).alias("most")).first()
    share = (spread.extra or 0) / spread.most if spread.most else 0
    weight = min(MOST_WEIGHT, max(LEAST_WEIGHT, 1 / share - 1)) if share > 0 else MOST_WEIGHT
    return joined.select(*level.columns, F.lit(weight).alias("prior_weight"),
                         ((F.col("prior") * weight + F.col("bad")) / (F.col("pages") + weight)).alias("rate"))


def host_reputation(outcomes: DataFrame, suffixes: tuple[str, ...] = SUFFIXES) -> DataFrame:
    """host, labelled pages, rate and bound of every host, from rows of host and bad (true, false, or null without label).

    A host's suffix is the longest of ``suffixes`` that it ends with, else its last label;
    its registered domain has one label more.
    """
    parts = F.split("host", "\\.")

    def last(labels: int) -> Column:
        return F.array_join(F.slice(parts, F.greatest(F.size(parts) - labels + 1, F.lit(1)), labels), ".")

    by_labels: dict[int, list[str]] = {}
    for suffix in suffixes:
        by_labels.setdefault(suffix.count(".") + 1, []).append(suffix)
    fits = [(n, last(n).isin(by_labels[n])) for n in sorted(by_labels, reverse=True)]

    def level(more: int) -> Column:
        return F.coalesce(*[F.when(fit, last(n + more)) for n, fit in fits], last(1 + more))

    hosts = saved(outcomes.groupBy("host")
                  .agg(F.count("bad").alias("pages"), F.count_if("bad").alias("bad"))
                  .withColumn("suffix", level(0)).withColumn("domain", level(1)), "host-outcomes")
    sums = [F.sum("pages").alias("pages"), F.sum("bad").alias("bad")]
    tops = _shrink(hosts.groupBy("suffix").agg(*sums), "suffix", None, None)
    domains = _shrink(hosts.groupBy("domain", "suffix").agg(*sums), "domain", tops, "suffix")
    shrunk = _shrink(hosts, "host", domains, "domain")
    rate, behind = F.col("rate"), F.col("pages") + F.col("prior_weight")
    return shrunk.select("host", "pages", "rate",
                         (rate - BOUND_WIDTH * F.sqrt(rate * (1 - rate) / (behind + 1))).alias("bound"))


def text_outcomes(pages: DataFrame) -> DataFrame:
    """Labels for ``judge_urls`` from the pages themselves: page_id, and quality 0 where the text fails the fixed quality rules.

    The text is ``html`` without markup; a null ``html`` has no words and fails. A page_id that
    several rows share is good only if all of them are.
    """
    texts = pages.select("page_id", F.regexp_replace(F.col("html").cast("string"), F.lit(MARKUP), F.lit(" ")).alias("text"))
    counted = texts.select("page_id", measure("text").alias("counts")).select("page_id", "counts.*")
    return (counted.groupBy("page_id").agg(F.min((~base_failed()).cast("int")).alias("quality"))
            .withColumn("toxic", F.lit(None).cast("int")))


def judge_urls(pages: DataFrame, labels: DataFrame, rules: dict[str, str] = RULES,
               block_above: float = BLOCK_ABOVE, suffixes: tuple[str, ...] = SUFFIXES) -> DataFrame:
    """page_id, host, path, rule, verdict, rate and bound of every page.

    ``labels`` has page_id, and quality and toxic as 0 or 1; a page is bad when it is toxic
    or of no quality, and unlabelled when both are null. The longest fitting rule decides,
    else the host's reputation, which hosts without labels take from their domain, its suffix
    or all pages. Null urls and urls without ``://`` have an empty host and path. Repeated
    pages are judged one by one.
    """
    parsed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    bad = F.coalesce(F.col("toxic") == 1, F.lit(False)) | F.coalesce(F.col("quality") == 0, F.lit(False))
    known = F.coalesce("quality", "toxic").isNotNull()
    outcomes = parsed.join(labels.where(known).select("page_id", bad.alias("bad")), "page_id", "left")
    reputation = saved(host_reputation(outcomes, suffixes), "host-reputation").select("host", "rate", "bound")
    rule = matching_rule(rules)
    by_rule = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()])
    by_host = F.when(F.col("bound") > block_above, F.lit("block")).otherwise(F.lit("allow"))
    return (parsed.join(reputation, "host", "left").withColumn("rule", rule)
            .select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_host).alias("verdict"), "rate", "bound"))
