"""Allow and block rules for pages, carried over to the pages' other addresses."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwise.llm.graph import connected_components


class Rule(NamedTuple):
    """Fits ``host`` and its subdomains where the path starts with ``path`` (which begins with /)."""
    verdict: str
    host: str
    path: str


def parse_rules(lines: str) -> list[Rule]:
    """Rules written one a line as ``block example.org/es/``."""
    parts = [line.split() for line in lines.strip().splitlines()]
    return [Rule(verdict, site.partition("/")[0], "/" + site.partition("/")[2]) for verdict, site in parts]


def host_of(url: Column) -> Column:
    """What follows the first :// up to /, ?, # or the end, A-Z lower-cased; empty without ://."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ?, # or the end; empty without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest fitting rule as struct(rule, verdict), or null; for lists that fit in a query."""
    chosen = F.lit(None).cast("struct<rule: string, verdict: string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        chosen = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))
                        ).otherwise(chosen)
    return chosen


def page_key(url: Column) -> Column:
    """Names a page: its address without scheme, fragment and the host's capitals."""
    return F.concat(host_of(url), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1))


def declared_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(source, target): the addresses that pages declare as their own canonical address or redirect to.

    Reads ``<link rel=canonical href=...>`` and ``<meta http-equiv=refresh content="0; url=...">``.
    Addresses relative to the page's host or folder are completed."""
    # only the value of the attribute that names a tag's purpose counts, not a word elsewhere in it
    tags = F.regexp_extract_all(html, F.lit(
        r"""(?is)<(?:link\b[^>]*\srel\s*=\s*(?:"[^">]*\bcanonical\b|'[^'>]*\bcanonical\b|canonical\b)"""
        r"""|meta\b[^>]*\shttp-equiv\s*=\s*["']?refresh\b)[^>]*>"""), F.lit(0))
    tag = F.col("tag")
    target = F.trim(F.regexp_replace(F.when(tag.rlike(r"(?i)^<link\b"), F.regexp_extract(tag, r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)""", 1))
                    .otherwise(F.regexp_extract(tag, r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)""", 1)), "(?i)&(amp|#38|#x26);", "&"))
    site = F.regexp_extract("source", r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract("source", r"(?s)^(.*?://[^/?#]*(?:/(?:[^?#]*/)?)?)", 1)
    full = (F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), target)
            .when(target.startswith("//"), F.concat(F.lit("http:"), target))
            .when(target.startswith("/"), F.concat(site, target))
            .otherwise(F.concat(F.regexp_replace(folder, "([^/])$", "$1/"), target)))
    return (pages.where(F.col(url).contains("://") & F.col(html).rlike(r"(?i)\b(canonical|refresh)\b"))
            .select(F.col(url).alias("source"), F.explode(tags).alias("tag"))
            .where(target != "").select("source", full.alias("target")))


def judge_pages(spark: SparkSession, pages: DataFrame, links: DataFrame, rules: list[Rule],
                key: str = "page_id", url: str = "url") -> DataFrame:
    """(key, host, path, rule, verdict) for every row of ``pages``.

    The longest fitting rule decides.  A page that no rule fits shares the fate of its other
    addresses, that is of all addresses joined to it by ``links`` (source, target): blocked if a
    rule blocks one of them and none is expressly allowed, else allowed.  A null address or one
    without :// has empty host and path, fits no rule and is allowed; repeated rows are judged
    alike; an empty table gives no rows."""
    judged = pages.select(key, F.col(url).alias("page_url"), host_of(F.col(url)).alias("host"),
                          path_of(F.col(url)).alias("path"))
    judged = judged.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    ends = links.select(page_key(F.col("source")).alias("a"), page_key(F.col("target")).alias("b"))
    groups = connected_components(spark, ends)
    address = F.concat(F.lit("any://"), F.col("node"))
    ruled = groups.withColumn("v", longest_rule(host_of(address), path_of(address), rules)["verdict"])
    blocked = (ruled.groupBy("component").agg(F.max(F.col("v") == "block").alias("blocked"),
                                              F.max(F.col("v") == "allow").alias("allowed"))
               .where("blocked and not coalesce(allowed, false)"))
    aliases = groups.join(blocked, "component").select(F.col("node"), F.lit("block").alias("inherited"))
    return (judged.join(aliases, page_key(F.col("page_url")) == F.col("node"), "left")
            .select(key, "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", "inherited", F.lit("allow")).alias("verdict")))
