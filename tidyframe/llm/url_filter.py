"""Judging pages by their address, with DataFrame functions only.

Site rules come first: a rule names a host and the start of a path, fits the host and
all its subdomains, and the longest fitting rule decides. Every other page is looked up
in a list of blocked addresses. The list is turned into a blocked Bloom filter, one row
of four 64-bit words per block, which is far smaller than the list; only pages that may
be listed go on to the hash join with the list itself, which removes false positives.
Filter and list are ordinary tables, so Spark picks the join by their measured size.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyframe.llm.common import lower_ascii

#: Host and path start, and what the rule does.
SITE_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
#: Query parameters that say where a visitor came from, not which page is shown.
TRACKING = ("utm_source", "utm_medium", "utm_campaign", "utm_term", "utm_content", "ref", "fbclid", "gclid")
WORDS = 4
#: Bits of the filter per listed address: about one in a thousand others passes.
BITS_PER_URL = 16


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, lower-cased; empty without one."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return lower_ascii(F.coalesce(rest, F.lit("")))


def path_of(url: Column) -> Column:
    """The path after the host, up to ``?`` or ``#``; empty for NULL or without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One spelling for the addresses of a page.

    Drops the scheme, ``www.`` and ``m.``, a closing slash or ``.html``, the fragment and
    tracking parameters, and sorts the other parameters. NULL without ``://``.
    """
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(
        F.filter(F.split(query, "&"), lambda p: (p != "") & ~F.substring_index(p, "=", 1).isin(*TRACKING))
    )
    page = F.concat(
        F.regexp_replace(host_of(url), r"^(www|m)\.", ""),
        F.regexp_replace(path_of(url), r"(/|\.html)$", ""),
    )
    whole = F.when(F.size(kept) > 0, F.concat(page, F.lit("?"), F.array_join(kept, "&"))).otherwise(page)
    return F.when(F.contains(url, F.lit("://")), whole)


def site_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` that fits, or NULL."""
    fitting = []
    for rule in sorted(rules, key=len, reverse=True):
        site, _, start = rule.partition("/")
        on_site = (host == site) | F.endswith(host, F.lit("." + site))
        fitting.append(F.when(on_site & F.startswith(path, F.lit("/" + start)), F.lit(rule)))
    return F.coalesce(*fitting)


def _bits(url: Column, blocks: int) -> list[Column]:
    """The block of an address and one bit in each of the block's words."""
    block = F.pmod(F.xxhash64(url), F.lit(blocks)).alias("block")
    spread = F.xxhash64(url, F.lit("bits"))
    masks = [
        F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(spread, 6 * k).bitwiseAND(F.lit(63)).cast("int"))
        for k in range(WORDS)
    ]
    return [block, *[m.alias(f"bit{k}") for k, m in enumerate(masks)]]


def bloom_filter(listed: DataFrame, blocks: int) -> DataFrame:
    """The filter of the distinct ``listed`` addresses: a row for each block in use."""
    return (
        listed.select(*_bits(F.col("listed_url"), blocks))
        .groupBy("block")
        .agg(*[F.bit_or(f"bit{k}").alias(f"word{k}") for k in range(WORDS)])
    )


def judge_urls(
    pages: DataFrame,
    blocked: DataFrame,
    key: str = "page_id",
    url: str = "url",
    blocked_url: str = "url",
    rules: dict[str, str] | None = None,
) -> DataFrame:
    """Per page: its key, host, path, the site rule that fits and the verdict.

    Without a rule the verdict is ``block`` if the page's canonical address is that of a
    row of ``blocked``, else ``allow``. A NULL address has no host, fits no rule and is
    allowed; repeated pages are judged each. An empty list blocks nothing.
    """
    address = F.col(f"`{url}`")
    judged = pages.select(
        F.col(f"`{key}`").alias("key"),
        host_of(address).alias("host"),
        path_of(address).alias("path"),
        canonical(address).alias("address"),
    ).withColumn("rule", site_rule(F.col("host"), F.col("path"), rules or SITE_RULES))
    listed = blocked.select(canonical(F.col(f"`{blocked_url}`")).alias("listed_url")).dropna().distinct()
    blocks = max(1, -(-listed.count() * BITS_PER_URL // (64 * WORDS)))

    open_pages = judged.where(F.col("rule").isNull())
    probed = open_pages.select("*", *_bits(F.col("address"), blocks)).join(
        bloom_filter(listed, blocks), "block", "left"
    )
    may_be_listed = F.coalesce(
        reduce(and_, [F.col(f"word{k}").bitwiseAND(F.col(f"bit{k}")) != 0 for k in range(WORDS)]), F.lit(False)
    )
    hits = (
        probed.where(may_be_listed)
        .join(listed, F.col("address") == F.col("listed_url"), "left")
        .withColumn("verdict", F.when(F.col("listed_url").isNull(), "allow").otherwise("block"))
    )
    decided = judged.where(F.col("rule").isNotNull()).withColumn(
        "verdict",
        F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in (rules or SITE_RULES).items()]),
    )
    passed = probed.where(~may_be_listed).withColumn("verdict", F.lit("allow"))
    result = [F.col("key").alias(key), "host", "path", "rule", "verdict"]
    return decided.select(*result).unionByName(passed.select(*result)).unionByName(hits.select(*result))
