"""Verdicts on page URLs: host and path rules first, then a list of blocked URLs.

The list may be of any size. Its canonical URLs fill a blocked Bloom filter: each URL
belongs to one block of eight 64-bit words and sets one bit in each. The filter has at
most ``MAX_BLOCKS`` rows, so it can be broadcast; the few URLs that pass it are joined
exactly with the list, which removes false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 8
MAX_BLOCKS = 131_072
URLS_PER_BLOCK = 32
# Query parameters that name a campaign or a referrer, not a page.
TRACKING = r"(?:utm_[a-z]+|ref|fbclid|gclid)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    text = F.coalesce(url.cast("string"), F.lit(""))
    host = F.regexp_extract(text, r"(?s)\A.*?://([^/?#]*)", 1)
    path = F.regexp_extract(text, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), path


def canonical_url(url: Column) -> Column:
    """Host and path without ``www.``, page suffix and last slash, and the query without tracking; null without a host."""
    host, path = host_and_path(url)
    query = F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), r"(?s)\A[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(rf"\A{TRACKING}(?:=|\z)")))
    page = F.regexp_replace(F.regexp_replace(path, r"\.html?\z", ""), r"/+\z", "")
    return F.when(host != "", F.concat(F.regexp_replace(host, r"\Awww\.", ""), page, F.lit("?"), F.array_join(kept, "&")))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its action; a rule ``host/path`` fits the host with all subdomains and paths that start with its own."""
    rule = action = None
    for act, text in sorted(rules, key=lambda r: len(r[1])):
        rule_host, _, rest = text.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith("/" + rest)
        rule = F.when(fits, F.lit(text)).otherwise(F.lit(None) if rule is None else rule)
        action = F.when(fits, F.lit(act)).otherwise(F.lit(None) if action is None else action)
    return (F.lit(None).cast("string"), F.lit(None).cast("string")) if rule is None else (rule, action)


def _bit(url: Column, word: int) -> Column:
    """A word with the one bit that ``url`` sets in it."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(url, F.lit(word)), F.lit(64)).cast("int"))


def _block(url: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(blocks)).cast("int")


def bloom_filter(urls: DataFrame, blocks: int) -> DataFrame:
    """The filter's filled blocks: ``block, w0 .. w7``; ``urls`` has one column ``canonical``."""
    url = F.col("canonical")
    return urls.groupBy(_block(url, blocks).alias("block")).agg(
        *[F.bit_or(_bit(url, i)).alias(f"w{i}") for i in range(WORDS)]
    )


def judge_urls(pages: DataFrame, listed: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page.

    ``rules`` are pairs of ``allow`` or ``block`` and a rule text such as ``example.org/en/``;
    the longest one that fits decides. Other pages are blocked when ``listed`` (a column
    ``url``) holds the same canonical URL, and allowed otherwise. A null URL or one without
    ``://`` has an empty host and path and is allowed. Further columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    rule, action = matching_rule(F.col("host"), F.col("path"), rules)
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), canonical_url(F.col("url")).alias("canonical")).withColumns(
        {"rule": rule, "action": action}
    )
    urls = listed.select(canonical_url(F.col("url")).alias("canonical")).where("canonical is not null").distinct()
    blocks = max(1, min(MAX_BLOCKS, urls.count() // URLS_PER_BLOCK))
    passing = F.lit(True)
    for i in range(WORDS):
        bit = _bit(F.col("canonical"), i)
        passing = passing & (F.col(f"w{i}").bitwiseAND(bit) == bit)
    columns = ["page_id", "host", "path", "canonical", "rule", "action"]
    marked = judged.withColumn("block", _block(F.col("canonical"), blocks)).join(
        F.broadcast(bloom_filter(urls, blocks)), "block", "left"
    ).select(*columns, (F.col("action").isNull() & F.coalesce(passing, F.lit(False))).alias("possible"))
    # Only possible hits are shuffled to the list.
    hits = marked.where("possible").join(urls.withColumn("hit", F.lit(True)), "canonical", "left")
    rest = marked.where("not possible").withColumn("hit", F.lit(None).cast("boolean"))
    verdict = F.coalesce("action", F.when(F.col("hit"), "block").otherwise("allow"))
    return hits.select(*columns, "hit").union(rest.select(*columns, "hit")).select(
        "page_id", "host", "path", "rule", verdict.alias("verdict")
    )
