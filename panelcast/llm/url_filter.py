"""URL filtering: path rules per domain, and a large list of unwanted URLs behind a Bloom filter.

The list may hold billions of URLs, so it is never broadcast. A blocked Bloom filter of its
canonical URLs is: its size is capped by ``max_blocks``. A Bloom filter never misses a listed URL, so
only the pages it flags go on to a hash join with the list, which removes the false hits.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

# Each 256-bit block of the filter is eight words; a URL sets one of 32 bits in each.
WORDS, WORD_BITS = 8, 5
URLS_PER_BLOCK = 20


class Rule(NamedTuple):
    """Verdict for a host, its subdomains, and paths that start with ``path``."""

    host: str
    path: str
    verdict: str


PATH_RULES = (
    Rule("org", "/", ALLOW),
    Rule("example.org", "/es/", BLOCK),
    Rule("example.org", "/en/1", BLOCK),
    Rule("com", "/fr/", ALLOW),
    Rule("com", "/de/", BLOCK),
)


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else ''."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; '' without one."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One spelling per page: no scheme, ``www.``, fragment, tracking parameter or final slash.

    NULL for a NULL url or one without ``://``.
    """
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(query, r"(^|&)(utm_[^=&]*|ref)(=[^&]*)?(?=&|$)", "")
    query = F.regexp_replace(query, r"^&+", "")
    page = F.concat(F.regexp_replace(host_of(url), r"^www\.", ""), F.regexp_replace(path_of(url), r"/+$", ""))
    return F.when(url.contains("://"), F.when(query != "", F.concat(page, F.lit("?"), query)).otherwise(page))


def _rule_column(host: Column, path: Column, rules: tuple[Rule, ...], value) -> Column:
    """``value(rule)`` of the longest rule that fits; NULL if none does."""
    longest_first = sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host)))
    fits = [
        F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), F.lit(value(r)))
        for r in longest_first
    ]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _block(url: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(blocks))


def _bit(url: Column, word: int) -> Column:
    """The bit that a URL sets in one word of its block, as an int with that bit alone."""
    pick = F.shiftrightunsigned(F.xxhash64(url, F.lit("bits")), WORD_BITS * word).bitwiseAND(F.lit(31))
    return F.call_function("shiftleft", F.lit(1), pick.cast("int"))


def bloom_blocks(listed: DataFrame, max_blocks: int) -> tuple[DataFrame, int]:
    """Blocked Bloom filter of the column ``canonical``: one row per block in use, and the block count.

    The count follows the size of the list up to ``max_blocks``; a longer list only raises the share
    of false hits.
    """
    blocks = max(1, min(max_blocks, -(-listed.count() // URLS_PER_BLOCK)))
    words = [F.bit_or(_bit(F.col("canonical"), i)).alias(f"w{i}") for i in range(WORDS)]
    return listed.groupBy(_block(F.col("canonical"), blocks).alias("block")).agg(*words), blocks


def judge_urls(
    pages: DataFrame,
    unwanted: DataFrame,
    rules: tuple[Rule, ...] = PATH_RULES,
    max_blocks: int = 1 << 20,
) -> DataFrame:
    """Verdict for every page: its longest fitting path rule, else whether its URL is listed.

    ``pages`` has ``page_id`` and ``url``, ``unwanted`` a column ``url``; further columns are ignored.
    Returns page_id, host, path, rule (host and path of the rule, or NULL), verdict and listed. A page
    without a usable URL gets empty host and path and is allowed. Repeated pages stay repeated; an
    empty list blocks nothing. ``max_blocks`` caps the broadcast filter (about 64 bytes a block).
    """
    listed = (
        unwanted.select(canonical_url(F.col("url")).alias("canonical")).filter("canonical IS NOT NULL").distinct()
    )
    bloom, blocks = bloom_blocks(listed, max_blocks)
    seen = pages.select("page_id", "url", canonical_url(F.col("url")).alias("canonical"))
    all_set = reduce(
        lambda a, b: a & b,
        (F.col(f"w{i}").bitwiseAND(_bit(F.col("canonical"), i)) != 0 for i in range(WORDS)),
    )
    probed = (
        seen.withColumn("block", _block(F.col("canonical"), blocks))
        .join(F.broadcast(bloom), "block", "left")
        .select("page_id", "url", "canonical", F.coalesce(all_set, F.lit(False)).alias("possible"))
    )
    confirmed = probed.filter("possible").join(listed.withColumn("listed", F.lit(True)), "canonical", "left")
    columns = ["page_id", "url", F.coalesce("listed", F.lit(False)).alias("listed")]
    checked = confirmed.select(*columns).unionByName(
        probed.filter("NOT possible").select("page_id", "url", F.lit(False).alias("listed"))
    )
    host, path = F.col("host"), F.col("path")
    return checked.select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "listed"
    ).select(
        "page_id",
        "host",
        "path",
        _rule_column(host, path, rules, lambda r: r.host + r.path).alias("rule"),
        F.coalesce(
            _rule_column(host, path, rules, lambda r: r.verdict),
            F.when(F.col("listed"), F.lit(BLOCK)).otherwise(F.lit(ALLOW)),
        ).alias("verdict"),
        "listed",
    )
