"""Judge page addresses by host rules and by a list of blocked addresses.

The list is turned into a blocked Bloom filter, which is small enough to send
to every executor.  It clears almost all pages in place; the few that may be
listed meet the list itself in a hash join, which removes false positives.
Only built-in column functions run.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A filter block has 8 words of 32 bits, and an address sets one bit in each.
WORDS = 8
ADDRESSES_PER_BLOCK = 16
# At most 2^18 blocks of 8 words are broadcast: 8 MB of bits, whatever the length
# of the list.  A list of over 4 million addresses passes more pages on to the join.
MAX_BLOCKS = 1 << 18
HOST_PATH = r"(?s)^.*?://([^/?#]*)([^?#]*)"
TRACKING = r"(?<=[?&])(utm_[^=&]*|ref|fbclid|gclid)(=[^&]*)?(&|$)"


def host_of(url: Column) -> Column:
    """The text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    found = F.coalesce(F.regexp_extract(url, HOST_PATH, 1), F.lit(""))
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """The text after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, HOST_PATH, 2), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One spelling for the addresses of a page; null if there is no host.

    Scheme, ``www.``, fragment, closing slash and tracking parameters go.
    """
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^[^#]*?(\?[^#]*)", 1), TRACKING, "")
    page = F.concat(
        F.regexp_replace(host_of(url), r"^www\.", ""),
        F.regexp_replace(path_of(url), "/+$", ""),
        F.regexp_replace(query, "[?&]$", ""),
    )
    return F.when(host_of(url) != "", page)


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none does.

    A rule is a verdict and a host with the start of a path, as in
    ``("block", "example.org/en/")``; it fits subdomains of its host too.
    """
    rule = verdict = F.lit(None).cast("string")
    for says, pattern in sorted(rules, key=lambda r: len(r[1])):
        own_host, _, own_path = pattern.partition("/")
        fits = ((host == own_host) | host.endswith("." + own_host)) & path.startswith("/" + own_path)
        rule, verdict = F.when(fits, pattern).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def block_and_bits(address: Column, n_blocks: int) -> list[Column]:
    """The filter block of an address and its bit in each of the block's words."""
    bits = F.xxhash64(address, F.lit("bits"))
    masks = [
        F.call_function("shiftleft", F.lit(1), F.shiftrightunsigned(bits, 5 * i).bitwiseAND(31).cast("int"))
        for i in range(WORDS)
    ]
    return [F.pmod(F.xxhash64(address), F.lit(n_blocks)).alias("block"), *(m.alias(f"m{i}") for i, m in enumerate(masks))]


def bloom_filter(listed: DataFrame, n_blocks: int) -> DataFrame:
    """The filter of an ``address`` column: one row per block that is in use."""
    return (
        listed.select(*block_and_bits(F.col("address"), n_blocks))
        .groupBy("block")
        .agg(*(F.bit_or(f"m{i}").alias(f"w{i}") for i in range(WORDS)))
    )


def judge_urls(pages: DataFrame, blocklist: DataFrame, rules: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """One row per page: host, path, the rule that fits, and the verdict.

    A page that no rule fits is blocked if ``blocklist`` (column ``url``, any
    spelling) has its canonical address, else allowed.  Null addresses and
    those without ``://`` have empty host and path, and are allowed.  Repeated
    pages get a row each; repeated and null list entries count once and not at
    all.  Other columns of the inputs are ignored.
    """
    listed = blocklist.select(canonical_url(F.col("url")).alias("address")).where("address IS NOT NULL").distinct()
    n_blocks = min(MAX_BLOCKS, listed.count() // ADDRESSES_PER_BLOCK + 1)
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), canonical_url(F.col("url")).alias("address"))
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    judged = parts.select("page_id", "host", "path", "address", rule.alias("rule"), verdict.alias("verdict"))
    hit = F.lit(True)
    for i in range(WORDS):
        hit = hit & (F.col(f"w{i}").bitwiseAND(F.col(f"m{i}")) == F.col(f"m{i}"))
    seen = (
        judged.select("*", *block_and_bits(F.col("address"), n_blocks))
        .join(F.broadcast(bloom_filter(listed, n_blocks)), "block", "left")
        .withColumn("possible", F.col("verdict").isNull() & F.col("address").isNotNull() & F.coalesce(hit, F.lit(False)))
    )
    columns = ["page_id", "host", "path", "rule", "verdict"]
    clear = seen.where(~F.col("possible")).select(columns).fillna("allow", "verdict")
    checked = (
        seen.where("possible")
        .join(listed.withColumn("listed", F.lit(True)), "address", "left")
        .withColumn("verdict", F.when(F.col("listed"), "block").otherwise("allow"))
        .select(columns)
    )
    return clear.unionByName(checked)
