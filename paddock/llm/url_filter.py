"""Filter pages by URL, first with host and path rules and then with a blocklist.

The blocklist is summarized in a blocked Bloom filter (Putze, Sanders and Singler, 2007) using two bytes per URL.
All bits for a URL fall in one 512-bit block, so the filter is a table of blocks and a probe is a single equi-join.
Only pages that the filter cannot rule out are joined with the full blocklist.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    call_function,
    coalesce,
    col,
    concat,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from paddock.llm.corpus import stored, get_unused_column_name
from paddock.operators.joins import broadcast_if_small, lookup

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
TRACKING_PARAM_PATTERN = "^(utm_[^=]*|gclid|fbclid|msclkid|ref)(=|$)"

WORDS_PER_BLOCK = 8

# About 40 MB, enough for 16 million URLs. Larger filters fall back to a shuffle join.
MAX_BROADCAST_BLOCKS = 500_000


class UrlRule(NamedTuple):
    """Matches URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def _part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, URL_PARTS_PATTERN, group), lit(""))


def extract_host(url: Column) -> Column:
    """Extract the text from the first `://` up to `/`, `?` or `#`, lowercasing A-Z. Empty if there is no `://`."""
    return translate(_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    return _part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Strips the scheme, user info, `www.`, default port, repeated and trailing slashes, tracking parameters and
    fragment, and sorts the remaining query parameters.
    """
    host = regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    path = regexp_replace(extract_path(url), "/(?=/|$)", "")
    query_params = F.filter(
        split(_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAM_PATTERN),
    )
    normalized = concat(host, path, lit("?"), array_join(sort_array(query_params), "&"))
    return when(host != "", regexp_replace(normalized, r"\?$", ""))


def _bloom_block_index(url_hash: Column, n_blocks: int) -> Column:
    return pmod(xxhash64(url_hash), lit(n_blocks))


def _bloom_bit_masks(url_hash: Column) -> list[Column]:
    """Return a single-bit mask for each 64-bit word of the URL's block."""
    bit_positions = (
        shiftrightunsigned(url_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(WORDS_PER_BLOCK)
    )
    return [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    ]


def build_bloom_filter(url_hashes: DataFrame, n_blocks: int) -> DataFrame:
    """Build a Bloom filter over `url_hash`, with one row of `words` per non-empty `block`."""
    url_hash = col("url_hash")
    words = array(*(bit_or(mask) for mask in _bloom_bit_masks(url_hash)))
    return url_hashes.groupBy(
        _bloom_block_index(url_hash, n_blocks).alias("block")
    ).agg(words.alias("words"))


def _with_blocklist_flags(
    pages: DataFrame, blocklist: DataFrame, bits_per_url: float
) -> DataFrame:
    """Add `possible_hit` (Bloom filter match on `canonical_url`) and `listed` (exact blocklist match)."""
    blocked_urls = (
        blocklist.select(canonical_url(col("url")).alias("canonical_url"))
        .distinct()
        .dropna()
    )
    blocked_urls = stored(
        blocked_urls.withColumn("url_hash", xxhash64("canonical_url")), "blocklist"
    )
    n_blocks = int(blocked_urls.count() * bits_per_url) // (64 * WORDS_PER_BLOCK) + 1

    hash_col, block_col, words_col, found_col = (
        get_unused_column_name(pages) + suffix
        for suffix in ("hash", "block", "words", "found")
    )
    bloom_filter = stored(build_bloom_filter(blocked_urls, n_blocks), "bloom").toDF(
        block_col, words_col
    )
    probes = pages.withColumn(hash_col, xxhash64("canonical_url"))
    probes = probes.withColumn(block_col, _bloom_block_index(col(hash_col), n_blocks))
    probes = lookup(
        probes,
        broadcast_if_small(bloom_filter, n_blocks, MAX_BROADCAST_BLOCKS),
        [block_col],
    )
    bits_set = [
        col(words_col)[i].bitwiseAND(mask) != 0
        for i, mask in enumerate(_bloom_bit_masks(col(hash_col)))
    ]
    is_possible_hit = reduce(
        and_, bits_set, col(words_col).isNotNull() & col("canonical_url").isNotNull()
    )
    probes = probes.withColumn("possible_hit", is_possible_hit).drop(
        block_col, words_col
    )

    exact_lookup = blocked_urls.select(
        col("url_hash").alias(hash_col), "canonical_url", lit(True).alias(found_col)
    )
    hits = lookup(
        probes.filter("possible_hit"),
        exact_lookup.hint("shuffle_hash"),
        [hash_col, "canonical_url"],
    )
    misses = probes.filter("NOT possible_hit").withColumn(found_col, lit(False))
    return (
        hits.union(misses)
        .withColumn("listed", coalesce(found_col, lit(False)))
        .drop(hash_col, found_col)
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (
                -len(rule.host + rule.path),
                rule.verdict != "block",
                rule,
            ),
        )
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )


def filter_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_url: float = 16,
) -> DataFrame:
    """Add a `verdict` (allow or block) for each page's `url`. `blocklist` needs a `url` column and can be any size.

    The longest matching rule applies, and block rules win ties. If no rule matches, a page is blocked when its
    canonical URL is in the blocklist. Also adds `host`, `path`, `rule` (host and path, or null), `canonical_url`,
    `possible_hit` (Bloom filter match) and `listed` (exact match). `rules` is expected to be small.

    A URL that is null or has no `://` gets an empty host and path and is allowed. Such URLs and duplicates are
    ignored in the blocklist. Rows are evaluated independently, and heavily skewed URLs are spread across tasks.
    Other columns are preserved unless an output column has the same name. Empty input returns no rows, and an
    empty blocklist blocks nothing.
    """
    url = col("url")
    rule = _longest_matching_rule(rules)
    parsed = pages.withColumns(
        {
            "host": extract_host(url),
            "path": extract_path(url),
            "canonical_url": canonical_url(url),
        }
    )
    verdict = coalesce(rule["verdict"], when(col("listed"), "block").otherwise("allow"))
    return _with_blocklist_flags(parsed, blocklist, bits_per_url).withColumns(
        {"rule": rule["name"], "verdict": verdict}
    )
