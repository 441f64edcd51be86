"""Classify URLs against host and path rules and a block list of any size, using only Spark expressions."""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwarden.functions.numeric import compute_once
from flowwarden.llm.bloom import BITS_PER_KEY, MAX_BLOCKS, BloomFilter
from flowwarden.operators.joins import salted_lookup
from flowwarden.sources.workspace import stage

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_AUTHORITY_PATH_QUERY = (
    r"^(?:[A-Za-z][A-Za-z0-9+.-]*+://|//)?+([^/?#]*+)([^?#]*+)\??+([^#]*+)"
)
# Matches credentials, a leading "www.", trailing dots and the default HTTP and HTTPS ports.
_HOST_NOISE = r"(?s)^(?:.*@)?(?:www\.)?|(?<!\.)\.*+(?::(?:80|443)?)?\z"
# Matches query parameters used only for click tracking.
_TRACKING = r"(?i)(?<=^|&)(?:utm_\w*+|gclid|fbclid|msclkid)=[^&]*+"


def _remove_dot_segments(segments: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.array_append(acc, segment))
        )

    resolved = F.aggregate(segments, F.array().cast("array<string>"), apply_segment)
    return F.when(F.arrays_overlap(segments, F.lit([".", ".."])), resolved).otherwise(
        segments
    )


def with_canonical_url(df: DataFrame) -> DataFrame:
    """Add ``canonical_url``, the normalised form of the ``url`` column. Null URLs stay null.

    Strips the scheme, credentials, ``www.``, default ports, fragment and tracking parameters. Also lower-cases the
    host, percent-decodes the path, removes empty and dot segments, and sorts the query parameters.
    """
    authority, path, query = (
        F.regexp_extract(F.trim("url"), _AUTHORITY_PATH_QUERY, group)
        for group in (1, 2, 3)
    )
    host = F.regexp_replace(F.lower(authority), _HOST_NOISE, "")
    decoded_path = F.coalesce(
        F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path
    )
    segments = _remove_dot_segments(F.array_remove(F.split(decoded_path, "/"), ""))
    parameters = F.sort_array(
        F.array_remove(F.split(F.regexp_replace(query, _TRACKING, ""), "&"), "")
    )
    canonical_url = F.concat(
        host,
        F.lit("/"),
        F.array_join(segments, "/"),
        F.lit("?"),
        F.array_join(parameters, "&"),
    )
    return df.withColumn(
        "canonical_url", compute_once(F.regexp_replace(canonical_url, r"\?\z", ""))
    )


def _longest_matching_rule(rules: Mapping[str, str]) -> Column:
    match_exprs = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] != BLOCK, rule)
    ):
        if "/" not in rule or rules[rule] not in (ALLOW, BLOCK):
            raise ValueError(
                f"a rule maps 'host/path' to '{ALLOW}' or '{BLOCK}', unlike {rule!r}: {rules[rule]!r}"
            )
        host, slash, path = rule.partition("/")
        in_domain = (F.col("host") == host.lower()) | F.col("host").endswith(
            f".{host.lower()}"
        )
        match_exprs.append(
            F.when(in_domain & F.col("path").startswith(slash + path), rule)
        )
    return F.coalesce(*match_exprs, F.lit(None).cast("string"))


def classify_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Mapping[str, str] | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    bits_per_url: int = BITS_PER_KEY,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns the id, ``host``, ``path``, ``rule``, ``verdict``, ``canonical_url`` and ``listed``, which is true if
    the canonical URL is on the block list.

    ``rules`` maps ``host/path`` to allow or block. A rule matches its host and all subdomains by path prefix. The
    longest matching rule applies; ties go to block rules, then to lexicographic order. If no rule matches, a page
    is blocked if its canonical URL is in ``block_list``, which must have the same URL column.

    The list is broadcast only as a Bloom filter of at most ``max_blocks`` 64-byte blocks. Only Bloom filter hits
    are shuffled. A hash join against the list, salted for skewed URLs, then removes the false positives.

    A URL that is null or has no ``://`` has an empty host and path. Null URLs are never listed, and null or blank
    list entries are ignored. URLs are never truncated. Every input row gets a verdict, including duplicates and
    rows with a null id. Other columns are ignored. An empty list blocks nothing, and empty input returns no rows.
    """
    rules = rules or {}
    entries_df = block_list.select(F.col(url_column).alias("url")).filter(
        F.trim("url") != ""
    )
    listed_urls_df = stage(
        with_canonical_url(entries_df).select("canonical_url").distinct()
    )

    urls_df = with_canonical_url(
        pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"))
    )
    flagged_df = BloomFilter(
        listed_urls_df, "canonical_url", bits_per_url, max_blocks
    ).mark(urls_df, "canonical_url", "possible")
    lookup_df = listed_urls_df.withColumn("listed", F.lit(True)).hint("shuffle_hash")
    verified_df = salted_lookup(
        flagged_df.filter("possible"),
        lookup_df,
        ["canonical_url"],
        "left",
        spread_by=["id"],
    )

    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    block_rules = [rule for rule, verdict in rules.items() if verdict == BLOCK]
    is_blocked = F.when(F.col("rule").isNull(), F.col("listed")).otherwise(
        F.col("rule").isin(block_rules)
    )
    return (
        flagged_df.filter("NOT possible")
        .unionByName(verified_df, allowMissingColumns=True)
        .withColumns(
            {
                "host": F.translate(
                    host, string.ascii_uppercase, string.ascii_lowercase
                ),
                "path": path,
                "listed": F.coalesce("listed", F.lit(False)),
            }
        )
        .withColumn("rule", _longest_matching_rule(rules))
        .withColumn("verdict", F.when(is_blocked, BLOCK).otherwise(ALLOW))
        .select(
            F.col("id").alias(id_column),
            "host",
            "path",
            "rule",
            "verdict",
            "canonical_url",
            "listed",
        )
    )
