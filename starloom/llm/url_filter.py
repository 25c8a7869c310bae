"""URL filtering with a small set of host and path rules and a blocklist of any size.

Only built-in Spark functions are used, so no Python runs on the executors.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.bloom import MAX_BLOCKS, BlockedBloomFilter
from starloom.llm.corpus import unpack_row, pack_row
from starloom.storage.folders import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_AND_QUERY = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Parts of the host, path and query that don't affect which page a URL identifies.
_HOST_STRIP_PATTERN = r"^([^@]*@)?(www\.)?|\.?(:80|:443)?\z"
_PATH_STRIP_PATTERN = r"(?<!/)/+(index\.html?)?\z"
_TRACKING_PARAMETER = r"^(utm_[^=]*|fbclid|gclid)(=|\z)|^\z"


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def evaluate_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``canonical_url`` and ``listed`` to pages with a ``url``.

    The longest matching rule applies, with ties going to the first. If no rule matches, a page is blocked
    if and only if its canonical URL matches that of a ``url`` in ``blocklist``. A Bloom filter rules out
    most pages without a shuffle. Only the remaining candidates are verified by a join with the blocklist.

    A null URL, or one without '://', has an empty host and path, is never listed and is allowed. Such URLs
    and duplicates in the blocklist are ignored. Every page row is returned once with its other columns.
    """
    entries = (
        blocklist.select(canonical_url(F.col("url")).alias("canonical_url"))
        .dropna()
        .distinct()
    )
    listed = materialize(entries, "listed_urls")
    url = F.col("url")
    parsed = pages.select(
        pack_row(),
        _extract_host(url).alias("host"),
        _part(url, 2).alias("path"),
        canonical_url(url).alias("canonical_url"),
    )
    flagged = BlockedBloomFilter.of(listed, "canonical_url", max_blocks).mark(
        parsed, "canonical_url", "is_suspect"
    )
    unlisted = flagged.where(~F.col("is_suspect")).withColumn("listed", F.lit(False))
    lookup = listed.withColumn("listed", F.lit(True)).hint("shuffle_hash")
    verified = (
        flagged.where("is_suspect")
        .join(lookup, "canonical_url", "left")
        .fillna({"listed": False})
    )

    with_rule = unlisted.unionByName(verified).withColumn(
        "fit", _match_longest_rule(rules)
    )
    list_verdict = F.when(F.col("listed"), BLOCK).otherwise(ALLOW)
    evaluated = with_rule.withColumns(
        {"rule": F.col("fit.rule"), "verdict": F.coalesce("fit.verdict", list_verdict)}
    )
    return unpack_row(
        evaluated, "host", "path", "rule", "verdict", "canonical_url", "listed"
    )


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, 'www.', default port, index page, trailing slashes, tracking parameters
    and fragment. Lowercases the host and sorts the remaining query parameters.
    """
    host = F.regexp_replace(_extract_host(url), _HOST_STRIP_PATTERN, "")
    host_and_path = F.concat(
        host, F.regexp_replace(_part(url, 2), _PATH_STRIP_PATTERN, "")
    )
    parameters = F.filter(
        F.split(_part(url, 3), "&"),
        lambda parameter: ~parameter.rlike(_TRACKING_PARAMETER),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", host_and_path, query))


def _part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(
        F.coalesce(url, F.lit("")), _HOST_PATH_AND_QUERY, group_index
    )


def _extract_host(url: Column) -> Column:
    return F.translate(_part(url, 1), ascii_uppercase, ascii_lowercase)


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
            f".{rule.host}"
        )
        outcome = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        return F.when(host_matches & F.col("path").startswith(rule.path), outcome)

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return F.coalesce(
        *map(match_rule, longest_first),
        F.lit(None).cast("struct<rule: string, verdict: string>"),
    )
