"""URL filtering with explicit allow/block rules, falling back to host reputation."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.llm.reputation import PUBLIC_SUFFIXES, compute_host_reputation
from tallyward.operators.joins import skew_safe_join

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host after the first ``://``, or an empty string if absent."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def _best_matching_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    """Return (rule, verdict) for the longest match. Ties prefer the longer host, then a block."""
    ranked_rules = sorted(
        rules, key=lambda r: (-len(r.host + r.path), -len(r.host), r.verdict != BLOCK)
    )
    matches = [
        F.when(rule.fits(host, path), F.lit([rule.host + rule.path, rule.verdict]))
        for rule in ranked_rules
    ]
    return F.coalesce(*matches, F.lit(None).cast("array<string>"))


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Allow or block each (page_id, url) row, given the labelled (url, is_bad) ``outcomes``.

    Returns ``page_id``, ``host``, ``path``, the matching ``rule`` if any, the ``verdict``, and the
    host's ``bad_share`` and ``bad_share_bound``. If no rule matches, a host is blocked when its
    share of bad pages exceeds ``max_bad_share`` with the given posterior confidence.

    URLs that are null or lack ``://`` get an empty host and path, and are scored as one host. If
    ``outcomes`` is empty, only rules can block. Null ids and duplicate rows get no special
    handling, other columns are ignored, and empty ``pages`` gives an empty result.
    """
    parsed_pages = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    host_outcomes = outcomes.select(
        url_host("url").alias("host"), "is_bad"
    ).unionByName(parsed_pages.select("host"), allowMissingColumns=True)
    host_reputation = compute_host_reputation(host_outcomes, confidence, suffixes)
    matched_rule = _best_matching_rule(rules, F.col("host"), F.col("path"))
    reputation_verdict = F.when(
        F.col("bad_share_bound") > max_bad_share, BLOCK
    ).otherwise(ALLOW)
    scored_pages = skew_safe_join(
        parsed_pages,
        host_reputation.select("host", "bad_share", "bad_share_bound"),
        "host",
    )
    return scored_pages.select(
        *parsed_pages.columns,
        matched_rule[0].alias("rule"),
        F.coalesce(matched_rule[1], reputation_verdict).alias("verdict"),
        "bad_share",
        "bad_share_bound",
    )
