"""Empirical Bayes host reputation: estimate the fraction of bad pages on each host.

The model is hierarchical. A host's bad-page rate follows a beta distribution centred on the rate of
its registered domain, the domain's on that of its public suffix, and the suffix's on that of the
whole crawl. The prior strength at each level is estimated from the data. Hosts with few labelled
pages are therefore shrunk towards related hosts, while those with many rely on their own counts.

Counts are aggregated up the hierarchy, and posteriors are propagated down with joins. A large
host's contribution to its domain is bounded, and is excluded from that host's own prior to avoid
double counting.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.operators.joins import skew_safe_join
from tallyward.sources.storage import Scratch, materialize

# Common multi-label public suffixes. The last label of a hostname always counts as a suffix.
PUBLIC_SUFFIXES = (
    "ac.uk",
    "blogspot.com",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "github.io",
    "gov.uk",
    "org.au",
    "org.uk",
)

# Prior strength as a pseudo-count of pages: its bounds, and the fallback for insufficient data.
MIN_STRENGTH = 1.0
DEFAULT_STRENGTH = 10.0
MAX_STRENGTH = 1000.0

_HIERARCHY_LEVELS = ("host", "domain", "suffix", "crawl")
_GRID_CELLS = 160


def add_domain_and_suffix(
    hosts: DataFrame, suffixes: Sequence[str] = PUBLIC_SUFFIXES
) -> DataFrame:
    """Add the registered ``domain`` and public ``suffix`` of each ``host``.

    User info, port and trailing dot are ignored. An IP address is its own domain and has an empty
    suffix.
    """
    hostname = F.regexp_replace(
        F.substring_index("host", "@", -1), r"\.?(:[0-9]*)?\z", ""
    )
    suffix_depth = F.lit(1)
    for n_labels in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        is_public_suffix = F.substring_index(hostname, ".", -n_labels).isin(*suffixes)
        suffix_depth = F.when(is_public_suffix, n_labels).otherwise(suffix_depth)

    def last_labels(count: Column) -> Column:
        return F.call_function("substring_index", hostname, F.lit("."), -count)

    is_ip_address = hostname.rlike(r"^(\[.*\]|[0-9.]*)\z")
    return hosts.withColumns(
        {
            "domain": F.when(is_ip_address, hostname).otherwise(
                last_labels(suffix_depth + 1)
            ),
            "suffix": F.when(is_ip_address, "").otherwise(last_labels(suffix_depth)),
        }
    )


def _effective_sample_weight(strength: float) -> Column:
    """Return the weight of a child's page in the parent estimate (the inverse design effect)."""
    return (strength + 1) / (strength + F.col("pages"))


def estimate_prior_strength(children_df: DataFrame, parent_col: str) -> float:
    """Estimate the strength of the siblings' beta prior by Kleinman's weighted moments (1973).

    The strength is a pseudo-count of pages. Variance in sibling rates beyond sampling noise
    (overdispersion) gives the intraclass correlation of pages within a child, which is
    1 / (strength + 1). Weighting prevents a large child from dominating the estimate.
    """
    pages = F.col("pages")
    bad_rate = F.col("bad") / F.col("pages")
    weight = pages * _effective_sample_weight(DEFAULT_STRENGTH)
    total_weight = F.sum(weight)
    n_siblings = F.count("*")
    mean = F.sum(weight * bad_rate) / total_weight
    sum_squares = F.sum(weight * bad_rate * bad_rate) - total_weight * mean * mean
    variance = mean * (1 - mean) + F.try_divide(
        sum_squares, total_weight * (n_siblings - 1)
    )
    null_sum_squares = variance * (
        F.sum(weight / pages) - F.sum(weight * weight / pages) / total_weight
    )
    max_sum_squares = variance * (total_weight - F.sum(weight * weight) / total_weight)
    dispersion_df = (
        children_df.filter(pages > 0)
        .groupBy(parent_col)
        .agg(
            (sum_squares - null_sum_squares).alias("excess"),
            (max_sum_squares - null_sum_squares).alias("room"),
        )
    )
    excess, max_excess = dispersion_df.agg(F.sum("excess"), F.sum("room")).first()
    if max_excess is None or max_excess < 1e-9:
        return DEFAULT_STRENGTH
    return (
        MAX_STRENGTH
        if excess <= 0
        else min(max(max_excess / excess - 1, MIN_STRENGTH), MAX_STRENGTH)
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return the ``1 - confidence`` quantile of a beta distribution, to about three digits.

    The density is integrated in log-odds space, where it is smooth for all parameters, on a grid
    that is finest at the mode.
    """

    @F.arrow_udf("double")
    def beta_quantile(alphas: pa.Array, betas: pa.Array) -> pa.Array:
        a = alphas.to_numpy()[:, None]
        b = betas.to_numpy()[:, None]
        approx_std = np.sqrt(1 / a + 1 / b + 1 / a**2 + 1 / b**2)
        grid_scale = np.minimum(approx_std, 1)
        grid_extent = np.arcsinh(16 * approx_std / grid_scale)
        edges = np.log(a / b) + grid_scale * np.sinh(
            grid_extent * np.linspace(-1, 1, _GRID_CELLS + 1)
        )
        widths = np.diff(edges)
        midpoints = (edges[:, 1:] + edges[:, :-1]) / 2
        log_density = -a * np.logaddexp(0, -midpoints) - b * np.logaddexp(0, midpoints)
        masses = widths * np.exp(log_density - log_density.max(axis=1, keepdims=True))
        residual_mass = (1 - confidence) * masses.sum(
            axis=1, keepdims=True
        ) - masses.cumsum(axis=1)
        cell = np.arange(len(a)), (residual_mass <= 0).argmax(axis=1)
        log_odds = (
            edges[:, 1:][cell] + widths[cell] * residual_mass[cell] / masses[cell]
        )
        return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

    return beta_quantile(alpha, beta)


def _update_posterior(children_df: DataFrame, strength: float) -> DataFrame:
    """Replace the parent's ``alpha`` and ``beta`` with the child's posterior parameters."""
    bad = F.col("bad")
    good = F.col("pages") - F.col("bad")
    leave_one_out_alpha = F.col("alpha") - bad * _effective_sample_weight(strength)
    leave_one_out_beta = F.col("beta") - good * _effective_sample_weight(strength)
    # Discount the prior for both the child's variance around the parent and the parent's uncertainty.
    discount = strength / (strength + leave_one_out_alpha + leave_one_out_beta + 1)
    posterior = {
        "alpha": leave_one_out_alpha * discount + bad,
        "beta": leave_one_out_beta * discount + good,
    }
    return children_df.withColumns(posterior)


def compute_host_reputation(
    labels_df: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Compute a materialized reputation table, one row per ``host``, from (host, is_bad) rows.

    Each row has the host's ``domain`` and ``suffix``, its counts of labelled ``pages`` and ``bad``
    pages, the posterior mean ``bad_share``, and the lower credible bound ``bad_share_bound`` at the
    given confidence. Null ``is_bad`` values are ignored, so a host with no labels gets its prior.
    A null host is treated as an empty string, and duplicate rows are counted separately.
    """
    counts_df = labels_df.groupBy(F.coalesce("host", F.lit("")).alias("host")).agg(
        F.count("is_bad").cast("double").alias("pages"),
        F.count_if("is_bad").cast("double").alias("bad"),
    )
    with Scratch() as scratch:
        level_df = add_domain_and_suffix(counts_df, suffixes).withColumn(
            "crawl", F.lit("")
        )
        levels = []
        for level_idx, parent_col in enumerate(_HIERARCHY_LEVELS[1:], 1):
            level_df = scratch.write(level_df)
            strength = estimate_prior_strength(level_df, parent_col)
            levels.append((level_df, parent_col, strength))
            weighted_sums = [
                F.sum(F.col(name) * _effective_sample_weight(strength)).alias(name)
                for name in ("pages", "bad")
            ]
            level_df = level_df.groupBy(*_HIERARCHY_LEVELS[level_idx:]).agg(
                *weighted_sums
            )

        root_posterior = {
            "alpha": 1 + F.col("bad"),
            "beta": 1 + F.col("pages") - F.col("bad"),
        }
        posterior_df = level_df.withColumns(root_posterior)
        for level_df, parent_col, strength in reversed(levels):
            parents_df = scratch.write(posterior_df.select(parent_col, "alpha", "beta"))
            posterior_df = _update_posterior(
                skew_safe_join(level_df, parents_df, parent_col), strength
            )

        alpha, beta = F.col("alpha"), F.col("beta")
        return materialize(
            posterior_df.select(
                *_HIERARCHY_LEVELS[:3],
                F.col("pages").cast("long"),
                F.col("bad").cast("long"),
                (alpha / (alpha + beta)).alias("bad_share"),
                beta_lower_bound(alpha, beta, confidence).alias("bad_share_bound"),
            )
        )
