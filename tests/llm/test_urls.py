"""Tests for URL rules on handwritten cases, and for host reputation on simulated data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyward.llm import queries, reputation
from tallyward.llm.urls import ALLOW, UrlRule, filter_urls
from tests.llm import corpus
from tests.support import assert_same_rows


def test_parses_host_and_path_and_applies_rules(spark, tmp_path):
    cases = [
        (
            "HTTP://A.Example.NET/en/x?q=/",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://example.net?x=/en/", "example.net", "", None, "allow"),
        ("http://example.com/de/#a", "example.com", "/de/", "example.com/de/", "block"),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        ("a?://É.org/fr/\n://b/", "É.org", "/fr/\n://b/", "org/fr/", "allow"),
        (
            "http://planet/" + "x" * 100_000,
            "planet",
            "/" + "x" * 100_000,
            None,
            "allow",
        ),
        ("example.net/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    pages = [
        (page_id, case[0], f"<p>{corpus.generate_text(0, 80)}" if page_id else None)
        for page_id, case in cases_with_ids
    ]
    verdicts_df = queries.url_verdicts(
        spark, corpus.write_corpus_table(tmp_path, "pages", pages)
    )
    expected = [(page_id, *case[1:]) for page_id, case in cases_with_ids]
    assert_same_rows(verdicts_df.select(verdicts_df.columns[:5]), expected)


def test_extracts_registered_domain_and_suffix(spark):
    expected = [
        ("a.b.example.co.uk", "example.co.uk", "co.uk"),
        ("me@www.example.org.:8080", "example.org", "org"),
        ("localhost", "localhost", "localhost"),
        ("192.0.2.1:80", "192.0.2.1", ""),
        ("[2001:db8::1]", "[2001:db8::1]", ""),
        ("", "", ""),
    ]
    hosts_df = corpus.table(spark, "host string", [row[:1] for row in expected])
    assert_same_rows(reputation.add_domain_and_suffix(hosts_df), expected)


def test_lower_bound_matches_beta_quantile(spark):
    rng = np.random.default_rng(0)
    shape_params = [
        (a, b) for a in (0.3, 1.0, 2.5, 20.0, 3000.0) for b in (1.0, 4.0, 50.0)
    ]
    lower_bound = reputation.beta_lower_bound(F.col("a"), F.col("b"), 0.95)
    params_df = corpus.table(spark, "a double, b double", shape_params)
    for a, b, actual in params_df.select("*", lower_bound).collect():
        assert actual == pytest.approx(
            np.quantile(rng.beta(a, b, 200_000), 0.05), abs=0.012
        )


def test_estimate_recovers_true_prior_strength(spark):
    rng = np.random.default_rng(1)
    means = np.repeat(rng.uniform(0.2, 0.8, 100), 30)
    page_counts = rng.integers(1, 60, len(means))
    bad_counts = rng.binomial(page_counts, rng.beta(20 * means, 20 * (1 - means)))
    counts_df = corpus.table(
        spark,
        "mean double, pages double, bad double",
        zip(means, page_counts, bad_counts),
    )
    assert reputation.estimate_prior_strength(counts_df, "mean") == pytest.approx(
        20, rel=0.15
    )


def test_reputation_combines_host_counts_with_domain_prior(spark, no_broadcast):
    # Synthetic hosts mapped to their (bad, good) page counts.
    counts_by_host = {f"h{i}.spam.test": (17 + i % 4, 3 - i % 4) for i in range(12)}
    counts_by_host |= {f"h{i}.site{i % 6}.test": (i % 4, 20 - i % 4) for i in range(60)}
    counts_by_host |= {"unlucky.site0.test": (2, 0), "busy.site1.test": (150, 50)}
    outcomes = [
        (f"http://{host}/", is_bad)
        for host, (n_bad, n_good) in counts_by_host.items()
        for is_bad in [True] * n_bad + [False] * n_good + [None]
    ]
    expected = {
        "http://h1.spam.test/": "block",
        "http://unseen.spam.test/": "block",
        "http://h1.spam.test/about": "allow",
        "http://unlucky.site0.test/": "allow",
        "http://busy.site1.test/": "block",
        "http://unseen.site1.test/": "allow",
        "http://unseen.invalid/": "allow",
    }
    pages_df = corpus.table(spark, "page_id long, url string", enumerate(expected))
    verdicts_df = filter_urls(
        corpus.with_extra_columns(pages_df, "host", "verdict"),
        corpus.table(spark, "url string, is_bad boolean", outcomes),
        [UrlRule(ALLOW, "spam.test", "/about")],
    )
    assert_same_rows(
        verdicts_df.select("page_id", "verdict"), enumerate(expected.values())
    )


def test_empty_table(spark, tmp_path):
    assert queries.url_verdicts(
        spark, corpus.write_corpus_table(tmp_path, "pages", [])
    ).isEmpty()
