"""Tests for DivideSkip search and the Jaccard similarity join against brute-force references."""

import string
from collections import Counter
from fractions import Fraction
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyward.llm import divide_skip, jaccard, tiles
from tests.llm import corpus
from tests.support import assert_same_rows, get_executed_plan

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_clusters(rows, width, threshold):
    def build_shingles(text):
        words = corpus.split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
        starts = range(max(len(words) - width + 1, 1))
        return {tuple(words[start : start + width]) for start in starts} - {()}

    def are_linked(a, b):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return (
            overlap > 0
            and Fraction(overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            >= threshold
        )

    ids = [row[0] for row in rows]
    shingle_sets = [build_shingles(row[1]) for row in rows]
    components = corpus.brute_force_components(ids, are_linked)
    return [
        (doc_id, len(shingles), component_id, n_links)
        for doc_id, shingles, (n_links, component_id) in zip(
            ids, shingle_sets, components
        )
    ]


@pytest.mark.parametrize("probe_cost", [0.002, 0.5])
def test_search_returns_exactly_the_sets_meeting_overlap_threshold(
    monkeypatch, probe_cost
):
    monkeypatch.setattr(divide_skip, "PROBE_COST", probe_cost)
    rng = Random(0)
    sets = [set(rng.sample(range(30), rng.randint(1, 25))) for _ in range(40)]
    sets = [
        elements | {100 + element for element in elements if element < 10}
        for elements in sets
    ]
    index = divide_skip.InvertedIndex(
        np.array([element for elements in sets for element in elements]),
        np.array(list(map(len, sets))),
    )
    for _ in range(500):
        query = rng.choice(sets) ^ set(rng.sample(range(40), 3))
        threshold, id_limit = rng.randint(1, len(query) + 1), rng.randint(0, 45)
        overlaps = [
            (set_id, len(query & elements))
            for set_id, elements in enumerate(sets[:id_limit])
        ]
        matches = index.search(np.array(list(query), int), threshold, id_limit)
        assert list(zip(*matches)) == [
            pair for pair in overlaps if pair[1] >= threshold
        ]


@pytest.mark.parametrize(
    "width, threshold, tile", [(3, "0.9", 6000), (5, "0.8", 1 << 18)]
)
def test_clusters_match_brute_force(spark, no_broadcast, width, threshold, tile):
    rng = Random(width)
    texts = []
    for seed, n_copies in enumerate([90, 12, 5, 2, 2, 1, 1]):
        original = corpus.generate_words(seed, 140)
        texts += [
            corpus.apply_random_edits(original, rng.randint(0, 3), rng)
            for _ in range(n_copies)
        ]
    chain = corpus.generate_words(20, 300)
    texts += [chain[start : start + 100] for start in range(0, 160, 4)]
    boundary_words = [f"w{i}" for i in range(19 + width)]
    texts += [
        boundary_words,
        boundary_words[2:],
        boundary_words[4:],
        boundary_words[:-5],
    ]
    # Templated pages with unique words, which link directly, only via the template, or not at all.
    for seed, n_unique_words in enumerate([1, 8, 8, 20, 20], 30):
        template = corpus.generate_words(seed, 100)
        texts += [
            template + [f"own{seed}-{page}-{i}" for i in range(n_unique_words)]
            for page in range(3)
        ]
        texts += [template] * (seed % 2)
    long_doc = corpus.generate_words(21, 20_000)
    texts = [
        " ".join(text) for text in [*texts, long_doc, long_doc[100:]]
    ] + corpus.EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    rows += [
        rows[7],
        (rows[8][0], "same id, other text"),
        (None, texts[9]),
        (None, None),
    ]

    result_df = jaccard.cluster_similar_documents(
        corpus.with_extra_columns(
            corpus.make_documents_df(spark, rows), "id", "block", "n_links"
        ),
        width,
        float(threshold),
        block_bytes=50_000,
        tile_shingles=tile,
    )
    assert_same_rows(
        result_df.drop("text_hash"),
        reference_clusters(rows, width, Fraction(threshold)),
    )


def test_components_match_brute_force_when_connected_pairs_are_skipped(
    spark, no_broadcast
):
    rng = Random(0)
    original = corpus.generate_words(1, 140)
    chain = corpus.generate_words(2, 500)
    texts = [
        corpus.apply_random_edits(original, rng.randint(1, 6), rng) for _ in range(250)
    ]
    texts += [chain[start : start + 100] for start in range(0, 400, 8)]
    # Add two more clusters that are connected only through the full length of the chain.
    for chain_end in (chain[:100], chain[392:492]):
        texts += [
            corpus.apply_random_edits(chain_end, rng.randint(1, 2), rng)
            for _ in range(60)
        ]
    rng.shuffle(texts)
    rows = list(enumerate([*map(" ".join, texts), *corpus.EDGE_CASE_TEXTS]))
    rows += [rows[0], (None, rows[1][1])]

    docs_df = corpus.make_documents_df(spark, rows)
    result_df = jaccard.cluster_similar_documents(
        docs_df, tile_shingles=6000, count_links=False
    )
    expected = [row[:3] for row in reference_clusters(rows, 5, Fraction("0.8"))]
    assert_same_rows(result_df.drop("text_hash"), expected)


def test_connects_large_cluster_with_linear_number_of_comparisons(spark):
    cluster_size = 3000
    comparison_count = spark.sparkContext.accumulator(0)

    def link_all(tile):
        for probe in tile.askers:
            candidates = np.arange(min(probe, tile.residents))
            comparison_count.add(len(candidates))
            yield np.full(len(candidates), probe), candidates

    ids_df = spark.range(cluster_size)
    nodes_df = ids_df.selectExpr(
        "'' AS digest", "id AS node", "id AS first_id", "1L AS copies"
    )
    postings_df = ids_df.selectExpr("id AS node", "1 AS weight", "0L AS token")
    result_df = tiles.find_links(
        nodes_df, postings_df, link_all, capacity=200, count_links=False
    )
    assert_same_rows(result_df.groupBy("component_id").count(), [(0, cluster_size)])
    assert cluster_size <= comparison_count.value <= 2 * tiles.NUM_PIVOTS * cluster_size


def test_shuffles_texts_once_and_avoids_skew_from_duplicate_rows(spark):
    duplicates_df = spark.range(400, numPartitions=16).selectExpr(
        "id DIV 400 AS doc_id", "'a b' AS text"
    )
    shingle_sets_df = jaccard._build_shingle_sets(
        duplicates_df, jaccard._ShingleJoin(3, Fraction(1), groups=8)
    )
    assert "ReusedExchange" in get_executed_plan(shingle_sets_df)
    assert (
        max(Counter(row.node >> 32 for row in shingle_sets_df.collect()).values()) < 200
    )


def test_clusters_many_numbered_pages_without_pairwise_search(spark):
    text_col = F.concat(
        F.lit(corpus.generate_text(0, 100) + " page"), F.col("id").cast("string")
    )
    pages_df = spark.range(50_000).select(
        F.col("id").alias("doc_id"), text_col.alias("text")
    )
    counts_df = (
        jaccard.cluster_similar_documents(pages_df)
        .groupBy("component_id", "n_links")
        .count()
    )
    assert_same_rows(counts_df, [(0, 49_999, 50_000)])


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = corpus.generate_text(1, 200)
    other_text = corpus.generate_text(2, 200)
    rows = [
        (5, text),
        *[(3, text + " more")] * 2,
        (None, text),
        (5, other_text),
        (6, None),
    ]
    extra_columns = ("id_key", "text_hash", "component_id", "a.b")
    deduplicated_df = jaccard.drop_near_duplicates(
        corpus.with_extra_columns(corpus.make_documents_df(spark, rows), *extra_columns)
    )
    assert_same_rows(deduplicated_df, [(*rows[i], *extra_columns) for i in (1, 4, 5)])
    assert deduplicated_df.columns == ["doc_id", "text", *extra_columns]


def test_empty_table(spark):
    assert jaccard.cluster_similar_documents(
        corpus.make_documents_df(spark, [])
    ).isEmpty()
