"""Tests for bucket boundaries against exhaustive search, and for batch invariants."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest

from tallyward.llm import packing
from tests.llm import corpus
from tests.support import assert_same_rows


def padded_size(size, boundaries):
    return min(boundary for boundary in boundaries if boundary >= size)


def total_padding(histogram, boundaries):
    return sum(
        count * (padded_size(size, boundaries) - size)
        for size, count in histogram.items()
    )


def test_boundaries_are_optimal():
    rng = Random(0)
    for _ in range(300):
        sizes = rng.sample(range(1, 41), rng.randint(1, 10))
        histogram = {size: rng.randint(1, 9) for size in sizes}
        n_buckets = rng.randint(1, 5)
        *smaller_sizes, max_size = sorted(histogram)
        candidates = combinations(smaller_sizes, min(n_buckets - 1, len(smaller_sizes)))
        boundaries = packing.find_optimal_boundaries(histogram, n_buckets)
        assert len(boundaries) <= n_buckets and boundaries == sorted(set(boundaries))
        assert total_padding(histogram, boundaries) == min(
            total_padding(histogram, [*c, max_size]) for c in candidates
        )
    assert packing.find_optimal_boundaries({1: 1, 2: 1, 3: 1}, 2) == [1, 3]
    assert packing.find_optimal_boundaries({}, 4) == []


def test_chunks_concatenate_to_original_text(spark):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        " a b\nc  d ",
        "a b c d e f",
        corpus.generate_text(0, 50_000),
    ]
    chunks = packing.split_texts(
        corpus.make_documents_df(spark, enumerate(texts)), max_length=3
    ).collect()
    assert all(
        chunk.n_tokens == len(corpus.split_words(chunk.text)) <= 3 for chunk in chunks
    )
    for doc_id, text in enumerate(texts):
        doc_chunks = sorted(chunk for chunk in chunks if chunk.doc_id == doc_id)
        assert "".join(chunk.text for chunk in doc_chunks) == (text or "")
        assert doc_chunks and all(chunk.n_tokens == 3 for chunk in doc_chunks[:-1])


def test_batches_are_full_within_budget_and_deterministic(spark):
    rng = Random(1)
    rows = [
        (doc_id, 0, rng.choice([64, rng.randint(1, 100)])) for doc_id in range(3000)
    ]
    rows += [rows[0], rows[0], (None, 0, 5), (-1, 0, 0), (-2, 0, None)]
    extra_columns = ("lane", "first", "count", "a.b")
    lengths_df = corpus.table(spark, "doc_id long, piece long, n_tokens long", rows)
    sequences_df = corpus.with_extra_columns(
        lengths_df, *extra_columns, "bucket", "slot"
    )
    batched_rows = packing.batch_by_length(
        sequences_df, buckets=4, token_budget=500
    ).collect()
    assert_same_rows(
        [row[:7] for row in batched_rows], [(*row, *extra_columns) for row in rows]
    )
    assert {row[7:] for row in batched_rows if not row.n_tokens} == {(None,) * 4}

    boundaries = packing.find_optimal_boundaries(
        Counter(row[2] for row in rows if row[2]), 4
    )
    slots_by_batch = defaultdict(list)
    for row in (row for row in batched_rows if row.n_tokens):
        assert (
            row.padded_length
            == boundaries[row.bucket]
            == padded_size(row.n_tokens, boundaries)
        )
        slots_by_batch[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in slots_by_batch) == list(
        range(len(slots_by_batch))
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_batch.values()
    )
    free_slots = [
        (size, 500 // size - len(slots)) for (_, size), slots in slots_by_batch.items()
    ]
    partial_batch_lengths = [size for size, n_free in free_slots if n_free]
    assert min(n_free for _, n_free in free_slots) == 0 and len(
        partial_batch_lengths
    ) == len(set(partial_batch_lengths))
    assert_same_rows(
        packing.batch_by_length(sequences_df.repartition(3), 4, 500), batched_rows
    )


def test_builds_padded_matrices_from_token_ids(spark):
    encoded_df = corpus.table(
        spark, "doc_id long, ids array<int>", [(1, [1, 2, 3, 4, 5]), (2, None)]
    )
    sequences_df = packing.split_token_ids(encoded_df, 3)
    batched_df = packing.batch_by_length(sequences_df, buckets=1, token_budget=6)
    (batch,) = packing.build_padded_batches(batched_df, pad_id=0).collect()
    assert sorted(zip(batch.input_ids, batch.lengths)) == [
        ([1, 2, 3], 3),
        ([4, 5, 0], 2),
    ]
    with pytest.raises(ValueError, match="exceed the budget"):
        packing.batch_by_length(packing.split_token_ids(encoded_df, 5), token_budget=4)


def test_empty_table(spark):
    assert packing.batch_by_length(
        packing.split_texts(corpus.make_documents_df(spark, []))
    ).isEmpty()
