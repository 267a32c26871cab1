"""Tests for repeated passage removal against a brute-force index of all n-grams."""

from random import Random

import pytest

from tallyward.llm import substrings
from tests.llm import corpus
from tests.support import assert_same_rows, settings


def reference_substring_removal(rows, window):
    def build_ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    min_doc_id_by_ngram = {}
    for doc_id, text in rows:
        for ngram in (
            build_ngrams(corpus.split_words(text)) if doc_id is not None else []
        ):
            min_doc_id_by_ngram[ngram] = min(
                doc_id, min_doc_id_by_ngram.get(ngram, doc_id)
            )
    for doc_id, text in rows:
        words = corpus.split_words(text)
        ngrams = build_ngrams(words) if doc_id is not None else []
        duplicate_starts = [
            start
            for start, ngram in enumerate(ngrams)
            if min_doc_id_by_ngram[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        yield doc_id, " ".join(remaining_words), len(words), len(removed_positions)


def run_substring_removal(spark, rows, window, **options):
    result_df = substrings.remove_repeated_passages(
        corpus.make_documents_df(spark, rows), window, **options
    )
    return [
        (doc_id, " ".join(corpus.split_words(text)), n_words, n_removed)
        for doc_id, text, n_words, n_removed in result_df.collect()
    ]


@pytest.mark.parametrize("period, cover", substrings.DIFFERENCE_COVERS.items())
def test_difference_covers_generate_every_residue(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_removes_50_word_passages_at_every_alignment_but_not_49_word_passages(spark):
    rows = []
    for case in range(31 * 31):
        passage = corpus.generate_words(case, 49 if case % 32 == 1 else 50)
        for copy_index, offset in enumerate(divmod(case, 31)):
            rows.append(
                (
                    2 * case + copy_index,
                    " ".join([f"lead{copy_index}"] * offset + passage),
                )
            )
    expected = list(reference_substring_removal(rows, 50))
    assert sum(row[3] == 50 for row in expected) == 31 * 31 - 30
    assert_same_rows(run_substring_removal(spark, rows, 50), expected)


@pytest.mark.parametrize("window", [1, 12, 50])
def test_spliced_documents_and_edge_cases_match_reference(
    spark, no_broadcast, monkeypatch, window
):
    rng = Random(window)
    word_lists = [corpus.generate_words(seed, 200) for seed in range(5)]
    for _ in range(150):
        parts = [
            corpus.apply_random_edits(rng.choice(word_lists), 1, rng) for _ in range(3)
        ]
        word_lists.append(
            [w for part in parts for w in part[rng.randrange(len(part)) :][:90]]
        )
    rng.shuffle(word_lists)
    long_text = corpus.generate_text(9, 20_000)
    texts = [
        "".join(word + rng.choice([" ", "\n", "\t "]) for word in words)
        for words in word_lists
    ]
    texts += [long_text, "new " + long_text, "a " * 70, "a " * 50]
    rows = list(enumerate([*corpus.EDGE_CASE_TEXTS, *texts], -20))
    rows += [rows[20], (rows[30][0], texts[0]), (None, texts[1]), (None, texts[1])]

    monkeypatch.setattr(substrings, "_GATHERED_BYTES", 1)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = run_substring_removal(spark, rows, window, bucket_bytes=40_000)
    assert_same_rows(actual, reference_substring_removal(rows, window))


def test_preserves_whitespace_nulls_and_extra_columns(spark):
    extra_columns = ("owner", "keys", "result", "a.b")
    rows = [(1, " a b\tc "), (2, "x\ny  a b\nc z\t\n"), (3, None), (4, "a b c")]
    docs_df = corpus.with_extra_columns(
        corpus.make_documents_df(spark, rows), *extra_columns, "n_words"
    )
    expected = [
        (1, " a b\tc ", 3, 0),
        (2, "x\ny  z\t\n", 6, 3),
        (3, None, 0, 0),
        (4, "", 3, 3),
    ]
    assert_same_rows(
        substrings.remove_repeated_passages(docs_df, window=3),
        [(*row[:2], *extra_columns, *row[2:]) for row in expected],
    )


def test_empty_table(spark):
    assert run_substring_removal(spark, [], 50) == []
