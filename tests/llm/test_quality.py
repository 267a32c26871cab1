"""Tests for quality metrics against a Python reference, and for bitmask policies and ablations."""

from collections import Counter
from random import Random

import pytest

from tallyward.llm import quality, queries
from tests.llm import corpus
from tests.support import assert_same_rows, get_explain_output


def reference_quality_metrics(text):
    words, text = corpus.split_words(text), text or ""
    lines = [line for line in text.split("\n") if corpus.split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        len("".join(words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_metrics_match_reference(spark, tmp_path):
    rng = Random(1)
    fragments = [
        "a",
        "b",
        "é",
        "#",
        "<|>",
        "longer-than-eight",
        " ",
        " ",
        "\n",
        "\n",
        "\r\n",
        "\t",
    ]
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(200)),
        corpus.generate_text(1, 300_000),
        "a b\na  b\na b\n \n \na b\r\na b",
    ]
    rows = [*enumerate(texts), (None, "a a a a"), (3, "one"), (3, "other")]
    result_df = queries.quality_verdicts(
        spark, corpus.write_corpus_table(tmp_path, "documents", rows)
    )
    expected = [(doc_id, *reference_quality_metrics(text)) for doc_id, text in rows]
    assert_same_rows(result_df.select(result_df.columns[:7]), expected)
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_each_rule_sets_its_own_bit(spark):
    # All of these texts, including the insults, are synthetic.
    words = corpus.generate_words(2, 100)
    clean_text = " ".join(words)
    cases = {
        None: clean_text,
        "too_short": " ".join(words[:49]),
        "repeated_phrases": f"{clean_text} {clean_text}",
        "symbol_heavy": " | ".join(words),
        "repeated_lines": clean_text + "\nmenu" * 4,
        "tiny_words": " ".join(chr(0x4E00 + i) for i in range(60)),
        "huge_words": " ".join(word * 4 for word in words),
        "few_letters": " ".join(f"{word}{i:06}" for i, word in enumerate(words)),
        "mostly_capitals": clean_text.upper(),
        "exclaiming": "! ".join(words),
        "abusive": f"{clean_text} you Stupid idiots",
    }
    mask_by_rule = {rule.name: 1 << rule.bit for rule in quality.RULES}
    ledger_df = quality.build_ledger(
        corpus.make_documents_df(spark, enumerate(cases.values()))
    )
    expected = enumerate(mask_by_rule.get(name, 0) for name in cases)
    assert_same_rows(ledger_df.select("doc_id", "failures"), expected)
    plan = get_explain_output(quality.apply_policy(ledger_df), "simple")
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_policies_and_ablations_use_failure_bitmask_without_text(spark):
    ledger_df = corpus.table(
        spark,
        "failures long, n_words long",
        [(0, 70), (1, 10), (1, 20), (3, 5), (8, 90), (9, 7)],
    )
    assert quality.apply_policy(ledger_df).filter("kept").count() == 2
    reevaluated_df = quality.apply_policy(
        quality.apply_policy(ledger_df), quality.STRICT_POLICY
    )
    assert reevaluated_df.filter("kept").count() == 1
    lines_policy = quality.Policy("lines-2", ("too_short", "repeated_lines"))
    assert_same_rows(
        quality.compute_rule_ablations(ledger_df, [quality.BASE_POLICY, lines_policy]),
        [
            ("base-1", "too_short", 2, 4, 3, 37),
            ("base-1", "repeated_phrases", 2, 1, 0, 0),
            ("lines-2", "too_short", 1, 4, 3, 35),
            ("lines-2", "repeated_lines", 1, 2, 1, 90),
        ],
    )


def test_ablation_matches_policy_with_rule_removed(spark, supplied_dir):
    ablations = {
        row[:2]: row
        for row in queries.quality_rule_ablations(spark, supplied_dir).collect()
    }
    ablation = ablations[quality.STANDARD_POLICY.version, "symbol_heavy"]
    relaxed_policy = quality.Policy(
        "laxer-1", tuple(set(quality.STANDARD_POLICY.rules) - {"symbol_heavy"})
    )
    verdicts_df = quality.apply_policy(
        queries.quality_verdicts(spark, supplied_dir), relaxed_policy
    )
    assert (
        verdicts_df.filter("kept").count() - ablation.docs_kept
        == ablation.docs_regained
        > 0
    )


def test_rejects_unknown_rules_and_duplicate_bits(spark):
    with pytest.raises(ValueError, match="unknown rules"):
        quality.Policy("typo-1", ("to_short",)).bits()
    with pytest.raises(ValueError, match="bit of its own"):
        quality.build_ledger(corpus.make_documents_df(spark, []), quality.RULES * 2)


def test_filter_preserves_all_columns_and_duplicate_rows(spark):
    clean_text = corpus.generate_text(3, 50)
    extra_columns = ("measured", "failures", "n_words", "a.b")
    docs_df = corpus.make_documents_df(
        spark, [(1, clean_text), (1, clean_text), (2, None), (None, clean_text)]
    )
    filtered_df = quality.filter_by_policy(
        corpus.with_extra_columns(docs_df, *extra_columns)
    )
    assert_same_rows(
        filtered_df, [(doc_id, clean_text, *extra_columns) for doc_id in (1, 1, None)]
    )


def test_empty_table(spark):
    ledger_df = quality.build_ledger(corpus.make_documents_df(spark, []))
    assert ledger_df.isEmpty() and quality.compute_rule_ablations(ledger_df).isEmpty()
