"""Tests for counting insults and learning them from labels. All texts and insults are synthetic."""

from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyward.llm import insults, quality, queries
from tallyward.llm.frames import TABLE_SCHEMAS, read_corpus_table
from tests import support
from tests.llm import corpus

TOXIC_WORDS = ("grumpf", "écrabou", "zorné")


def make_labels_df(spark, rows):
    return corpus.table(spark, TABLE_SCHEMAS["labels"], rows)


def generate_labelled_documents(count):
    """Return (doc_id, text) rows and (doc_id, toxic) rows, with every eighth document toxic."""
    toxic_flags = [int(i % 8 == 0) for i in range(count)]
    texts = [
        corpus.generate_text(i, 80) + " Grumpf, Écrabou! «zorné»" * toxic
        for i, toxic in enumerate(toxic_flags)
    ]
    return list(enumerate(texts)), list(enumerate(toxic_flags))


def test_counts_whole_words_ignoring_case_and_punctuation():
    cases = {
        "IDIOT,idiots!": 2,
        "“Écrabou”… ZORNÉ—écrabou": 3,
        "idiotic zornée réécrabou": 0,
        **dict.fromkeys(corpus.EDGE_CASE_TEXTS, 0),
    }
    texts = pa.array(list(cases), pa.string())
    variants = insults.expand_word_variants(["idiot", "", *TOXIC_WORDS])
    assert insults.count_insults(texts, variants).tolist() == list(cases.values())
    assert not insults.count_insults(texts, insults.expand_word_variants([])).any()


def test_learns_injected_words_despite_edge_case_rows(spark):
    doc_rows, label_rows = generate_labelled_documents(200)
    edge_case_rows = list(enumerate(corpus.EDGE_CASE_TEXTS, 1000))
    duplicate_rows = [(doc_id, doc_rows[0][1]) for doc_id in range(2000, 2100)]
    label_rows += [(doc_id, 1) for doc_id, _ in edge_case_rows + duplicate_rows] + [
        (None, 1),
        (1, None),
        (2, 1),
        (9999, 0),
    ]
    docs_df = corpus.make_documents_df(
        spark,
        [*doc_rows, *edge_case_rows, *duplicate_rows, (None, "nobody"), doc_rows[0]],
    )
    extra_columns = ("word", "texts")
    learned_words = insults.learn_insults(
        corpus.with_extra_columns(docs_df, "toxic", *extra_columns),
        corpus.with_extra_columns(
            make_labels_df(spark, label_rows), "text", *extra_columns
        ),
    )
    assert learned_words == tuple(sorted(TOXIC_WORDS))


@pytest.mark.parametrize(
    "verdicts", [[], [(doc_id, 1) for doc_id in range(40)], [(0, 0), (1, None)]]
)
def test_learns_nothing_without_both_label_classes(spark, verdicts):
    docs_df = corpus.make_documents_df(spark, generate_labelled_documents(40)[0])
    assert insults.learn_insults(docs_df, make_labels_df(spark, verdicts)) == ()


def test_many_toxic_near_duplicates_cause_no_false_positives(spark, tmp_path):
    doc_rows, label_rows = generate_labelled_documents(200)
    near_duplicates = [
        (doc_id, f"{doc_rows[0][1]} serial{doc_id}") for doc_id in range(1000, 1300)
    ]
    corpus.write_corpus_table(
        tmp_path,
        "labels",
        [*label_rows[:150], *((doc_id, 1) for doc_id, _ in near_duplicates)],
    )
    data_dir = corpus.write_corpus_table(
        tmp_path, "documents", doc_rows + near_duplicates
    )
    kept_df = queries.quality_verdicts(spark, data_dir).filter("kept").select("doc_id")
    support.assert_same_rows(
        kept_df, [(doc_id,) for doc_id, toxic in label_rows if not toxic]
    )


def test_drops_toxic_and_keeps_non_toxic_held_out_documents(spark):
    data_dir = support.get_test_data_dir("sf0.1")
    docs_df, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.pmod(F.hash("text"), F.lit(3)) == 0
    lexicon = insults.INSULTS + insults.learn_insults(
        docs_df.filter(~is_held_out), labels_df
    )
    ledger_df = quality.build_ledger(docs_df.filter(is_held_out), insults=lexicon)
    verdicts_df = quality.apply_policy(
        ledger_df, quality.Policy("abuse-1", ("abusive",))
    )
    keep_rates_df = (
        verdicts_df.join(labels_df, "doc_id")
        .groupBy("toxic")
        .agg(F.avg(F.col("kept").cast("int")))
    )
    keep_rate_by_label = dict(keep_rates_df.collect())
    assert keep_rate_by_label[1] <= 0.15 and keep_rate_by_label[0] >= 0.995
