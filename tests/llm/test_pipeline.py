"""End-to-end pipeline tests on synthetic documents. The credential is fake."""

import corpus_pipeline
from tallyward.llm.frames import TABLE_SCHEMAS
from tallyward.sources.storage import materialize
from tests.llm import corpus
from tests.support import assert_same_rows

ORIGINAL = corpus.generate_text(1, 300)
PASSAGE = corpus.generate_text(2, 60)
LEAKED_SECRET = 'token = "0a1b2c3d4e5f60718293a4b5"'


def test_pipeline_applies_every_stage(spark, tmp_path):
    unique_texts = [corpus.generate_text(seed, 200) for seed in range(10, 14)]
    cases = {
        1: (ORIGINAL, ORIGINAL),
        2: (ORIGINAL, None),
        3: (ORIGINAL + " and a little more", None),
        4: (f"{unique_texts[0]}\n{PASSAGE}", f"{unique_texts[0]}\n{PASSAGE}"),
        5: (f"{PASSAGE}\n{unique_texts[1]}", unique_texts[1]),
        6: (PASSAGE, None),
        7: (
            f"{unique_texts[2]} {LEAKED_SECRET}",
            f'{unique_texts[2]} token = "[REDACTED]"',
        ),
        8: (unique_texts[3].upper(), None),
        9: (None, None),
    }
    rows = [(doc_id, text) for doc_id, (text, _) in cases.items()]
    data_dir = corpus.write_corpus_table(tmp_path, "documents", [*rows, rows[0]])
    batches_df = corpus_pipeline.run(spark, data_dir)
    assert_same_rows(
        batches_df.filter("batch_id IS NOT NULL").select("doc_id", "text"),
        [
            (doc_id, expected_text)
            for doc_id, (_, expected_text) in cases.items()
            if expected_text
        ],
    )


def test_each_stage_handles_edge_cases_and_preserves_schema(spark):
    rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        (None, PASSAGE),
        (50, ORIGINAL),
        (50, ORIGINAL),
    ]
    extra_columns = ("n_words", "N_Removed", "secrets", "failures", "bucket")
    docs_df = materialize(
        corpus.with_extra_columns(
            corpus.table(spark, TABLE_SCHEMAS["documents"], rows), *extra_columns
        )
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, "")
        assert result_df.dtypes == docs_df.dtypes
        output_rows = result_df.collect()
        assert {row[-len(extra_columns) :] for row in output_rows} == {extra_columns}
        assert {(None, PASSAGE), (50, ORIGINAL)} <= {row[:2] for row in output_rows}
    assert corpus_pipeline.pack_batches(spark, docs_df, "").count() == len(rows)


def test_empty_table(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, corpus.write_corpus_table(tmp_path, "documents", [])
    ).isEmpty()
