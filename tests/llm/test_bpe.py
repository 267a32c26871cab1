"""Test BPE encoding and decoding against running the tokenizer directly on each full text."""

import os
from random import Random

import numpy as np
import pytest
from tokenizers import decoders

from tallyward.llm import bpe, queries
from tests.llm import corpus
from tests.support import assert_same_rows, get_explain_output, settings


def get_tokenizer_path(name=queries.WORD_TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.load_tokenizer(get_tokenizer_path())


@pytest.fixture(scope="module")
def rows():
    rng = Random(0)
    fragments = (
        "It's 'LL 12 <|endoftext|> <|ENDOFTEXT|> İ Σ ß e \u0301 ... 🙂 漢".split()
    )
    fragments += [" ", " ", "\n", "\x0b", "\u00a0", "\u0085", "\x1c", "\x00"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(150)]
    texts += [*corpus.EDGE_CASE_TEXTS, corpus.generate_text(0, 30_000)]
    return [
        *enumerate(texts),
        (0, texts[0]),
        (1, "same id, other text"),
        (None, "a"),
        (None, "b"),
    ]


def expected_rows(tokenizer, rows):
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        yield doc_id, tuple(ids), tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("common_words", [0, 200])
def test_round_trip_with_shuffle_join(
    spark, no_broadcast, tokenizer, rows, common_words
):
    docs = corpus.with_extra_columns(
        corpus.make_documents_df(spark, rows), "words", "ids"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        result = bpe.decode_ids(
            bpe.encode_texts(docs, tokenizer, common_words), tokenizer
        ).collect()
    actual = [(doc_id, tuple(ids), text) for doc_id, ids, text in result]
    assert_same_rows(actual, expected_rows(tokenizer, rows))


def test_varint_round_trip_for_all_bit_widths():
    word_ids = np.array(
        [(1 << bits) - delta for bits in range(31) for delta in (1, 0)], np.int32
    )
    offsets = np.array([0, 0, 5, 5, len(word_ids), len(word_ids)])
    decoded = bpe._decode_varints(bpe._encode_varints(word_ids, offsets))
    assert (decoded[0].tolist(), decoded[1].tolist()) == (
        word_ids.tolist(),
        offsets.tolist(),
    )


def test_round_trip_digests_match_reference(spark, tmp_path, tokenizer, rows):
    assert_same_rows(
        queries.token_round_trip(
            spark, corpus.write_corpus_table(tmp_path, "documents", rows)
        ),
        [
            (
                doc_id,
                len(ids),
                corpus.sha256(" ".join(map(str, ids))),
                corpus.sha256(decoded),
            )
            for doc_id, ids, decoded in expected_rows(tokenizer, rows)
        ],
    )


def test_decodes_null_and_unknown_ids_without_shuffle(spark):
    tokenizer = bpe.load_tokenizer(get_tokenizer_path())
    tokenizer.decoder = decoders.BPEDecoder()
    ids = tokenizer.encode("unheardof words").ids
    encoded = corpus.table(
        spark, "ids array<int>", [([None, *ids, 10**8],), (None,), ([],)]
    )
    extra_columns = ("row", "id", "piece", "position")
    decoded = bpe.decode_ids(
        corpus.with_extra_columns(encoded, *extra_columns, "decoded"), tokenizer
    )
    assert "Exchange hashpartitioning" not in get_explain_output(decoded, "simple")
    assert_same_rows(
        decoded.drop("ids"),
        [(*extra_columns, text) for text in ("unheardof words", "", "")],
    )


def test_rejects_tokenizers_that_encode_whitespace():
    with pytest.raises(ValueError, match="white space"):
        bpe.load_tokenizer(get_tokenizer_path("byte_bpe_50k.json"))


def test_empty_table(spark, tmp_path):
    assert queries.token_round_trip(
        spark, corpus.write_corpus_table(tmp_path, "documents", [])
    ).isEmpty()
