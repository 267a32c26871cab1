"""Byte-pair encoding via a table of distinct words, and decoding via a vocabulary lookup table.

Spark splits the texts into words and counts them, so BPE merges run once per distinct word. The
token ids are then joined back to each occurrence. The most frequent words are hot keys that would
skew this join, so a bounded number of them are broadcast and looked up map-side. All other words
go through a shuffle join and are spliced back into their document by position.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyward.llm.arrays import (
    build_list_array,
    lengths_to_offsets,
    parent_indices,
    positions,
    value_lengths,
    sliced_udf,
    iter_slices,
)
from tallyward.llm.words import split_words
from tallyward.sources.storage import Scratch, materialize, release_materialized

# Only words up to this size are broadcast, so capping the word count also caps the broadcast size.
MAX_COMMON_WORD_BYTES = 32

_RARE_WORD_INDEX = -1
_ROW_KEYS = ["id_key", "text_key"]
# Lookup and splicing both scan all common words per slice, so large slices amortize that cost.
_LOOKUP_BYTES = 4 << 20
_SPLICE_BYTES = 1 << 19
# Packed words expand tenfold into ids and tokens, which Spark cannot know when sizing partitions.
_WORDS_PER_TASK = 1 << 19


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled. It must not encode whitespace."""
    tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    sample_text = " It's 42\tdays,\r\nor  so \x0b!\x0c? "
    text_encoding = tokenizer.encode(sample_text, add_special_tokens=False)
    word_encoding = tokenizer.encode(
        sample_text.split(), is_pretokenized=True, add_special_tokens=False
    )
    if text_encoding.ids != word_encoding.ids:
        raise ValueError(
            f"{path} encodes white space, so its words cannot be encoded one by one"
        )
    return tokenizer


def build_word_table(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return (word, count, ids) for each distinct word in ``text``."""
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    @F.arrow_udf("array<int>")
    def encode_words(words: pa.Array) -> pa.Array:
        encode = tokenizer_bc.value.encode
        encoding = encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return build_list_array(
            np.array(encoding.ids, np.int32), lengths_to_offsets(lengths)
        )

    word_counts_df = (
        docs.select(F.explode(split_words("text")).alias("word"))
        .groupBy("word")
        .count()
    )
    return word_counts_df.withColumn("ids", encode_words("word"))


def _common_word_filter(words_df: DataFrame, max_words: int) -> Column:
    """Build a predicate for up to ``max_words`` most frequent short words, using a histogram."""
    tie_breaker = F.pmod(F.hash("word"), F.lit(1024)) / 1024
    frequency_bucket = F.when(
        F.octet_length("word") <= MAX_COMMON_WORD_BYTES,
        F.floor(64 * F.log2(F.col("count") + tie_breaker)),
    ).otherwise(-1)
    cumulative_count = 0
    for bucket, word_count in sorted(
        words_df.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        cumulative_count += word_count
        if cumulative_count > max_words:
            return frequency_bucket > bucket
    return frequency_bucket > -1


def _broadcast_common_words(common_df: DataFrame) -> Broadcast:
    """Broadcast the common words in descending order of frequency.

    Index 0 holds the empty string, which splitting produces at the start or end of a text.
    """
    words = (
        common_df.toArrow().sort_by([("count", "descending")]).select(["word", "ids"])
    )
    empty_word = pa.table({"word": [""], "ids": [[]]}, words.schema)
    lookup_table = pa.concat_tables([empty_word, words]).combine_chunks()
    return common_df.sparkSession.sparkContext.broadcast(lookup_table)


def _lookup_words(
    texts: pa.Array, common_bc: Broadcast
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the flattened words, their indices in the common-word table, and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    word_indices = pc.index_in(word_lists.flatten(), common_bc.value["word"]).fill_null(
        _RARE_WORD_INDEX
    )
    return (
        word_lists.flatten(),
        word_indices.to_numpy(),
        lengths_to_offsets(value_lengths(word_lists)),
    )


def _find_rare_word_occurrences(texts_df: DataFrame, common_bc: Broadcast) -> DataFrame:
    """Return the row keys, position and word for each occurrence of a word not in the broadcast."""

    def extract_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], _LOOKUP_BYTES):
                words, word_indices, offsets = _lookup_words(
                    batch["text"][row_slice], common_bc
                )
                flat_positions = np.flatnonzero(word_indices == _RARE_WORD_INDEX)
                row_indices = np.searchsorted(offsets, flat_positions, side="right") - 1
                keys = {
                    name: batch[name][row_slice].take(row_indices) for name in _ROW_KEYS
                }
                position = (flat_positions - offsets[row_indices]).astype(np.int32)
                yield pa.record_batch(
                    {**keys, "position": position, "word": words.take(flat_positions)}
                )
        pa.default_memory_pool().release_unused()

    return texts_df.select(*_ROW_KEYS, "text").mapInArrow(
        extract_rare_words, "id_key int, text_key long, position int, word string"
    )


def _encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Varint-encode each segment: 7 bits per byte, with the high bit marking a value's start."""
    byte_widths = 1 + np.searchsorted(1 << 7 * np.arange(1, 5), values, side="right")
    shifts = (7 * positions(byte_widths)).astype(np.uint8)
    data = (np.repeat(values, byte_widths) >> shifts).astype(np.uint8) & 0x7F
    data[shifts == 0] |= 0x80
    segments = np.split(data, lengths_to_offsets(byte_widths)[offsets])[1:-1]
    return pa.array([segment.tobytes() for segment in segments], pa.binary())


def _decode_varints(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b"".join(packed.to_pylist()), np.uint8)
    starts = np.flatnonzero(data >= 0x80)
    shifts = 7 * positions(np.diff(starts, append=len(data)))
    values = np.add.reduceat((data & 0x7F) << shifts, starts)
    return values, np.searchsorted(starts, lengths_to_offsets(value_lengths(packed)))


def _join_rare_word_tokens(
    texts_df: DataFrame, rare_df: DataFrame, common_bc: Broadcast, total_words: int
) -> DataFrame:
    """Join the rare-word token ids to their documents and merge them with the common-word ids.

    Documents are shuffled as packed word indices (about two bytes per word), not as text or ids.
    """

    def pack_word_indices(texts: pa.Array) -> pa.Array:
        _, word_indices, offsets = _lookup_words(texts, common_bc)
        return _encode_varints(np.maximum(word_indices, 0), offsets)

    def splice_ids(packed_indices: pa.Array, rare_words: pa.Array) -> pa.Array:
        common_ids = common_bc.value["ids"]
        position, rare_ids = rare_words.flatten().flatten()
        id_lookup = pa.concat_arrays(
            [*common_ids.chunks, rare_ids.cast(common_ids.type)]
        )
        word_indices, offsets = _decode_varints(packed_indices)
        flat_positions = (
            offsets[parent_indices(value_lengths(rare_words))] + position.to_numpy()
        )
        word_indices[flat_positions] = np.arange(len(common_ids), len(id_lookup))
        ids = id_lookup.take(word_indices)
        return build_list_array(
            ids.flatten(), lengths_to_offsets(value_lengths(ids))[offsets]
        )

    packed_indices = sliced_udf(pack_word_indices, "binary", _LOOKUP_BYTES)("text")
    packed_df = texts_df.select("doc_id", *_ROW_KEYS, packed_indices.alias("numbers"))
    ids = sliced_udf(splice_ids, "array<int>", _SPLICE_BYTES)("numbers", "rare")
    num_partitions = total_words // _WORDS_PER_TASK + 1
    joined_df = packed_df.repartition(num_partitions, *_ROW_KEYS).join(
        rare_df.repartition(num_partitions, *_ROW_KEYS), _ROW_KEYS, "left"
    )
    return joined_df.select("doc_id", ids.alias("ids"))


def encode_texts(
    docs: DataFrame, tokenizer: Tokenizer, max_common_words: int = 1 << 19
) -> DataFrame:
    """Return (doc_id, ids) for each row, matching the tokenizer's encoding of the full ``text``.

    No special tokens are added, but any that appear in a text are recognised. Texts that are null
    or have no words get an empty list. Null ids and duplicate rows are encoded normally, other
    columns are ignored, and empty input gives an empty result. ``max_common_words`` limits the
    broadcast size and does not affect results.
    """
    join_keys = dict(zip(_ROW_KEYS, [F.hash("doc_id"), F.xxhash64("text")]))
    texts_df = docs.select("doc_id", "text").withColumns(join_keys)
    with Scratch() as scratch:
        words_df = scratch.write(build_word_table(docs, tokenizer))
        total_words = words_df.agg(F.sum("count")).first()[0] or 0
        is_common = _common_word_filter(words_df, max_common_words)
        common_bc = _broadcast_common_words(words_df.filter(is_common))

        rare_words_df = words_df.filter(~is_common).select("word", "ids")
        occurrences_df = scratch.write(
            _find_rare_word_occurrences(texts_df, common_bc)
            .join(rare_words_df, "word")
            .drop("word")
        )
        release_materialized(words_df)
        grouped_by_row = occurrences_df.repartition(*_ROW_KEYS).groupBy(*_ROW_KEYS)
        rare_df = materialize(
            grouped_by_row.agg(
                F.collect_list(F.struct("position", "ids")).alias("rare")
            )
        )
    return _join_rare_word_tokens(texts_df, rare_df, common_bc, total_words)


def decode_ids(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add a ``decoded`` column that matches the tokenizer's decoding of each row's ``ids``.

    The vocabulary has a fixed size, so it is broadcast and each task hash-joins its ids to it.
    The id lists are never exploded, so no regrouping is needed.

    Special tokens are kept, null and unknown ids are skipped, and a null list decodes to an empty
    string. All rows and columns are preserved; an existing ``decoded`` column is overwritten.
    """
    vocabulary = tokenizer.get_vocab()
    decoder = tokenizer.decoder
    vocabulary_bc = encoded_df.sparkSession.sparkContext.broadcast(
        pa.record_batch({"id": list(vocabulary.values()), "piece": list(vocabulary)})
    )

    def decode_batch(ids: pa.Array) -> pa.Array:
        vocab_indices = pc.index_in(
            ids.flatten().cast(pa.int64()), vocabulary_bc.value["id"]
        )
        offsets = lengths_to_offsets(
            vocab_indices.is_valid().to_numpy(zero_copy_only=False)
        )[lengths_to_offsets(value_lengths(ids))]
        tokens = build_list_array(
            vocabulary_bc.value["piece"].take(vocab_indices.drop_null()), offsets
        )
        if decoder is None:
            return pc.binary_join(tokens, " ")
        return pa.array(map(decoder.decode, tokens.to_pylist()), pa.string())

    return encoded_df.withColumn("decoded", sliced_udf(decode_batch, "string")("ids"))
