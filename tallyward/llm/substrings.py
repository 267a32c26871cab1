"""Exact substring deduplication across documents, using difference-cover anchors.

A difference cover modulo a period is a set of residues such that any two positions can be shifted
into the set by a common offset smaller than the period. Two copies of a long passage therefore
share a shorter *anchor* that starts at a cover position in both, regardless of their alignment.

1. Hash anchors at cover positions only (a fifth of all positions), and join those that occur in
   multiple documents back to those documents.
2. Extend each shared anchor in both directions to the full-length windows that contain it. Windows
   are compared by fingerprint rather than pairwise, so the work stays linear when millions of
   documents share a passage.
3. Remove from each document the words of any window that also occurs in one with a smaller id.

Both comparisons use a map-side combine to avoid skew: each input slice shuffles one occurrence of
each key by key and the rest by document, so even a very common passage cannot overload one task.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.llm.arrays import (
    pack_records_by_key,
    range_coverage_mask,
    flatten_lists,
    coalesce_batches,
    parent_indices,
    run_offsets,
    value_lengths,
    sliced_udf,
    iter_slices,
)
from tallyward.llm.frames import estimate_bucket_count, unique_column_name
from tallyward.llm.words import WordBatch, hash_to_bucket, splitmix64
from tallyward.sources.storage import materialize, materialized

# Perfect difference sets (the sparsest possible covers), keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

COUNT_COLUMNS = ("n_words", "n_removed")

_SLICE_BYTES = 4 << 20
_GATHERED_BYTES = 32 << 20


class _HashedNgrams(NamedTuple):
    """Hashed word n-grams: their row indices, keys and the routing hashes used for bucketing.

    The bucket is independent of the key and the bucket count scales with the input size, so the
    collision probability does not grow with the corpus.
    """

    rows: np.ndarray
    keys: np.ndarray
    routes: np.ndarray


def _is_key_in_row_list(
    rows: np.ndarray, keys: np.ndarray, key_lists: pa.Array
) -> np.ndarray:
    """Return a mask of the keys that appear in their row's key list."""
    listed_hashes = splitmix64(
        parent_indices(value_lengths(key_lists))
    ) + flatten_lists(key_lists).astype(np.uint64)
    probe_hashes = pa.array(splitmix64(rows) + keys.astype(np.uint64))
    return pc.is_in(probe_hashes, pa.array(listed_hashes)).to_numpy(
        zero_copy_only=False
    )


@dataclass(frozen=True)
class _PassageMatcher:
    """Per-slice operations for matching and removing passages of at least ``window`` words."""

    window: int

    @property
    def period(self) -> int:
        """The largest cover period whose anchors span at least a third of the window."""
        return max(
            size
            for size in DIFFERENCE_COVERS
            if size == 1 or 3 * size <= 2 * self.window
        )

    def _anchors(self, words: WordBatch) -> tuple[np.ndarray, _HashedNgrams]:
        anchor_length = self.window - self.period + 1
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        anchor_starts = np.flatnonzero(
            in_cover[words.positions % self.period] & (words.remaining >= anchor_length)
        )
        hashes = words.hash_windows(anchor_starts, anchor_length)
        # 32-bit keys are enough: a collision only causes an extension that finds no match.
        return anchor_starts, _HashedNgrams(
            words.rows[anchor_starts], hashes.astype(np.int32), hashes
        )

    def anchors(self, docs: pa.RecordBatch) -> _HashedNgrams:
        """Return the hashed anchors of each document."""
        return self._anchors(WordBatch(docs["text"]))[1]

    def extensions(self, docs: pa.RecordBatch) -> _HashedNgrams:
        """Return the hashed windows that contain an anchor listed in their document's ``keys``."""
        words = WordBatch(docs["text"])
        anchor_starts, anchors = self._anchors(words)
        shared_starts = anchor_starts[
            _is_key_in_row_list(anchors.rows, anchors.keys, docs["keys"])
        ]
        lookback = np.minimum(words.positions[shared_starts], self.period - 1)
        is_candidate = range_coverage_mask(
            len(words), shared_starts - lookback, shared_starts + 1
        )
        window_starts = np.flatnonzero(is_candidate & (words.remaining >= self.window))
        keys, routing_hashes = (
            words.hash_windows(window_starts, self.window, variant)
            for variant in (0, 1)
        )
        return _HashedNgrams(
            words.rows[window_starts], keys.view(np.int64), routing_hashes
        )

    def cut(self, texts: pa.Array, duplicate_keys: pa.Array) -> pa.Array:
        """Remove the listed windows and return each text with its total and removed word counts."""
        words = WordBatch(texts)
        has_duplicates = (value_lengths(duplicate_keys) > 0)[words.rows]
        window_starts = np.flatnonzero(
            has_duplicates & (words.remaining >= self.window)
        )
        keys = words.hash_windows(window_starts, self.window)
        window_starts = window_starts[
            _is_key_in_row_list(words.rows[window_starts], keys, duplicate_keys)
        ]
        is_removed = range_coverage_mask(
            len(words), window_starts, window_starts + self.window
        )
        is_null = texts.is_null().to_numpy(zero_copy_only=False)
        cleaned_texts = pa.array(
            _remove_words(words, is_removed), pa.binary(), mask=is_null
        ).view(pa.string())
        n_removed = np.bincount(words.rows[is_removed], minlength=len(texts))
        return pa.StructArray.from_arrays(
            [cleaned_texts, words.counts, n_removed], ["text", *COUNT_COLUMNS]
        )


def _remove_words(words: WordBatch, is_removed: np.ndarray) -> list[bytes]:
    """Return each text with the flagged words and their trailing whitespace removed."""
    offsets = run_offsets(2 * words.rows + is_removed)
    run_starts = offsets[:-1][is_removed[offsets[:-1]]]
    run_ends = offsets[1:][is_removed[offsets[:-1]]]
    rows = words.rows[run_starts]
    byte_starts = words.starts[run_starts] - words.text_bounds[rows]
    byte_ends = (
        np.append(words.starts, len(words.data))[run_ends] - words.text_bounds[rows]
    )

    texts = list(words.texts)
    for row, spans in groupby(
        zip(rows.tolist(), byte_starts.tolist(), byte_ends.tolist()),
        lambda span: span[0],
    ):
        bounds = [0, *(offset for span in spans for offset in span[1:]), None]
        texts[row] = b"".join(
            texts[row][start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
    return texts


class _Claims(NamedTuple):
    """(key, document) occurrences, each flagged if its key is already known to be shared."""

    keys: np.ndarray
    docs: np.ndarray
    shared: np.ndarray

    def take(self, selector: np.ndarray) -> "_Claims":
        return _Claims(*(column[selector] for column in self))

    def plus(self, other: "_Claims") -> "_Claims":
        return _Claims(*map(np.concatenate, zip(self, other)))


@dataclass(frozen=True)
class _SharedKeyFinder:
    """Finds the keys that each document shares with a document that has a smaller id.

    With ``tells_smallest``, a shared key is also reported for the smallest id that contains it.
    """

    find: Callable[[pa.RecordBatch], _HashedNgrams]
    key_type: str
    buckets: int
    tells_smallest: bool

    def _play(self, occurrences: _Claims) -> tuple[_Claims, _Claims]:
        """Split occurrences into one per key for its smallest doc id and one per other document."""
        occurrences = occurrences.take(np.argsort(occurrences.keys))
        offsets = run_offsets(occurrences.keys)
        min_doc_ids = np.minimum.reduceat(occurrences.docs, offsets[:-1])
        is_duplicate = occurrences.docs != np.repeat(min_doc_ids, np.diff(offsets))
        shared_flags = np.where(is_duplicate, self.tells_smallest, occurrences.shared)
        is_shared = np.logical_or.reduceat(shared_flags, offsets[:-1])
        canonical = _Claims(occurrences.keys[offsets[:-1]], min_doc_ids, is_shared)
        duplicates = occurrences._replace(shared=is_duplicate).take(is_duplicate)
        pair_hashes = splitmix64(duplicates.keys) + duplicates.docs.astype(np.uint64)
        return canonical, duplicates.take(np.unique(pair_hashes, return_index=True)[1])

    def _home(self, docs: np.ndarray) -> np.ndarray:
        return hash_to_bucket(splitmix64(docs), self.buckets)

    def play_in_slices(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Combine map-side: bucket canonical occurrences by key, known duplicates by document."""
        for batch in batches:
            for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
                ngrams = self.find(batch[row_slice])
                doc_ids = batch["doc_id"][row_slice].to_numpy()[ngrams.rows]
                buckets = hash_to_bucket(ngrams.routes, self.buckets)
                # A slice is not bucketed yet, so include the routing hash in the fingerprint.
                fingerprints = ngrams.routes + ngrams.keys.astype(np.uint64)
                _, first_indices, group_ids = np.unique(
                    fingerprints, return_index=True, return_inverse=True
                )
                canonical, duplicates = self._play(
                    _Claims(group_ids, doc_ids, np.zeros(len(doc_ids), bool))
                )
                occurrences = canonical.plus(duplicates)
                yield pack_records_by_key(
                    "bucket",
                    np.concatenate(
                        [buckets[first_indices], self._home(duplicates.docs)]
                    ),
                    **occurrences._replace(
                        keys=ngrams.keys[first_indices[occurrences.keys]]
                    )._asdict(),
                )

    def play_in_bucket(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Reduce a bucket, retaining one occurrence per key, and emit shared keys by document."""
        canonical = None
        for table in coalesce_batches(batches, _GATHERED_BYTES):
            occurrences = _Claims(
                *(flatten_lists(table[name]) for name in _Claims._fields)
            )
            canonical, duplicates = self._play(
                canonical.plus(occurrences) if canonical else occurrences
            )
            yield self._sent_home(duplicates)
        yield self._sent_home(canonical.take(canonical.shared))

    def _sent_home(self, occurrences: _Claims) -> pa.RecordBatch:
        return pack_records_by_key(
            "bucket",
            self._home(occurrences.docs),
            keys=occurrences.keys,
            docs=occurrences.docs,
        )

    def shared_keys(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, keys) for each document with at least one shared key."""

        def collect_keys_by_document(occurrences: pa.Table) -> pa.Table:
            return pa.table(
                pack_records_by_key(
                    "doc_id",
                    flatten_lists(occurrences["docs"]),
                    keys=flatten_lists(occurrences["keys"]),
                )
            )

        def reduce_bucket(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return self.play_in_bucket(batches)

        keys_field = f"keys array<{self.key_type}>"
        bucket_schema = f"bucket int, {keys_field}, docs array<long>"
        return (
            docs.mapInArrow(
                self.play_in_slices, f"{bucket_schema}, shared array<boolean>"
            )
            .groupBy("bucket")
            .applyInArrow(reduce_bucket, bucket_schema)
            .groupBy("bucket")
            .applyInArrow(collect_keys_by_document, f"doc_id long, {keys_field}")
        )


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, bucket_bytes: int = 8 << 20
) -> DataFrame:
    """Remove from each ``text`` the runs of ``window`` words also found in a smaller ``doc_id``.

    Returns every row with ``text`` updated, plus ``n_words`` (counted before removal) and
    ``n_removed``. Existing columns with those two names are overwritten and all others pass
    through. Windows are matched against the original input, and repeats within a single document
    are kept. The remaining text keeps its original whitespace, so texts without duplicates are
    unchanged and null texts stay null. Rows with the same id are not deduplicated against each
    other, and rows with a null id are excluded from matching. Empty input gives an empty result.

    ``bucket_bytes`` is the amount of input text per shuffle bucket. It does not affect results.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    matcher = _PassageMatcher(window)
    texts = docs.select(F.col("doc_id").cast("long"), "text").dropna()
    num_buckets = estimate_bucket_count(texts, bucket_bytes)
    anchor_finder = _SharedKeyFinder(
        matcher.anchors, "int", num_buckets, tells_smallest=True
    )
    window_finder = _SharedKeyFinder(
        matcher.extensions, "long", num_buckets, tells_smallest=False
    )
    with materialized(anchor_finder.shared_keys(texts)) as shared_anchors:
        duplicate_windows = materialize(
            window_finder.shared_keys(texts.join(shared_anchors, "doc_id"))
        )

    id_col, keys_col, result_col = (
        unique_column_name(docs, name) for name in ("owner", "keys", "result")
    )
    # Mark the UDF nondeterministic so a downstream filter on the counts does not evaluate it twice.
    remove_udf = sliced_udf(
        matcher.cut, "text string, n_words long, n_removed long"
    ).asNondeterministic()
    return (
        docs.join(
            duplicate_windows.toDF(id_col, keys_col),
            F.col("doc_id") == F.col(id_col),
            "left",
        )
        .withColumn(result_col, remove_udf("text", keys_col))
        .withColumns(
            {name: F.col(result_col)[name] for name in ("text", *COUNT_COLUMNS)}
        )
        .drop(id_col, keys_col, result_col)
    )
