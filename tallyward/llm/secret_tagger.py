"""BIO (begin, inside, outside) sequence tagging for secret detection.

A token is a run of letters and digits, or any other single non-whitespace character, so most
secrets span several tokens. A *chunk* is a whitespace-delimited sequence of tokens. Features cover
token and chunk shape, neighbouring words and punctuation, and the file type.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyward.llm.arrays import parent_indices
from tallyward.llm.crf import BEGIN, INSIDE, OUTSIDE, LinearChainCRF, fit_crf
from tallyward.llm.words import TextBatch, hash_bytes

# A training example: a text and the (start, end) code point offsets of its secrets.
Example = tuple[str, Sequence[tuple[int, int]]]

_LOWER, _UPPER, _DIGIT, _NOT_HEX, _NOT_ASCII, _MARK = (1 << bit for bit in range(6))
_LENGTH_BINS = np.digitize(np.arange(41), [2, 4, 8, 12, 20, 32, 40]).astype(np.int32)
_CLASS_TRANSITION_BINS = np.digitize(np.arange(9), [1, 3, 8]).astype(np.int32)
_NUM_SIZE_BINS = 8 * 4
_NUM_TOKEN_TYPES = 128 + _MARK
_NUM_FILE_TYPES = 8
_MIN_WORD_COUNT = 5


def _build_byte_classes() -> np.ndarray:
    classes = np.full(256, _MARK, np.uint8)
    classes[128:] = _NOT_ASCII
    for chars, flags in (
        (string.whitespace, 0),
        (string.digits, _DIGIT),
        (string.ascii_lowercase, _LOWER | _NOT_HEX),
        (string.ascii_uppercase, _UPPER | _NOT_HEX),
        ("abcdef", _LOWER),
        ("ABCDEF", _UPPER),
    ):
        classes[list(chars.encode())] = flags
    return classes


_BYTE_CLASSES = _build_byte_classes()


def _size_bin(lengths: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a combined bin index for the length and the number of case/digit transitions."""
    return _LENGTH_BINS.take(lengths, mode="clip") * 4 + _CLASS_TRANSITION_BINS.take(
        transitions, mode="clip"
    )


class TokenBatch(TextBatch):
    """Flattened tokens of a batch of texts. ``starts`` and ``ends`` are offsets into ``data``."""

    def __init__(self, column: pa.Array) -> None:
        super().__init__(column)
        self._classes = _BYTE_CLASSES.take(self.data)
        in_token = self._classes > 0
        in_word = in_token & (self._classes != _MARK)
        self._continues = np.zeros(len(self.data) + 1, bool)
        self._continues[1:-1] = in_word[1:] & in_word[:-1]
        self.starts = np.flatnonzero(in_token & ~self._continues[:-1])
        self.ends = np.flatnonzero(in_token & ~self._continues[1:]) + 1
        self.counts = np.diff(np.searchsorted(self.starts, self.text_bounds))
        self.rows = parent_indices(self.counts)
        self.is_first = np.diff(self.rows, prepend=-1) > 0
        lowercased = self.data | (self._classes & _UPPER) * (0x20 // _UPPER)
        self.word_hashes = hash_bytes(lowercased, self.starts, self.ends)

    def code_points(self, rows: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within the given texts."""
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.text_bounds[rows]
        num_skipped = np.searchsorted(
            continuation_offsets, byte_offsets
        ) - np.searchsorted(continuation_offsets, text_starts)
        return byte_offsets - text_starts - num_skipped

    def _before(self, values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[self.is_first] = 0
        return shifted

    def _after(self, values: np.ndarray) -> np.ndarray:
        return np.roll(np.where(self.is_first, 0, values), -1)

    def _file_kinds(self) -> np.ndarray:
        """Return a 3-bit file type per text: many assignments, many digits, short lines."""
        byte_counts = self.count_bytes(
            signs=b"=:", digits=string.digits.encode(), breaks=b"\n"
        )
        text_sizes = np.diff(self.text_bounds)
        max_spacing = {"signs": 100, "digits": 10, "breaks": 60}
        flags = [
            byte_counts[name] * spacing > text_sizes
            for name, spacing in max_spacing.items()
        ]
        return sum(flag.astype(np.int32) << bit for bit, flag in enumerate(flags))

    def features(self, vocabulary: np.ndarray) -> dict[str, tuple[np.ndarray, int]]:
        """Return the per-token category ids and the cardinality of each feature template."""
        classes = np.bitwise_or.reduceat(self._classes, self.starts).astype(np.int32)
        case_flags = self._classes & (_UPPER | _DIGIT)
        is_transition = self._continues[:-1] & (case_flags != np.roll(case_flags, 1))
        transitions = np.add.reduceat(is_transition, self.starts, dtype=np.int32)
        size_bin = _size_bin(self.ends - self.starts, transitions)
        is_word = classes != _MARK
        token_type = np.where(is_word, 128 + classes, self.data[self.starts])
        shape = token_type * _NUM_SIZE_BINS + size_bin
        prev_type = self._before(token_type)

        vocab_index = pc.index_in(
            pa.array(self.word_hashes), pa.array(vocabulary)
        ).fill_null(-1)
        word_id = (vocab_index.to_numpy() + 2) * is_word
        num_word_ids = len(vocabulary) + 2
        last_word_index = np.maximum.accumulate(
            np.arange(len(word_id)) * (is_word | self.is_first)
        )
        prev_word_id = self._before(word_id[last_word_index])

        is_adjacent = self._classes[self.starts - 1] > 0
        gap_type = 2 * is_adjacent.astype(np.int32) + (
            ~is_adjacent & (self.data[self.starts - 1] != 0x0A)
        )
        chunk_starts = np.flatnonzero(~is_adjacent)
        chunk_id = np.cumsum(~is_adjacent) - 1
        chunk_shape = np.bitwise_or.reduceat(
            classes, chunk_starts
        ) * _NUM_SIZE_BINS + _size_bin(
            np.add.reduceat(self.ends - self.starts, chunk_starts),
            np.add.reduceat(transitions, chunk_starts),
        )
        return {
            "size": (size_bin, _NUM_SIZE_BINS),
            "shape": (shape, _NUM_TOKEN_TYPES * _NUM_SIZE_BINS),
            "shape_before": (
                self._before(shape) * 2 + is_adjacent,
                2 * _NUM_TOKEN_TYPES * _NUM_SIZE_BINS,
            ),
            "shape_after": (
                self._after(shape * 2 + is_adjacent),
                2 * _NUM_TOKEN_TYPES * _NUM_SIZE_BINS,
            ),
            "kinds_before": (
                self._before(prev_type) * _NUM_TOKEN_TYPES + prev_type,
                _NUM_TOKEN_TYPES**2,
            ),
            "spacing": (
                token_type * 9 + gap_type * 3 + self._after(gap_type),
                _NUM_TOKEN_TYPES * 9,
            ),
            "word": (word_id, num_word_ids),
            "word_before": (prev_word_id * 2 + is_word, 2 * num_word_ids),
            "second_word_before": (
                self._before(prev_word_id[last_word_index]) * 2 + is_word,
                2 * num_word_ids,
            ),
            "word_after": (self._after(word_id), num_word_ids),
            "chunk_shape": (chunk_shape[chunk_id], 2 * _MARK * _NUM_SIZE_BINS),
            "chunk_opening": (word_id[chunk_starts][chunk_id], num_word_ids),
            "word_before_chunk": (prev_word_id[chunk_starts][chunk_id], num_word_ids),
            "file_kind": (
                self._file_kinds()[self.rows] * _NUM_SIZE_BINS + size_bin,
                _NUM_FILE_TYPES * _NUM_SIZE_BINS,
            ),
        }


@dataclass(frozen=True)
class SecretTagger:
    """A fitted conditional random field (CRF) and its vocabulary of word hashes."""

    vocabulary: np.ndarray
    model: LinearChainCRF

    def spans(self, texts: pa.Array) -> list[tuple[int, int, int]]:
        """Return (row, start, end) for each detected secret, with offsets in code points."""
        tokens = TokenBatch(texts)
        templates = [
            categories for categories, _ in tokens.features(self.vocabulary).values()
        ]
        tags = self.model.tag(templates, tokens.is_first)
        is_secret = tags != OUTSIDE
        continues_span = (tags == INSIDE) & np.roll(is_secret, 1) & ~tokens.is_first
        is_span_start = is_secret & ~continues_span
        is_span_end = is_secret & ~np.roll(continues_span, -1)
        rows = tokens.rows[is_span_start]
        byte_offsets = np.stack(
            [tokens.starts[is_span_start], tokens.ends[is_span_end]]
        )
        starts, ends = tokens.code_points(rows, byte_offsets)
        return list(zip(rows.tolist(), starts.tolist(), ends.tolist()))


def fit_tagger(examples: Sequence[Example]) -> SecretTagger:
    """Train a tagger on labelled texts. Any token overlapping a labelled span is part of it."""
    tokens = TokenBatch(pa.array([text for text, _ in examples], pa.string()))
    starts, ends = tokens.code_points(
        tokens.rows, np.stack([tokens.starts, tokens.ends])
    )
    tags = np.full(len(starts), OUTSIDE)
    for row, (_, spans) in enumerate(examples):
        low, high = np.searchsorted(tokens.rows, [row, row + 1])
        for start, end in spans:
            span_indices = low + np.flatnonzero(
                (starts[low:high] < end) & (ends[low:high] > start)
            )
            tags[span_indices], tags[span_indices[:1]] = INSIDE, BEGIN

    hashes, counts = np.unique(tokens.word_hashes, return_counts=True)
    vocabulary = hashes[counts >= _MIN_WORD_COUNT]
    templates, template_sizes = zip(*tokens.features(vocabulary).values())
    return SecretTagger(
        vocabulary, fit_crf(templates, template_sizes, tags, tokens.counts)
    )
