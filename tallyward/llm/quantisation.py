"""Learn binary codes for Hamming hash tables by iterative quantisation (Gong and Lazebnik, 2011)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyward.llm.arrays import flatten_lists, parent_indices, positions, value_lengths

SKETCH_BITS = 128

_BITS_PER_ROTATION = 64
_ROTATION_ITERATIONS = 25
_CALIBRATION_PAIRS = 2000
_RADIUS_MARGIN = 4

# Centring balances the bits but widens the angles between vectors near the centre. Capping the
# centre's norm at this value means they at most double, even if all vectors are near-duplicates.
_MAX_CENTRE_NORM = 0.5


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row without overflow. All-zero rows are left unchanged."""
    tiny = np.finfo(np.float64).tiny
    scaled = matrix / np.maximum(np.abs(matrix).max(axis=1, keepdims=True), tiny)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), tiny)


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert an Arrow list array to a float64 matrix with ``dimension`` columns.

    Shorter lists are zero-padded. Longer lists wrap around, and overlapping values are summed.
    """
    lengths = value_lengths(vectors)
    flat_indices = parent_indices(lengths) * dimension + positions(lengths) % dimension
    sums = np.bincount(flat_indices, flatten_lists(vectors), len(vectors) * dimension)
    return sums.astype(np.float64).reshape(-1, dimension)


@dataclass(frozen=True)
class Quantiser:
    """Encodes a vector as a binary sketch plus one key of ``key_bits`` bits per hash table.

    Two vectors are a candidate pair if they share a key in any table and the Hamming distance
    between their sketches is at most ``radius``.
    """

    centre: np.ndarray
    projection: np.ndarray
    key_bits: int
    radius: int

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sketches and hash table keys as integer matrices with one row per vector."""
        bits = (unit_vectors - self.centre) @ self.projection > 0
        n_tables = (bits.shape[1] - SKETCH_BITS) // self.key_bits
        substrings = bits[:, SKETCH_BITS:].reshape(
            len(unit_vectors), n_tables, self.key_bits
        )
        sketches = np.packbits(bits[:, :SKETCH_BITS], axis=1).view(np.int64)
        return sketches, substrings @ (1 << np.arange(self.key_bits))


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn a rotation that aligns centred points with the vertices of the binary hypercube."""
    rotation, _ = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2))
    rotation = rotation.astype(np.float32)
    points = points.astype(np.float32)
    for _ in range(_ROTATION_ITERATIONS):
        codes = np.copysign(np.float32(1), points @ rotation)
        u, _, vt = np.linalg.svd(points.T @ codes + 1e-3 * rotation)
        rotation = u @ vt
    return rotation


def _generate_projections(
    centred: np.ndarray, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield one projection vector per bit, rotating the principal axes with random restarts."""
    axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -_BITS_PER_ROTATION:]
    while True:
        yield from (axes @ learn_rotation(centred @ axes, rng)).T


def _perturb_to_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Randomly rotate each unit vector to the given cosine similarity with the original."""
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def fit_quantiser(
    unit_vectors: np.ndarray,
    threshold: float,
    key_bits: int,
    recall: float,
    seed: int = 0,
) -> Quantiser:
    """Fit a quantiser on a sample of unit vectors, with enough hash tables to reach ``recall``.

    A fifth of the sample is held out for calibration. Each held-out vector is paired with synthetic
    neighbours exactly at the cosine threshold, which is the hardest case, and tables are added
    until the target recall is reached on those pairs.
    """
    rng = np.random.default_rng(seed)
    mean = unit_vectors.mean(axis=0)
    centre = mean * _MAX_CENTRE_NORM / max(np.linalg.norm(mean), _MAX_CENTRE_NORM)
    n_holdout = math.ceil(len(unit_vectors) / 5)
    directions = _generate_projections(unit_vectors[n_holdout:] - centre, rng)
    anchors = unit_vectors[np.arange(_CALIBRATION_PAIRS) % n_holdout]
    pairs = (anchors - centre, _perturb_to_cosine(anchors, threshold, rng) - centre)

    def take_projections(count: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the next projection columns and each pair's Hamming distance over them."""
        columns = np.stack([next(directions) for _ in range(count)], axis=1)
        return columns, ((pairs[0] @ columns > 0) != (pairs[1] @ columns > 0)).sum(
            axis=1
        )

    sketch_projection, sketch_distances = take_projections(SKETCH_BITS)
    projections = [sketch_projection]
    has_collision = np.zeros(_CALIBRATION_PAIRS, bool)
    while has_collision.mean() < recall:
        key_projection, key_distances = take_projections(key_bits)
        projections.append(key_projection)
        has_collision |= key_distances == 0
    return Quantiser(
        centre,
        np.hstack(projections),
        key_bits,
        int(sketch_distances.max()) + _RADIUS_MARGIN,
    )
