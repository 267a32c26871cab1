"""Near-duplicate detection for embeddings, using learnt binary codes and multi-index hashing.

Vectors are encoded by iterative quantisation (ITQ), and each substring of a code is the key for one
hash table. The tables are built by a Spark aggregation over the codes only. Vectors that share a
bucket with a neighbour within the Hamming radius are routed to tiles and reranked by exact cosine.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.llm.arrays import (
    flatten_lists,
    build_list_array,
    value_lengths,
    sliced_udf,
)
from tallyward.llm.frames import bounded_sample
from tallyward.llm.quantisation import (
    SKETCH_BITS,
    Quantiser,
    as_matrix,
    fit_quantiser,
    normalize_rows,
)
from tallyward.llm.tiles import Tile, deduplicate_nodes, find_links, assign_components
from tallyward.operators.joins import HotKeys
from tallyward.sources.storage import Scratch, materialize, release_materialized

# Buckets above this size are not collected into one row. All their members are routed to tiles.
LARGE_BUCKET_THRESHOLD = 64

_MIN_KEY_BITS = 12
_PROBE_BATCH_SIZE = 256


def _valid_vector_or_null(vector: Column) -> Column:
    """Return the vector if it is finite and non-zero, otherwise null."""
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return F.when(is_finite & F.exists(vector, lambda value: value != 0), vector)


def _fit_quantiser_on_sample(
    vectors_df: DataFrame, threshold: float, recall: float, sample_rows: int
) -> Quantiser:
    """Fit on sampled vectors of the most common dimension, with about one key value per input row."""
    row_count = vectors_df.count()
    sample = bounded_sample(vectors_df.dropna(), row_count, sample_rows).toArrow()[
        "vector"
    ]
    lengths = value_lengths(sample)
    dimension = int(np.bincount(lengths, minlength=1).argmax())
    training_vectors = sample.filter(pa.array(lengths == dimension))
    unit_vectors = (
        normalize_rows(as_matrix(training_vectors, dimension))
        if dimension
        else np.ones((1, 1))
    )
    return fit_quantiser(
        unit_vectors, threshold, max(_MIN_KEY_BITS, row_count.bit_length()), recall
    )


def _quantise_vector(vector: Column, quantiser: Quantiser) -> Column:
    def quantise(vectors: pa.Array) -> pa.Array:
        code_parts = quantiser.encode(
            normalize_rows(as_matrix(vectors, len(quantiser.centre)))
        )
        list_arrays = [
            build_list_array(p.ravel(), np.arange(len(p) + 1) * p.shape[1])
            for p in code_parts
        ]
        return pa.StructArray.from_arrays(list_arrays, ["sketch", "keys"])

    return sliced_udf(quantise, "sketch array<long>, keys array<long>")(vector)


def _build_bucket_postings(
    encoded_df: DataFrame, radius: int, scratch: Scratch
) -> DataFrame:
    """Return (node, token) for each bucket where a node may have a neighbour within the radius."""
    entries_df = encoded_df.select(
        "node", "length", "sketch", F.posexplode("keys")
    ).select(F.xxhash64("length", "pos", "col").alias("token"), "node", "sketch")
    large_buckets_df = scratch.write(
        entries_df.groupBy("token")
        .count()
        .filter(F.col("count") > LARGE_BUCKET_THRESHOLD)
        .select("token")
    )
    hot_keys = HotKeys(entries_df, "token")

    def are_neighbours(a: Column, b: Column) -> Column:
        word_indices = range(SKETCH_BITS // 64)
        distance = sum(
            F.bit_count(a["sketch"][i].bitwiseXOR(b["sketch"][i])) for i in word_indices
        )
        return (a["node"] != b["node"]) & (distance <= radius)

    candidates = F.filter(
        "mates", lambda a: F.exists("mates", lambda b: are_neighbours(a, b))
    )
    return (
        hot_keys.join(entries_df, large_buckets_df, "left_anti")
        .groupBy("token")
        .agg(F.collect_list(F.struct("node", "sketch")).alias("mates"))
        .select(F.explode(candidates["node"]).alias("node"), "token")
        .union(
            hot_keys.join(entries_df, large_buckets_df, "left_semi").select(
                "node", "token"
            )
        )
    )


def _rerank(
    tile: Tile, radius: int, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash tables' candidate pairs whose exact cosine similarity reaches the threshold."""
    sketches, keys = (
        flatten_lists(tile.rows[name]).reshape(len(tile.rows), -1)
        for name in ("sketch", "keys")
    )
    # View as unsigned because NumPy counts the bits of a number's absolute value.
    sketch_words = sketches.view(np.uint64).T
    lengths = value_lengths(tile.rows["vector"])
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        vectors = as_matrix(tile.rows["vector"].take(rows), length)
        # Scaling by a power of two avoids overflow and leaves the cosine exactly unchanged.
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        norms = np.linalg.norm(vectors, axis=1)
        indexed_rows = rows[rows < tile.residents]
        query_positions = np.flatnonzero(np.isin(rows, tile.askers))
        for start in range(0, len(query_positions), _PROBE_BATCH_SIZE):
            batch = query_positions[start : start + _PROBE_BATCH_SIZE]
            query_rows = rows[batch]
            is_candidate = np.zeros((len(query_rows), len(indexed_rows)), bool)
            for table_keys in keys.T:
                is_candidate |= table_keys[query_rows, None] == table_keys[indexed_rows]
            distances = sum(
                np.bitwise_count(w[query_rows, None] ^ w[indexed_rows])
                for w in sketch_words
            )
            is_candidate &= (distances <= radius) & (indexed_rows < query_rows[:, None])
            dot_products = vectors[batch] @ vectors[: len(indexed_rows)].T
            cosines = dot_products / np.outer(norms[batch], norms[: len(indexed_rows)])
            left, right = np.nonzero(is_candidate & (cosines >= threshold))
            yield query_rows[left], indexed_rows[right]


def find_near_duplicate_vectors(
    embeddings_df: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.99,
    sample_rows: int = 10_000,
    tile_vectors: int = 1024,
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for each (vec_id, embedding) row.

    Pairs below the cosine threshold are never linked. Pairs exactly at it are found with a
    probability of about ``recall``, closer pairs more often, and identical vectors always. The
    quantiser is trained on at most ``sample_rows`` vectors, but every row is indexed. ``n_links``
    counts the other directly linked rows, including duplicate vectors and duplicate rows.
    ``component_id`` is the smallest id in the connected component, and that row is ``kept``.

    A vector that is null, empty or zero, or has a null or non-finite element, has no links.
    Vectors of different lengths are never linked. A row with a null id is linked normally but is
    not kept. Other columns are ignored, and empty input produces an empty result.
    """
    if not (0.5 <= threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "The threshold must lie from 0.5 to 1, and the recall between 0 and 1"
        )
    vectors_df = embeddings_df.select(
        F.col("vec_id").cast("long").alias("id"),
        _valid_vector_or_null(F.col("embedding")).alias("vector"),
    )
    quantiser = _fit_quantiser_on_sample(
        vectors_df.select("vector"), threshold, recall, sample_rows
    )
    vector = F.col("vector")
    digest = F.format_string(
        "%016x%016x", F.xxhash64(vector), F.xxhash64(F.size(vector), vector)
    )
    encoded_df = vectors_df.withColumn(
        "code", _quantise_vector(vector, quantiser)
    ).select(
        "id",
        "vector",
        "code.*",
        F.size(vector).alias("length"),
        F.when(vector.isNotNull(), digest).alias("digest"),
        F.monotonically_increasing_id().alias("node"),
    )
    with Scratch() as scratch:
        staged_df = scratch.write(encoded_df)
        nodes_df = scratch.write(deduplicate_nodes(staged_df))
        encoded_nodes_df = staged_df.drop("id", "digest").join(nodes_df, "node")
        candidates_df = _build_bucket_postings(
            encoded_nodes_df, quantiser.radius, scratch
        )
        postings_df = scratch.write(candidates_df.withColumn("weight", F.lit(1)))
        search_fn = partial(_rerank, radius=quantiser.radius, threshold=threshold)
        links_df = find_links(encoded_nodes_df, postings_df, search_fn, tile_vectors)
        is_canonical = F.coalesce(F.col("id") == F.col("component_id"), F.lit(False))
        members_df = staged_df.select("id", "digest", F.lit(True).alias("is_mutual"))
        clusters_df = materialize(
            assign_components(members_df, nodes_df, links_df).select(
                F.col("id").alias("vec_id"),
                "n_links",
                "component_id",
                is_canonical.alias("kept"),
            )
        )
    release_materialized(links_df)
    return clusters_df
