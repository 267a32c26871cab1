"""An exact Jaccard similarity self-join on word shingles, using T-occurrence search.

A document with n shingles can only match one that shares at least T = ceil(threshold * n) of them,
so any match must contain one of its n - T + 1 rarest shingles (the prefix, as in prefix filtering).

1. Documents are hash-partitioned into blocks. Each block counts its own shingles and obtains their
   corpus-wide document frequencies in one exchange.
2. Documents whose prefix shingles are all unique are pruned. Remaining documents that have the same
   size and differ only in unique shingles are equally similar to any other, so they collapse into
   one node. This includes exact duplicates and templated pages that differ by a serial number.
3. Nodes are routed to tiles by their prefix shingles. Within a tile, DivideSkip searches an
   inverted index for the documents that reach the required overlap.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.llm.arrays import (
    pack_records_by_key,
    flatten_lists,
    build_list_array,
    lengths_to_offsets,
    positions,
    value_lengths,
    sorted_distinct,
)
from tallyward.llm.divide_skip import InvertedIndex
from tallyward.llm.frames import estimate_bucket_count, unique_column_name
from tallyward.llm.tiles import Tile, deduplicate_nodes, find_links, assign_components
from tallyward.llm.words import WordBatch, hash_to_bucket, splitmix64
from tallyward.sources.storage import Scratch, materialize, release_materialized

_SHINGLE_SET_SCHEMA = (
    "id long, node long, text_hash long, digest string, is_mutual boolean, "
    "n_shingles long, rarest array<long>, shingles array<long>"
)
_SLOT_MASK = (1 << 32) - 1

# Fixed overhead of one document query, expressed as an equivalent number of shingles.
_QUERY_WEIGHT = 512


@dataclass(frozen=True)
class _ShingleJoin:
    """The steps of the similarity join that run on executors."""

    width: int
    threshold: Fraction
    groups: int

    def _required(self, n_shingles):
        """Return the minimum overlap between a set of this size and any similar set."""
        return -(-n_shingles * self.threshold.numerator // self.threshold.denominator)

    def _shingles(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a block's sorted distinct shingles and each row's set as (row, slot) pairs."""
        words = WordBatch(pc.ascii_lower(block["text"]))
        window_starts = np.flatnonzero(
            (words.remaining >= self.width) | (words.positions == 0)
        )
        hashes = words.hash_windows(
            window_starts, np.minimum(words.remaining[window_starts], self.width)
        )
        distinct_hashes, slots = np.unique(hashes, return_inverse=True)
        pairs = sorted_distinct(words.rows[window_starts] << 32 | slots)
        return distinct_hashes, pairs >> 32, pairs & _SLOT_MASK

    def count_in_block(self, block: pa.Table) -> pa.Table:
        """Count a block's documents per shingle. Key collisions only overestimate frequencies."""
        distinct_hashes, _, slots = self._shingles(block)
        counts = np.bincount(slots, minlength=len(distinct_hashes)).astype(np.int32)
        packed_counts = pack_records_by_key(
            "bucket",
            hash_to_bucket(distinct_hashes, self.groups),
            keys=distinct_hashes.astype(np.int32),
            counts=counts,
        )
        return pa.table(packed_counts).append_column(
            "block", pa.repeat(block["block"][0], len(packed_counts))
        )

    def describe_sets(self, block: pa.Table, frequency_levels: pa.Table) -> pa.Table:
        """Return one :data:`_SHINGLE_SET_SCHEMA` row per document.

        Within a block, only the first row of each node stores its shingles. ``is_mutual`` indicates
        whether the node's documents are also similar to each other.
        """
        distinct_hashes, rows, slots = self._shingles(block)
        levels = flatten_lists(frequency_levels.sort_by("bucket")["levels"]).astype(
            np.int64
        )
        if len(levels) != len(distinct_hashes):
            raise ValueError(
                "The documents changed between two readings; store them first"
            )

        def count_per_row(mask: np.ndarray | slice) -> np.ndarray:
            return np.bincount(rows[mask], minlength=len(block))

        n_shingles = count_per_row(slice(None))
        is_shared = levels[slots] > 0
        slots_by_rarity = np.sort(rows << 40 | levels[slots] << 32 | slots) & _SLOT_MASK
        prefix_lengths = n_shingles - self._required(n_shingles) + 1
        is_shared_prefix = (positions(n_shingles) < prefix_lengths[rows]) & (
            levels[slots_by_rarity] > 0
        )
        is_candidate = count_per_row(is_shared_prefix) > 0
        n_shared = count_per_row(is_shared)

        digests = np.stack([splitmix64(n_shingles)] * 2, axis=1)
        np.add.at(digests[:, 0], rows[is_shared], distinct_hashes[slots[is_shared]])
        np.add.at(
            digests[:, 1],
            rows[is_shared],
            splitmix64(distinct_hashes[slots[is_shared]]),
        )
        is_representative = np.zeros(len(block), bool)
        is_representative[np.unique(digests, axis=0, return_index=True)[1]] = True

        def build_shingle_lists(
            ordered_slots: np.ndarray, mask: np.ndarray
        ) -> pa.Array:
            mask = mask & (is_representative & is_candidate)[rows]
            return build_list_array(
                distinct_hashes[ordered_slots[mask]].view(np.int64),
                lengths_to_offsets(count_per_row(mask)),
            )

        hex_digests = [digest.tobytes().hex() for digest in digests]
        return pa.table(
            {
                "id": block["id"],
                "node": (block["block"][0].as_py() << 32) + np.arange(len(block)),
                "text_hash": block["text_hash"],
                "digest": pa.array(hex_digests, pa.string(), mask=~is_candidate),
                "is_mutual": n_shared >= self._required(2 * n_shingles - n_shared),
                "n_shingles": n_shingles,
                "rarest": build_shingle_lists(slots_by_rarity, is_shared_prefix),
                "shingles": build_shingle_lists(slots, is_shared),
            }
        )

    def search(self, tile: Tile) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each query row's links. The stored sets omit shingles unique to one document."""
        shingles = flatten_lists(tile.rows["shingles"])
        stored_sizes = value_lengths(tile.rows["shingles"])
        offsets = lengths_to_offsets(stored_sizes)
        n_shingles = tile.rows["n_shingles"].to_numpy()
        index = InvertedIndex(
            shingles[: offsets[tile.residents]], stored_sizes[: tile.residents]
        )
        indexed_sizes = sorted(n_shingles[: tile.residents].tolist())
        overlap_ratio = self.threshold / (1 + self.threshold)
        for row, size in zip(tile.askers.tolist(), n_shingles[tile.askers].tolist()):
            # The smallest set that could match gives a lower bound on the required overlap.
            smallest_idx = bisect_left(indexed_sizes, self._required(size))
            if smallest_idx == len(indexed_sizes):
                continue
            min_overlap = math.ceil(
                overlap_ratio * (size + indexed_sizes[smallest_idx])
            )
            candidates, overlaps = index.search(
                shingles[offsets[row] : offsets[row + 1]], min_overlap, row
            )
            matches = candidates[
                overlaps >= self._required(size + n_shingles[candidates] - overlaps)
            ]
            yield np.full(len(matches), row), matches


def _compute_frequency_levels(counted: pa.Table) -> pa.Table:
    """Return a log-scaled document frequency for each block's keys, where 0 means one document."""
    _, slots = np.unique(flatten_lists(counted["keys"]), return_inverse=True)
    doc_frequencies = np.bincount(slots, flatten_lists(counted["counts"]))
    levels = np.ceil(2 * np.log2(doc_frequencies)).astype(np.int8)[slots]
    level_lists = build_list_array(
        levels, lengths_to_offsets(value_lengths(counted["keys"]))
    )
    return counted.select(["block", "bucket"]).append_column("levels", level_lists)


def _build_shingle_sets(docs_df: DataFrame, shingle_join: _ShingleJoin) -> DataFrame:
    texts_df = docs_df.select(
        F.col("doc_id").cast("long").alias("id"),
        "text",
        F.xxhash64("text").alias("text_hash"),
    )
    # Salt the hash with the partition id so that even exact duplicate rows spread across blocks.
    row_hash = F.xxhash64(F.spark_partition_id(), "id", "text_hash")
    block_id = F.pmod(row_hash, F.lit(shingle_join.groups)).cast("int")
    blocks = texts_df.withColumn("block", block_id).groupBy("block")
    levels_df = (
        blocks.applyInArrow(
            lambda rows: shingle_join.count_in_block(rows),
            "bucket int, keys array<int>, counts array<int>, block int",
        )
        .groupBy("bucket")
        .applyInArrow(
            _compute_frequency_levels, "block int, bucket int, levels array<tinyint>"
        )
    )
    return blocks.cogroup(levels_df.groupBy("block")).applyInArrow(
        lambda rows, levels: shingle_join.describe_sets(rows, levels),
        _SHINGLE_SET_SCHEMA,
    )


def cluster_similar_documents(
    docs_df: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_bytes: int = 4 << 20,
    tile_shingles: int = 1 << 18,
    count_links: bool = True,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, n_links, text_hash) for each (doc_id, text) row.

    Each text becomes a set of ``width``-word shingles, with A-Z lower-cased; a shorter text is one
    shingle. Rows are linked when their Jaccard similarity reaches the threshold. ``n_links`` counts
    the other directly linked rows, including duplicate texts and duplicate rows. ``component_id``
    is the smallest id in the connected component. ``text_hash`` distinguishes rows sharing an id.

    A text that is null or has no words has no links. A row with a null id is linked normally but
    cannot supply the component id. Other columns are ignored, and empty input produces an empty
    result. ``block_bytes`` and ``tile_shingles`` control task size and do not affect results.

    If ``count_links`` is false, ``n_links`` is omitted. The components are the same, but a large
    cluster of near duplicates is connected through a few of its members instead of pairwise.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and a threshold above 0 and up to 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    shingle_join = _ShingleJoin(
        width, exact_threshold, estimate_bucket_count(docs_df, block_bytes)
    )
    with Scratch() as scratch:
        sets_df = scratch.write(_build_shingle_sets(docs_df, shingle_join))
        nodes_df = scratch.write(deduplicate_nodes(sets_df))
        candidates_df = (
            sets_df.filter(F.size("rarest") > 0).drop("digest").join(nodes_df, "node")
        )
        weight = (F.col("n_shingles") + _QUERY_WEIGHT).alias("weight")
        token = F.explode("rarest").alias("token")
        postings_df = scratch.write(candidates_df.select("node", weight, token))
        search_input_df = candidates_df.select(
            *nodes_df.columns, "n_shingles", "shingles"
        )
        links_df = find_links(
            search_input_df,
            postings_df,
            shingle_join.search,
            tile_shingles,
            count_links,
        )
        members_df = sets_df.select(
            "id", "digest", "is_mutual", "n_shingles", "text_hash"
        )
        components_df = assign_components(members_df, nodes_df, links_df)
        clusters_df = materialize(
            components_df.select(
                F.col("id").alias("doc_id"),
                "n_shingles",
                "component_id",
                "n_links",
                "text_hash",
            )
        )
    release_materialized(links_df)
    return clusters_df if count_links else clusters_df.drop("n_links")


def drop_near_duplicates(
    docs_df: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each :func:`cluster_similar_documents` component.

    All columns pass through, regardless of name. Rows with the same id and text are deduplicated.
    Distinct texts that tie for the smallest id are all kept, as are those in a component whose ids
    are all null.
    """
    clusters_df = cluster_similar_documents(
        docs_df, width, threshold, count_links=False
    )
    join_keys = [unique_column_name(docs_df, name) for name in ("id_key", "text_key")]
    id_key = F.xxhash64(F.col("doc_id").cast("long"))
    canonical_df = clusters_df.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return (
        docs_df.withColumns(dict(zip(join_keys, [id_key, F.xxhash64("text")])))
        .join(
            canonical_df.select(id_key, "text_hash").toDF(*join_keys),
            join_keys,
            "left_semi",
        )
        .dropDuplicates(join_keys)
        .drop(*join_keys)
    )
