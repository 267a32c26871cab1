"""Similarity self-join over bounded-size tiles, with links grouped into connected components.

The caller assigns tokens (blocking keys) to each distinct row, or *node*, such that similar nodes
share at least one. Partitioning by token would replicate each node dozens of times and cause skew
on common tokens. Instead, nodes with the same smallest neighbour form a *family*. Each node is
indexed in one of its family's shards, where it is *resident*, and queries the few lower-numbered
shards that hold one of its tokens. Large families are split across shards, and a shard's queries
across tiles, so each pair that shares a token is compared in exactly one tile of roughly fixed
size.

Pairs are never shuffled. Each tile returns one row per linked node, with its link count in that
tile and the root of its local component.

Counting a family's links is quadratic in its size, but finding its components can be cheaper. When
only components are needed, a large family is first compared with a few *pivots*. The nodes this
connects form a new family, whose members are still compared with other nodes but no longer with
each other.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.operators.joins import skew_safe_join
from tallyward.operators.networks import connected_components
from tallyward.sources.storage import Scratch, materialize

# Approximate number of pivots sampled from a large family for the first comparison pass.
NUM_PIVOTS = 16


@dataclass(frozen=True)
class Tile:
    """A block of rows to search.

    The first ``residents`` rows are indexed. ``askers`` holds the indices of the query rows, each
    of which is compared with the indexed rows that precede it.
    """

    rows: pa.Table
    residents: int
    askers: np.ndarray


# Yields a tile's links in batches, each a pair of row index arrays.
TileSearchFn = Callable[[Tile], Iterator[tuple[np.ndarray, np.ndarray]]]


def deduplicate_nodes(members: DataFrame) -> DataFrame:
    """Deduplicate (id, digest, node) rows by ``digest``, adding ``first_id`` and ``copies``."""
    return (
        members.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("node").alias("node"),
            F.min("id").alias("first_id"),
            F.count("*").alias("copies"),
        )
    )


def _split_count(capacity: int) -> Column:
    return F.ceil(F.sum("weight") / capacity).cast("int")


def _assign_home_shards(postings: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each node's shared tokens, if any, and the smallest node with one of them as ``home``."""
    shared_tokens = scratch.write(
        postings.groupBy("token")
        .agg(F.min("node").alias("leader"), F.max("node").alias("last"))
        .filter(F.col("leader") < F.col("last"))
        .drop("last")
    )
    return scratch.write(
        skew_safe_join(postings, shared_tokens, "token")
        .groupBy("node", "weight")
        .agg(F.min("leader").alias("home"), F.collect_list("token").alias("tokens"))
    )


def _assign_pivot_shards(
    node_homes: DataFrame, capacity: int, scratch: Scratch
) -> DataFrame:
    """Like :func:`_assign_shards`, but with one shard of pivots per family over ``capacity``."""
    families = node_homes.groupBy("home").agg(
        F.count("*").alias("n"), _split_count(capacity).alias("parts")
    )
    large_families = scratch.write(families.filter(F.col("parts") > 1))
    num_pivots = F.least(F.lit(NUM_PIVOTS), F.col("n") / F.col("parts"))
    is_pivot = (F.pmod(F.xxhash64("node"), "n") < num_pivots) | (
        F.col("node") == F.col("home")
    )
    return scratch.write(
        skew_safe_join(node_homes, large_families, "home").select(
            "node",
            "weight",
            F.col("home").alias("shard"),
            is_pivot.alias("resident"),
            F.lit(True).alias("asks"),
        )
    )


def _reshard_known_components(
    node_homes: DataFrame, linked_nodes: DataFrame
) -> DataFrame:
    """Give each known component its own ``home``. Negative values are reserved for these."""
    joined = node_homes.join(linked_nodes.select("node", "component"), "node", "left")
    return joined.withColumn("home", F.coalesce(-1 - F.col("component"), "home")).drop(
        "component"
    )


def _assign_shards(node_homes: DataFrame, capacity: int, scratch: Scratch) -> DataFrame:
    """Return (node, weight, shard, resident, asks) for each node's own and queried shards."""
    families = scratch.write(
        node_homes.groupBy("home").agg(
            _split_count(capacity).alias("parts"), F.sum("weight").alias("load")
        )
    )
    num_shards = math.ceil((families.agg(F.sum("load")).first()[0] or 1) / capacity)

    def get_shard_id(family: Column, part: Column) -> Column:
        return F.pmod(
            F.pmod(F.xxhash64(family["home"]), F.lit(num_shards)) + part,
            F.lit(num_shards),
        )

    def get_family_shards(family: Column) -> Column:
        parts = F.sequence(F.lit(0), family["parts"] - 1)
        return F.transform(parts, lambda part: get_shard_id(family, part))

    family = F.struct("home", "parts")
    sharded_postings = skew_safe_join(node_homes, families, "home").select(
        "node",
        "weight",
        "home",
        family.alias("family"),
        get_shard_id(family, F.pmod(F.xxhash64("node"), "parts")).alias("own"),
        F.explode("tokens").alias("token"),
    )
    token_families = scratch.write(
        sharded_postings.select("token", "family").distinct()
    )
    should_query = (F.col("home") >= 0) | (F.col("home") != F.col("family.home"))
    target_shards = F.when(should_query, get_family_shards(F.col("family"))).otherwise(
        F.array("own")
    )
    return scratch.write(
        skew_safe_join(sharded_postings.drop("family"), token_families, "token")
        .select("node", "weight", "home", "own", "family")
        .distinct()
        .select(
            "node",
            "weight",
            "own",
            should_query.alias("asks"),
            F.explode(target_shards).alias("shard"),
        )
        .filter(F.col("shard") <= F.col("own"))
        .groupBy(
            "node",
            "weight",
            "shard",
            (F.col("shard") == F.col("own")).alias("resident"),
        )
        .agg(F.bool_or("asks").alias("asks"))
    )


def _assign_tiles(
    nodes: DataFrame, assignments: DataFrame, capacity: int, scratch: Scratch
) -> DataFrame:
    """Split each shard's query rows across tiles and replicate its indexed rows to every tile."""
    query_rows = assignments.filter("asks")
    tile_counts = scratch.write(
        query_rows.groupBy("shard").agg(_split_count(2 * capacity).alias("tiles"))
    )
    # Similar rows compress well, so size-based coalescing would put many costly tiles in one task.
    shuffle_partitions = int(
        assignments.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = min(
        shuffle_partitions, tile_counts.agg(F.sum("tiles")).first()[0] or 1
    )
    query_tile = F.pmod(F.hash("node"), "tiles")
    resident_tiles = F.when(F.col("resident"), F.sequence(F.lit(0), F.col("tiles") - 1))
    return (
        skew_safe_join(assignments, tile_counts, "shard")
        .withColumn("tile", F.explode(resident_tiles.otherwise(F.array(query_tile))))
        .withColumn("asks", F.col("asks") & (F.col("tile") == query_tile))
        .select("node", "shard", "tile", "resident", "asks")
        .join(nodes.drop("digest"), "node")
        .repartition(num_partitions, "shard", "tile")
    )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return each row's union-find root after adding links, using hooking and pointer jumping."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _search_tiles(tiled_nodes: DataFrame, search_fn: TileSearchFn) -> DataFrame:
    def search_tile(table: pa.Table) -> pa.Table:
        table = table.sort_by([("resident", "descending"), ("node", "ascending")])
        nodes = table["node"].to_numpy()
        copies = table["copies"].to_numpy()
        num_indexed = int(table["resident"].to_numpy().sum())
        link_counts = np.zeros(len(table), np.int64)
        roots = np.arange(len(table))
        for left, right in search_fn(
            Tile(table, num_indexed, np.flatnonzero(table["asks"].to_numpy()))
        ):
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            roots = _union_roots(roots, left, right)
        columns = {
            "node": nodes,
            "first_id": table["first_id"],
            "root": nodes[roots],
            "links": link_counts,
        }
        return pa.table(columns).filter(link_counts > 0)

    return tiled_nodes.groupBy("shard", "tile").applyInArrow(
        search_tile, "node long, first_id long, root long, links long"
    )


def _merge_tile_results(tile_results: DataFrame) -> DataFrame:
    """Merge per-tile results into one (node, first_id, links, component) row per node."""
    return (
        tile_results.groupBy("node")
        .agg(F.min("first_id").alias("first_id"), F.sum("links").alias("links"))
        .join(connected_components(tile_results.select("node", "root")), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )


def find_links(
    nodes: DataFrame,
    postings: DataFrame,
    search_fn: TileSearchFn,
    capacity: int,
    count_links: bool = True,
) -> DataFrame:
    """Return (node, links, component_id) for each node with at least one link.

    ``nodes`` has the columns of :func:`deduplicate_nodes` plus any that ``search_fn`` reads.
    ``postings`` is a materialized table of (node, weight, token). ``capacity`` is the target total
    weight of a shard's indexed rows. If ``count_links`` is false, pairs already known to be
    connected are skipped: the components are the same, but ``links`` is not meaningful.
    """

    def run_search(assignments: DataFrame) -> DataFrame:
        return scratch.write(
            _search_tiles(
                _assign_tiles(nodes, assignments, capacity, scratch), search_fn
            )
        )

    with Scratch() as scratch:
        node_homes, results = _assign_home_shards(postings, scratch), []
        if (
            not count_links
            and not (
                pivot_assignments := _assign_pivot_shards(node_homes, capacity, scratch)
            ).isEmpty()
        ):
            results.append(run_search(pivot_assignments))
            node_homes = scratch.write(
                _reshard_known_components(node_homes, _merge_tile_results(results[0]))
            )
        results.append(run_search(_assign_shards(node_homes, capacity, scratch)))
        linked_nodes = scratch.write(
            _merge_tile_results(reduce(DataFrame.union, results))
        )
        component_ids = linked_nodes.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
        labelled_nodes = skew_safe_join(linked_nodes, component_ids, "component")
        return materialize(labelled_nodes.select("node", "links", "component_id"))


def assign_components(
    members: DataFrame, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to (id, digest, is_mutual) rows.

    Each row inherits its node's links, and rows of the same node are linked to each other if
    ``is_mutual`` is true. Rows with a null digest have no links and bypass the shuffle.
    """
    digest = F.col("digest")
    is_mutual = F.col("is_mutual")
    node_labels = nodes.join(links, "node", "left")
    matched_rows = skew_safe_join(
        members.filter(digest.isNotNull()), node_labels, "digest"
    )
    all_rows = matched_rows.unionByName(
        members.filter(digest.isNull()), allowMissingColumns=True
    )
    n_links = F.zeroifnull("links") + F.zeroifnull(
        F.when(is_mutual, F.col("copies") - 1)
    )
    component_id = F.coalesce(
        "component_id", F.when(is_mutual, F.col("first_id")), "id"
    )
    new_columns = {"n_links": n_links, "component_id": component_id}
    return all_rows.withColumns(new_columns).select(*members.columns, *new_columns)
