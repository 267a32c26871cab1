"""Care networks: connected components of clinicians linked by shared patients."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions import measures as M
from tallyward.operators.joins import skew_safe_join
from tallyward.operators.star import get_treatments
from tallyward.sources.storage import materialize, release_materialized


def _with_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``lowest``: the smallest node that each edge's given endpoint points to, or null."""
    min_neighbours = edges.groupBy(F.col("high").alias(endpoint_col)).agg(
        F.min("low").alias("lowest")
    )
    return skew_safe_join(edges, min_neighbours, endpoint_col, "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = _with_min_neighbour(edges, "low")
    return edges_with_min.select(
        "high", F.coalesce("lowest", "low").alias("low")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    edges_with_min = _with_min_neighbour(edges, "high")
    return edges_with_min.select(
        node.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    node_degrees = endpoints.groupBy("node").agg(
        *M.alias_columns(links=M.rows(), points=F.bool_or(F.col("end") == "high"))
    )
    return node_degrees.filter(F.col("points") & (F.col("links") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) rows for a two-column edge list.

    A component's id is its smallest node, and these root nodes are omitted from the output.
    Uses the alternating large-star/small-star algorithm of Kiveris et al. (2014). The edge
    count never grows, and the number of iterations depends on the logarithm of a component's
    size rather than on its diameter.
    """
    src, dst = edges.columns
    oriented_edges = edges.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    current_edges = materialize(
        oriented_edges.filter(F.col("high") != F.col("low")).distinct()
    )
    while not _is_star_forest(current_edges):
        large_star_edges = materialize(_large_star(current_edges))
        release_materialized(current_edges)
        current_edges = materialize(_small_star(large_star_edges))
        release_materialized(large_star_edges)
    return current_edges.toDF("node", "component")


def care_networks(clinicians: DataFrame, appointments: DataFrame) -> DataFrame:
    """Return each clinician's network id, with its clinician and distinct patient counts.

    To avoid generating all pairs, each patient's clinicians are linked to a single anchor, the
    one with the smallest id. Patients are therefore not graph nodes, and each is counted once
    through their anchor.
    """
    pairs = materialize(
        get_treatments(clinicians, appointments).drop("appointment_id").distinct()
    )
    anchors = materialize(
        pairs.groupBy("patient_id").agg(
            *M.alias_columns(anchor=F.min("clinician_id"), team=M.rows())
        )
    )
    shared_patients = skew_safe_join(
        pairs, anchors.filter(F.col("team") > 1), "patient_id"
    )
    components = connected_components(shared_patients.select("clinician_id", "anchor"))

    patients_per_anchor = anchors.groupBy(F.col("anchor").alias("clinician_id")).count()
    members = materialize(
        clinicians.join(
            components.toDF("clinician_id", "component"), "clinician_id", "left"
        )
        .join(patients_per_anchor, "clinician_id", "left")
        .select(
            "clinician_id",
            F.coalesce("component", "clinician_id").alias("network_id"),
            "count",
        )
    )
    networks = members.groupBy("network_id").agg(
        *M.alias_columns(
            network_clinicians=M.rows(), network_patients=M.sum_or_zero("count")
        )
    )
    return skew_safe_join(members, networks, "network_id").select(
        "clinician_id", *networks.columns
    )
