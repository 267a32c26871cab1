"""Therapist ratings adjusted for patient rating bias and small samples.

A score is modelled as the overall mean plus a therapist effect plus a patient effect, with a
ridge penalty on all effects. Given the therapist effects, each patient effect has a closed form.
Substituting it leaves one linear system over therapists, which is solved by conjugate gradients.
Its matrix would have an entry for every pair of therapists who share a patient, so the solver is
matrix-free: each iteration propagates values from therapists to patients and back by joining on
the therapist-patient edge table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.errors import ConvergenceError
from tallyward.functions import measures as M
from tallyward.operators.joins import HotKeys, skew_safe_join
from tallyward.sources.storage import materialize, release_materialized

MAX_ITERATIONS = 500
# Scores below 1 scale the tolerance down proportionally, with this floor on the scale factor.
MIN_SCALE = 1e-6


def _aggregate_pair_scores(data: DataFrame, penalty: float) -> DataFrame:
    """Return one row per therapist-patient pair, with pair-level and patient-level totals."""
    pair_totals = materialize(
        data.dropna(subset=["satisfaction_score", "therapist_id", "patient_id"])
        .groupBy("therapist_id", "patient_id")
        .agg(*M.alias_columns(sessions=M.rows(), points=F.sum("satisfaction_score")))
    )
    patient_totals = pair_totals.groupBy("patient_id").agg(
        F.sum("sessions").alias("patient_sessions"),
        F.sum("points").alias("patient_points"),
    )
    weight = F.col("sessions") / (F.col("patient_sessions") + penalty)
    edges = materialize(
        skew_safe_join(pair_totals, patient_totals, "patient_id").withColumn(
            "pull", weight
        )
    )
    release_materialized(pair_totals)
    return edges


def _init_solver_state(
    edges: DataFrame, global_mean: float, penalty: float
) -> DataFrame:
    """Return each therapist's system coefficients and initial solver state, with effects of 0."""
    weight = F.col("pull")
    sessions = F.col("sessions")
    pair_deviation = F.col("points") - sessions * global_mean
    patient_deviation = (
        F.col("patient_points") - F.col("patient_sessions") * global_mean
    )
    return edges.groupBy("therapist_id").agg(
        F.sum(sessions).alias("scored_sessions"),
        (F.sum("points") / F.sum(sessions)).alias("raw_score"),
        (penalty + F.sum(sessions * (1 - weight))).alias("diagonal"),
        (penalty * (1 + F.sum(weight))).alias("row_sum"),
        F.sum(pair_deviation - weight * patient_deviation).alias("residual"),
        F.lit(0.0).alias("effect"),
        F.lit(0.0).alias("direction"),
    )


def _add_matrix_vector_product(
    state: DataFrame, by_therapist: HotKeys, by_patient: HotKeys
) -> DataFrame:
    """Add a ``product`` column: the system matrix times the current search direction."""
    edge_directions = by_therapist.join_again(state.select("therapist_id", "direction"))
    patient_sums = edge_directions.groupBy("patient_id").agg(
        F.sum(F.col("sessions") * F.col("direction")).alias("received")
    )
    therapist_sums = (
        by_patient.join_again(patient_sums)
        .groupBy("therapist_id")
        .agg(
            F.sum(F.col("pull") * F.col("received")).alias("returned"),
            F.sum(F.col("pull") * F.col("sessions")).alias("echo"),
        )
    )
    off_diagonal = F.coalesce(
        F.col("returned") - F.col("echo") * F.col("direction"), F.lit(0.0)
    )
    product = F.col("diagonal") * F.col("direction") - off_diagonal
    return state.join(therapist_sums, "therapist_id", "left").select(
        *state.columns, product.alias("product")
    )


def adjusted_therapist_ratings(
    data: DataFrame, penalty: float = 5.0, tolerance: float = 3e-4
) -> DataFrame:
    """Return each therapist's scored session count, raw mean score and adjusted score.

    The system is diagonally dominant, so its residual bounds the error of every effect. The
    solver stops when that bound is within ``tolerance``.
    """
    if penalty <= 0:
        raise ValueError("The effects are unique only with a positive penalty")
    edges = _aggregate_pair_scores(data, penalty)
    global_mean = edges.agg(F.sum("points") / F.sum("sessions")).first()[0] or 0.0
    state = materialized_state = materialize(
        _init_solver_state(edges, global_mean, penalty)
    )

    # Patients with a single therapist contribute only to the diagonal, which already includes them.
    shared_edges = edges.filter(F.col("sessions") < F.col("patient_sessions")).select(
        "therapist_id", "patient_id", "sessions", "pull"
    )
    by_therapist = HotKeys(shared_edges, "therapist_id")
    by_patient = HotKeys(shared_edges, "patient_id")
    effect = F.col("effect")
    residual = F.col("residual")
    direction = F.col("direction")
    preconditioned_residual = residual / F.col("diagonal")

    previous_rho = float("inf")
    for _ in range(MAX_ITERATIONS):
        rho, error_bound, scale = state.agg(
            F.sum(residual * preconditioned_residual),
            F.max(F.abs(residual) / F.col("row_sum")),
            F.min(F.abs(effect + global_mean)),
        ).first()
        if rho is None or not error_bound > tolerance * min(max(scale, MIN_SCALE), 1):
            release_materialized(edges)
            adjusted_score = (effect + global_mean).alias("adjusted_score")
            return state.select(
                "therapist_id", "scored_sessions", "raw_score", adjusted_score
            )

        state = state.withColumn(
            "direction", preconditioned_residual + direction * (rho / previous_rho)
        )
        state = materialize(_add_matrix_vector_product(state, by_therapist, by_patient))
        release_materialized(materialized_state)
        materialized_state = state
        step_size = rho / state.agg(F.sum(direction * F.col("product"))).first()[0]
        state = state.withColumns(
            {
                "effect": effect + direction * step_size,
                "residual": residual - F.col("product") * step_size,
            }
        ).drop("product")
        previous_rho = rho
    raise ConvergenceError(
        f"Therapist effects did not settle in {MAX_ITERATIONS} steps"
    )
