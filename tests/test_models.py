"""Test models against exact solutions and on holdout data."""

from collections import Counter
from datetime import date, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyward import schemas
from tallyward.errors import ConvergenceError
from tallyward.models import forecast, ratings, risk, segments, themes
from tallyward.operators.cleaning import normalize_dates
from tallyward.queries import predictions
from tallyward.queries.inputs import clinic_data
from tallyward.sources.tables import read_table, read_tables
from tests.support import (
    assert_same_rows,
    create_duckdb_connection,
    make_df,
    make_raw_df,
    settings,
)

MONDAY = date(2024, 9, 30)


def to_pandas(df):
    return df.toArrow().to_pandas()


def compute_roc_auc(labels, scores):
    is_positive = np.asarray(labels, dtype=bool)
    mean_rank = pd.Series(scores).rank().to_numpy()[is_positive].mean()
    return (mean_rank - (is_positive.sum() + 1) / 2) / (~is_positive).sum()


def test_no_show_model_auc_and_calibration(spark, supplied_dir):
    scored = to_pandas(predictions.no_show_model(spark, supplied_dir))
    assert compute_roc_auc(scored.was_no_show, scored.no_show_probability) > 0.65
    assert scored.no_show_probability.mean() == pytest.approx(
        scored.was_no_show.mean(), abs=0.03
    )


def test_no_show_model_scores_all_bookings_without_label_leakage(spark, awkward_dir):
    scored = predictions.no_show_model(spark, awkward_dir).collect()
    expected = create_duckdb_connection(awkward_dir).sql("""
        SELECT DISTINCT appointment_id, appointment_status = 'No-show' FROM appointments
        WHERE appointment_date >= '2024-07-01' AND appointment_status IN ('Completed', 'No-show')
        """)
    assert_same_rows([row[:2] for row in scored], expected.fetchall())
    assert all(0 < row.no_show_probability < 1 for row in scored)

    table_names = ("appointments", "patients", "clinicians")
    appointments, *dimensions = read_tables(spark, awkward_dir, *table_names)
    is_holdout = F.col("appointment_date") >= "2024-07-01"
    flipped_df = appointments.filter(is_holdout).replace(
        {"Completed": "No-show", "No-show": "Completed"}
    )
    modified_df = flipped_df.union(appointments.filter(~is_holdout))
    rescored = risk.predict_no_show_risk(
        modified_df, *dimensions, cutoff=date(2024, 7, 1)
    ).collect()
    assert {r[0]: r[2] for r in rescored} == pytest.approx(
        {r[0]: r[2] for r in scored}, abs=1e-9
    )


def test_single_class_training_data_gives_smoothed_base_rate(spark):
    train_df = spark.range(8).withColumn("missed", F.lit(False))
    assert (
        risk.score_risk(train_df, train_df, "missed", {"id": F.col("id")}, {})
        .first()
        .risk
        == 0.1
    )


def test_risk_increases_with_waits_beyond_training_range(spark):
    train_df = spark.range(600).selectExpr(
        "id % 60 AS wait", "id % 60 > id % 37 + 10 AS missed"
    )
    test_df = spark.sql("SELECT explode(array(60D, 60.01D, 90D, 9000D)) AS wait")
    scored = risk.score_risk(
        train_df,
        test_df,
        "missed",
        {"wait": risk.signed_log_scale("wait", 0.0, 5.0)},
        {},
    )
    risks = [row.risk for row in scored.orderBy("wait").collect()]
    assert risks == sorted(set(risks))


def test_high_cardinality_feature_keeps_per_category_effects(spark):
    train_df = spark.range(24_000).selectExpr(
        "array(id % 3000) AS labels", "id % 2 = 1 AS missed"
    )
    neutral_df = spark.sql("SELECT explode(array(array(0L, 1L), array(-1L), NULL))")
    test_df = train_df.select("labels").distinct().union(neutral_df)
    scored = risk.score_risk(
        train_df, test_df, "missed", {}, {"label": F.col("labels")}
    ).collect()
    assert len(scored) == 3003
    for categories, probability in scored:
        is_neutral = categories in ([0, 1], [-1], None)
        assert probability == pytest.approx(
            0.5 if is_neutral else categories[0] % 2, abs=0.1
        )


def test_dropout_model_labels_and_auc(spark, data_dir):
    scored = predictions.dropout_risk_model(spark, data_dir).collect()
    expected = []
    for patient_id, visits in to_pandas(clinic_data(spark, data_dir)).groupby(
        "patient_id"
    ):
        first_date = min(visits.appointment_date)
        dropped_out = not any(
            1 <= (day - first_date).days <= 90 for day in visits.appointment_date
        )
        if first_date >= date(2024, 4, 1):
            expected.append(
                (
                    patient_id,
                    first_date,
                    dropped_out if first_date <= date(2024, 9, 30) else None,
                )
            )
    assert_same_rows([row[:3] for row in scored], expected)
    assert all(0 < row.dropout_probability < 1 for row in scored)

    labeled = [row[2:] for row in scored if row.dropped_out is not None]
    if len(labeled) >= 1000:
        assert compute_roc_auc(*zip(*labeled)) > 0.65


def test_forecast_covers_all_weeks_and_beats_recent_mean_baseline(spark, data_dir):
    rows = clinic_data(spark, data_dir).dropna(subset="department").collect()
    counts = Counter(
        (row.department, (row.appointment_date - MONDAY).days // 7) for row in rows
    )
    departments = {department for department, week in counts if week < 0}

    result = predictions.demand_forecast(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in result],
        [
            (d, MONDAY + timedelta(weeks=w), counts[d, w])
            for d in departments
            for w in range(13)
        ],
    )
    assert all(0 <= row.forecast_appointments < len(rows) for row in result)

    if sum(row.actual_appointments for row in result) >= 1000:
        baseline = {
            d: sum(counts[d, week] for week in range(-13, 0)) / 13 for d in departments
        }
        abs_error = sum(abs(actual - predicted) for _, _, actual, predicted in result)
        assert abs_error < sum(abs(actual - baseline[d]) for d, _, actual, _ in result)


def test_forecast_does_not_leak_future_data(spark, supplied_dir):
    full_df = clinic_data(spark, supplied_dir)
    history_df = full_df.filter(F.col("appointment_date") < MONDAY)
    from_full, from_history = (
        forecast.forecast_demand(df, MONDAY) for df in (full_df, history_df)
    )
    assert_same_rows(
        from_full.drop("actual_appointments"), from_history.drop("actual_appointments")
    )


def compute_exact_ratings(df):
    pdf = to_pandas(
        df.select("therapist_id", "patient_id", "satisfaction_score").dropna()
    )
    therapist_dummies = pd.get_dummies(pdf.therapist_id)
    design_matrix = np.hstack(
        [therapist_dummies, pd.get_dummies(pdf.patient_id)]
    ).astype(float)
    global_mean = pdf.satisfaction_score.mean()
    normal_matrix = design_matrix.T @ design_matrix + 5 * np.eye(design_matrix.shape[1])
    effects = np.linalg.solve(
        normal_matrix, design_matrix.T @ (pdf.satisfaction_score - global_mean)
    )
    raw_stats = pdf.groupby("therapist_id").satisfaction_score.agg(["count", "mean"])
    return raw_stats.itertuples(), dict(
        zip(therapist_dummies.columns, global_mean + effects)
    )


def assert_exact_ratings(df):
    result = ratings.adjusted_therapist_ratings(df).collect()
    raw_stats, adjusted_scores = compute_exact_ratings(df)
    assert_same_rows([row[:3] for row in result], raw_stats)
    assert {row[0]: row.adjusted_score for row in result} == pytest.approx(
        adjusted_scores, rel=3e-4
    )


def test_ratings_match_closed_form_solution(spark, awkward_dir):
    assert_exact_ratings(clinic_data(spark, awkward_dir))


def test_ratings_converge_when_one_patient_dominates_scores(spark):
    assert_exact_ratings(
        spark.range(5000).selectExpr(
            "string(least(id % 10, 3)) AS therapist_id",
            "if(id < 60, string(id % 7), 'walk-in') AS patient_id",
            "double(if(id < 60, 1, 2 + least(id % 10, 3))) AS satisfaction_score",
        )
    )


def test_segments_are_compact_and_stable(spark, data_dir):
    patients = to_pandas(predictions.patient_segments(spark, data_dir))
    appointments = to_pandas(clinic_data(spark, data_dir))
    features = appointments.assign(
        came=appointments.attended.eq(True),
        paid=appointments.payment_status.eq("Paid"),
        days=-appointments.appointment_date.map(date.toordinal),
    )
    features["days"] -= features.days.min()
    expected = features.groupby("patient_id").agg(
        {"year": "size", "came": "mean", "paid": "mean", "days": "min"}
    )
    assert_same_rows(
        patients.iloc[:, :5].itertuples(index=False), expected.itertuples()
    )

    points = np.column_stack([np.log(patients.visits), patients.iloc[:, 2:5]])
    points /= points.std(axis=0)
    assert set(patients.segment) == set(range(5))
    centroids = np.array(
        [points[patients.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), patients.segment]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.98
    assert assigned_distances.sum() <= 0.5 * ((points - points.mean(axis=0)) ** 2).sum()


def test_segmentation_raises_when_not_converged(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(segments, "MAX_PASSES", 1)
    with pytest.raises(ConvergenceError):
        predictions.patient_segments(spark, awkward_dir)


@pytest.mark.parametrize("kinds", [1, 5, 6])
def test_segment_count_is_capped_by_distinct_feature_vectors(spark, kinds):
    rows = [
        {"patient_id": f"P{i}", "appointment_date": f"2024-01-{1 + i % kinds}"}
        for i in range(12)
    ]
    result = segments.segment_patients(
        normalize_dates(make_raw_df(spark, *rows))
    ).collect()
    assert len({row.segment for row in result}) == min(kinds, 5)
    assert len({(row.recency_days, row.segment) for row in result}) == kinds


def test_recovers_synthetic_themes_and_flags_low_satisfaction(spark):
    # Synthetic comments: every non-empty subset of each of two disjoint vocabularies.
    vocab_by_score = {
        2: "invoice refund charge overdue wrong fee",
        9: "kind warm heard calm gentle safe",
    }
    rows = [
        (
            f"P{mask}",
            score,
            5,
            " ".join(w for n, w in enumerate(vocab.split()) if mask >> n & 1),
        )
        for score, vocab in vocab_by_score.items()
        for mask in range(1, 64)
    ]
    edge_cases = [("P0", 99, None, "The ... and?"), ("P0", 5, 5, None), rows[0]]
    result = themes.extract_feedback_themes(
        make_df(spark, schemas.FEEDBACK, rows + edge_cases)
    ).collect()

    assert [(row.comments, row.avg_satisfaction, row.is_concern) for row in result] == [
        (63, 2, True),
        (63, 9, False),
        (1, None, False),
    ]
    assert set(result[0].top_terms.split(", ")[:6]) == set(vocab_by_score[2].split())
    assert (result[2].theme, result[2].top_terms) == (None, None)


def test_detects_repeated_complaint_in_large_vocabulary(spark):
    # Synthetic comments: 6,000 generated words, each appearing in three comments.
    words = ["zz" + "".join(letters) for letters in product("bcdfghjkl", repeat=4)][
        :6000
    ]
    noise = [(f"P{n}", 9, 5, " ".join(words[n // 3 * 2 :][:2])) for n in range(9000)]
    complaints = [(f"Q{n}", 1, 5, "Overcharged, refund refused") for n in range(500)]
    result = themes.extract_feedback_themes(
        make_df(spark, schemas.FEEDBACK, noise + complaints)
    ).collect()
    assert len(result) == 3001
    concerns = [(row.top_terms, row.comments) for row in result if row.is_concern]
    assert concerns == [("overcharged, refund, refused", 500)]


def test_themes_cover_all_supplied_comments(spark, supplied_dir):
    result = predictions.feedback_themes(spark, supplied_dir).collect()
    count_sql = "SELECT count(comment_text) FROM (SELECT DISTINCT * FROM feedback)"
    [(expected,)] = create_duckdb_connection(supplied_dir).sql(count_sql).fetchall()
    assert sum(row.comments for row in result) == expected
    assert result[0].is_concern and not result[-1].is_concern

    feedback = read_table(spark, supplied_dir, "feedback").repartition(5)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert themes.extract_feedback_themes(feedback).collect() == result
