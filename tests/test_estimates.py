"""Tests comparing approximate aggregations with exact results computed by brute force."""

from collections import defaultdict

from tallyward.queries import patients
from tallyward.queries.inputs import clinic_data


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_approx_distinct_patients(spark, data_dir):
    patient_ids = defaultdict(list)
    for row in (
        clinic_data(spark, data_dir).dropna(subset=["patient_id", "city"]).collect()
    ):
        month = row.appointment_date.isoformat()[:7]
        for period in (month, month[:4], "All"):
            patient_ids[row.city, period].append(row.patient_id)

    result = patients.approx_distinct_patients(spark, data_dir).collect()
    assert sorted(row[:2] for row in result) == sorted(patient_ids)
    for city, period, appointment_count, estimate in result:
        assert appointment_count == len(patient_ids[city, period])
        assert is_within_tolerance(estimate, len(set(patient_ids[city, period])))


def test_approx_active_caseload(spark, data_dir):
    visits = defaultdict(list)
    attended_df = clinic_data(spark, data_dir).filter("attended")
    for row in attended_df.dropna(subset=["patient_id", "department"]).collect():
        visits[row.department, row.appointment_date.toordinal()].append(row.patient_id)

    result = patients.approx_active_caseload(spark, data_dir).collect()
    assert len(result) == len(visits)
    for department, date, count, estimate in result:
        daily_visits = [
            visits.get((department, date.toordinal() - offset), [])
            for offset in range(90)
        ]
        assert count == len(daily_visits[0])
        assert is_within_tolerance(estimate, len(set().union(*daily_visits)))


def test_approx_percentiles(spark, data_dir):
    groups = defaultdict(list)
    for row in clinic_data(spark, data_dir).dropna(subset="appointment_type").collect():
        for measure in ("session_fee", "wait_time_days"):
            if row[measure] is not None:
                groups[row.appointment_type, measure].append(row[measure])

    result = patients.approx_fee_wait_percentiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in result) == sorted(groups)
    for appointment_type, measure, count, min_value, max_value, *percentiles in result:
        samples = groups[appointment_type, measure]
        assert (count, min_value, max_value) == (
            len(samples),
            min(samples),
            max(samples),
        )
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            assert value in samples
            assert sum(sample < value for sample in samples) / count <= quantile + 0.001
            assert (
                sum(sample <= value for sample in samples) / count >= quantile - 0.001
            )
