"""Test star schema aggregation with duplicates, and care networks against brute-force results."""

import random
from decimal import Decimal

from tallyward import schemas
from tallyward.operators import master, networks, star
from tallyward.queries.star import care_networks
from tests.support import (
    assert_same_rows,
    create_duckdb_connection,
    make_df,
    write_input_tables,
)


def make_session_row(appointment_id, patient_id, clinician_id, status="Completed"):
    return [appointment_id, patient_id, clinician_id, None, 60, status, "Therapy"]


def test_duplicate_names_unmatched_patients_and_invoice_weights(spark):
    patients = make_df(
        spark, schemas.PATIENTS, [("P1", "A", 20, "F"), ("P2", "B", 50, "F")]
    )
    clinicians = make_df(
        spark, schemas.CLINICIANS, [("C1", "Dr. Same"), ("C2", "Dr. Same")]
    )
    billed_ids = [("A1", "P1", "C1"), ("A2", "P1", "C1"), ("A3", "P2", "C2")]
    sessions = [
        make_session_row(*ids) for ids in [*billed_ids, ("A4", "unknown", None)]
    ]
    appointments = make_df(spark, schemas.APPOINTMENTS, sessions)
    invoices = [(f"I{a}", a, p, None, None, Decimal(10)) for a, p, _ in billed_ids]
    billing = make_df(spark, schemas.BILLING, invoices)

    master_df = master.build_master(appointments, patients, clinicians, billing)
    unmatched_df = master_df.filter("appointment_id = 'A4'").select(
        "patient_name", "revenue"
    )
    assert unmatched_df.collect() == [(None, 0)]
    assert master.clinician_performance(master_df).collect() == [("Dr. Same", 3, 30)]
    assert master.clinician_performance(master_df, by_id=True).count() == 2
    assert star.clinician_productivity(clinicians, appointments, billing).count() == 2
    assert star.revenue_by_gender(patients, billing).collect() == [("F", 30, 30)]


def compute_networks_brute_force(data_dir):
    patients_by_clinician = create_duckdb_connection(data_dir).sql("""
        SELECT c.clinician_id, list(patient_id)
        FROM clinicians AS c LEFT JOIN appointments AS a
            ON a.clinician_id = c.clinician_id AND appointment_status = 'Completed'
        GROUP BY 1
        """)
    components = []
    for clinician_id, patient_ids in patients_by_clinician.fetchall():
        clinicians, patients = {clinician_id}, set(patient_ids) - {None}
        for other in [component for component in components if component[1] & patients]:
            components.remove(other)
            clinicians, patients = clinicians | other[0], patients | other[1]
        components.append((clinicians, patients))
    return [
        (c, min(clinicians), len(clinicians), len(patients))
        for clinicians, patients in components
        for c in clinicians
    ]


def test_care_networks_match_brute_force_on_supplied_tables(spark, supplied_dir):
    assert_same_rows(
        care_networks(spark, supplied_dir), compute_networks_brute_force(supplied_dir)
    )


def test_care_networks_with_long_chain_and_ignored_edges(spark, tmp_path):
    clinicians = [f"C{i}" for i in random.Random(3).sample(range(70), 70)]
    chain_edges = [
        (f"P{n}", clinicians[n + offset]) for n in range(49) for offset in (0, 1)
    ]
    hub_edges = [("walk-in", clinician) for clinician in clinicians[50:60]] * 2
    ignored_edges = [
        *[(None, clinician) for clinician in clinicians[60:62]],
        *[
            ("Q1", clinicians[62]),
            ("Q1", "unknown"),
            ("Q2", "unknown"),
            ("Q2", clinicians[63]),
        ],
        *[("P0", clinicians[64], "No-show"), ("P0", None)],
    ]
    visits = [
        make_session_row(f"A{n}", *edge)
        for n, edge in enumerate(chain_edges + hub_edges + ignored_edges)
    ]
    data_dir = write_input_tables(
        tmp_path, {"clinicians": [[c] for c in clinicians], "appointments": visits}
    )
    assert_same_rows(
        care_networks(spark, data_dir), compute_networks_brute_force(data_dir)
    )


def test_connected_components_with_high_degree_node_without_broadcast(
    spark, no_broadcast
):
    edges = spark.range(9000).selectExpr("id", "4000L AS hub")
    component_sizes = networks.connected_components(edges).groupBy("component").count()
    assert component_sizes.collect() == [(0, 8999)]
