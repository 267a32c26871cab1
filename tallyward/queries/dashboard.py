"""Dashboard queries: filters, overview and staff tables, and the full refresh."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators import overview, selection, staff
from tallyward.operators.features import add_dashboard_calendar
from tallyward.operators.profiling import compute_control_totals
from tallyward.plans import reports
from tallyward.queries.inputs import clinic_data
from tallyward.sources.storage import materialize, new_scratch_path

MAIN_CITIES = selection.Selection(
    years=[selection.ALL_YEARS], cities=["Varnapet", "Oskeldi", "Tirumbra"]
)
FOCUS_DEPARTMENTS = selection.Selection(
    years=[2024],
    cities=[selection.ALL_CITIES, "Varnapet"],
    departments=["Mood Care", "Trauma Care", "Sleep, Pain & Fatigue"],
)


def apply_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned appointments for the three main cities across all years."""
    return selection.apply_filters(clinic_data(spark, data_dir), MAIN_CITIES)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all dashboard tables for the three main cities and return their control totals."""
    filtered = materialize(apply_filters(spark, data_dir))
    dashboard = reports.refresh_dashboard(
        filtered, new_scratch_path(spark, "dashboard"), MAIN_CITIES
    )
    return compute_control_totals(dashboard.tables)


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years, cities and departments available as filter values."""
    return selection.filter_options(clinic_data(spark, data_dir))


def filtered_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 2024 appointments for the three focus departments, with dashboard calendar columns."""
    filtered = selection.apply_filters(clinic_data(spark, data_dir), FOCUS_DEPARTMENTS)
    return add_dashboard_calendar(filtered)


def year_over_year_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five KPIs between the latest year and the previous year."""
    return overview.year_over_year_kpis(clinic_data(spark, data_dir))


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a KPI cube over year, city and department, including all subtotals."""
    return overview.kpi_cube(clinic_data(spark, data_dir))


def appointment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and shares by attendance, type, age group, gender and referral source."""
    return overview.appointment_mix(clinic_data(spark, data_dir))


def attendance_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare attended and missed appointments."""
    return overview.attendance_breakdown(clinic_data(spark, data_dir))


def department_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare attended and missed appointments per department."""
    return overview.department_attendance(clinic_data(spark, data_dir))


def appointments_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return appointment types by frequency, with their shares."""
    return overview.appointments_by_type(clinic_data(spark, data_dir))


def demographic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and shares by age group and by gender."""
    return overview.demographic_mix(clinic_data(spark, data_dir))


def satisfaction_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall mean satisfaction and its gauge zone."""
    return overview.satisfaction_gauge(clinic_data(spark, data_dir))


def weekday_month_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count appointments by weekday and calendar month."""
    return overview.weekday_month_heatmap(clinic_data(spark, data_dir))


def referral_attendance_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attended and missed appointments per referral source."""
    return overview.referral_attendance_counts(clinic_data(spark, data_dir))


def department_city_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return appointment counts for a drill-down from department to city."""
    return overview.department_city_hierarchy(clinic_data(spark, data_dir))


def age_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count appointments by age group and appointment type."""
    return overview.age_type_counts(clinic_data(spark, data_dir))


def age_mix_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the age groups within each month."""
    return overview.age_mix_over_time(clinic_data(spark, data_dir))


def department_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return appointment volume and mean satisfaction per department."""
    return staff.department_satisfaction(clinic_data(spark, data_dir))


def department_revenue_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and attendance per department as a hierarchy with a single root node."""
    return staff.department_revenue_tree(clinic_data(spark, data_dir))


def therapist_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return workload, performance metrics and performance band per therapist name."""
    return staff.therapist_scorecard(clinic_data(spark, data_dir))


def workload_satisfaction_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend line of satisfaction against workload for each performance band."""
    return staff.workload_satisfaction_trend(clinic_data(spark, data_dir))


def top_crisis_therapists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten therapists with the most crisis and emergency sessions."""
    return staff.top_crisis_therapists(clinic_data(spark, data_dir))


def therapist_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booked and delivered minutes per therapist and week, with a four-week trend."""
    return staff.therapist_utilization(clinic_data(spark, data_dir))
