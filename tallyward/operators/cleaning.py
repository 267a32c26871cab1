"""Six cleaning rules that turn manually entered appointments into the table all flat reports read.

1. Parse the date and drop rows without a valid one.
2. Impute negative fees with the median fee of the appointment type.
3. Drop rows with out-of-range ages.
4. Fill missing therapist names from other rows with the same therapist ID.
5. Set satisfaction scores to null for unattended appointments.
6. Drop exact duplicates.

Rule order affects the result. Medians include rows that rules 3 and 6 later drop, names come
only from rows that passed rule 3, and deduplication runs on the repaired values.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward import schemas
from tallyward.functions import measures as M
from tallyward.functions.dates import parse_date
from tallyward.operators.features import add_reporting_columns
from tallyward.operators.grouping import aggregate_in_partitions, sample_rows
from tallyward.operators.joins import Patch, apply_patches, fits_broadcast
from tallyward.operators.totals import compute_exact_medians
from tallyward.session import run_concurrently
from tallyward.sources.storage import materialize
from tallyward.sources.tables import require_columns

MIN_AGE = 5
MAX_AGE = 100

_PARSED_DATE_COLUMN = "_parsed_date"
_FEE_KEYS = ("appointment_type", "session_fee")
_NAME_KEYS = ("therapist_id", "therapist_name")


def has_valid_age(low: int = MIN_AGE, high: int = MAX_AGE) -> Column:
    """Return whether the patient's age is null or within the inclusive range."""
    age = F.col("patient_age")
    return age.isNull() | age.between(low, high)


def defect_conditions() -> dict[str, Column]:
    """Return the predicates that match raw rows affected by rules 1 to 5, keyed by defect name."""
    return {
        "slash_dates": F.col("appointment_date").contains("/"),
        "negative_fees": F.col("session_fee") < 0,
        "invalid_ages": ~has_valid_age(),
        "missing_names": F.col("therapist_name").isNull(),
        "invalid_scores": ~F.col("attended") & F.col("satisfaction_score").isNotNull(),
    }


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null so that it does not propagate through sums and means."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns(
        {name: F.when(~F.isnan(name), F.col(name)) for name in float_columns}
    )


def _with_parsed_date(raw: DataFrame, parsed_date: Column) -> DataFrame:
    # Use a generator so the optimizer cannot inline the parsing into every filter on this column.
    return raw.withColumn(_PARSED_DATE_COLUMN, F.explode(F.array(parsed_date)))


def normalize_dates(
    raw: DataFrame, column: str = "appointment_date", strict: bool = False
) -> DataFrame:
    """Parse date strings and add date_fixed_flag to mark those in day-first format (rule 1).

    Rows with an unparseable date are dropped, or fail the Spark action if ``strict`` is set.
    """
    date_string = F.col(column)
    parsed_date = parse_date(date_string)
    if strict:
        message = F.format_string(f"Unreadable {column}: %s", date_string)
        parsed_date = F.coalesce(parsed_date, F.raise_error(message))
    parsed_df = _with_parsed_date(raw, parsed_date).filter(
        F.col(_PARSED_DATE_COLUMN).isNotNull()
    )
    updates = {
        column: F.col(_PARSED_DATE_COLUMN),
        "date_fixed_flag": date_string.contains("/"),
    }
    return parsed_df.withColumns(updates).drop(_PARSED_DATE_COLUMN)


def unreadable_dates(raw: DataFrame, column: str = "appointment_date") -> DataFrame:
    """Return the raw rows that rule 1 drops because their date cannot be parsed."""
    return raw.filter(parse_date(F.col(column)).isNull())


def count_fees(
    rows: DataFrame, column: str = "session_fee", group_column: str = "appointment_type"
) -> DataFrame:
    """Count each null or non-negative fee per type. Counts are additive across batches."""
    fee = F.col(column)
    eligible_df = rows.filter(
        F.col(group_column).isNotNull() & (fee.isNull() | (fee >= 0))
    )
    return eligible_df.groupBy(group_column, column).agg(M.rows().alias("frequency"))


def compute_median_fees(
    counts: DataFrame,
    column: str = "session_fee",
    group_column: str = "appointment_type",
) -> DataFrame:
    """Compute each type's median from :func:`count_fees` output; null if all its fees are null."""
    return compute_exact_medians(counts, group_column, column, "frequency").withColumn(
        "has_donors", F.lit(True)
    )


def _build_fee_patch(
    medians_df: DataFrame,
    column: str = "session_fee",
    group_column: str = "appointment_type",
) -> Patch:
    replacement = F.when(F.col("has_donors"), F.col("median")).otherwise(0.0)
    return Patch(medians_df, group_column, column, F.col(column) < 0, replacement)


def impute_negative_fees(
    rows: DataFrame, column: str = "session_fee", group_column: str = "appointment_type"
) -> DataFrame:
    """Replace negative fees with the type's median, or 0 if it has only negative fees (rule 2)."""
    rows = nan_to_null(rows)
    medians_df = materialize(
        compute_median_fees(
            count_fees(rows, column, group_column), column, group_column
        )
    )
    return apply_patches(rows, _build_fee_patch(medians_df, column, group_column))


def drop_invalid_ages(
    rows: DataFrame, low: int = MIN_AGE, high: int = MAX_AGE
) -> DataFrame:
    """Drop rows with an age outside the inclusive range, keeping null ages (rule 3)."""
    return rows.filter(has_valid_age(low, high))


def donor_names(
    rows: DataFrame,
    key: str = "therapist_id",
    column: str = "therapist_name",
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Return one donor_name per key: the last by ``order_by`` if given, otherwise the maximum."""
    keyed_df = rows.filter(F.col(key).isNotNull())
    if order_by:
        named_df = keyed_df.filter(F.col(column).isNotNull())
        return named_df.groupBy(key).agg(
            F.max_by(column, F.struct(*order_by)).alias("donor_name")
        )
    # max() on a string column uses a sort-based aggregate, so deduplicate the names first. Use a
    # count because the optimizer would remove a plain distinct.
    name_counts_df = keyed_df.groupBy(key, column).agg(F.count(column).alias("uses"))
    return (
        name_counts_df.filter(F.col("uses") > 0)
        .groupBy(key)
        .agg(F.max(column).alias("donor_name"))
    )


def _build_name_patch(
    names_df: DataFrame, key: str = "therapist_id", column: str = "therapist_name"
) -> Patch:
    return Patch(names_df, key, column, F.col(column).isNull(), F.col("donor_name"))


def fill_names_by_id(
    rows: DataFrame,
    key: str = "therapist_id",
    column: str = "therapist_name",
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Fill null names from :func:`donor_names`, never overwriting an existing name (rule 4)."""
    names_df = materialize(donor_names(rows, key, column, order_by))
    return apply_patches(rows, _build_name_patch(names_df, key, column))


def null_unattended_scores(rows: DataFrame) -> DataFrame:
    """Set satisfaction_score to null for unattended sessions, which cannot be rated (rule 5)."""
    score = F.when(~F.col("attended"), None).otherwise(F.col("satisfaction_score"))
    return rows.withColumn("satisfaction_score", score)


def drop_exact_duplicates(
    rows: DataFrame,
    row_count: int | None = None,
    cluster_by: Sequence[str] = (),
    sample: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate rows on all columns, treating nulls as equal (rule 6).

    Counts the rows to size the partitions, unless ``row_count`` provides an upper bound. For the
    other options, see :func:`aggregate_in_partitions`.
    """
    row_count = rows.count() if row_count is None else row_count
    return aggregate_in_partitions(
        rows, rows.columns, lambda df: df.distinct(), row_count, cluster_by, sample
    )


def apply_row_level_rules(parsed_df: DataFrame) -> DataFrame:
    """Apply rules 3 and 5, which evaluate each row independently, to rows with parsed dates."""
    return parsed_df.transform(drop_invalid_ages).transform(null_unattended_scores)


def sample_for_skew_detection(raw: DataFrame) -> DataFrame:
    """Return a sample for detecting heavily duplicated rows, excluding the imputed columns."""
    filtered_df = apply_row_level_rules(normalize_dates(nan_to_null(sample_rows(raw))))
    return filtered_df.select(*schemas.DATED_APPOINTMENTS.names).drop(
        "session_fee", "therapist_name"
    )


def apply_cross_row_rules(
    filtered_df: DataFrame,
    medians_df: DataFrame,
    names_df: DataFrame,
    row_count: int | None = None,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Apply rules 2, 4 and 6, which depend on other rows, then add the derived columns."""
    row_count = filtered_df.count() if row_count is None else row_count
    return (
        filtered_df.select(*schemas.DATED_APPOINTMENTS.names)
        .transform(
            apply_patches, _build_fee_patch(medians_df), _build_name_patch(names_df)
        )
        .transform(drop_exact_duplicates, row_count, sample=sample)
        .transform(add_reporting_columns)
    )


def _flag_defects(raw: DataFrame) -> DataFrame:
    """Return each raw row's defect flags and lookup keys, nulling keys of ineligible rows."""
    has_valid_date = F.col(_PARSED_DATE_COLUMN).isNotNull()
    is_retained = has_valid_date & has_valid_age()
    has_usable_fee = has_valid_date & ~defect_conditions()["negative_fees"].eqNullSafe(
        True
    )
    return _with_parsed_date(raw, parse_date(F.col("appointment_date"))).select(
        *[F.when(has_usable_fee, F.col(name)).alias(name) for name in _FEE_KEYS],
        *[F.when(is_retained, F.col(name)).alias(name) for name in _NAME_KEYS],
        *M.alias_columns(
            is_dated=has_valid_date, is_kept=is_retained, **defect_conditions()
        ),
    )


def _summarize_raw(raw: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count rows per (type, fee) and per (therapist ID, name) in a single column-pruned scan."""
    grouped = _flag_defects(raw).groupingSets(
        [_FEE_KEYS, _NAME_KEYS], *_FEE_KEYS, *_NAME_KEYS
    )
    base_aggs = M.alias_columns(
        is_fee=F.grouping(_FEE_KEYS[0]) == 0, frequency=M.rows()
    )
    return materialize(grouped.agg(*base_aggs, *extra_aggs))


def _raw_row_count(summary_df: DataFrame) -> int:
    return summary_df.filter("is_fee").agg(M.sum_or_zero("frequency")).first()[0]


def _lookups(summary_df: DataFrame) -> list[DataFrame]:
    """Build the median fee and therapist name lookups, with sizes known to the planner."""
    fees_df = summary_df.dropna(subset=_FEE_KEYS[0])
    names_df = summary_df.dropna(subset=_NAME_KEYS)
    if not fits_broadcast(summary_df):
        lookups = [compute_median_fees(fees_df), donor_names(names_df)]
        return run_concurrently(
            summary_df.sparkSession, [partial(materialize, df) for df in lookups]
        )
    # The summary is small enough to aggregate in a single task before it is broadcast.
    median = F.percentile("session_fee", 0.5, F.col("frequency"))
    median_aggs = M.alias_columns(median=median, has_donors=F.lit(True))
    max_name = F.array_max(F.collect_list("therapist_name")).alias("donor_name")
    return [
        fees_df.coalesce(1).groupBy("appointment_type").agg(*median_aggs),
        names_df.coalesce(1).groupBy("therapist_id").agg(max_name),
    ]


def clean_appointments(
    raw: DataFrame, strict: bool = False, name_order: Sequence[str] = ()
) -> DataFrame:
    """Apply all six rules and add the derived columns.

    Fees and names are counted eagerly, in one pass over a few columns, so that the actual lookup
    sizes determine the join strategy. Full rows are then shuffled once, on all columns, which
    avoids skew from high-volume patients or therapists. The number of tasks scales with the row
    count, and large tables are first sampled to detect heavily duplicated rows.
    """
    require_columns(
        raw.columns, [*schemas.RAW_COLUMNS, *name_order], "The appointment table"
    )
    raw = nan_to_null(raw)
    filtered_df = apply_row_level_rules(normalize_dates(raw, strict=strict))
    summary_df = _summarize_raw(raw)
    medians_df, names_df = _lookups(summary_df)
    if name_order:
        names_df = materialize(donor_names(filtered_df, order_by=name_order))
    return apply_cross_row_rules(
        filtered_df,
        medians_df,
        names_df,
        _raw_row_count(summary_df),
        sample_for_skew_detection(raw),
    )


def cleaning_audit(raw: DataFrame, cleaned_df: DataFrame | None = None) -> DataFrame:
    """Return the number of rows affected by each rule, as (metric, row_count).

    Each defect is counted among the rows that reach its rule, in the same pass that builds the
    lookups. Pass the stored table as ``cleaned_df`` to skip the second pass, which deduplicates.
    """
    require_columns(raw.columns, schemas.RAW_COLUMNS, "The appointment table")
    has_valid_date = F.col("is_dated")
    is_retained = F.col("is_kept")
    metrics = {
        "rows_before": M.rows(),
        "unreadable_dates": F.count_if(~has_valid_date),
        "slash_dates": F.count_if(has_valid_date & F.col("slash_dates")),
        "negative_fees": F.count_if(has_valid_date & F.col("negative_fees")),
        "invalid_ages": F.count_if(has_valid_date & F.col("invalid_ages")),
        "missing_names": F.count_if(is_retained & F.col("missing_names")),
        "invalid_scores": F.count_if(is_retained & F.col("invalid_scores")),
    }
    raw = nan_to_null(raw)
    summary_df = _summarize_raw(
        raw, *M.alias_columns(**metrics, kept=F.count_if(is_retained))
    )
    if cleaned_df is None:
        filtered_df = apply_row_level_rules(normalize_dates(raw))
        sample = sample_for_skew_detection(raw)
        cleaned_df = apply_cross_row_rules(
            filtered_df, *_lookups(summary_df), _raw_row_count(summary_df), sample
        )
    counts = summary_df.filter("is_fee").agg(
        *[M.sum_or_zero(name).alias(name) for name in [*metrics, "kept"]]
    )
    rows_after = F.col("rows_after")
    metrics_df = counts.withColumn(
        "rows_after", cleaned_df.agg(M.rows()).scalar()
    ).select(
        *metrics,
        (F.col("kept") - rows_after).alias("duplicate_rows"),
        rows_after,
        (F.col("rows_before") - rows_after).alias("rows_dropped"),
    )
    return metrics_df.unpivot([], metrics_df.columns, "metric", "row_count")
