"""Inject data quality defects into a clean table to stress-test cleaning jobs at any scale.

Rows are selected by a seeded hash of their content rather than a random number generator, so the
result is deterministic regardless of row order, partitioning or task retries.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward import schemas
from tallyward.functions import measures as M

INVALID_AGES = [0, 2, 105, 110]
DIRTY_COLUMNS = {
    "appointment_date": "dirty_date",
    "session_fee": "dirty_fee",
    "patient_age": "dirty_age",
    "therapist_name": "dirty_name",
    "satisfaction_score": "dirty_score",
}

_RANDOM_RESOLUTION = 2**40


@dataclass(frozen=True)
class DefectRates:
    """Fraction of all rows to inject with each defect."""

    day_first_dates: float = 0.05
    negated_fees: float = 0.03
    impossible_ages: float = 0.04
    missing_names: float = 0.03
    unattended_scores: float = 0.02


DEFAULT_RATES = DefectRates()


def _with_row_hash(df: DataFrame, seed: int) -> DataFrame:
    return df.withColumn("_ticket", F.xxhash64(F.lit(seed), *df.columns))


def _random_int(salt: str, upper_bound: int) -> Column:
    """Derive an integer in ``[0, upper_bound)`` from the row hash, independently for each salt."""
    return F.pmod(F.xxhash64(F.lit(salt), "_ticket"), F.lit(upper_bound))


def _bernoulli_trial(salt: str, probability: Column | float) -> Column:
    return _random_int(salt, _RANDOM_RESOLUTION) / _RANDOM_RESOLUTION < probability


def inject_defects(
    data: DataFrame, rates: DefectRates = DEFAULT_RATES, seed: int = 42
) -> DataFrame:
    """Return the 16 appointment columns, plus copies of five of them with defects injected."""
    date = F.col("appointment_date")
    fee = F.col("session_fee")
    is_unattended = ~F.col("attended")
    # Only unattended appointments can get an invalid score, so scale up their probability to
    # reach the overall rate.
    score_probability = data.agg(
        F.try_divide(M.rows() * rates.unattended_scores, F.count_if(is_unattended))
    ).scalar()

    defect_specs = {
        "appointment_date": (
            _bernoulli_trial("date", rates.day_first_dates),
            F.date_format(date, "dd/MM/yyyy"),
        ),
        "session_fee": (_bernoulli_trial("fee", rates.negated_fees), -fee),
        "patient_age": (
            _bernoulli_trial("age", rates.impossible_ages),
            F.get(
                F.lit(INVALID_AGES),
                _random_int("which age", len(INVALID_AGES)).cast("int"),
            ),
        ),
        "therapist_name": (_bernoulli_trial("name", rates.missing_names), F.lit(None)),
        "satisfaction_score": (
            is_unattended & _bernoulli_trial("score", score_probability),
            _random_int("which score", 5) + 1.0,
        ),
    }
    dirty_columns = [
        F.when(is_selected, dirty_value)
        .otherwise(F.col(name).cast(schemas.CLINIC_RAW[name].dataType))
        .alias(DIRTY_COLUMNS[name])
        for name, (is_selected, dirty_value) in defect_specs.items()
    ]
    return _with_row_hash(data, seed).select(*schemas.RAW_COLUMNS, *dirty_columns)


def to_raw_table(dirty_df: DataFrame) -> DataFrame:
    """Convert :func:`inject_defects` output to the raw schema so it can be cleaned again."""
    return dirty_df.select(
        [F.col(DIRTY_COLUMNS.get(c, c)).alias(c) for c in schemas.RAW_COLUMNS]
    )


def append_duplicates(df: DataFrame, share: float = 0.05, seed: int = 42) -> DataFrame:
    """Append duplicate rows, flagged with is_copy, that make up ``share`` of the result."""
    if not 0 <= share <= 0.5:
        raise ValueError(
            "No row is copied twice, so the share must lie between 0 and 0.5"
        )
    is_selected = _bernoulli_trial("copy", share / (1 - share))
    copy_flags = F.when(is_selected, F.lit([False, True])).otherwise(F.lit([False]))
    return _with_row_hash(df, seed).select(
        *df.columns, F.explode(copy_flags).alias("is_copy")
    )
