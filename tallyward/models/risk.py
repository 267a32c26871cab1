"""Risk scores for appointment no-shows and patient dropout."""

import datetime
import math
from collections.abc import Mapping

from pyspark.ml.feature import VarianceThresholdSelector, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions import dates
from tallyward.functions import measures as M
from tallyward.operators.joins import HotKeys, skew_safe_join
from tallyward.sources.storage import materialize, materialized

# Precision of the normal prior on each weight, which shrinks rare categories towards zero effect.
PRIOR_PRECISION = 10.0
# A patient's history gets full weight only once it is well over this many appointments.
HISTORY_SMOOTHING = 4.0
RETURN_WINDOW_DAYS = 90


def _target_encode_labels(
    train_df: DataFrame, score_df: DataFrame, features: list[str], base_rate: float
) -> DataFrame:
    """Return the mean log-odds effect of each categorical feature for each ``_profile``.

    A profile is a distinct combination of category values. A category's effect is its excess of
    positive training outcomes over the base rate, shrunk by the prior. The ``_pull`` columns hold
    the weight of a single training row in that effect.
    """
    profile_counts = (
        train_df.select("_profile", "_labels", "_hit")
        .unionByName(score_df.select("_profile", "_labels"), allowMissingColumns=True)
        .groupBy("_profile", "_labels")
        .agg(*M.alias_columns(seen=F.count("_hit"), hits=M.sum_or_zero("_hit")))
    )
    with materialized(profile_counts) as materialized_counts:
        exploded = (
            materialized_counts.select(
                "*", F.posexplode("_labels").alias("kind", "values")
            )
            .select(
                "_profile", "seen", "hits", "kind", F.explode("values").alias("value")
            )
            .withColumn("label", F.to_json(F.struct("kind", "value")))
        )
        row_weight = 1 / (F.sum("seen") * base_rate * (1 - base_rate) + PRIOR_PRECISION)
        effects = exploded.groupBy("label").agg(
            *M.alias_columns(
                effect=(F.sum("hits") - F.sum("seen") * base_rate) * row_weight,
                pull=row_weight,
            )
        )
        mean_exprs = [
            F.avg(F.when(F.col("kind") == index, F.col(stat))).alias(
                f"_{stat}_{feature}"
            )
            for index, feature in enumerate(features)
            for stat in ("effect", "pull")
        ]
        return materialize(
            skew_safe_join(exploded, effects, "label")
            .groupBy("_profile")
            .agg(*mean_exprs)
        )


def score_risk(
    train_df: DataFrame,
    score_df: DataFrame,
    target_col: str,
    numbers: Mapping[str, Column],
    labels: Mapping[str, Column],
) -> DataFrame:
    """Fit a logistic regression of ``target_col`` on ``train_df`` and add ``risk`` to ``score_df``.

    ``numbers`` are numeric features. They should be of order 1, and each gets a missing-value
    indicator. ``labels`` are categorical features, given as arrays since a row may have several
    values. They are target encoded with smoothing and joined from a lookup table, so any
    cardinality is supported without collisions. If the target or all features are constant in the
    training data, every row gets the smoothed base rate.
    """
    input_columns = score_df.columns
    num_rows, num_positives = train_df.agg(M.rows(), F.count_if(target_col)).first()
    base_rate = (num_positives + 1) / (num_rows + 2)
    baseline_df = score_df.withColumn("risk", F.lit(base_rate))
    if num_positives in (0, num_rows):
        return baseline_df

    train_df = train_df.withColumn("_hit", F.col(target_col).cast("double"))
    if labels:
        label_arrays = [
            F.coalesce(v.cast("array<string>"), F.lit([None])) for v in labels.values()
        ]
        all_labels = F.array(
            *[F.sort_array(F.array_distinct(values)) for values in label_arrays]
        )
        profile_cols = {"_labels": all_labels, "_profile": F.to_json(all_labels)}
        train_df, score_df = train_df.withColumns(profile_cols), score_df.withColumns(
            profile_cols
        )
        encodings = _target_encode_labels(train_df, score_df, list(labels), base_rate)
        train_df, score_df = (
            skew_safe_join(df, encodings, "_profile") for df in (train_df, score_df)
        )

    def assemble_features(df: DataFrame, row_residual: Column) -> DataFrame:
        values = [F.coalesce(value, F.lit(0.0)) for value in numbers.values()]
        values += [value.isNull().cast("double") for value in numbers.values()]
        for feature in labels:
            effect = F.col(f"_effect_{feature}") - row_residual * F.col(
                f"_pull_{feature}"
            )
            # Divide by the prior's standard deviation so the penalty does not shrink it again.
            values.append(effect * math.sqrt(PRIOR_PRECISION))
        feature_cols = {
            f"_feature_{index}": value for index, value in enumerate(values)
        }
        assembler = VectorAssembler(
            inputCols=list(feature_cols), outputCol="_all_features"
        )
        return assembler.transform(df.withColumns(feature_cols))

    # Use leave-one-out encoding for training rows, or rare categories would leak the target.
    train_features = assemble_features(train_df, F.col("_hit") - base_rate).select(
        "_all_features", "_hit"
    )
    with materialized(train_features) as examples:
        # Newton's method needs few iterations and converges to the same weights regardless of
        # row order, but it cannot handle constant features.
        selector = VarianceThresholdSelector(
            featuresCol="_all_features", outputCol="features"
        )
        selector_model = selector.fit(examples)
        if not selector_model.selectedFeatures:
            return baseline_df
        model = GeneralizedLinearRegression(
            family="binomial",
            labelCol="_hit",
            predictionCol="risk",
            regParam=PRIOR_PRECISION / (num_rows * base_rate * (1 - base_rate)),
        ).fit(selector_model.transform(examples))
    return model.transform(
        selector_model.transform(assemble_features(score_df, F.lit(0.0)))
    ).select(*input_columns, "risk")


def signed_log_scale(column: str, centre: float, scale: float) -> Column:
    """Centre and scale a column, then apply a signed log1p to dampen outliers without clipping."""
    scaled = (F.col(column) - centre) / scale
    return F.when(F.abs(scaled) < math.inf, F.signum(scaled) * F.log1p(F.abs(scaled)))


def _distinct_label_combinations(*columns: str) -> Column:
    """Collect the distinct combinations of ``columns`` in each group, including nulls."""
    return F.collect_set(F.struct(*columns)).alias("labels")


def predict_no_show_risk(
    appointments: DataFrame,
    patients: DataFrame,
    clinicians: DataFrame,
    cutoff: datetime.date,
) -> DataFrame:
    """Train on appointments before ``cutoff`` and score those on or after it.

    Features cover the booking, patient and clinician, plus the patient's attendance history on
    earlier days. Outcomes on or after the cutoff are never included in that history.
    """
    status = F.col("appointment_status")
    is_past = F.col("appointment_date") < cutoff
    bookings = materialize(
        appointments.filter(status.isin(M.COMPLETED, M.NO_SHOW))
        .dropna(subset="appointment_date")
        .withColumn("was_no_show", status == M.NO_SHOW)
        .drop("appointment_status")
        .distinct()
    )

    was_no_show = F.col("was_no_show")
    history_window = (
        Window.partitionBy("patient_id")
        .orderBy("appointment_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    demographics = patients.groupBy("patient_id").agg(
        F.max("age").alias("age"),
        _distinct_label_combinations("gender", "insurance_type"),
    )
    patient_history = (
        bookings.dropna(subset="patient_id")
        .groupBy("patient_id", "appointment_date")
        .agg(
            *M.alias_columns(
                missed=F.count_if(is_past & was_no_show),
                kept=F.count_if(is_past & ~was_no_show),
            )
        )
        .withColumns(
            {name: F.sum(name).over(history_window) for name in ("missed", "kept")}
        )
        .join(demographics, "patient_id", "left")
    )
    specializations = clinicians.select("clinician_id", "specialization")
    enriched = HotKeys(bookings, "patient_id").join(
        bookings, patient_history, "left", also_on=["appointment_date"]
    )
    enriched = HotKeys(bookings, "clinician_id").join(enriched, specializations, "left")
    enriched = materialize(enriched.fillna(0, ["missed", "kept"]))

    smoothed_total = F.col("missed") + F.col("kept") + HISTORY_SMOOTHING
    scored = score_risk(
        enriched.filter(is_past),
        enriched.filter(~is_past),
        "was_no_show",
        numbers={
            "age": signed_log_scale("age", 45.0, 20.0),
            "missed_before": 4 * F.col("missed") / smoothed_total,
            "kept_before": 4 * F.col("kept") / smoothed_total,
        },
        labels={
            "session_type": F.array("session_type"),
            "weekend": F.array(dates.is_weekend("appointment_date")),
            "gender": F.col("labels.gender"),
            "insurance_type": F.col("labels.insurance_type"),
            "specialization": F.array("specialization"),
        },
    )
    return scored.select(
        "appointment_id", was_no_show, F.col("risk").alias("no_show_probability")
    )


def predict_dropout_risk(
    data: DataFrame,
    learn_before: datetime.date,
    score_from: datetime.date,
    known_through: datetime.date,
) -> DataFrame:
    """Predict the probability that a new patient books nothing in the 90 days after their first day.

    The model trains on patients who started before ``learn_before`` and scores those who
    started on or after ``score_from``, using features from their first day only. The actual
    outcome is reported for those who started by ``known_through``.
    """
    categorical_cols = [
        "department",
        "appointment_type",
        "referral_source",
        "payment_status",
    ]
    patient_days = (
        data.dropna(subset="patient_id")
        .groupBy("patient_id", F.col("appointment_date").alias("first_date"))
        .agg(
            M.attendance_rate().alias("attendance"),
            M.mean_satisfaction().alias("satisfaction"),
            M.mean_wait_days().alias("wait"),
            F.avg("patient_age").alias("age"),
            _distinct_label_combinations(*categorical_cols),
        )
    )
    first_date = F.col("first_date")
    patient_window = Window.partitionBy("patient_id").orderBy(first_date)
    days_to_return = F.datediff(F.lead(first_date).over(patient_window), first_date)
    dropped_out = F.coalesce(days_to_return > RETURN_WINDOW_DAYS, F.lit(True))
    first_visits = materialize(
        patient_days.withColumns(
            {"dropped_out": dropped_out, "nth": F.row_number().over(patient_window)}
        ).filter(F.col("nth") == 1)
    )

    scored = score_risk(
        first_visits.filter(first_date < learn_before),
        first_visits.filter(first_date >= score_from),
        "dropped_out",
        numbers={
            "attendance": signed_log_scale("attendance", 0.5, 0.25),
            "satisfaction": signed_log_scale("satisfaction", 3.0, 1.0),
            "wait": signed_log_scale("wait", 0.0, 5.0),
            "age": signed_log_scale("age", 45.0, 20.0),
        },
        labels={name: F.col("labels")[name] for name in categorical_cols},
    )
    return scored.select(
        "patient_id",
        first_date,
        F.when(first_date <= known_through, F.col("dropped_out")).alias("dropped_out"),
        F.col("risk").alias("dropout_probability"),
    )
