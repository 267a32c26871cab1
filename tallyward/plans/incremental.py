"""Incrementally merge deliveries (batches of raw rows) into the cleaned table, matching a full rebuild."""

import posixpath
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward import schemas
from tallyward.errors import StorageError
from tallyward.functions import dates
from tallyward.functions.digests import DIGEST_SCHEMA, row_digest
from tallyward.operators import cleaning
from tallyward.operators.features import add_reporting_columns
from tallyward.operators.totals import union_all
from tallyward.plans.cleaning import (
    CLEANED_TABLE,
    DATE_QUARANTINE_TABLE,
    DELIVERIES_FOLDER,
    load_cleaned,
)
from tallyward.session import run_concurrently
from tallyward.sources import storage
from tallyward.sources.tables import conform_to_schema, write_table

_STAGED_MARKER = "_STAGED"
_APPLIED_MARKER = "_APPLIED"
_REPAIRED_PART = "repaired"
_PARTITION_COLUMNS = ("year", "month_num", "part")

# Schemas of the datasets staged for each delivery. A period is a month in yyyyMM form, e.g. 202403.
_PART_SCHEMAS = {
    "rows": schemas.schema(
        schemas.DATED_APPOINTMENTS,
        digest=DIGEST_SCHEMA,
        is_sound=schemas.BOOLEAN,
        period=schemas.INT,
    ),
    "fees": schemas.schema(
        appointment_type=schemas.STRING,
        session_fee=schemas.DOUBLE,
        frequency=schemas.LONG,
    ),
    "names": schemas.schema(therapist_id=schemas.STRING, donor_name=schemas.STRING),
    "needs": schemas.schema(
        period=schemas.INT, appointment_type=schemas.STRING, therapist_id=schemas.STRING
    ),
}


def _with_digest(df: DataFrame) -> DataFrame:
    return df.withColumn("digest", row_digest(schemas.DATED_APPOINTMENTS.names))


def _union_digests(*dfs: DataFrame) -> DataFrame:
    # Flatten the digest: Spark sorts and joins two numeric columns much faster than a struct.
    return union_all(df.select("digest.*") for df in dfs)


def _find_duplicate_digests(history: DataFrame, *dfs: DataFrame) -> DataFrame:
    """Return the digests in ``history`` that also occur in ``dfs``, with no shuffle if ``dfs`` are small."""
    return _union_digests(history).join(
        _union_digests(*dfs), DIGEST_SCHEMA.names, "left_semi"
    )


def _exclude_digests(df: DataFrame, digests: DataFrame) -> DataFrame:
    unmatched = df.select("*", "digest.*").join(
        digests, DIGEST_SCHEMA.names, "left_anti"
    )
    return unmatched.select(*schemas.CLINIC_DATA.names)


def _rebalance_by_month(df: DataFrame) -> DataFrame:
    """Rebalance by month to avoid writing many small files. Spark splits oversized partitions."""
    return df.hint("rebalance", "year", "month_num")


class IncrementalCleaner:
    """Incrementally maintains the cleaned table in ``folder`` without rewriting valid rows.

    Each month has one partition per delivery, holding the valid rows first seen in that delivery,
    and one partition holding all repaired rows. The small repaired partition is rewritten when the
    month receives new rows, or when a median fee or therapist name imputed in it has changed.

    Each delivery is staged first: its filtered, deduplicated rows with their digests, its fee counts
    and therapist names, and the medians and names that each month depends on. The imputation lookups
    are aggregated from these small summaries, never from the full history. Staged data is immutable
    and a delivery is marked applied only after it is written, so the next call completes an
    interrupted run.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._staging = f"{folder}/{DELIVERIES_FOLDER}"
        self._table = f"{folder}/{CLEANED_TABLE}"

    def applied(self) -> list[str]:
        """Return the names of the deliveries already merged into the cleaned table."""
        return self._marked(_APPLIED_MARKER)

    def read(self) -> DataFrame:
        """Read the cleaned table."""
        return load_cleaned(self.spark, self.folder)

    def apply(self, name: str, raw: DataFrame) -> list[int]:
        """Merge a named delivery idempotently and return the periods that changed."""
        storage.require_valid_folder_name(name)
        staged_deliveries = self._marked(_STAGED_MARKER)
        if not staged_deliveries and storage.exists(self.spark, f"{self._table}/*"):
            raise StorageError(
                f"{self._table} was not built from deliveries, so its raw rows are unknown; "
                "use another folder and add those rows there as the first delivery"
            )
        periods = self._finish_staged()
        if name not in staged_deliveries:
            self._stage(
                name, conform_to_schema(raw, schemas.CLINIC_RAW, f"Delivery {name}")
            )
            periods += self._finish_staged()
        return sorted(set(periods))

    def _finish_staged(self) -> list[int]:
        periods = []
        for delivery in sorted(set(self._marked(_STAGED_MARKER)) - set(self.applied())):
            periods += self._rewrite(self.applied(), delivery)
            self._mark(delivery, _APPLIED_MARKER)
        return periods

    def _mark(self, delivery: str, marker: str) -> None:
        storage.write_text_file(self.spark, f"{self._staging}/log/{delivery}/{marker}")

    def _marked(self, marker: str) -> list[str]:
        marker_paths = storage.find(self.spark, f"{self._staging}/log/*/{marker}")
        return [posixpath.basename(posixpath.dirname(path)) for path in marker_paths]

    def _path(self, dataset: str, delivery: str) -> str:
        return f"{self._staging}/{dataset}/delivery={delivery}"

    def _part(self, dataset: str, deliveries: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(_PART_SCHEMAS[dataset]).option(
            "basePath", f"{self._staging}/{dataset}"
        )
        df = reader.parquet(*[self._path(dataset, delivery) for delivery in deliveries])
        return df.select(*_PART_SCHEMAS[dataset].names)

    def _stage(self, delivery: str, raw: DataFrame) -> None:
        normalized = cleaning.normalize_dates(cleaning.nan_to_null(raw))
        defects = cleaning.defect_conditions()
        needs_repair = (defects["negative_fees"] | defects["missing_names"]).eqNullSafe(
            True
        )
        partition_cols = {
            "is_sound": ~needs_repair,
            "period": dates.period("appointment_date"),
        }
        filtered = cleaning.apply_row_level_rules(normalized).withColumns(
            partition_cols
        )
        sample = cleaning.sample_for_skew_detection(raw)
        deduplicated = cleaning.drop_exact_duplicates(
            filtered, raw.count(), list(partition_cols), sample
        )
        staged_rows = write_table(
            _with_digest(deduplicated),
            self._path("rows", delivery),
            list(partition_cols),
        )
        dependencies = staged_rows.select(
            "period",
            F.when(defects["negative_fees"], F.col("appointment_type")).alias(
                "appointment_type"
            ),
            F.when(defects["missing_names"], F.col("therapist_id")).alias(
                "therapist_id"
            ),
        )
        summaries = {
            "fees": cleaning.count_fees(normalized),
            "names": cleaning.donor_names(staged_rows),
            "needs": dependencies.distinct(),
            DATE_QUARANTINE_TABLE: cleaning.unreadable_dates(raw),
        }
        write_tasks = [
            partial(write_table, df, self._path(dataset, delivery))
            for dataset, df in summaries.items()
        ]
        run_concurrently(self.spark, write_tasks)
        self._mark(delivery, _STAGED_MARKER)

    def _lookups(self, deliveries: Sequence[str]) -> list[DataFrame]:
        """Build the median fee and therapist name lookup tables for the given deliveries."""
        grouped_fees = self._part("fees", deliveries).groupBy(
            "appointment_type", "session_fee"
        )
        grouped_names = self._part("names", deliveries).groupBy("therapist_id")
        return [
            cleaning.compute_median_fees(
                grouped_fees.agg(F.sum("frequency").alias("frequency"))
            ),
            grouped_names.agg(F.max("donor_name").alias("donor_name")),
        ]

    def _stale_periods(
        self, applied: Sequence[str], delivery: str, lookups: Sequence[DataFrame]
    ) -> list[int]:
        """Return the periods to rewrite. There is one per month at most, so collecting is safe."""
        stale = [self._part("needs", [delivery])]
        for current, previous in zip(
            lookups, self._lookups(applied) if applied else []
        ):
            join_key = current.columns[0]
            stale.append(
                self._part("needs", applied).join(
                    current.subtract(previous), join_key, "left_semi"
                )
            )
        return sorted(
            row.period for row in union_all(stale).select("period").distinct().collect()
        )

    def _rewrite(self, applied: Sequence[str], delivery: str) -> list[int]:
        deliveries = [*applied, delivery]
        with storage.Scratch() as scratch:
            write_tasks = [
                partial(scratch.write, df) for df in self._lookups(deliveries)
            ]
            lookups = run_concurrently(self.spark, write_tasks)
            periods = self._stale_periods(applied, delivery, lookups)

            def read_staged(delivery_names: Sequence[str], is_valid: bool) -> DataFrame:
                predicate = (F.col("is_sound") == is_valid) & F.col("period").isin(
                    periods
                )
                return self._part("rows", delivery_names).filter(predicate)

            new_rows = add_reporting_columns(read_staged([delivery], True))
            imputed = scratch.write(
                _with_digest(
                    cleaning.apply_cross_row_rules(
                        read_staged(deliveries, False), *lookups
                    )
                )
            )
            duplicate_digests = _find_duplicate_digests(new_rows, imputed)
            if applied:
                existing_digests = scratch.write(
                    _find_duplicate_digests(
                        read_staged(applied, True), new_rows, imputed
                    )
                )
                new_rows, duplicate_digests = _exclude_digests(
                    new_rows, existing_digests
                ), duplicate_digests.union(existing_digests)
            repaired = scratch.write(
                _rebalance_by_month(
                    _exclude_digests(imputed, scratch.write(duplicate_digests))
                )
            )
            rows_by_part = {
                f"from-{delivery}": _rebalance_by_month(new_rows),
                _REPAIRED_PART: repaired,
            }
            part_dfs = [
                df.select(*schemas.CLINIC_DATA.names, F.lit(part).alias("part"))
                for part, df in rows_by_part.items()
            ]
            write_table(
                union_all(part_dfs),
                self._table,
                _PARTITION_COLUMNS,
                keep_other_partitions=bool(applied),
            )
            if applied:
                self._empty_stale_repairs(periods, repaired)
        return periods

    def _empty_stale_repairs(self, periods: Sequence[int], repaired: DataFrame) -> None:
        """Truncate repaired partitions whose rows are now all duplicates of valid rows.

        Dynamic partition overwrite only replaces partitions that receive rows, so it skips these.
        """
        non_empty_periods = (
            repaired.select(dates.period("appointment_date")).distinct().collect()
        )
        for period in set(periods) - {period for (period,) in non_empty_periods}:
            path = f"{self._table}/year={period // 100}/month_num={period % 100}/part={_REPAIRED_PART}"
            if storage.exists(self.spark, path):
                write_table(
                    repaired.drop(*_PARTITION_COLUMNS).filter(F.lit(False)), path
                )
