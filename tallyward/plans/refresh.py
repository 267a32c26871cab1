"""End-to-end refresh of the flat tables: ingest, clean, audit, export, workbook and insights."""

import json
import logging
import time
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators.cleaning import cleaning_audit
from tallyward.operators.intake import LINE_KEY
from tallyward.plans import cleaning, exports, intake, reports
from tallyward.session import run_concurrently
from tallyward.sources import storage, uploads
from tallyward.sources.tables import is_complete, read_output_table, write_table

log = logging.getLogger(__name__)

AUDIT_TABLE = "cleaning_audit"
LOG_FOLDER = "refresh_log"


class Stage(NamedTuple):
    """A pipeline stage's upstream dependency and output tables."""

    after: str | None
    tables: list[str]


# Stages with the same upstream dependency run concurrently.
STAGES = {
    "ingest": Stage(None, [intake.INTAKE_TABLE]),
    "clean": Stage("ingest", [cleaning.CLEANED_TABLE, cleaning.CLEANED_CSV]),
    "audit": Stage("clean", [AUDIT_TABLE]),
    "export": Stage("clean", [exports.FLAT_EXPORT]),
    "workbook": Stage(
        "clean",
        [f"{reports.WORKBOOK_FOLDER}/{name}" for name in reports.WORKBOOK_REPORTS],
    ),
    "insights": Stage("clean", [reports.INSIGHT_TABLE]),
}


@dataclass(frozen=True)
class StageResult:
    """Result of a stage run. ``source`` identifies its input, and ``version`` its output."""

    stage: str
    status: str
    source: str | None = None
    version: str | None = None
    seconds: float = 0.0
    row_counts: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class RefreshPipeline:
    """Runs the refresh stages, writing each stage's output and latest result to ``folder``.

    Every stage fully overwrites its tables, so reruns are idempotent. A stage is skipped only if
    its output tables are complete and were built from its current input.
    """

    spark: SparkSession
    folder: str
    strict: bool = False
    years: tuple[int, ...] | None = None

    def from_files(
        self, path: str, stage: str | None = None, force: bool = False
    ) -> list[StageResult]:
        """Refresh from the CSV files at ``path``, resuming if they have not changed."""
        input_id = None if force else uploads.fingerprint_files(self.spark, path)
        return self._run(
            lambda: uploads.read_uploaded_lines(self.spark, path), input_id, stage
        )

    def from_lines(
        self, lines: DataFrame, stage: str | None = None, input_id: str | None = None
    ) -> list[StageResult]:
        """Refresh from a DataFrame of uploaded lines. Pass the same ``input_id`` again to resume."""
        return self._run(lambda: lines, input_id, stage)

    def last_outcome(self, stage: str) -> StageResult:
        """Return the stage's latest result: 'done', 'failed', 'started' if interrupted, or 'never run'."""
        try:
            return StageResult(
                **json.loads(storage.read_text_file(self.spark, self._log(stage)) or "")
            )
        except json.JSONDecodeError:
            return StageResult(stage, "never run")

    def tables(self) -> dict[str, DataFrame]:
        """Return the twelve output tables of a completed refresh, keyed by name."""
        spark, folder = self.spark, self.folder
        workbook_path = f"{folder}/{reports.WORKBOOK_FOLDER}"
        return {
            cleaning.CLEANED_TABLE: cleaning.load_cleaned(spark, folder),
            AUDIT_TABLE: read_output_table(spark, f"{folder}/{AUDIT_TABLE}"),
            exports.FLAT_EXPORT: exports.read_flat_export(spark, folder),
            reports.INSIGHT_TABLE: read_output_table(
                spark, f"{folder}/{reports.INSIGHT_TABLE}"
            ),
            **{
                name: read_output_table(spark, f"{workbook_path}/{name}")
                for name in reports.WORKBOOK_REPORTS
            },
        }

    def _log(self, stage: str) -> str:
        return f"{self.folder}/{LOG_FOLDER}/{stage}.json"

    def _record(self, result: StageResult) -> StageResult:
        log.info("Stage %s %s %s", result.stage, result.status, result.row_counts or "")
        storage.write_text_file(
            self.spark, self._log(result.stage), json.dumps(asdict(result))
        )
        return result

    def _run(
        self,
        read_lines: Callable[[], DataFrame],
        input_id: str | None,
        only_stage: str | None,
    ) -> list[StageResult]:
        if only_stage is not None and only_stage not in STAGES:
            raise ValueError(
                f"Unknown stage {only_stage!r}; the stages are {', '.join(STAGES)}"
            )
        run_stage = partial(
            self._run_stage, read_lines, input_id, may_skip=only_stage is None
        )
        results = []
        for _, stages in groupby(
            [only_stage] if only_stage else STAGES, key=lambda name: STAGES[name].after
        ):
            results += run_concurrently(
                self.spark, [partial(run_stage, stage) for stage in stages]
            )
        return results

    def _run_stage(
        self,
        read_lines: Callable[[], DataFrame],
        input_id: str | None,
        stage: str,
        may_skip: bool,
    ) -> StageResult:
        upstream_stage, tables = STAGES[stage]
        upstream_version = (
            self.last_outcome(upstream_stage).version if upstream_stage else input_id
        )
        source = (
            upstream_version
            and f"{upstream_version} strict={self.strict} years={self.years}"
        )
        last_result = self.last_outcome(stage)
        is_up_to_date = (
            may_skip
            and source
            and (last_result.status, last_result.source) == ("done", source)
        )
        if is_up_to_date and all(
            is_complete(self.spark, f"{self.folder}/{table}") for table in tables
        ):
            return replace(last_result, status="skipped", seconds=0.0)

        start_time = time.monotonic()
        self._record(StageResult(stage, "started", source))
        try:
            outputs = self._write(stage, read_lines)
            counts = run_concurrently(self.spark, [df.count for df in outputs.values()])
        except Exception:
            self._record(StageResult(stage, "failed", source))
            raise
        elapsed_seconds = round(time.monotonic() - start_time, 1)
        row_counts = dict(zip(outputs, counts, strict=True))
        return self._record(
            StageResult(
                stage, "done", source, uuid.uuid4().hex, elapsed_seconds, row_counts
            )
        )

    def _write(
        self, stage: str, read_lines: Callable[[], DataFrame]
    ) -> dict[str, DataFrame]:
        spark, folder = self.spark, self.folder
        if stage == "ingest":
            ingested = intake.ingest_uploads(read_lines(), folder)
            return {
                intake.ACCEPTED: ingested.accepted,
                intake.QUARANTINED: ingested.quarantined,
            }
        if stage == "clean":
            raw = intake.load_intake(spark, folder).accepted
            cleaned = cleaning.run_cleaning(
                raw, folder, self.strict, name_order=LINE_KEY
            )
            quarantined = read_output_table(
                spark, f"{folder}/{cleaning.DATE_QUARANTINE_TABLE}", raw.schema
            )
            return {
                cleaning.CLEANED_TABLE: cleaned,
                cleaning.DATE_QUARANTINE_TABLE: quarantined,
            }
        if stage == "audit":
            raw = intake.load_intake(spark, folder).accepted
            audit = cleaning_audit(raw, cleaning.load_cleaned(spark, folder))
            return {AUDIT_TABLE: write_table(audit, f"{folder}/{AUDIT_TABLE}")}
        if stage == "export":
            cleaned = cleaning.load_cleaned(spark, folder)
            return {exports.FLAT_EXPORT: exports.export_flat(cleaned, folder)}
        if stage == "workbook":
            return reports.management_workbook(
                spark, folder, self.years, with_detail=False
            )
        return {reports.INSIGHT_TABLE: reports.insight_report(spark, folder)}
