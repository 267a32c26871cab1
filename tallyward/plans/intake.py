"""Ingest uploaded appointment lines as typed rows and quarantine those that fail validation."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward import schemas
from tallyward.operators.intake import LINE_KEY, QUARANTINE_COLUMNS, validate_uploads
from tallyward.sources.tables import read_output_table, require_columns, write_table

INTAKE_TABLE = "uploads"
OUTCOME_COLUMN = "outcome"
ACCEPTED = "accepted"
QUARANTINED = "quarantined"

INTAKE_SCHEMA = schemas.schema(
    schemas.schema(file_name=schemas.STRING, line_no=schemas.LONG),
    schemas.CLINIC_RAW,
    reason=schemas.STRING,
    line_text=schemas.STRING,
    outcome=schemas.STRING,
)


@dataclass(frozen=True)
class IntakeResult:
    """Accepted rows and quarantined lines, stored as two partitions of one table."""

    table: DataFrame

    @property
    def accepted(self) -> DataFrame:
        """Accepted rows with their file name, line number and 16 typed columns."""
        return self.table.filter(F.col(OUTCOME_COLUMN) == ACCEPTED).select(
            *LINE_KEY, *schemas.RAW_COLUMNS
        )

    @property
    def quarantined(self) -> DataFrame:
        """Rejected lines with their file name, line number, rejection reason and raw text."""
        return self.table.filter(F.col(OUTCOME_COLUMN) == QUARANTINED).select(
            *QUARANTINE_COLUMNS
        )


def with_outcome(parsed: DataFrame) -> DataFrame:
    """Label each parsed line as accepted or quarantined. Only quarantined lines keep their raw text."""
    is_valid = F.col("reason").isNull()
    return parsed.select(
        *LINE_KEY,
        *schemas.RAW_COLUMNS,
        "reason",
        F.when(~is_valid, F.col("line_text")).alias("line_text"),
        F.when(is_valid, ACCEPTED).otherwise(QUARANTINED).alias(OUTCOME_COLUMN),
    )


def ingest_uploads(lines: DataFrame, folder: str) -> IntakeResult:
    """Validate all lines and persist both outcomes in a single write, so each line is parsed once."""
    require_columns(
        lines.columns, [*LINE_KEY, "line_text"], "The table of uploaded lines"
    )
    validated = with_outcome(validate_uploads(lines))
    return IntakeResult(
        write_table(
            validated, f"{folder}/{INTAKE_TABLE}", partition_by=[OUTCOME_COLUMN]
        )
    )


def load_intake(spark: SparkSession, folder: str) -> IntakeResult:
    """Read the table that :func:`ingest_uploads` wrote to ``folder``."""
    return IntakeResult(
        read_output_table(spark, f"{folder}/{INTAKE_TABLE}", INTAKE_SCHEMA)
    )
