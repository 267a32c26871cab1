"""Streaming ingestion of uploaded lines: parse, quarantine invalid lines and deduplicate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyward.operators.intake import LINE_KEY, parse_lines
from tallyward.plans.intake import (
    INTAKE_SCHEMA,
    OUTCOME_COLUMN,
    QUARANTINED,
    IntakeResult,
    with_outcome,
)
from tallyward.streaming import feeds
from tallyward.streaming.distinct import IdempotentAppendTable, deduplicate_stream


def _table(spark: SparkSession, folder: str) -> IdempotentAppendTable:
    return IdempotentAppendTable(
        spark, f"{folder}/streamed_uploads", INTAKE_SCHEMA, [OUTCOME_COLUMN]
    )


def start_intake(
    lines: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append new appointments and quarantined lines to one table, so both commit atomically.

    Only quarantined lines keep their file name and line number, so appointments are deduplicated
    across files. Headers are not validated because a line can arrive before its header.
    """
    is_quarantined = F.col(OUTCOME_COLUMN) == QUARANTINED
    lineage_columns = {name: F.when(is_quarantined, F.col(name)) for name in LINE_KEY}
    parsed = with_outcome(parse_lines(lines)).withColumns(lineage_columns)
    table = _table(lines.sparkSession, folder)
    writer = (
        deduplicate_stream(parsed)
        .writeStream.outputMode("update")
        .foreachBatch(table.append)
    )
    return feeds.start(lines.sparkSession, writer, table.folder, interval)


def read_appointments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated appointments ingested so far."""
    return IntakeResult(_table(spark, folder).read()).accepted.drop(*LINE_KEY)


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines quarantined so far, with their rejection reasons."""
    return IntakeResult(_table(spark, folder).read()).quarantined
