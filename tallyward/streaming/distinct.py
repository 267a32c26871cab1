"""Streaming deduplication and an idempotent append sink for micro-batches."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyward import schemas
from tallyward.sources import storage
from tallyward.sources.tables import write_table


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate rows within and across micro-batches. Requires the update output mode.

    Each batch looks up its rows in the state store, so it never scans the history. There is no
    watermark because duplicates can arrive arbitrarily late. Unlike ``dropDuplicates``, an
    aggregation combines duplicates before the shuffle. The batch timestamp is stable across
    replays, so a row is new if and only if it has been seen with a single timestamp.
    """
    return (
        df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


@dataclass(frozen=True)
class IdempotentAppendTable:
    """An append-only table with one directory per micro-batch.

    A batch becomes visible once its commit marker is written. Replayed batches add no rows.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    partition_by: Sequence[str] = ()

    def last_batch(self) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        marker = storage.find_last_path(self.spark, f"{self.folder}/_batches/*")
        return int(marker.rpartition("/")[2]) if marker else -1

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        last_batch_id = self.last_batch()
        reader = self.spark.read.schema(schemas.schema(self.schema, batch=schemas.LONG))
        df = reader.parquet(self.folder) if last_batch_id >= 0 else reader.parquet()
        return df.filter(F.col("batch") <= last_batch_id).select(*self.schema.names)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch unless it is already committed."""
        if batch_id <= self.last_batch():
            # Spark only saves state when a batch is executed, so run it even if already committed.
            df.write.format("noop").mode("append").save()
            return
        write_table(df, f"{self.folder}/batch={batch_id}", self.partition_by)
        storage.write_text_file(self.spark, f"{self.folder}/_batches/{batch_id:012d}")
