"""Helpers for reading Parquet file streams and starting checkpointed queries."""

import posixpath
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyward import schemas
from tallyward.errors import StorageError
from tallyward.sources import storage

MAX_BYTES_PER_BATCH = 64 * 2**30

# Late rows are always accepted, so there is no watermark to evict state. Use RocksDB to keep the
# state on disk instead of on the heap, and checkpoint changelogs instead of full snapshots.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SETTINGS_LOCK = threading.Lock()


def read_file_stream(
    spark: SparkSession,
    path: str,
    table_name: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files at ``path`` as a stream, using the input table's declared schema."""
    storage.require_input(spark, path, f"the {table_name} feed")
    if storage.is_file(spark, path):
        # The file source only watches directories and globs, so express a single file as a glob.
        parent, name = posixpath.split(path)
        path = posixpath.join(parent, "{" + name + "}")
    reader = spark.readStream.schema(schemas.TABLES[table_name])
    if max_files_per_batch:
        return reader.option("maxFilesPerTrigger", max_files_per_batch).parquet(path)
    return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH).parquet(path)


def get_commit_name(batch_id: int) -> str:
    """Return the commit name for a micro-batch, which is stable across replays."""
    return f"batch-{batch_id}"


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for any unset state store configs while a query starts."""
    with _SETTINGS_LOCK:
        unset_keys = [
            key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, _STATE_SETTINGS[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def start(
    spark: SparkSession, writer: DataStreamWriter, table_path: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint stored next to the target table.

    With an ``interval`` such as '1 minute', the query runs on a processing-time trigger.
    Otherwise it processes all available files and stops.
    """
    checkpoint = f"{table_path}_checkpoint"
    marker = f"{table_path}/_STREAMED"
    # Without the checkpoint, batch IDs would restart at 0 and new batches would look like replays.
    if storage.exists(spark, marker) and not storage.exists(
        spark, f"{checkpoint}/metadata"
    ):
        raise StorageError(
            f"{table_path} cannot be resumed without its checkpoint {checkpoint}"
        )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _state_store_defaults(spark):
        query = writer.trigger(**trigger).start(checkpointLocation=checkpoint)
    storage.write_text_file(spark, marker)
    return query
