"""Read uploaded appointment files into a DataFrame of numbered lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyward.functions import measures as M
from tallyward.sources import storage


def read_uploaded_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per line of the files at ``path``: file_name, line_no, received_at, line_text.

    Large files are split across tasks. Each task numbers the lines in its own block, offset by
    the line counts of the preceding blocks, so no file is sorted or read by a single task.
    """
    storage.require_input(spark, path, "uploaded files")
    # Spark reports the path as a URI. Escape "+" so that url_decode does not turn it into a space.
    file_name = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    # Materialize so that both uses below see the same positions even if tasks are retried.
    lines = storage.materialize(
        spark.read.text(path).select(
            file_name.alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.col("_metadata.file_modification_time").alias("received_at"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line_text"),
        )
    )
    block_stats = lines.groupBy("file_name", "block").agg(
        *M.alias_columns(line_count=M.rows(), last_position=F.max("position"))
    )
    last_line_no = F.sum("line_count").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets = block_stats.select(
        "file_name", "block", (last_line_no - F.col("last_position")).alias("offset")
    )
    line_no = (F.col("position") + F.col("offset")).alias("line_no")
    return lines.join(storage.materialize(offsets), ["file_name", "block"]).select(
        "file_name", line_no, "received_at", "line_text"
    )


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file at ``path`` is added, removed or modified.

    Only file metadata is read, not the contents.
    """
    storage.require_input(spark, path, "uploaded files")
    files = spark.read.format("binaryFile").load(path)
    count, digest = files.agg(
        M.rows(), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count}:{digest}"
