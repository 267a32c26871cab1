"""A merge-on-read Parquet table that supports upserts and deletes by key."""

import operator
import posixpath
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyward import schemas
from tallyward.sources import storage
from tallyward.sources.buckets import read_bucketed, write_bucketed
from tallyward.sources.tables import is_complete, write_table

DELETED_COLUMN = "is_deleted"


def _parse_generation(commit_path: str) -> int:
    return int(posixpath.basename(posixpath.dirname(commit_path)))


@dataclass(frozen=True)
class UpsertTable:
    """A table stored as a base snapshot plus deltas, each in its own directory.

    Each commit writes a new directory, ``<generation>/<position>-<name>``, which becomes visible
    only once Spark writes its success marker. Commits are therefore atomic, and idempotent by
    name. After ``compact_after`` deltas, the next commit compacts the table into a full snapshot
    in a new generation. Older generations are no longer read.

    Set ``bucketed`` for tables that grow with the data. The snapshot is then bucketed by key, so
    neither reads nor joins against :meth:`parts` shuffle it. Bucketed keys must not be null.

    Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]
    compact_after: int = 16
    bucketed: bool = False
    _written: dict[int, list[storage.WrittenFiles]] = field(
        default_factory=dict, init=False
    )

    def has(self, name: str) -> bool:
        """Return whether a commit with this name has completed."""
        storage.require_valid_folder_name(name)
        return is_complete(self.spark, f"{self.folder}/*/????-{name}")

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first commit."""
        return reduce(lambda a, b: a.unionByName(b), self.parts())

    def parts(self) -> list[DataFrame]:
        """Return the current rows as disjoint DataFrames. A union would lose their partitioning."""
        return self._resolve(self._live_commits())

    def commit(self, name: str, changes: DataFrame) -> None:
        """Upsert ``changes`` (at most one row per key), deleting keys where ``is_deleted`` is true."""
        if self.has(name):
            return
        if DELETED_COLUMN not in changes.columns:
            changes = changes.withColumn(DELETED_COLUMN, F.lit(False))
        changes = changes.select(*self.schema.names, DELETED_COLUMN)

        commits = self._live_commits()
        if not commits:
            self._write(
                changes.filter(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN), 0, 0, name
            )
            return
        generation = _parse_generation(commits[0])
        if len(commits) <= self.compact_after:
            self._write(changes, generation, len(commits), name)
        else:
            with storage.materialized(changes) as materialized_changes:
                self._write(
                    self.with_changes(materialized_changes), generation + 1, 0, name
                )
            self.expire()

    def with_changes(self, changes: DataFrame) -> DataFrame:
        """Merge ``changes``, which must have ``is_deleted``, into the rows without committing."""
        upserts = changes.filter(~F.col(DELETED_COLUMN)).select(self.schema.names)
        return self._unchanged(self.read(), changes).unionByName(upserts)

    def expire(self, keep: int = 1) -> None:
        """Delete the data of superseded generations, retaining the last ``keep`` for active readers.

        Only files written by this instance are deleted. Success markers are retained because
        they record which commits were applied.
        """
        for generation in sorted(self._written):
            if generation < _parse_generation(self._live_commits()[0]) - keep:
                for files in self._written.pop(generation):
                    files.remove()

    def _bucket_note(self, generation: int) -> str:
        return f"{self.folder}/{generation:08d}/_buckets"

    def _write(self, df: DataFrame, generation: int, position: int, name: str) -> None:
        path = f"{self.folder}/{generation:08d}/{position:04d}-{name}"
        if self.bucketed and position == 0:
            num_buckets = self.spark.conf.get("spark.sql.shuffle.partitions")
            storage.write_text_file(
                self.spark, self._bucket_note(generation), num_buckets
            )
            write_bucketed(df, path, self.keys, int(num_buckets))
        else:
            write_table(df, path)
        self._written.setdefault(generation, []).append(
            storage.WrittenFiles(self.spark, path)
        )

    def _unchanged(self, current: DataFrame, changes: DataFrame) -> DataFrame:
        changed_keys = changes.select(
            [F.col(key).alias(f"changed_{key}") for key in self.keys]
        )
        # A null-safe comparison would prevent the planner from using the bucketing for this join.
        equal = operator.eq if self.bucketed else F.equal_null
        join_condition = [
            equal(F.col(key), F.col(f"changed_{key}")) for key in self.keys
        ]
        return current.join(changed_keys, join_condition, "left_anti")

    def _live_commits(self) -> list[str]:
        """Return the paths of the latest snapshot and its deltas, oldest first."""
        snapshot_marker = storage.find_last_path(
            self.spark, f"{self.folder}/*/0000-*/{storage.SUCCESS_MARKER}"
        )
        if snapshot_marker is None:
            return []
        generation_dir = posixpath.dirname(posixpath.dirname(snapshot_marker))
        markers = storage.find(
            self.spark, f"{generation_dir}/*/{storage.SUCCESS_MARKER}"
        )
        return [posixpath.dirname(marker) for marker in markers]

    def _resolve(self, commits: list[str]) -> list[DataFrame]:
        snapshot_reader = self.spark.read.schema(self.schema)
        if not commits:
            # An always-false filter lets the optimizer eliminate joins against a new table.
            return [snapshot_reader.parquet().filter(F.lit(False))]
        num_buckets = storage.read_text_file(
            self.spark, self._bucket_note(_parse_generation(commits[0]))
        )
        if num_buckets:
            snapshot = read_bucketed(
                self.spark, commits[0], self.schema, self.keys, int(num_buckets)
            )
        else:
            snapshot = snapshot_reader.parquet(commits[0])
        if len(commits) == 1:
            return [snapshot]

        delta_reader = self.spark.read.schema(
            schemas.schema(self.schema, **{DELETED_COLUMN: schemas.BOOLEAN})
        )
        # Commit directory names start with the position, and keys are unique within a commit.
        position = F.substring_index("_metadata.file_path", "/", -2).substr(1, 4)
        changes = delta_reader.parquet(*commits[1:]).withColumn("_position", position)
        newest_first = Window.partitionBy(*self.keys).orderBy(F.desc("_position"))
        ranked = changes.withColumn("_rank", F.row_number().over(newest_first))
        latest = ranked.filter((F.col("_rank") == 1) & ~F.col(DELETED_COLUMN)).select(
            snapshot.columns
        )
        return [self._unchanged(snapshot, changes), latest]
