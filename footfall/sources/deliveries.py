"""Exactly-once ingestion using atomic, numbered commit folders that record their source."""

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis
from pyspark.sql.types import StructType

from footfall.operators.frames import empty_frame, union_by_name
from footfall.sources.folder import Folder


class SourceFile(NamedTuple):
    """A data file's path, size and modification time when it was listed."""

    path: str
    length: int
    modified: int


def list_files(spark: SparkSession, path: str) -> set[SourceFile]:
    """List a table's data files. ``path`` may be a single file or a folder."""
    files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "length", unix_millis("modificationTime"))
    )
    return {SourceFile(*row) for row in files_df.collect()}


def read_paths(
    spark: SparkSession, schema: StructType, paths: Collection[str]
) -> DataFrame:
    """Read Parquet files or folders, returning an empty DataFrame if ``paths`` is empty."""
    if not paths:
        return empty_frame(spark, schema)
    return spark.read.schema(schema).parquet(*sorted(paths)).select(*schema.names)


class CommitLog:
    """A log of numbered commit folders under ``path``. Supports one writer at a time.

    Each commit is staged in a hidden folder with its metadata (``note``) and renamed once complete, so after
    a crash the latest commit's metadata identifies what has been ingested.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._folder = Folder(spark, path)
        self.count = self._folder.last_number(_commit_folder_name)
        self.note = (
            json.loads(
                self._folder.read_text(f"{_commit_folder_name(self.count)}/_note.json")
            )
            if self.count
            else {}
        )

    def path_of(self, number: int) -> str:
        """Return the path of a commit."""
        return f"{self.path}/{_commit_folder_name(number)}"

    def everything(self) -> str:
        """Return a glob pattern matching all commit folders."""
        return f"{self.path}/[0-9]*"

    def add(self, write: Callable[[str], None], **metadata: Any) -> None:
        """Call ``write`` with a staging path, then publish that folder as the next commit."""
        staging_name = f".draft-{uuid.uuid4().hex}"
        write(f"{self.path}/{staging_name}")
        self._folder.create_text(f"{staging_name}/_note.json", json.dumps(metadata))
        self._folder.move(
            staging_name, self._folder, _commit_folder_name(self.count + 1)
        )
        self.count, self.note = self.count + 1, metadata

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed, based on the latest commit's ``batch_id``."""
        return batch_id <= self.note.get("batch_id", -1)

    def seen_files(self) -> set[SourceFile]:
        """Return the source ``files`` recorded in the latest commit."""
        return {SourceFile(*file) for file in self.note.get("files", [])}

    def unseen_rows(
        self, files: set[SourceFile], schema: StructType, taken: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return the rows in a table's ``files`` that have not been ingested yet.

        Normally only new files are read. If files were rewritten or moved, the whole table is diffed against
        the already ingested rows returned by ``taken``.
        """
        ingested_files = self.seen_files()
        if ingested_files <= files:
            return read_paths(
                self.spark, schema, [file.path for file in files - ingested_files]
            )
        return read_paths(self.spark, schema, [file.path for file in files]).exceptAll(
            taken()
        )


def _commit_folder_name(number: int) -> str:
    return f"{number:012d}"


class AppendOnlyTable:
    """A table with idempotent appends: each micro-batch is written once, even if it is replayed."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.deliveries = CommitLog(spark, path)
        self._schema = schema.toNullable()

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch unless it is already committed."""
        if not self.deliveries.has_batch(batch_id):
            self.deliveries.add(df.to(self._schema).write.parquet, batch_id=batch_id)

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return read_paths(
            self.deliveries.spark,
            self._schema,
            [self.deliveries.everything()][: self.deliveries.count],
        )


class PartialAggregateTable:
    """A table of partial aggregates combined by an associative ``merge``. Micro-batch writes are idempotent.

    Each batch is compacted with the newest parts while they are less than twice its accumulated size. Each active
    part is therefore at most half the size of the previous one, a read scans under twice the live rows, and a row is
    rewritten only O(log n) times. Files are sorted by ``order`` so that filters on those columns skip most pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame],
        order: Sequence[str],
    ):
        self.deliveries = CommitLog(spark, path)
        self._schema = schema.toNullable()
        self._merge = merge
        self._order = order

    def add(self, df: DataFrame, count: int, batch_id: int) -> None:
        """Write a micro-batch of ``count`` partial aggregates unless it is empty or already committed."""
        if not count or self.deliveries.has_batch(batch_id):
            return
        retained_parts, parts_to_merge = self._parts(), []
        while retained_parts and retained_parts[-1][1] < 2 * count:
            parts_to_merge.append(retained_parts.pop())
            count += parts_to_merge[-1][1]
        if parts_to_merge:
            df = self._merge(
                union_by_name(
                    self._read([number for number, _ in parts_to_merge]),
                    df.to(self._schema),
                )
            )
        sorted_df = df.to(self._schema).sortWithinPartitions(*self._order)
        self.deliveries.add(
            sorted_df.write.parquet, batch_id=batch_id, older_parts=retained_parts
        )

    def partial_results(self) -> DataFrame:
        """Read the active parts without merging them."""
        return self._read(self._numbers_in_use())

    def read(self) -> DataFrame:
        """Read and merge the partial aggregates."""
        return self._merge(self.partial_results())

    def unused_parts(self) -> list[str]:
        """Return the paths of parts superseded by compaction, for retention cleanup."""
        superseded = set(range(1, self.deliveries.count)).difference(
            self._numbers_in_use()
        )
        return [self.deliveries.path_of(number) for number in sorted(superseded)]

    def _numbers_in_use(self) -> list[int]:
        older_commits = [
            number for number, _ in self.deliveries.note.get("older_parts", [])
        ]
        return [*older_commits, self.deliveries.count] if self.deliveries.count else []

    def _parts(self) -> list[tuple[int, int]]:
        """Return the commit number and row count of each active part, oldest first."""
        latest = self.deliveries.count
        return (
            [
                *self.deliveries.note["older_parts"],
                (latest, self._read([latest]).count()),
            ]
            if latest
            else []
        )

    def _read(self, numbers: list[int]) -> DataFrame:
        return read_paths(
            self.deliveries.spark,
            self._schema,
            [self.deliveries.path_of(number) for number in numbers],
        )
