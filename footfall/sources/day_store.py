"""Date-partitioned tables with atomic multi-table partition replacement, using a write-then-publish protocol.

Overwriting partitions in place exposes readers to inconsistent tables, and loses a partition if the job
fails between the delete and the move. Instead, each run writes ``<table>/run=<id>/<day>`` folders
alongside the existing ones. They become visible once the next version file, a small numbered manifest,
references them. Nothing is ever deleted, so in-flight queries finish on the version they started with.
"""

import json
import uuid
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.sources.day_table import DatePartitionedTable
from footfall.sources.folder import Folder
from footfall.workspace import run_concurrently

# Maps table name -> partition folder -> the run that wrote the partition.
PartitionRuns = dict[str, dict[str, str]]


@dataclass(frozen=True)
class StoreVersion:
    """A published version of all tables. ``batch_id`` is the last micro-batch committed by a stream."""

    number: int = 0
    batch_id: int = -1
    runs: PartitionRuns = field(default_factory=dict)


class DatePartitionedStore:
    """Versioned Parquet tables under one folder, each partitioned by ``day_column``.

    All reads use the version in ``edition``: the latest when the store was opened, or the last one it published.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schemas: Mapping[str, StructType],
        day_column: str = "agg_date",
    ):
        self.spark = spark
        self._tables = {
            name: DatePartitionedTable(
                spark, f"{folder}/{name}", schemas[name], day_column
            )
            for name in schemas
        }
        self._editions = Folder(spark, f"{folder}/editions")
        latest_version = self._editions.last_number(_version_file_name)
        self.edition = (
            self._load(_version_file_name(latest_version))
            if latest_version
            else StoreVersion()
        )

    def has(self, name: str) -> bool:
        """Return whether a table has ever been published, even if empty."""
        return name in self.edition.runs

    def read(self, name: str, days: Collection[date] | None = None) -> DataFrame:
        """Read a table's published rows, optionally restricted to ``days``."""
        table = self._tables[name]
        runs = self.edition.runs.get(name, {})
        partitions = (
            runs.keys() if days is None else runs.keys() & table.partitions_of(days)
        )
        return table.read_folders(
            [f"{runs[partition]}/{partition}" for partition in sorted(partitions)]
        )

    def write(self, tables: Mapping[str, DataFrame]) -> PartitionRuns:
        """Stage ``tables`` as a new run, invisible to readers until published. They may be derived from this store."""
        run = f"run={datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        staging_tables = {
            name: replace(self._tables[name], path=f"{self._tables[name].path}/{run}")
            for name in tables
        }
        run_concurrently(
            self.spark,
            (partial(staging_tables[name].append, df) for name, df in tables.items()),
        )
        return {
            name: dict.fromkeys(table.partitions(), run)
            for name, table in staging_tables.items()
        }

    def publish(
        self,
        staged_runs: PartitionRuns,
        days: Collection[date] | None,
        batch_id: int = -1,
    ) -> None:
        """Atomically replace each staged table's ``days`` with its staged partitions; None replaces all days."""
        current = self.edition
        while self._editions.has(
            concurrent_version_file := _version_file_name(current.number + 1)
        ):
            current = self._load(concurrent_version_file)
        runs = dict(current.runs)
        for name, new_partitions in staged_runs.items():
            old_partitions = runs.get(name, {})
            replaced = (
                old_partitions
                if days is None
                else self._tables[name].partitions_of(days)
            )
            runs[name] = {
                day: run for day, run in old_partitions.items() if day not in replaced
            } | new_partitions
        new_version = StoreVersion(
            current.number + 1, max(batch_id, current.batch_id), runs
        )
        self._editions.create_text(
            _version_file_name(new_version.number),
            json.dumps(asdict(new_version), indent=1),
        )
        self.edition = new_version

    def replace_days(
        self, tables: Mapping[str, DataFrame], days: Collection[date] | None
    ) -> None:
        """Write and publish in one call."""
        self.publish(self.write(tables), days)

    def unused_runs(self) -> list[str]:
        """Return the paths of runs not referenced by the current version, for retention cleanup."""
        runs = self.edition.runs
        return [
            f"{table.path}/{run}"
            for name, table in self._tables.items()
            for run in Folder(self.spark, table.path).names()
            if run not in runs.get(name, {}).values()
        ]

    def _load(self, file_name: str) -> StoreVersion:
        return StoreVersion(**json.loads(self._editions.read_text(file_name)))


def _version_file_name(number: int) -> str:
    return f"{number:012d}.json"
