"""An append-only Parquet table partitioned by date."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.operators.frames import empty_frame
from footfall.sources.folder import Folder


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table with one ``<day_column>=<date>`` partition per day. ``compression`` defaults to the session's codec."""

    spark: SparkSession
    path: str
    schema: StructType
    day_column: str = "agg_date"
    compression: str | None = None

    def partitions(self) -> list[str]:
        """List the names of the existing partition folders."""
        return [
            name
            for name in Folder(self.spark, self.path).names()
            if name.startswith(f"{self.day_column}=")
        ]

    def partitions_of(self, days: Collection[date]) -> set[str]:
        """Return the partition folder names for ``days``, whether or not they exist."""
        return {f"{self.day_column}={day.isoformat()}" for day in days}

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the whole table, or only ``days`` without listing the files of other partitions."""
        existing = self.partitions()
        return self.read_folders(
            existing
            if days is None
            else sorted(self.partitions_of(days).intersection(existing))
        )

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read the given partition folders, specified relative to the table path."""
        if not folders:
            return empty_frame(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders)).select(
            *self.schema.names
        )

    def append(self, df: DataFrame, rebalance: bool = True) -> None:
        """Append rows. Rebalancing coalesces small partitions into few files and splits skewed ones across tasks."""
        df = df.to(self.schema)
        output_df = df.hint("rebalance", self.day_column) if rebalance else df
        output_df.write.mode("append").partitionBy(self.day_column).parquet(
            self.path, compression=self.compression
        )
