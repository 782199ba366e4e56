"""The result store: the channel, hour and click tables that the dashboard reads, and their validation rules."""

import logging
from collections import ChainMap
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    expr,
    first,
    length,
    localtimestamp,
    monotonically_increasing_id,
    size,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DecimalType, StructType

from footfall.functions.clock import is_among_days
from footfall.schema import (
    BIGINT,
    CHANNEL_RESULT_SCHEMA,
    CLICK_RESULT_SCHEMA,
    DATE,
    HOUR_RESULT_SCHEMA,
    TEXT,
    columns,
    concat_schemas,
)
from footfall.sources.day_store import DatePartitionedStore, PartitionRuns
from footfall.sources.tables import read_table
from footfall.workspace import Snapshot, run_concurrently, snapshot, snapshot_with_days

log = logging.getLogger(__name__)

# Column limits of the store: string lengths in code points, and the exclusive bound of a decimal(10,2).
MAX_CHANNEL_LENGTH = 100
MAX_TARGET_LENGTH = 200
AVG_AMOUNT_BOUND = 100_000_000

_METADATA_COLUMNS = ("row_id", "created_at", "updated_at")


class DuplicateKeyError(ValueError):
    """Raised when the rows to be written contain a duplicate key."""


def unique_snapshot(rows: DataFrame, key: Sequence[str], **metrics: Column) -> Snapshot:
    """Snapshot ``rows``, raising :class:`DuplicateKeyError` if ``key`` is not unique. Nulls compare as equal."""
    value_columns = (
        first(name).alias(name) for name in rows.columns if name not in key
    )
    by_key = rows.groupBy(*key).agg(*value_columns, count("*").alias("_copies"))
    result = snapshot(
        by_key,
        repeated=F.min(when(col("_copies") > 1, to_json(struct(*key)))),
        **metrics,
    )
    if result.metrics["repeated"] is not None:
        raise DuplicateKeyError(
            f"A key comes more than once: {result.metrics['repeated']}"
        )
    return replace(result, frame=result.frame.select(*rows.columns))


@dataclass(frozen=True)
class ResultTable:
    """The definition of one result table."""

    name: str
    schema: StructType
    key: tuple[str, ...]
    optional: tuple[str, ...] = ()

    @property
    def history(self) -> str:
        """The name of the input table with the historical rows that predate the store."""
        return f"{self.name}_history"

    @property
    def figures(self) -> StructType:
        """The schema of a job's output: no metadata columns, and ``avg_amount`` widened to fit any value."""
        types = {
            field.name: field.dataType
            for field in self.schema
            if field.name not in _METADATA_COLUMNS
        }
        if "avg_amount" in types:
            types["avg_amount"] = DecimalType(21, 2)
        return columns(**types)

    def broken_rules(self) -> Column:
        """Return an array of the validation rules that a computed row violates; empty if the row is valid."""
        names = self.figures.names
        limit_checks = {
            "utm_medium": when(
                length("utm_medium") > MAX_CHANNEL_LENGTH, "channel_too_long"
            ),
            "target_id": when(
                length("target_id") > MAX_TARGET_LENGTH, "target_too_long"
            ),
            "avg_amount": when(
                F.abs("avg_amount") >= AVG_AMOUNT_BOUND, "avg_amount_overflow"
            ),
        }
        missing_required = expr(
            " OR ".join(
                f"{name} IS NULL" for name in names if name not in self.optional
            )
        )
        rules = [limit_checks[name] for name in names if name in limit_checks] + [
            when(missing_required, "missing_value")
        ]
        return array_compact(array(*rules))


CHANNEL_TABLE = ResultTable(
    "channel",
    CHANNEL_RESULT_SCHEMA,
    ("agg_date", "utm_medium"),
    ("conversion_rate", "avg_amount"),
)
HOUR_TABLE = ResultTable("hour", HOUR_RESULT_SCHEMA, ("agg_date", "agg_hour"))
CLICK_TABLE = ResultTable(
    "click",
    CLICK_RESULT_SCHEMA,
    ("agg_date", "utm_medium", "target_id"),
    ("target_id",),
)
RESULT_TABLES = (CHANNEL_TABLE, HOUR_TABLE, CLICK_TABLE)

_DETECTED_BOTS_SCHEMA = columns(
    agg_date=DATE, ip=TEXT, page_view_count=BIGINT, purchase_count=BIGINT, rule=TEXT
)


class ResultStore:
    """Date-partitioned result tables under one folder, each with a quarantine table for rejected rows.

    Partitions are always replaced in full, so ``row_id`` is unique only within a day.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schemas = {table.name: table.schema for table in RESULT_TABLES} | {
            _set_aside(table): concat_schemas(
                table.figures, columns(reasons=ArrayType(TEXT))
            )
            for table in RESULT_TABLES
        }
        self.tables = DatePartitionedStore(
            spark, folder, schemas | {"verdicts": _DETECTED_BOTS_SCHEMA}
        )

    def read(
        self, table: ResultTable, days: Collection[date] | None = None
    ) -> DataFrame:
        """Read a result table, optionally restricted to ``days``."""
        return self.tables.read(table.name, days)

    def read_set_aside(
        self, table: ResultTable, days: Collection[date] | None = None
    ) -> DataFrame:
        """Read a table's quarantined rows with their rejection ``reasons``."""
        return self.tables.read(_set_aside(table), days)

    def read_bots(
        self, rule: str, days: Collection[date] | None = None
    ) -> tuple[DataFrame, list[date]]:
        """Return the bots that refreshes detected with ``rule``, and all days evaluated with it, even bot-free ones."""
        detections, evaluated_days = snapshot_with_days(
            self.tables.read("verdicts", days).where(col("rule") == rule)
        )
        return (
            detections.frame.where(col("ip").isNotNull()).drop("rule"),
            evaluated_days,
        )

    def start_from(self, history: Mapping[ResultTable, DataFrame]) -> "ResultStore":
        """Bootstrap new tables from historical rows. Tables that are already published are left unchanged."""
        if new_tables := {
            table.name: df
            for table, df in history.items()
            if not self.tables.has(table.name)
        }:
            self.tables.replace_days(new_tables, days=None)
        return self

    def write(self, table: ResultTable, df: DataFrame) -> PartitionRuns:
        """Validate a table's new rows, add metadata columns and stage them without publishing.

        Invalid rows are quarantined with their rejection reasons. A duplicate key aborts the write.
        """
        reasons = table.broken_rules()
        now = localtimestamp()
        is_valid = size(reasons) == 0
        validated = unique_snapshot(df, table.key, refused=count_if(~is_valid))
        valid_df = (
            validated.frame.where(is_valid)
            .sortWithinPartitions(*table.key)
            .withColumns(
                {
                    "row_id": monotonically_increasing_id() + 1,
                    "created_at": now,
                    "updated_at": now,
                }
            )
        )
        outputs = {table.name: valid_df}
        if validated.metrics["refused"]:
            log.info(
                "Setting %d %s rows aside", validated.metrics["refused"], table.name
            )
            outputs[_set_aside(table)] = validated.frame.where(~is_valid).withColumn(
                "reasons", reasons
            )
        return {_set_aside(table): {}} | self.tables.write(outputs)

    def replace_days(
        self,
        results: Mapping[ResultTable, DataFrame],
        days: Collection[date],
        detections: DataFrame | None = None,
    ) -> None:
        """Overwrite the partitions for ``days`` with ``results``, clearing any day that has no new rows.

        ``detections`` holds the detected bots plus one null-IP marker row per day, all tagged with the ``rule`` used.
        All tables are published atomically. If any write fails, none of them changes.
        """
        writes = [partial(self.write, *entry) for entry in results.items()]
        if detections is not None:
            writes.append(partial(self.tables.write, {"verdicts": detections}))
        self.tables.publish(
            dict(ChainMap(*run_concurrently(self.tables.spark, writes))), days
        )


def _set_aside(table: ResultTable) -> str:
    return f"{table.name}_set_aside"


@dataclass(frozen=True)
class ResultHistory:
    """A reader for a data folder's history tables, with the same ``read`` interface as :class:`ResultStore`."""

    spark: SparkSession
    data_dir: str

    def read(
        self, table: ResultTable, days: Collection[date] | None = None
    ) -> DataFrame:
        """Read a table's history, optionally restricted to ``days``."""
        df = read_table(self.spark, self.data_dir, table.history)
        return df if days is None else df.where(is_among_days(col("agg_date"), days))


def open_results(
    spark: SparkSession, data_dir: str, folder: str | None
) -> ResultStore | ResultHistory:
    """Open the result store in ``folder`` for reading, or the history tables in ``data_dir`` if ``folder`` is None."""
    if folder is None:
        return ResultHistory(spark, data_dir)
    store = ResultStore(spark, folder)
    if not store.tables.edition.number:
        raise FileNotFoundError(f"No results have been published in {folder}")
    return store
