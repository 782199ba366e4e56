"""Backfill by running a streaming job over an existing table."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.sources.deliveries import CommitLog, list_files, read_paths
from footfall.sources.folder import Folder
from footfall.sources.tables import SCHEMAS, table_path
from footfall.streaming.job import StreamJob
from footfall.workspace import new_scratch_path

MIN_BATCHES = 3
MAX_FILES_PER_BATCH = 2000
MIN_ROWS_PER_FILE = 70_000


def _stage_new_rows(staging_log: CommitLog, path: str, schema: StructType) -> None:
    """Stage the table's new rows in files small enough to produce several micro-batches."""
    files = list_files(staging_log.spark, path)
    if staging_log.count and files == staging_log.seen_files():
        return
    new_rows = staging_log.unseen_rows(
        files,
        schema,
        taken=lambda: read_paths(staging_log.spark, schema, [staging_log.everything()]),
    )
    staging_log.add(
        new_rows.write.option("maxRecordsPerFile", _rows_per_file(new_rows)).parquet,
        files=sorted(files),
    )


def _rows_per_file(df: DataFrame) -> int:
    """Return the rows per file that give each batch one file per core, unless those files would be too small."""
    rows_per_batch = math.ceil(df.count() / MIN_BATCHES)
    rows_per_core = math.ceil(
        rows_per_batch / df.sparkSession.sparkContext.defaultParallelism
    )
    return min(rows_per_batch, max(rows_per_core, MIN_ROWS_PER_FILE))


def _files_per_batch(num_files: int) -> int:
    """Return about a third of ``num_files``, capped to give at least :data:`MIN_BATCHES` batches where possible."""
    return max(
        min(
            math.ceil(num_files / MIN_BATCHES),
            (num_files - 1) // (MIN_BATCHES - 1),
            MAX_FILES_PER_BATCH,
        ),
        1,
    )


def replay(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    build_job: Callable[[DataFrame, str], StreamJob],
    folder: str | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Stream ``columns`` (all by default) of ``table_name`` through a job and return the job's stored result.

    A micro-batch consists of whole files, so new rows are first staged in the job's ``inbox`` folder. The job
    is stopped after its first batch and resumed from its checkpoint, so that a backfill which cannot be resumed
    fails fast. Given the ``folder`` of an earlier replay, finished or not, it resumes from there and also processes
    any rows added to the table since.
    """
    folder = folder or new_scratch_path(spark, "replay")
    schema = StructType(
        [SCHEMAS[table_name][column] for column in columns or SCHEMAS[table_name].names]
    )
    staging_log = CommitLog(spark, f"{folder}/inbox")
    _stage_new_rows(staging_log, table_path(data_dir, table_name), schema)
    num_files = len(Folder(spark, staging_log.path_of(staging_log.count)).names())
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", _files_per_batch(num_files)
    )
    job = build_job(reader.parquet(staging_log.everything()), folder)
    job.run_one_batch()
    job.drain()
    return job.read_result()
