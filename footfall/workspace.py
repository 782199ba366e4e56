"""Materialise intermediate data in the cluster's shared folder, where it survives executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from io import BytesIO
from pathlib import Path
from typing import Any
from urllib.parse import urlparse
from zipfile import ZipFile, ZipInfo

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, expr, to_date
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from footfall.sources.folder import Folder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_LIBRARY_ZIP = "footfall-modules.zip"
_ship_library_lock = threading.Lock()
_VARIABLE_LENGTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    The setting is required except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or urlparse(configured_dir).path.rstrip("/") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="footfall-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for jobs without an explicit output location."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to executors once per application. If it runs from a zip file, it is already distributed."""
    package_dir = Path(__file__).parent
    with _ship_library_lock:
        folder = Folder(spark, get_shared_folder(spark))
        if not package_dir.is_dir() or folder.has(_LIBRARY_ZIP):
            return
        with ZipFile(buffer := BytesIO(), "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    ZipInfo(module.relative_to(package_dir.parent).as_posix()),
                    module.read_bytes(),
                )
        folder.create(_LIBRARY_ZIP, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{get_shared_folder(spark)}/{_LIBRARY_ZIP}")


def write_and_read(frame: DataFrame, folder: str) -> DataFrame:
    """Write ``frame`` as Parquet to a folder that must not exist yet, and read it back."""
    frame.write.parquet(folder, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


@dataclass(frozen=True)
class Snapshot:
    """A DataFrame materialised in the shared folder, with the metrics observed during the write."""

    frame: DataFrame
    rows: int
    bytes: int
    metrics: dict[str, Any]


def snapshot(frame: DataFrame, **metrics: Column) -> Snapshot:
    """Checkpoint ``frame``, computing its size and any additional aggregate ``metrics`` in the same job."""
    get_shared_folder(frame.sparkSession)
    return _materialise_with_metrics(frame, lambda df: df.checkpoint(), metrics)


def snapshot_with_days(
    frame: DataFrame, date_col: Column | str = "agg_date"
) -> tuple[Snapshot, list[date]]:
    """Return a :func:`snapshot` of ``frame`` and the distinct dates in ``date_col``, in ascending order."""
    # Collect dates as strings to avoid conversion through Java's legacy calendar.
    result = snapshot(frame, days=collect_set(to_date(date_col).cast("string")))
    return result, sorted(map(date.fromisoformat, result.metrics["days"]))


def table_snapshot(frame: DataFrame, **metrics: Column) -> Snapshot:
    """Create a Parquet-backed :func:`snapshot`, for iterative algorithms that self-join their previous result.

    A checkpoint inherits its plan's size estimate, and a join multiplies those estimates. Their number of
    digits would multiply with every iteration until planning stalls. A Parquet table reports its actual size.
    """
    folder = new_scratch_path(frame.sparkSession, "pass")
    return _materialise_with_metrics(
        frame, lambda df: write_and_read(df, folder), metrics
    )


def _materialise_with_metrics(
    frame: DataFrame,
    materialise: Callable[[DataFrame], DataFrame],
    metrics: dict[str, Column],
) -> Snapshot:
    observation = Observation()
    observed_df = frame.observe(
        observation,
        expr("count(*) AS _rows"),
        expr(f"coalesce(sum({_row_size_sql(frame.schema)}), 0) AS _bytes"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    materialised_df = materialise(observed_df)
    metric_values = dict(observation.get)
    row_count = metric_values.pop("_rows")
    size_bytes = metric_values.pop("_bytes")
    # limit(0) tells the optimiser that the table is empty, so it can eliminate joins with it.
    return Snapshot(
        materialised_df if row_count else materialised_df.limit(0),
        row_count,
        size_bytes,
        metric_values,
    )


def clean_up_shuffle_files(spark: SparkSession) -> None:
    """Trigger a JVM GC so Spark removes finished jobs' shuffle files without waiting for its 30-minute periodic GC."""
    spark._jvm.System.gc()


def as_dataframe(data: DataFrame | Snapshot) -> DataFrame:
    """Return a snapshot's DataFrame, or ``data`` unchanged if it is already a DataFrame."""
    return data.frame if isinstance(data, Snapshot) else data


def as_snapshot(data: DataFrame | Snapshot) -> Snapshot:
    """Snapshot ``data``, or return it unchanged if it is already a snapshot."""
    return data if isinstance(data, Snapshot) else snapshot(data)


def _row_size_sql(schema: StructType) -> str:
    """Build SQL that estimates a row's size in memory: a header, 8 bytes per column, and variable-length values."""
    size_exprs = [f"{16 + 8 * len(schema)}L"]
    for field in schema:
        if isinstance(field.dataType, ArrayType) and (
            element_size := _fixed_element_size(field.dataType.elementType)
        ):
            size_exprs.append(
                f"coalesce({element_size}L * array_size(`{field.name}`), 0)"
            )
        elif isinstance(field.dataType, _VARIABLE_LENGTH_TYPES):
            size_exprs.append(
                f"coalesce(octet_length(CAST(`{field.name}` AS STRING)), 0)"
            )
    return " + ".join(size_exprs)


def _fixed_element_size(element_type: DataType) -> int | None:
    """Return the size in bytes of a fixed-width array element, or None for a variable-length type."""
    if isinstance(element_type, StructType) and not any(
        isinstance(field.dataType, _VARIABLE_LENGTH_TYPES) for field in element_type
    ):
        return 16 + 8 * len(element_type)
    return None if isinstance(element_type, _VARIABLE_LENGTH_TYPES) else 8


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Any]]
) -> tuple[Any, ...]:
    """Run independent Spark jobs concurrently, wait for all of them, and raise the first failure."""
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return tuple(future.result() for future in futures)
