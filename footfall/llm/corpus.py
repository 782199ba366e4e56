"""Helpers for reading corpus tables, materializing intermediate results and joining annotations to documents."""

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from footfall.operators.skew import Lookup, lookup
from footfall.sources.folder import Folder
from footfall.sources.tables import table_path
from footfall.workspace import (
    Snapshot,
    as_dataframe,
    clean_up_shuffle_files,
    ship_library,
    table_snapshot,
)

# Composite key that distinguishes documents even when ids are null or duplicated.
DOCUMENT_KEY = ["doc_id", "version"]

_ROW_GROUP_BYTES = 128 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table for a job. A single small file is repartitioned so it isn't processed by just one task."""
    ship_library(spark)
    df = spark.read.parquet(table_path(data_dir, name))
    if (
        len(df.inputFiles()) == 1
        and Folder(spark, data_dir).size_of(f"{name}.parquet") <= _ROW_GROUP_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism, df.columns[0])
    return df


def stored(df: DataFrame, **metrics: Column) -> Snapshot:
    """Materialize the result of a large shuffle to shared storage, then clean up shuffle files to free disk space."""
    snapshot = table_snapshot(df, **metrics)
    clean_up_shuffle_files(df.sparkSession)
    return snapshot


def salted_join(
    left: DataFrame | Snapshot,
    right: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Join two tables that both scale with the corpus, always shuffling and salting the hot keys of ``left``."""
    return Lookup(left, join_keys, sys.maxsize, spread_by).join(right)


def utf8(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def document_id() -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def document_key() -> list[Column]:
    """Return the column expressions for ``DOCUMENT_KEY``."""
    return [document_id(), xxhash64("text").alias("version")]


def join_annotations(
    docs: DataFrame, annotations: DataFrame | Snapshot, how: str
) -> DataFrame:
    """Join documents with an annotation table keyed by ``doc_id`` or by ``DOCUMENT_KEY``.

    The original document columns are nested in the ``doc`` struct to avoid column name collisions.
    """
    join_keys = [
        key for key in DOCUMENT_KEY if key in as_dataframe(annotations).columns
    ]
    wrapped = docs.select(struct("*").alias("doc"), *document_key())
    return lookup(wrapped, annotations, join_keys, how, spread_by=["version"])


def unwrap_documents(joined: DataFrame, **columns: Column) -> DataFrame:
    """Restore the original document columns after :func:`join_annotations`, adding or overwriting ``columns``."""
    doc = col("doc")
    for name, column in columns.items():
        doc = doc.withField(name, column)
    return joined.select(doc.alias("doc")).select("doc.*")


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's overlapping or adjacent ``[start, end)`` intervals into a sorted ``spans`` array.

    With starts and ends sorted independently, a merged span ends wherever an end is less than the next start.
    """
    sorted_bounds = [
        sort_array(collect_list(bound)).alias(f"{bound}s") for bound in ("start", "end")
    ]
    merge_sql = """zip_with(
        filter(starts, (edge, i) -> i = 0 OR edge > ends[i - 1]),
        filter(ends, (edge, i) -> i = size(ends) - 1 OR edge < starts[i + 1]),
        (opening, closing) -> named_struct('start', opening, 'end', closing)) AS spans"""
    return spans.groupBy(*keys).agg(*sorted_bounds).selectExpr(*keys, merge_sql)
