"""Hot key detection and skew-tolerant lookup joins."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import element_at, explode, expr, lit, pmod, sequence, when

from footfall.session import (
    get_broadcast_threshold,
    get_skew_threshold,
    get_shuffle_partitions,
    compute_num_partitions,
)
from footfall.workspace import Snapshot, as_dataframe, as_snapshot

_BUCKETS_PER_PARTITION = 16
_MAX_BUCKETS = 1 << 18
# A bucket is hot above this multiple of the average bucket size, equivalent to half a shuffle partition.
_HOT_FACTOR = 8


@dataclass(frozen=True)
class HotKeys:
    """The skewed hash buckets of ``keys``. ``pieces`` maps each to its split count; ``rows`` is the input row count."""

    keys: Sequence[str]
    buckets: int
    pieces: dict[int, int]
    rows: int

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def contains_row(self) -> Column:
        """Return whether the row's key hashes to a hot bucket."""
        return _bucket(self.keys, self.buckets).isin(*self.pieces)

    def pieces_of_row(self) -> Column:
        """Return the number of splits for the row's key, or 1 if the key is not hot."""
        entries = ", ".join(
            f"{bucket}L, {num_splits}" for bucket, num_splits in self.pieces.items()
        )
        num_splits = element_at(
            expr(f"map({entries})"), _bucket(self.keys, self.buckets)
        )
        return when(self.contains_row(), num_splits).otherwise(1)


def _hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64(`{'`, `'.join(keys)}`)"


def _bucket(keys: Sequence[str], num_buckets: int) -> Column:
    return expr(f"pmod({_hash_sql(keys)}, {num_buckets})")


def find_hot_keys(data: DataFrame | Snapshot, keys: Sequence[str]) -> HotKeys:
    """Count the rows in a fixed number of hash buckets of ``keys`` and return the skewed buckets.

    Counting by bucket rather than by key bounds both the shuffle and the collected result, regardless of
    key cardinality. A snapshot that is too small to contain a hot key is not scanned.
    """
    spark = as_dataframe(data).sparkSession
    skew_threshold = get_skew_threshold(spark)
    num_buckets = min(
        _BUCKETS_PER_PARTITION * get_shuffle_partitions(spark), _MAX_BUCKETS
    )
    if isinstance(data, Snapshot) and data.rows <= skew_threshold:
        return HotKeys(keys, num_buckets, {}, data.rows)
    bucket_sizes = dict(
        as_dataframe(data).groupBy(_bucket(keys, num_buckets)).count().collect()
    )
    size_limit = max(
        skew_threshold, _HOT_FACTOR * sum(bucket_sizes.values()) // num_buckets, 1
    )
    splits = {
        bucket: math.ceil(2 * size / size_limit)
        for bucket, size in bucket_sizes.items()
        if size > size_limit
    }
    return HotKeys(keys, num_buckets, splits, sum(bucket_sizes.values()))


class Lookup:
    """A null-safe join of ``data`` to lookup tables of known size that have one row per key.

    A table within the broadcast threshold is broadcast to avoid shuffling ``data``. Otherwise
    both sides are shuffled: rows with hot keys are salted by ``spread_by`` (all columns by default),
    and only the table rows for those keys are replicated per salt value. The salt is a hash of the data,
    so partitioning is deterministic across task retries. If ``table_rows`` is given, the partition count
    scales with the row count, which bounds how much each task sorts.
    """

    def __init__(
        self,
        data: DataFrame | Snapshot,
        keys: Sequence[str],
        table_bytes: int,
        spread_by: Sequence[str] | None = None,
        table_rows: int | None = None,
    ):
        self._rows = as_dataframe(data)
        self._table_rows = table_rows
        self._key_types = {key: self._rows.schema[key].dataType for key in keys}
        self._fits = table_bytes <= get_broadcast_threshold(self._rows.sparkSession)
        self._hot = None if self._fits else find_hot_keys(data, keys)
        if self._hot:
            salt_hash = F.hash(*(spread_by or self._rows.columns))
            self._rows = self._rows.withColumn(
                "_salt", pmod(salt_hash, self._hot.pieces_of_row())
            )

    def join(self, table: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``table``, adding its non-key columns. Join key types must match so that both sides hash identically."""
        if {
            key: table.schema[key].dataType for key in self._key_types
        } != self._key_types:
            raise TypeError(f"The table's keys must have the types {self._key_types}")
        keys = list(self._key_types)
        if self._hot:
            table = table.withColumn(
                "_salt", explode(sequence(lit(0), self._hot.pieces_of_row() - 1))
            )
            keys.append("_salt")
        table_keys = [f"_table_{key}" for key in keys]
        join_condition = " AND ".join(
            f"`{key}` <=> `{table_key}`" for key, table_key in zip(keys, table_keys)
        )
        should_repartition = not self._fits and self._table_rows is not None
        if self._fits or should_repartition:
            # Probing and sorting are faster on one numeric hash than on strings. The actual keys are still
            # compared when hashes match; abs() only stops Spark from making them part of the join key.
            join_condition = f"{_hash_sql(keys)} = {_hash_sql(table_keys)} AND abs(int({join_condition})) = 1"
        df, table = self._rows, table.withColumnsRenamed(dict(zip(keys, table_keys)))
        if should_repartition:
            spark = df.sparkSession
            num_partitions = max(
                get_shuffle_partitions(spark),
                compute_num_partitions(spark, self._hot.rows + self._table_rows),
            )
            df = df.repartition(num_partitions, expr(_hash_sql(keys)))
            table = table.repartition(num_partitions, expr(_hash_sql(table_keys)))
        table = table.hint("broadcast" if self._fits else "merge")
        return df.join(table, expr(join_condition), how).drop("_salt", *table_keys)


def lookup(
    data: DataFrame | Snapshot,
    table: DataFrame | Snapshot,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Snapshot ``table`` to get its size, then join it to ``data`` using :class:`Lookup`."""
    materialised = as_snapshot(table)
    return Lookup(data, keys, materialised.bytes, spread_by, materialised.rows).join(
        materialised.frame, how
    )
