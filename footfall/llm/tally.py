"""Annotate each occurrence of a key with that key's corpus-wide count.

A corpus has hundreds of shingles or anchors per row, too many to explode and shuffle individually. Instead, rows are
hash-partitioned into blocks of bounded size. Each block sends its distinct keys, packed into one row per hash range,
to the task that aggregates that range. Totals for repeated keys are shuffled back the same way. Even a hot key found
in a third of all rows therefore adds only one entry per block to its range. Spark shuffles the rows once and reads
them twice.

Only a key's range and 32 more bits are sent, so about one key in a few thousand collides with another, regardless of
corpus size. Counts are never underestimated, and equal keys always get the same result.
"""

import math
from collections.abc import Callable
from typing import NamedTuple, Protocol, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from footfall.llm.arrays import (
    flatten,
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
)
from footfall.session import get_shuffle_partitions

_KEYS_PER_BLOCK = 1 << 20
_MESSAGE_SCHEMA = (
    "receiver int, sender int, keys array<int>, counts array<int>, labels array<int>"
)
_MAX_COUNT = np.iinfo(np.int32).max


class Occurrences(Protocol):
    """Uniformly distributed unsigned 64-bit keys with optional 32-bit labels."""

    keys: np.ndarray
    labels: np.ndarray | None


class Tally(NamedTuple):
    """The global count of each occurrence's key and, where the count exceeds 1, the key's minimum label."""

    counts: np.ndarray
    labels: np.ndarray


Found = TypeVar("Found", bound=Occurrences)


def map_with_tally(
    df: DataFrame,
    expected_keys: int,
    extract: Callable[[pa.Table], Found],
    finalize: Callable[[pa.Table, Found, Tally], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``finalize`` to each block of rows, along with its extracted key occurrences and their global counts."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    num_blocks = num_partitions * max(
        1, math.ceil(expected_keys / _KEYS_PER_BLOCK / num_partitions)
    )

    def repartition_and_group(input_df: DataFrame, column: str):
        return input_df.repartitionById(num_partitions, column).groupBy(column)

    def count_block(block: pa.Table) -> pa.Table:
        return _count_block_keys(extract(block), block["block"][0].as_py(), num_blocks)

    def finalize_block(block: pa.Table, totals: pa.Table) -> pa.Table:
        occurrences = extract(block)
        return finalize(
            block,
            occurrences,
            _look_up_counts(_pack_range_keys(occurrences.keys, num_blocks), totals),
        )

    blocks = repartition_and_group(
        df.withColumn(
            "block", pmod(xxhash64(*df.columns), lit(num_blocks)).cast("int")
        ),
        "block",
    )
    totals = repartition_and_group(
        blocks.applyInArrow(count_block, _MESSAGE_SCHEMA), "receiver"
    ).applyInArrow(_merge_counts, _MESSAGE_SCHEMA)
    return blocks.cogroup(repartition_and_group(totals, "receiver")).applyInArrow(
        finalize_block, schema
    )


def _pack_range_keys(keys: np.ndarray, num_ranges: int) -> np.ndarray:
    """Replace each key's upper 32 bits with its hash range id, keeping the lower 32 bits."""
    return ((keys >> 32) * np.uint64(num_ranges) >> 32 << 32 | keys & 0xFFFFFFFF).view(
        np.int64
    )


def _build_messages(
    receivers: np.ndarray, sender: int, offsets: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    list_columns = {
        name: list_array(values.astype(np.int32), offsets * bool(len(values)))
        for name, values in columns.items()
    }
    senders = np.full(len(receivers), sender, np.int32)
    return pa.table(
        {"receiver": receivers.astype(np.int32), "sender": senders, **list_columns}
    ).filter(np.diff(offsets) > 0)


def _count_block_keys(
    occurrences: Occurrences, block_id: int, num_ranges: int
) -> pa.Table:
    keys = _pack_range_keys(occurrences.keys, num_ranges)
    labels = np.zeros(0, np.int32)
    sorted_keys = np.sort(keys)
    runs = run_offsets(sorted_keys)
    if occurrences.labels is not None:
        labels = np.minimum.reduceat(occurrences.labels[np.argsort(keys)], runs[:-1])
    distinct_keys = sorted_keys[runs[:-1]]
    range_offsets = run_offsets(distinct_keys >> 32)
    return _build_messages(
        distinct_keys[range_offsets[:-1]] >> 32,
        block_id,
        range_offsets,
        keys=distinct_keys,
        counts=np.diff(runs),
        labels=labels,
    )


def _merge_counts(reports: pa.Table) -> pa.Table:
    (keys, offsets), (counts, _), (labels, _) = (
        flatten(reports[name]) for name in ("keys", "counts", "labels")
    )
    sorted_entries = np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys)))
    sort_order = sorted_entries & 0xFFFFFFFF
    runs = run_offsets(sorted_entries >> 32)
    totals = np.minimum(
        np.add.reduceat(counts[sort_order], runs[:-1], dtype=np.int64), _MAX_COUNT
    )
    run_ids = np.empty(len(keys), np.int64)
    run_ids[sort_order] = offsets_to_row_indices(runs)
    is_repeated = totals[run_ids] > 1
    if len(labels):
        labels = np.minimum.reduceat(labels[sort_order], runs[:-1])[
            run_ids[is_repeated]
        ]
    columns = {
        "keys": keys[is_repeated],
        "counts": totals[run_ids[is_repeated]],
        "labels": labels,
    }
    range_id = reports["receiver"][0].as_py()
    return _build_messages(
        reports["sender"].to_numpy(),
        range_id,
        lengths_to_offsets(is_repeated)[offsets],
        **columns
    )


def _look_up_counts(keys: np.ndarray, totals: pa.Table) -> Tally:
    if not totals.num_rows:
        return Tally(np.ones(len(keys), np.int64), np.zeros(len(keys), np.int64))
    (low_bits, offsets), (counts, _), (labels, _) = (
        flatten(totals[name]) for name in ("keys", "counts", "labels")
    )
    repeated_keys = totals["sender"].to_numpy().astype(np.int64)[
        offsets_to_row_indices(offsets)
    ] << 32 | low_bits.view(np.uint32)
    indices = (
        pc.index_in(pa.array(keys), pa.array(repeated_keys)).fill_null(-1).to_numpy()
    )
    return Tally(
        np.append(counts, 1)[indices],
        labels[indices] if len(labels) else np.zeros(len(keys), np.int64),
    )
