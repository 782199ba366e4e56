"""Remove substrings that also appear in an earlier document, using sharded suffix arrays.

A suffix array only finds duplicates within its own shard, so text is partitioned such that identical byte windows
always land in the same shard. A window's *anchor* is its fixed-length substring with the minimum hash (a minimizer).
All windows with the same anchor use the partition key (``route``) of one of its occurrences. Adjacent anchors in a
duplicated passage select the same occurrence, so the passage is shuffled in long spans. A window with a unique anchor
cannot be a duplicate and is filtered out. To handle skew, windows whose anchor is too frequent for one shard are
rerouted with the whole window as the anchor; copies of a passage then become identical spans, which are
deduplicated before sorting.

Each shard is sorted by :mod:`footfall.llm.induced_sort`. Window equality is determined by suffix order alone.
"""

import hashlib
import math
import tempfile
from collections.abc import Iterator
from functools import partial
from typing import IO, NamedTuple
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    expr,
    length,
    lit,
    sha2,
    size,
    when,
)

from footfall.llm import arrays
from footfall.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    join_annotations,
    merge_spans,
    read_corpus_table,
    stored,
    unwrap_documents,
    utf8,
)
from footfall.llm.induced_sort import ScratchAllocator, sort_suffixes
from footfall.llm.tally import Tally, map_with_tally
from footfall.operators.frames import union_by_name
from footfall.operators.skew import lookup
from footfall.session import get_shuffle_partitions
from footfall.workspace import get_shared_folder

_SPAN_SCHEMA = (
    "doc_id long, version long, start long, data binary, route long, digest binary"
)
_COVERAGE_SCHEMA = "digest binary, first_doc long, starts array<long>, ends array<long>"

# Shorter anchors mean fewer anchors but more chance matches, especially in a large corpus.
_ANCHOR_SHARE = 0.55
_HOT_ANCHOR_THRESHOLD = 1024
_HOT_ROUTE = 1 << 32
# Roughly this many consecutive anchors share a route, which bounds the number of spans per route.
_ROUTE_ANCHORS = 96
_SPAN_WINDOWS = 2048
_HASH_BATCH_SIZE = 1 << 15


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    shard_bytes: int = 16 << 20,
    scratch: ScratchAllocator | None = None,
) -> DataFrame:
    """Return the documents with ``removed`` (duplicate UTF-8 byte spans) and ``kept`` (the remaining bytes).

    A byte is removed if it falls within ``window`` consecutive bytes that also appear in an input document with a
    smaller id. Spans are maximal and half-open. ``kept`` is binary because a removal can split a character.

    ``scratch`` controls where the sort stores its queues. It defaults to the shared folder if that is mounted as a
    file system. Otherwise, unless a folder is given, the queues stay in memory and use about 25 times ``shard_bytes``.

    Null text is treated as empty. Texts shorter than the window and rows with a null id are left unchanged and do
    not affect other rows. Rows with the same id never match each other, even if they are duplicates, and a text never
    matches itself. Texts are never truncated. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("A window needs at least one byte")
    spark = docs.sparkSession
    spans, span_bytes = _find_candidate_spans(docs, window)
    distinct_spans = spans.groupBy("digest", "route", "data").agg(
        F.min("doc_id").alias("first_doc")
    )
    shards = distinct_spans.repartition(
        max(get_shuffle_partitions(spark), math.ceil(span_bytes / shard_bytes)), "route"
    )
    # Skip sorting routes whose distinct spans all come from one document, since there is nothing to compare against.
    route_window = Window.partitionBy("route")
    has_multiple_docs = F.min("first_doc").over(route_window) < F.max("first_doc").over(
        route_window
    )
    shards = shards.withColumn(
        "data", when(has_multiple_docs, col("data")).otherwise(lit(b""))
    )
    find_duplicates = partial(
        _find_duplicate_ranges, window=window, scratch=scratch or _shared_scratch(spark)
    )
    coverage = stored(
        shards.sortWithinPartitions("first_doc").mapInArrow(
            find_duplicates, _COVERAGE_SCHEMA
        )
    )

    span_locations = spans.select(
        *DOCUMENT_KEY, "start", "digest", length("data").cast("long").alias("length")
    )
    duplicate_ranges = lookup(
        span_locations, coverage, ["digest"], spread_by=["doc_id", "start"]
    ).selectExpr(
        *DOCUMENT_KEY,
        "start AS offset",
        "inline(if(doc_id > first_doc, array((0L AS starts, length AS ends)), arrays_zip(starts, ends)))",
    )
    removed_spans = duplicate_ranges.selectExpr(
        *DOCUMENT_KEY, "offset + starts AS start", "offset + ends AS end"
    )
    joined = join_annotations(
        docs, stored(merge_spans(removed_spans, DOCUMENT_KEY)), "left"
    )
    joined = joined.withColumn("spans", coalesce("spans", array()))
    deduped_text = arrow_udf(_remove_spans, "binary")(
        utf8("doc.text"), col("spans.start"), col("spans.end")
    )
    return unwrap_documents(
        joined.withColumn("kept", deduped_text), removed=col("spans"), kept=col("kept")
    )


def _shared_scratch(spark: SparkSession) -> ScratchAllocator:
    folder_uri = urlparse(get_shared_folder(spark))
    return ScratchAllocator(folder_uri.path if folder_uri.scheme == "file" else None)


def _find_candidate_spans(docs: DataFrame, window: int) -> tuple[DataFrame, int]:
    """Return candidate duplicate spans, each with its ``route``, and an upper bound on their total size in bytes."""
    segments = docs.select(
        *document_key(), lit(0).cast("long").alias("start"), utf8().alias("data")
    )
    segments = segments.where(f"doc_id IS NOT NULL AND length(data) >= {window}")
    total_bytes = segments.agg(F.sum(length("data"))).first()[0] or 0
    is_hot = col("route") == _HOT_ROUTE
    hot_bytes = F.sum(when(is_hot, length("data")))
    spans = stored(
        _route_spans(
            segments, total_bytes, window, anchor=math.ceil(_ANCHOR_SHARE * window)
        ),
        crowded=hot_bytes,
    )
    if not spans.metrics["crowded"]:
        return spans.frame, spans.bytes
    rerouted = stored(
        _route_spans(
            spans.frame.where(is_hot).select(*segments.columns),
            spans.metrics["crowded"],
            window,
            window,
        )
    )
    return union_by_name(spans.frame.where(~is_hot), rerouted.frame), spans.bytes


def _estimate_anchor_count(num_bytes, window: int, anchor: int):
    """Estimate how many times the anchor changes in ``num_bytes`` bytes."""
    return 2 * num_bytes // (window - anchor + 2)


def _route_spans(
    segments: DataFrame, total_bytes: int, window: int, anchor: int
) -> DataFrame:
    extract = partial(_extract_anchors, window=window, anchor=anchor)
    finalize = partial(
        _merge_anchor_runs,
        window=window,
        crowded=_HOT_ANCHOR_THRESHOLD if anchor < window else math.inf,
    )
    return map_with_tally(
        segments,
        _estimate_anchor_count(total_bytes, window, anchor),
        extract,
        finalize,
        _SPAN_SCHEMA,
    )


class _Anchors(NamedTuple):
    """Runs of windows that share an anchor, with each run's anchor hash, candidate route and location."""

    keys: np.ndarray
    labels: np.ndarray
    pieces: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _window_min_hashes(data: np.ndarray, window: int, anchor: int) -> np.ndarray:
    """Return the minimum hash over the ``anchor``-byte substrings of each window in ``data``."""
    lanes = (
        arrays.sliding_uint64(data) << np.uint64(8 * max(8 - anchor, 0))
    ) * arrays.GOLDEN_RATIO_64
    lanes ^= lanes >> 32
    num_substrings = len(data) - anchor + 1
    hashes = np.zeros(num_substrings, np.uint64)
    for offset in [*range(0, anchor - 8, 8), max(anchor - 8, 0)]:
        hashes += lanes[offset : offset + num_substrings]
        hashes *= arrays.GOLDEN_RATIO_64
    width = 1
    while step := min(width, window - anchor + 1 - width):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width = width + step
    return hashes


def _extract_anchors(block: pa.Table, window: int, anchor: int) -> _Anchors:
    data, offsets = arrays.flatten(block["data"])
    start_limits = offsets[1:] - window + 1
    is_boundary = np.zeros(start_limits[-1] + 1, bool)
    keys = []
    is_boundary[offsets[:-1]] = is_boundary[start_limits] = True
    # Overlap slices by one window so that runs don't depend on row order, which can change when a task is retried.
    for start in range(0, start_limits[-1], _HASH_BATCH_SIZE):
        min_hashes = _window_min_hashes(
            data[start : start + _HASH_BATCH_SIZE + window], window, anchor
        )
        is_boundary[start + 1 : start + len(min_hashes)] |= (
            min_hashes[1:] != min_hashes[:-1]
        )
        keys.append(
            min_hashes[
                np.flatnonzero(
                    is_boundary[start : start + min(len(min_hashes), _HASH_BATCH_SIZE)]
                )
            ]
        )
    boundaries = np.flatnonzero(is_boundary)
    row_indices = arrays.offsets_to_row_indices(
        np.searchsorted(boundaries, offsets).clip(max=len(boundaries) - 1)
    )
    valid_runs = np.flatnonzero(boundaries[:-1] < start_limits[row_indices])
    row_indices = row_indices[valid_runs]
    starts = boundaries[valid_runs]
    doc_offsets = block["start"].to_numpy()[row_indices] + starts - offsets[row_indices]
    regions = _estimate_anchor_count(doc_offsets, window, anchor) // _ROUTE_ANCHORS
    labels = (
        arrays.mix64(block["doc_id"].to_numpy()).view(np.int64)[row_indices] + regions
    ).astype(np.int32)
    return _Anchors(
        arrays.mix64(np.concatenate(keys)[valid_runs]),
        labels,
        row_indices,
        starts,
        boundaries[valid_runs + 1],
    )


def _merge_anchor_runs(
    block: pa.Table, anchors: _Anchors, tally: Tally, window: int, crowded: float
) -> pa.Table:
    """Merge adjacent runs that have repeated anchors and the same route into spans of bounded length."""
    data, offsets = arrays.flatten(block["data"])
    is_repeated = tally.counts > 1
    routes = np.where(
        tally.counts > crowded, _HOT_ROUTE, tally.labels.astype(np.int64)
    )[is_repeated]
    row_indices, starts, ends = (
        anchors.pieces[is_repeated],
        anchors.starts[is_repeated],
        anchors.ends[is_repeated],
    )
    is_span_start = (
        arrays.run_start_mask(routes)
        | arrays.run_start_mask(row_indices)
        | (starts != np.roll(ends, 1))
    )
    first_runs = np.flatnonzero(is_span_start)
    window_counts = ends[np.roll(is_span_start, -1)] - starts[is_span_start]
    split_counts = (window_counts - 1) // _SPAN_WINDOWS + 1
    first_runs = np.repeat(first_runs, split_counts)
    split_offsets = arrays.concat_ranges(0, split_counts) * _SPAN_WINDOWS
    lengths = (
        np.minimum(
            np.repeat(window_counts, split_counts) - split_offsets, _SPAN_WINDOWS
        )
        + window
        - 1
    )
    row_indices, starts = row_indices[first_runs], starts[first_runs] + split_offsets
    content = data.tobytes()
    texts = [
        content[start:end]
        for start, end in zip(starts.tolist(), (starts + lengths).tolist())
    ]
    return pa.table(
        {
            "doc_id": block["doc_id"].take(row_indices),
            "version": block["version"].take(row_indices),
            "start": block["start"].to_numpy()[row_indices]
            + starts
            - offsets[row_indices],
            "data": pa.array(texts, pa.binary()),
            "route": routes[first_runs],
            "digest": pa.array(
                [hashlib.blake2b(text, digest_size=16).digest() for text in texts],
                pa.binary(),
            ),
        }
    )


def _find_duplicate_ranges(
    batches: Iterator[pa.RecordBatch], window: int, scratch: ScratchAllocator
) -> Iterator[pa.RecordBatch]:
    """Yield each span's byte ranges that appear in an earlier document. The shard must be sorted by document."""
    with tempfile.SpooledTemporaryFile(
        scratch.memory_bytes + 1 if scratch.folder else 0, dir=scratch.folder
    ) as spool:
        text_length, schema = 1, None
        for batch in arrays.split_batches(batches, "data", 8 * scratch.batch):
            spool.write(batch.serialize())
            text_length, schema = (
                text_length + len(arrays.flatten(batch["data"])[0]) + len(batch),
                batch.schema,
            )
        if schema is None:
            return
        text = scratch.zeros(text_length, np.int16)
        for batch, span_offsets in _read_spooled_batches(spool, schema):
            data, offsets = arrays.flatten(batch["data"])
            text[span_offsets[0] : span_offsets[-1]] = np.insert(
                data.astype(np.int16) + 1, offsets[1:], 0
            )
        first_occurrences = _earliest_equal_window(text, window, scratch)

        prev_doc_id, prev_doc_start = None, 0
        for batch, span_offsets in _read_spooled_batches(spool, schema):
            doc_ids = batch["first_doc"].to_numpy()
            is_doc_start = arrays.run_start_mask(doc_ids)
            is_doc_start[0] = doc_ids[0] != prev_doc_id
            doc_starts = np.maximum.accumulate(
                np.where(is_doc_start, span_offsets[:-1], prev_doc_start)
            )
            prev_doc_id, prev_doc_start = doc_ids[-1], doc_starts[-1]
            matches = first_occurrences[span_offsets[0] : span_offsets[-1]]
            duplicates = span_offsets[0] + np.flatnonzero(
                (matches > 0) & (matches < np.repeat(doc_starts, np.diff(span_offsets)))
            )
            runs = arrays.run_offsets(duplicates - np.arange(len(duplicates)))
            starts, ends = duplicates[runs[:-1]], duplicates[runs[1:] - 1] + window
            offsets = np.searchsorted(starts, span_offsets)
            span_starts = span_offsets[arrays.offsets_to_row_indices(offsets)]
            ranges = [
                arrays.list_array(positions - span_starts, offsets)
                for positions in (starts, ends)
            ]
            yield pa.record_batch(
                [batch["digest"], doc_ids, *ranges],
                ["digest", "first_doc", "starts", "ends"],
            )


def _read_spooled_batches(
    spool: IO[bytes], schema: pa.Schema
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each spooled batch with its offsets into the shard text: every span's start, then the last span's end."""
    spool.seek(0)
    position = 1
    for message in pa.ipc.MessageReader.open_stream(spool):
        batch = pa.ipc.read_record_batch(message, schema)
        span_offsets = (
            position + arrays.flatten(batch["data"])[1] + np.arange(len(batch) + 1)
        )
        position = span_offsets[-1]
        yield batch, span_offsets


def _earliest_equal_window(
    text: np.ndarray, window: int, scratch: ScratchAllocator
) -> np.ndarray:
    """Map each position, excluding terminators, to the first position where an identical window starts."""
    suffixes, lcp = sort_suffixes(text, 257, window, scratch)
    min_positions = scratch.numbers(len(suffixes), len(text))
    first_occurrences = scratch.numbers(len(text), len(text))

    def iter_equivalence_classes() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        last_class_id = -1
        for batch_slice in scratch.batches(len(suffixes)):
            class_ids = last_class_id + np.cumsum(lcp[batch_slice] < window)
            last_class_id = class_ids[-1]
            yield suffixes[batch_slice].astype(min_positions.dtype), class_ids

    min_positions[:] = len(text)
    for positions, class_ids in iter_equivalence_classes():
        np.minimum.at(min_positions, class_ids, positions)
    for positions, class_ids in iter_equivalence_classes():
        first_occurrences[positions] = min_positions[class_ids]
    return first_occurrences


def _remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    def remove_from_text(
        text: bytes, span_starts: list[int], span_ends: list[int]
    ) -> bytes:
        return b"".join(
            text[start:end]
            for start, end in zip([0, *span_ends], [*span_starts, len(text)])
        )

    rows = zip((text.as_py() for text in texts), starts.to_pylist(), ends.to_pylist())
    return pa.array(
        (remove_from_text(*row) for row in rows), pa.binary(), size=len(texts)
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics on duplicate passages of at least 50 bytes, with a digest of the remaining text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id",
        length(utf8()).cast("long").alias("n_bytes"),
        expr(
            "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed"
        ),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
