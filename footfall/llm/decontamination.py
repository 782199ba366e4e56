"""Detect benchmark contamination in documents using a prefix-filtered join.

Each sliding window over an item's words is a set of short shingles, ordered by ascending corpus frequency. A
matching document span must contain one of the window's first few shingles, or the very first for full containment.
Only these prefix tokens are joined. A token's offset in the window determines the candidate span's start. Spans
that extend outside the document are discarded, and the remaining candidates are verified word by word.

The corpus is scanned twice, to count and to probe, and is never shuffled. Both scans use a size-capped Bloom filter
to skip shingles that are in no window. A benchmark that saturates the filter affects runtime but not results.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    expr,
    row_number,
    size,
    sort_array,
)
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm import arrays
from footfall.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    join_annotations,
    merge_spans,
    read_corpus_table,
    unwrap_documents,
    utf8,
)
from footfall.llm.words import Words, build_byte_classes, ngram_hashes
from footfall.operators.skew import lookup
from footfall.workspace import Snapshot, table_snapshot

_ALPHABET = build_byte_classes(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
_WINDOW_SCHEMA = "item_id string, words array<binary>, shingles array<long>"
_PROBE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "version": pa.int64(),
        "n_words": pa.int64(),
        "token": pa.int64(),
        "position": pa.int64(),
        "context_start": pa.int64(),
        "context": pa.list_(pa.binary()),
    }
)
_MAX_FILTER_WORDS = 1 << 22
_FILTER_SHIFTS = (40, 46, 52)


@dataclass(frozen=True)
class Containment:
    """Match criteria: at least ``percent`` of a window's shingles must appear at the same offsets in a document span."""

    window_words: int = 10
    shingle_words: int = 3
    percent: int = 100

    def __post_init__(self):
        if (
            not 0 < self.shingle_words <= self.window_words
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "A shingle must fit into a window, and the percentage must be from 1 to 100"
            )


class _SearchResult(NamedTuple):
    documents: DataFrame
    occurrences: Snapshot
    items: DataFrame


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, containment: Containment = Containment()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, merged half-open ``spans`` of matched words, and their ``item_ids``.

    ``benchmark`` needs ``item_id`` and ``text``; ids are returned as sorted strings. Words are runs of ASCII
    alphanumerics and non-ASCII characters, with A-Z lowercased. An item shorter than a window forms a single window.

    Null and empty texts have no words in either input. Items with a null id match but are not listed, and duplicate
    items count once. Each document row is checked on its own full text, even if its id is null or duplicated.
    Other columns are ignored. An empty benchmark matches nothing, and empty ``docs`` produce no rows.
    """
    documents, occurrences, items = _search_benchmark_windows(
        docs, benchmark, containment
    )
    matches_by_doc = lookup(occurrences, table_snapshot(items), ["window"]).groupBy(
        *DOCUMENT_KEY
    )
    item_ids = matches_by_doc.agg(sort_array(collect_set("item_id")).alias("item_ids"))
    for annotations in (merge_spans(occurrences.frame, DOCUMENT_KEY), item_ids):
        documents = lookup(documents, table_snapshot(annotations), DOCUMENT_KEY, "left")
    array_columns = (
        coalesce(name, array()).alias(name) for name in ("spans", "item_ids")
    )
    return documents.select("doc_id", "n_words", *array_columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, containment: Containment = Containment()
) -> DataFrame:
    """Drop the rows in which :func:`find_contamination` finds a match, preserving the input schema."""
    matched_keys = (
        _search_benchmark_windows(docs, benchmark, containment)
        .occurrences.frame.select(*DOCUMENT_KEY)
        .distinct()
    )
    return unwrap_documents(
        join_annotations(docs, table_snapshot(matched_keys), "left_anti")
    )


def _search_benchmark_windows(
    docs: DataFrame, benchmark: DataFrame, containment: Containment
) -> _SearchResult:
    texts = docs.select(*document_key(), utf8().alias("text"))
    items = benchmark.select(col("item_id").cast("string"), utf8().alias("text"))
    windows = items.mapInArrow(
        partial(_windows, containment=containment), _WINDOW_SCHEMA
    )
    keyed_windows = windows.withColumn(
        "window", expr("array_join(CAST(words AS ARRAY<STRING>), ' ')")
    )
    windows = table_snapshot(
        keyed_windows, widths=collect_set(size("words") - size("shingles") + 1)
    )
    widths = sorted(windows.metrics["widths"])

    prefixes = table_snapshot(
        _select_prefix_tokens(texts, windows, widths, containment)
    )
    probe_fn = partial(
        _generate_probes,
        wanted=_build_bloom_filter(prefixes),
        widths=widths,
        reach=containment.window_words,
    )
    probes = table_snapshot(
        texts.mapInArrow(probe_fn, from_arrow_schema(_PROBE_SCHEMA))
    )
    candidates = lookup(
        probes.frame.where("token IS NOT NULL"),
        prefixes,
        ["token"],
        spread_by=["version", "position"],
    )
    spans = candidates.withColumn("start", expr("position - offset")).withColumn(
        "end", expr("start + size(words)")
    )
    in_bounds = spans.where("start >= 0 AND end <= n_words")
    overlap_sql = """size(filter(
        sequence(1, size(words) - width + 1),
        i -> slice(context, int(greatest(start - context_start, 0)) + i, width) = slice(words, i, width)))"""
    occurrences = (
        in_bounds.where(f"{overlap_sql} >= needed")
        .select(*DOCUMENT_KEY, "window", "start", "end")
        .distinct()
    )
    documents = probes.frame.where("token IS NULL").select(*DOCUMENT_KEY, "n_words")
    return _SearchResult(
        documents,
        table_snapshot(occurrences),
        windows.frame.select("window", "item_id").distinct(),
    )


def _windows(
    batches: Iterator[pa.RecordBatch], containment: Containment
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, "text"):
        words = Words.of(batch["text"], _ALPHABET, lower=True)
        hashes = words.hashes()
        lengths = np.minimum(words.counts(), containment.window_words)
        for width in range(1, containment.shingle_words + 1):
            shingles, offsets = ngram_hashes(hashes, words.offsets, width)
            counts = np.where(
                np.minimum(lengths, containment.shingle_words) == width,
                words.counts() - lengths + 1,
                0,
            )
            item_rows = np.repeat(np.arange(len(batch)), counts)
            starts = arrays.concat_ranges(0, counts)
            shingle_counts = lengths[item_rows] - width + 1
            window_words = words.strings(
                arrays.concat_ranges(
                    words.offsets[item_rows] + starts, lengths[item_rows]
                )
            )
            window_shingles = shingles[
                arrays.concat_ranges(offsets[item_rows] + starts, shingle_counts)
            ].view(np.int64)
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"].take(item_rows),
                    "words": arrays.list_array(
                        window_words, arrays.lengths_to_offsets(lengths[item_rows])
                    ),
                    "shingles": arrays.list_array(
                        window_shingles, arrays.lengths_to_offsets(shingle_counts)
                    ),
                }
            )


def _select_prefix_tokens(
    texts: DataFrame, windows: Snapshot, widths: list[int], containment: Containment
) -> DataFrame:
    """Select enough of each distinct window's rarest shingles that every match must contain at least one."""
    shingles = windows.frame.drop("item_id").distinct()
    shingles = table_snapshot(
        shingles.selectExpr(
            "window",
            "words",
            "size(words) - size(shingles) + 1 AS width",
            f"(size(shingles) * {containment.percent} + 99) DIV 100 AS needed",
            "posexplode(shingles) AS (offset, token)",
        )
    )
    partial_counts = texts.select("text").mapInArrow(
        partial(_count_shingles, wanted=_build_bloom_filter(shingles), widths=widths),
        "token long, count long",
    )
    counts = table_snapshot(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    rank = row_number().over(
        Window.partitionBy("window").orderBy(
            asc_nulls_first("count"), "token", "offset"
        )
    )
    ranked = lookup(shingles, counts, ["token"], "left").withColumn("rank", rank)
    return ranked.where(
        "rank <= size(words) - width + 2 - needed AND count IS NOT NULL"
    ).drop("rank", "count")


def _build_bloom_filter(tokens: Snapshot) -> Broadcast:
    """Build and broadcast a Bloom filter of at most 32 MiB. Each ``token`` sets three bits in one 64-bit word."""
    num_words = min(1 << (4 * tokens.rows).bit_length(), _MAX_FILTER_WORDS)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int((token >>> {shift}) & 63))" for shift in _FILTER_SHIFTS
    )
    tokens_by_word = tokens.frame.groupBy(expr(f"token & {num_words - 1} AS word"))
    bitmasks = tokens_by_word.agg(expr(f"bit_or({bitmask_sql}) AS bits")).toArrow()
    bloom_filter = np.zeros(num_words, np.int64)
    bloom_filter[bitmasks["word"].to_numpy()] = bitmasks["bits"].to_numpy()
    return tokens.frame.sparkSession.sparkContext.broadcast(bloom_filter)


def _filter_shingles(
    words: Words, widths: list[int], bloom_filter: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each width, yield the hashes, row indices and word positions of the shingles that pass the Bloom filter."""
    hashes = words.hashes()
    for width in widths:
        shingles, offsets = ngram_hashes(hashes, words.offsets, width)
        tokens = shingles.view(np.int64)
        bitmasks = bloom_filter[tokens & len(bloom_filter) - 1]
        might_contain = 1
        for shift in _FILTER_SHIFTS:
            might_contain &= bitmasks >> (tokens >> shift & 63)
        candidate_indices = np.flatnonzero(might_contain)
        rows = np.searchsorted(offsets, candidate_indices, side="right") - 1
        yield tokens[candidate_indices], rows, candidate_indices - offsets[rows]


def _count_shingles(
    batches: Iterator[pa.RecordBatch], wanted: Broadcast, widths: list[int]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, "text"):
        for tokens, _, _ in _filter_shingles(
            Words.of(batch["text"], _ALPHABET, lower=True), widths, wanted.value
        ):
            yield pa.record_batch(
                list(np.unique(tokens, return_counts=True)), ["token", "count"]
            )


def _generate_probes(
    batches: Iterator[pa.RecordBatch], wanted: Broadcast, widths: list[int], reach: int
) -> Iterator[pa.RecordBatch]:
    """Emit one null-token row per document, plus one row per candidate prefix token with its context words."""
    for batch in arrays.split_batches(batches, "text"):
        words = Words.of(batch["text"], _ALPHABET, lower=True)
        doc_columns = [batch["doc_id"], batch["version"], pa.array(words.counts())]
        null_columns = [
            pa.nulls(len(batch), dtype)
            for dtype in _PROBE_SCHEMA.types[len(doc_columns) :]
        ]
        yield pa.record_batch(doc_columns + null_columns, schema=_PROBE_SCHEMA)
        for tokens, rows, positions in _filter_shingles(words, widths, wanted.value):
            starts = np.maximum(positions - reach + 1, 0)
            lengths = np.minimum(positions + reach, words.counts()[rows]) - starts
            context = words.strings(
                arrays.concat_ranges(words.offsets[rows] + starts, lengths)
            )
            probe_columns = [
                tokens,
                positions,
                starts,
                arrays.list_array(context, arrays.lengths_to_offsets(lengths)),
            ]
            yield pa.record_batch(
                [column.take(rows) for column in doc_columns] + probe_columns,
                schema=_PROBE_SCHEMA,
            )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with counts of matched words and benchmark items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(spans) > 0 AS contaminated",
    )
