"""Read and write WARC files as a chunk table, with one row per record and bounded-size payload chunk.

Payloads stay chunked through the shuffle, the writer and the reader, and their digests are computed incrementally,
so a record can be far larger than a task's memory. Payloads are deduplicated: each is stored once in a response
record, and other pages with the same payload get revisit records that reference it.
"""

import math
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    conv,
    count,
    expr,
    length,
    lit,
    lpad,
    md5,
    nullif,
    regexp_extract_all,
    regexp_replace,
    sha1,
    sha2,
    struct,
    to_json,
    transform,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm.arrays import split_batches
from footfall.llm.corpus import read_corpus_table, utf8
from footfall.llm.warc_format import open_file_system, read_archive, write_record
from footfall.operators.skew import lookup
from footfall.session import get_shuffle_partitions
from footfall.sources.folder import Folder
from footfall.workspace import new_scratch_path, table_snapshot

CHUNK_BYTES = 1 << 16

_CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "data": pa.binary(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)
_PROGRESS_FIELDS = {
    "archive": pa.string(),
    "read_bytes": pa.int64(),
    "read_digest": pa.string(),
    "last_chunk": pa.bool_(),
}
_READ_CHUNK_SCHEMA = pa.schema([*_CHUNK_SCHEMA, *_PROGRESS_FIELDS.items()])
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 1 << 10

# Spark's base-32 alphabet and the corresponding RFC 4648 alphabet.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_RFC_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def _base32_sha1(payload: Column) -> Column:
    hex_groups = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    base32_groups = transform(
        hex_groups, lambda group: lpad(conv(group, 16, 32), 8, "0")
    )
    return translate(array_join(base32_groups, ""), _SPARK_DIGITS, _RFC_DIGITS)


def _record_id(*columns: str) -> Column:
    """Build a deterministic, name-based UUID so that references to a record stay valid across task retries."""
    hex_digest = md5(to_json(struct(*columns)))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def chunk_pages(
    pages: DataFrame, min_revisit_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Build a chunk table with one record per page from ``page_id``, ``url`` and ``html``, ignoring other columns.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest id becomes the
    response record and the rest become revisit records. Null ids sort first, and ties are broken by record id. Null
    html is treated as an empty payload, and a null or empty url is read back as null. Rows that match on all three
    columns form a single record. Payloads are split into as many chunks as needed. Empty input produces empty output.
    """
    records = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        utf8("html").alias("payload"),
    )
    records = records.withColumn("content", sha2("payload", 256))
    records = records.withColumn("record_id", _record_id("page_id", "url", "content"))
    response_id = F.max(struct("page_id", "record_id")).record_id.alias("response")
    copy_count = count("*").alias("copies")
    responses = (
        records.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(response_id, copy_count)
    )
    duplicate_payloads = table_snapshot(responses.where("copies > 1").drop("copies"))

    refers_to = nullif("response", "record_id")
    warc_records = lookup(
        records, duplicate_payloads, ["content"], "left", spread_by=["record_id"]
    ).select(
        "record_id",
        "page_id",
        "url",
        refers_to.alias("refers_to"),
        when(refers_to.isNull(), "response").otherwise("revisit").alias("record_type"),
        length("payload").cast("long").alias("payload_bytes"),
        _base32_sha1(col("payload")).alias("payload_digest"),
        when(refers_to.isNull(), col("payload")).otherwise(lit(b"")).alias("body"),
    )
    chunks = warc_records.withColumn(
        "chunk_no", expr(f"explode(sequence(0L, (length(body) - 1) DIV {chunk_bytes}))")
    )
    chunk_data = expr(
        f"substring(body, int(chunk_no * {chunk_bytes} + 1), {chunk_bytes})"
    )
    return (
        chunks.where("chunk_no >= 0")
        .withColumn("data", chunk_data)
        .select(*_CHUNK_SCHEMA.names)
    )


def write_archives(
    chunks: DataFrame,
    folder: str,
    max_archives: int | None = None,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a chunk table to at most ``max_archives`` WARC files and return each file's path and record count.

    The folder must be new or empty. Each file is renamed into place only once complete, and a retried task writes
    identical bytes. A ``_SUCCESS`` marker is written last. Fails if a record's chunks don't match its declared payload.
    """
    spark = chunks.sparkSession
    target = Folder(spark, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    timestamp = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    partitioned = chunks.select(*_CHUNK_SCHEMA.names).repartition(
        max_archives or get_shuffle_partitions(spark), "record_id"
    )
    write = partial(_write_partition, folder=folder, captured_at=timestamp)
    write_results = partitioned.sortWithinPartitions(
        "record_id", "chunk_no"
    ).mapInArrow(write, "archive string, records long")
    manifest = table_snapshot(write_results).frame
    target.create_text("_SUCCESS", "")
    return manifest


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, captured_at: str
) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk for batch in split_batches(batches, "data") for chunk in batch.to_pylist()
    )
    first_chunk = next(chunks, None)
    if first_chunk is None:
        return
    fs, folder_path = open_file_system(folder)
    fs.create_dir(folder_path)
    file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
    num_records = 0
    temp_path = f"{folder_path}/.draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as archive:
        for _, record_chunks in groupby(
            chain([first_chunk], chunks), itemgetter("record_id")
        ):
            write_record(archive, record_chunks, captured_at)
            num_records += 1
    fs.move(temp_path, f"{folder_path}/{file_name}")
    yield pa.record_batch(
        {"archive": [f"{folder}/{file_name}"], "records": [num_records]}
    )


def read_archives(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES, data: bool = True
) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files into a chunk table, optionally omitting the ``data`` column.

    Each chunk also includes its source ``archive``, a ``last_chunk`` flag, and the cumulative ``read_bytes`` and
    ``read_digest`` of the payload through that chunk. Fails on a truncated or malformed archive.
    """
    schema = (
        _READ_CHUNK_SCHEMA
        if data
        else _READ_CHUNK_SCHEMA.remove(_READ_CHUNK_SCHEMA.get_field_index("data"))
    )
    paths = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
        .select("path")
    )
    return paths.mapInArrow(
        partial(_read_partition, schema=schema, chunk_bytes=chunk_bytes),
        from_arrow_schema(schema),
    )


def _read_partition(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        for chunk in read_archive(path, chunk_bytes):
            buffer.append(chunk)
            buffered_bytes += _ROW_BYTES + len(chunk["data"])
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def describe_records(chunks: DataFrame) -> DataFrame:
    """Summarize :func:`read_archives` output as one row per record, with the size and digest of the payload read.

    A revisit record takes these values from its response record, whose page id is given in ``refers_to``. They are
    null if the response is missing. ``intact`` indicates whether the computed digest matches the declared one.
    """
    records = table_snapshot(chunks.where("last_chunk").drop("data"))
    referenced_ids = (
        records.frame.selectExpr("refers_to AS record_id")
        .where("record_id IS NOT NULL")
        .distinct()
    )
    payload = struct("page_id", "read_bytes", "read_digest")
    responses = records.frame.join(referenced_ids, "record_id", "left_semi").groupBy(
        col("record_id").alias("refers_to")
    )
    resolved = lookup(
        records,
        table_snapshot(responses.agg(F.min(payload).alias("response"))),
        ["refers_to"],
        "left",
    )
    resolved_payload = when(col("record_type") == "revisit", col("response")).otherwise(
        payload
    )
    return resolved.select(
        "page_id",
        resolved_payload.read_bytes.alias("payload_bytes"),
        resolved_payload.read_digest.alias("payload_digest"),
        "record_type",
        col("response.page_id").alias("refers_to"),
        "url",
        (resolved_payload.read_digest == col("payload_digest")).alias("intact"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write crawled pages to WARC files with deduplicated payloads, then read them back to verify their integrity."""
    folder = folder or new_scratch_path(spark, "warc")
    input_size_gib = math.ceil(
        Folder(spark, data_dir).size_of("pages.parquet") / (1 << 30)
    )
    pages = read_corpus_table(spark, data_dir, "pages")
    write_archives(
        chunk_pages(pages), folder, max(input_size_gib, get_shuffle_partitions(spark))
    )
    return describe_records(read_archives(spark, folder, data=False))
