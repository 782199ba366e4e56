import base64
import gzip
import hashlib
import tracemalloc
from datetime import UTC, datetime

import pytest

from footfall.llm.warc import (
    chunk_pages,
    describe_records,
    read_archives,
    warc_round_trip,
    write_archives,
)
from footfall.llm.warc_format import read_archive, write_record
from tests.llm.made_up import (
    assert_same,
    read_rows,
    collect_tuples,
    with_conflicting_columns,
)

RESULT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)
FIXED_TIMESTAMP = datetime(2025, 6, 1, tzinfo=UTC)

# Synthetic pages; the sixth has WARC headers in its URL and body to test header injection.
PAGES = [
    (1, "https://example.org/a", "<p>same</p>"),
    (2, "https://example.org/ü b", "<p>same</p>"),
    (None, "https://example.org/c", "<p>same</p>"),
    (3, None, None),
    (4, "", ""),
    (
        5,
        "https://example.org/\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (6, "https://example.org/long", "größe " * 50_000),
    (6, "https://example.org/long", "größe " * 50_000),
    (7, "https://example.org/exact", "x" * 2000),
]


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def expected_records(pages: list[tuple]) -> list[tuple]:
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in set(pages)]
    max_id_by_payload = {
        payload: page_id
        for page_id, payload in sorted(row for row in payloads if row[0] is not None)
    }
    return [
        (
            page_id,
            len(data),
            digest(data),
            *(
                ("response", None)
                if page_id == max_id_by_payload[data]
                else ("revisit", max_id_by_payload[data])
            ),
        )
        for page_id, data in payloads
    ]


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def test_edge_case_pages_round_trip_in_small_chunks(either_spark, tmp_path):
    archive_dir = str(tmp_path / "with space")
    manifest_df = write_archives(
        chunk_pages(make_pages_df(either_spark, PAGES), chunk_bytes=1000), archive_dir
    )
    assert sum(row.records for row in manifest_df.collect()) == len(set(PAGES))
    chunks_df = read_archives(either_spark, archive_dir, chunk_bytes=700)
    records_df = describe_records(chunks_df)
    assert_same(collect_tuples(records_df, *RESULT_COLUMNS), expected_records(PAGES))
    assert {row.intact for row in records_df.collect()} == {True}

    payload = b""
    for chunk in chunks_df.where("page_id = 6").orderBy("chunk_no").collect():
        payload += chunk.data
        assert len(chunk.data) <= 700 and (chunk.read_bytes, chunk.read_digest) == (
            len(payload),
            digest(payload),
        )
    assert payload.decode() == PAGES[6][2]


def test_rewriting_archives_preserves_content(spark, tmp_path):
    write_archives(
        chunk_pages(make_pages_df(spark, PAGES)),
        str(tmp_path / "a"),
        1,
        FIXED_TIMESTAMP,
    )
    write_archives(
        read_archives(spark, str(tmp_path / "a"), 999),
        str(tmp_path / "b"),
        1,
        FIXED_TIMESTAMP,
    )
    first, second = (
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("?/*.warc.gz")
    )
    assert (
        first == second
        and first.startswith(b"WARC/1.1\r\n")
        and b"WARC-Date: 2025-06-01T00:00:00Z" in first
    )
    with pytest.raises(FileExistsError):
        write_archives(chunk_pages(make_pages_df(spark, PAGES)), str(tmp_path / "a"))


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark):
    chunks_df = chunk_pages(make_pages_df(spark, PAGES[:5]), min_revisit_bytes=1)
    assert {
        row.page_id for row in chunks_df.where("record_type = 'revisit'").collect()
    } == {1, None}


def test_streams_large_record_and_detects_truncation(tmp_path):
    chunk_data = bytes(range(256)) * 256
    num_chunks = 500
    path = tmp_path / "huge.warc.gz"
    record = {
        "record_id": "<urn:x>",
        "record_type": "response",
        "page_id": 1,
        "url": None,
        "refers_to": None,
    }
    record |= {
        "payload_bytes": len(chunk_data) * num_chunks,
        "payload_digest": digest(chunk_data * num_chunks),
        "data": chunk_data,
    }
    tracemalloc.start()
    with path.open("wb") as archive:
        write_record(
            archive,
            (record | {"chunk_no": chunk_no} for chunk_no in range(num_chunks)),
            "2025-06-01T00:00:00Z",
        )
    [last_chunk] = (
        chunk
        for chunk in read_archive(str(path), len(chunk_data))
        if chunk["last_chunk"]
    )
    _, peak_memory = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        last_chunk["read_digest"] == record["payload_digest"]
        and peak_memory < record["payload_bytes"] / 20
    )

    (tmp_path / "cut.warc").write_bytes(gzip.decompress(path.read_bytes())[:100_000])
    with pytest.raises(EOFError):
        list(read_archive(str(tmp_path / "cut.warc"), len(chunk_data)))
    with pytest.raises(ValueError, match="don't add up"), (
        tmp_path / "short.warc.gz"
    ).open("wb") as archive:
        write_record(archive, [record | {"chunk_no": 0}], "2025-06-01T00:00:00Z")


def test_empty_input_returns_no_records(spark, tmp_path):
    assert (
        write_archives(
            chunk_pages(make_pages_df(spark, [])), str(tmp_path / "none")
        ).collect()
        == []
    )
    assert (
        describe_records(read_archives(spark, str(tmp_path / "none"))).collect() == []
    )


def test_job_matches_reference_digests(spark, sample_dir):
    expected = expected_records(
        read_rows(sample_dir, "pages", "page_id", "url", "html")
    )
    assert_same(
        collect_tuples(warc_round_trip(spark, sample_dir), *RESULT_COLUMNS), expected
    )
