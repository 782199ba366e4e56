"""Read and write events as JSON documents, the format that producers publish."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    map_keys,
    schema_of_variant,
    size,
    sort_array,
    when,
    xxhash64,
)

from footfall.schema import BIGINT, EVENT_SCHEMA, TIME

# Maps each event column to its JSON field.
DOCUMENT_FIELDS = {
    "user_id": "userId",
    "session_id": "sessionId",
    "ip": "ip",
    "event_type": "eventType",
    "uri": "uri",
    "target_id": "targetId",
    "amount": "amount",
    "utm_medium": "utmMedium",
    "duration_seconds": "durationSeconds",
    "occurred_at": "occurredAt",
}

# Every document repeats the field names, so uncompressed JSON is many times larger than the log.
DEFAULT_COMPRESSION = "gzip"

# Numeric fields are declared as variants so that an unexpected string or array invalidates only that field.
# Legacy producers send pageUrl instead of uri.
_DOCUMENT_SCHEMA = """struct<
    userId: string, sessionId: string, ip: string, eventType: string, uri: string, pageUrl: string,
    targetId: string, amount: variant, utmMedium: string, durationSeconds: variant,
    occurredAt: string, _seal: string>"""

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?\z"


def _parse_json_payload(messages: DataFrame, schema: str) -> DataFrame:
    """Parse ``payload`` with ``schema`` into ``_document``; null unless it is exactly one complete JSON object.

    Spark's JSON parser ignores trailing content after the first value. To detect it, the payload is
    wrapped in an array and followed by a sentinel (``_seal``) holding the payload's hash. The sentinel
    is parsed as the second element only if the payload was exactly one value.
    """
    payload_hash = xxhash64("payload").cast("string")
    wrapped_payload = concat(
        lit("["), "payload", lit(',{"_seal":"'), payload_hash, lit('"}]')
    )
    is_single_value = (size("_items") == 2) & (
        get("_items", 1)["_seal"] == payload_hash
    )
    # Wrap from_json in a generator so it runs once, however many filters and columns reference the result.
    items = explode(array(from_json(wrapped_payload, f"array<{schema}>", _STRICT_JSON)))
    parsed_df = messages.withColumn("_items", items)
    return parsed_df.withColumn(
        "_document", when(is_single_value, get("_items", 0))
    ).drop("_items")


def _variant_to_bigint(field: Column) -> Column:
    return when(schema_of_variant(field) == "BIGINT", field.try_cast(BIGINT))


def _is_non_integer(field: Column) -> Column:
    return field.isNotNull() & ~schema_of_variant(field).isin("BIGINT", "VOID")


def decode_payloads(messages: DataFrame) -> DataFrame:
    """Parse the JSON in ``payload`` into the ten event columns. Also supports streaming DataFrames.

    Unknown fields are ignored; missing or wrongly typed fields become null. Three flags report
    parse errors: ``readable``, ``bad_time`` and ``bad_number``.
    """
    raw_columns = {
        column: col(f"_document.{field}") for column, field in DOCUMENT_FIELDS.items()
    }
    raw_timestamp = raw_columns["occurred_at"]
    decoded_columns = raw_columns | {
        "uri": coalesce(raw_columns["uri"], "_document.pageUrl"),
        "amount": _variant_to_bigint(raw_columns["amount"]),
        "duration_seconds": _variant_to_bigint(raw_columns["duration_seconds"]),
        "occurred_at": when(
            raw_timestamp.rlike(_ISO_TIMESTAMP_PATTERN), raw_timestamp.try_cast(TIME)
        ),
        "readable": col("_document").isNotNull(),
        "bad_number": _is_non_integer(raw_columns["amount"])
        | _is_non_integer(raw_columns["duration_seconds"]),
    }
    return (
        _parse_json_payload(messages, _DOCUMENT_SCHEMA)
        .withColumns(decoded_columns)
        .withColumn("bad_time", raw_timestamp.isNotNull() & col("occurred_at").isNull())
        .drop("_document")
    )


def with_field_names(messages: DataFrame) -> DataFrame:
    """Add ``fields``: the payload's sorted, distinct top-level keys, or null if the payload is malformed."""
    field_names = sort_array(array_distinct(map_keys("_document")))
    return (
        _parse_json_payload(messages, "map<string, string>")
        .withColumn("fields", field_names)
        .drop("_document")
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files and decode them with :func:`decode_payloads`."""
    return decode_payloads(spark.read.text(path).select(col("value").alias("payload")))


def write_documents(
    events: DataFrame, path: str, compression: str = DEFAULT_COMPRESSION
) -> None:
    """Write events to a new folder as JSON Lines, omitting null fields.

    ``compression`` is a codec supported by Spark's JSON writer, or "none".
    """
    documents = events.select(
        *(col(column).alias(DOCUMENT_FIELDS[column]) for column in EVENT_SCHEMA.names)
    )
    documents.write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(
        path, compression=compression
    )
