"""Table schemas and event log constants."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Event types emitted by the shop's pages.
EVENT_TYPES = ("PAGE_VIEW", "PAGE_LEAVE", "CLICK", "PURCHASE", "LOGIN", "SIGN_UP")

# Default channel for visits not attributed to a campaign ("direct traffic").
DIRECT_CHANNEL = "직접유입"

ADD_TO_CART_BUTTON = "btn-add-to-cart"

# A page dwell time below this threshold counts as a bounce.
BOUNCE_SECONDS = 10

TEXT = StringType()
BIGINT = LongType()
INT = IntegerType()
DATE = DateType()
TIME = TimestampNTZType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of several schemas, in order."""
    return StructType([field for schema in schemas for field in schema])


EVENT_SCHEMA = columns(
    user_id=TEXT,
    session_id=TEXT,
    ip=TEXT,
    event_type=TEXT,
    uri=TEXT,
    target_id=TEXT,
    amount=BIGINT,
    utm_medium=TEXT,
    duration_seconds=BIGINT,
    occurred_at=TIME,
)

WEBLOG_SCHEMA = concat_schemas(columns(log_id=BIGINT), EVENT_SCHEMA)

EVENT_BATCHES_SCHEMA = concat_schemas(columns(batch_id=BIGINT), EVENT_SCHEMA)

EVENT_FEED_SCHEMA = columns(message_id=BIGINT, received_at=TIME, payload=TEXT)

SESSION_LABELS_SCHEMA = columns(session_id=TEXT, is_bot=BooleanType(), labelled_at=TIME)

CHANNEL_RESULT_SCHEMA = columns(
    row_id=BIGINT,
    agg_date=DATE,
    utm_medium=TEXT,
    total_count=BIGINT,
    purchase_count=BIGINT,
    conversion_rate=DecimalType(5, 2),
    total_amount=BIGINT,
    avg_amount=DecimalType(10, 2),
    avg_duration_seconds=BIGINT,
    bounce_count=BIGINT,
    created_at=TIME,
    updated_at=TIME,
)

HOUR_RESULT_SCHEMA = columns(
    row_id=BIGINT, agg_date=DATE, agg_hour=INT, total_count=BIGINT
)

CLICK_RESULT_SCHEMA = columns(
    row_id=BIGINT,
    agg_date=DATE,
    utm_medium=TEXT,
    target_id=TEXT,
    click_count=BIGINT,
    created_at=TIME,
)
