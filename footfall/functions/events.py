"""Column expressions for event types, channels, revenue and event ordering."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, max_by, min_by, struct, when

from footfall.functions.numbers import try_cast_long, decimal_sum
from footfall.schema import (
    ADD_TO_CART_BUTTON,
    BOUNCE_SECONDS,
    DIRECT_CHANNEL,
    EVENT_TYPES,
)

# Ingestion order breaks ties between events in the same second.
EVENT_ORDER = ("occurred_at", "log_id")


def is_type(event_type: str) -> Column:
    """Return whether the event type matches exactly, or null if the type is null."""
    return col("event_type") == event_type


def is_view() -> Column:
    """Return whether the event is a view of the page ``uri``."""
    return is_type("PAGE_VIEW")


def is_leave() -> Column:
    """Return whether the event is a page leave; ``duration_seconds`` holds the time on page."""
    return is_type("PAGE_LEAVE")


def is_click() -> Column:
    """Return whether the event is a click on the element ``target_id``."""
    return is_type("CLICK")


def is_purchase() -> Column:
    """Return whether the event is a purchase of the product ``target_id`` for ``amount``."""
    return is_type("PURCHASE")


def is_cart_add() -> Column:
    """Return whether the event is a click on the add-to-cart button."""
    return is_click() & (col("target_id") == ADD_TO_CART_BUTTON)


def is_bounce(bounce_seconds: int = BOUNCE_SECONDS) -> Column:
    """Return whether a page was left in under ``bounce_seconds``. A null duration does not count as a bounce."""
    return is_leave() & (col("duration_seconds") < bounce_seconds)


def has_known_type() -> Column:
    """Return whether the event type exactly matches one of ``EVENT_TYPES``; false if the type is null."""
    return coalesce(col("event_type").isin(*EVENT_TYPES), lit(False))


def channel() -> Column:
    """Return the acquisition channel, defaulting nulls to direct. Empty strings are preserved."""
    return coalesce("utm_medium", lit(DIRECT_CHANNEL))


def viewed_page() -> Column:
    """Return ``uri`` for page views and null for other events."""
    return when(is_view(), col("uri"))


def purchase_amount() -> Column:
    """Return the order value for purchases and null for other events, where any amount is spurious."""
    return when(is_purchase(), col("amount"))


def decimal_revenue() -> Column:
    """Aggregate: sum order values as an exact decimal, for subtotals that are aggregated further."""
    return decimal_sum(purchase_amount())


def revenue() -> Column:
    """Aggregate: sum order values, returning 0 if there are none and null on 64-bit overflow."""
    return try_cast_long(decimal_revenue())


def event_sort_key() -> Column:
    """Return a sort key that orders events by ``EVENT_ORDER``."""
    return struct(*EVENT_ORDER)


def at_first_event(value: Column) -> Column:
    """Aggregate: return ``value`` from the group's first event, even if it is null."""
    return min_by(value, event_sort_key())


def first_non_null(value: Column) -> Column:
    """Aggregate: return the first non-null ``value`` in event order."""
    return min_by(value, when(value.isNotNull(), event_sort_key()))


def last_non_null(value: Column) -> Column:
    """Aggregate: return the last non-null ``value`` in event order."""
    return max_by(value, when(value.isNotNull(), event_sort_key()))
