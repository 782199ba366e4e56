"""Column expressions for validating client IP addresses and deriving their subnets."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, substring_index, when

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_GROUP = "[0-9A-Fa-f]{1,4}"


def _trailing_groups_pattern(count: int) -> str:
    """Build a regex for exactly ``count`` trailing IPv6 groups; the last two may use IPv4 notation."""
    if count < 2:
        return _GROUP * count
    return f"(?:{_GROUP}:){{{count - 2}}}(?:{_GROUP}:{_GROUP}|{_IPV4})"


def _leading_groups_pattern(max_groups: int) -> str:
    """Build a regex for up to ``max_groups`` IPv6 groups before a ``::``."""
    return f"(?:{_GROUP}(?::{_GROUP}){{0,{max_groups - 1}}})?" if max_groups else ""


# RFC 4291 text format: eight groups, or at most seven with a single "::" replacing the omitted zero groups.
_IPV6_FORMS = [
    _trailing_groups_pattern(8),
    *(
        f"{_leading_groups_pattern(7 - count)}::{_trailing_groups_pattern(count)}"
        for count in range(8)
    ),
]
_ADDRESS = rf"\A(?:{'|'.join([_IPV4, *_IPV6_FORMS])})\z"


def is_malformed_address(ip: Column) -> Column:
    """Return whether the raw string is neither valid IPv4 nor valid IPv6. Null is not considered malformed."""
    return ip.isNotNull() & ~ip.rlike(_ADDRESS)


def network_of(ip: Column) -> Column:
    """Return the /24 subnet of a dotted-quad string, or null otherwise. Octets are not range-checked or normalized."""
    is_dotted_quad = ip.rlike(r"\A[0-9]{1,3}(?:\.[0-9]{1,3}){3}\z")
    return when(is_dotted_quad, concat(substring_index(ip, ".", 3), lit(".0/24")))
