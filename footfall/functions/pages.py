"""Column expressions for parsing the shop's page URIs and product codes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    lower,
    regexp_extract_all,
    substr,
    substring_index,
    trim,
    try_url_decode,
    when,
)

CHECKOUT_PAGE = "/checkout"
SEARCH_PAGE = "/find"


def _digits_after(text: Column, prefix: str) -> Column:
    """Extract the suffix if ``text`` is ``prefix`` followed only by digits; otherwise return null."""
    suffix = substr(text, lit(len(prefix) + 1))
    return when(text.startswith(prefix) & suffix.rlike(r"\A[0-9]+\z"), suffix)


def product_of_page(uri: Column) -> Column:
    """Extract the product id from a product page URI as a string, preserving leading zeros; null for other pages."""
    return _digits_after(uri, "/products/")


def product_of_order(target_id: Column) -> Column:
    """Extract the product id from a purchase's ``target_id``; null if it is not a product code."""
    return _digits_after(target_id, "PROD-")


def section_of(uri: Column) -> Column:
    """Extract the first path segment with its slash, such as ``/shelf``; null if the URI has no leading slash."""
    return when(
        uri.startswith("/"), substring_index(substring_index(uri, "?", 1), "/", 2)
    )


def search_term_of(uri: Column) -> Column:
    """Extract the URL-decoded, trimmed and lowercased search term from a search page URI; null for other pages."""
    raw_term = get(regexp_extract_all(uri, lit(r"\A[^#]*?[?&]q=([^&#]*)")), 0)
    return when(
        uri.startswith(f"{SEARCH_PAGE}?"),
        lower(trim(coalesce(try_url_decode(raw_term), raw_term))),
    )
