"""Expressions on traffic source labels and page attributes."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from navflow.vocabulary import (
    FROM_OTHER,
    MAIN_NAMESPACE,
    SOURCE_IDS,
    SOURCE_BY_REFERER_CLASS,
)

# Origin label used in reports for views referred by a page in the same edition.
FROM_PAGE = "page"


def is_source(column: str) -> Column:
    """Return whether a title column holds one of the five traffic source labels."""
    return col(column).isin(*SOURCE_IDS)


def source_or_page(column: str) -> Column:
    """Return the traffic source label in a title column, or ``page`` for any page title."""
    return when(is_source(column), col(column)).otherwise(FROM_PAGE)


def source_from_referer_class(referer_class: Column) -> Column:
    """Map the logged referrer class to a traffic source label. The result is never null."""
    cases = [
        when(referer_class == name, label)
        for name, label in SOURCE_BY_REFERER_CLASS.items()
    ]
    return coalesce(*cases, lit(FROM_OTHER))


def is_article(prefix: str = "") -> Column:
    """Return whether the page columns with ``prefix`` describe a main-namespace non-redirect."""
    is_main_namespace = col(f"{prefix}page_namespace") == MAIN_NAMESPACE
    return is_main_namespace & ~col(f"{prefix}page_is_redirect")
