"""Parsing and decoding of referrer URLs and request paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    try_url_decode,
    when,
)

# Matches a valid referrer URL; group 1 is the host and group 2 the path. Spark's parse_url is
# unsuitable: it rejects the unescaped quotes and spaces that browsers send, and accepts app schemes.
URL_PATTERN = (
    r"^\s*(?i:https?|ftp|file)://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:@]*)(?::[0-9]*)?"
    r"(/[^?#]*)?(?:[?#].*)?$"
)

# (?d) makes the line feed Java's only line terminator, as it is in other regex engines.
_JAVA_URL_PATTERN = f"(?d){URL_PATTERN}"

_MALFORMED_ESCAPE_PATTERN = r"%(?![0-9A-Fa-f]{2})"
_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"
_REPLACEMENT_CHARACTER_PATTERN = f"(?i:%EF%BF%BD)|{_REPLACEMENT_CHARACTER}"


def is_url(text: Column) -> Column:
    """Check whether ``text`` parses as a URL. Null input yields null."""
    return text.contains("://") & text.rlike(_JAVA_URL_PATTERN)


def url_host(url: Column) -> Column:
    """Extract the raw host without user info or port, or an empty string if absent."""
    return regexp_extract(url, _JAVA_URL_PATTERN, 1)


def url_path(url: Column) -> Column:
    """Extract the undecoded path without query or fragment, or an empty string if absent."""
    return regexp_extract(url, _JAVA_URL_PATTERN, 2)


def form_decode(text: Column) -> Column:
    """Decode ``%XX`` as UTF-8 and ``+`` as a space, returning null if an escape is malformed.

    Invalid UTF-8 becomes replacement characters. Escapes are validated here because Java's
    decoder accepts signed numbers such as ``%+1`` as hexadecimal.
    """
    return when(~text.rlike(_MALFORMED_ESCAPE_PATTERN), try_url_decode(text))


def percent_decode(text: Column) -> Column:
    """Decode ``%XX`` once, preserving ``+``.

    Text with a malformed escape or invalid UTF-8 is returned unchanged.
    """
    escaped = replace(text, lit("+"), lit("%2B"))
    # Mask existing replacement characters, so that any in the decoded text indicate invalid UTF-8.
    trial_decode = form_decode(
        regexp_replace(escaped, _REPLACEMENT_CHARACTER_PATTERN, "_")
    )
    is_decodable = text.contains("%") & ~trial_decode.contains(_REPLACEMENT_CHARACTER)
    return coalesce(when(is_decodable, try_url_decode(escaped)), text)
