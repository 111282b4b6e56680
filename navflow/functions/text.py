"""String column expressions."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import instr, substr, translate, when


def text_after(text: Column, delimiter: str) -> Column:
    """Return the substring after the first ``delimiter``, or null if it is not found."""
    return when(
        text.contains(delimiter), substr(text, instr(text, delimiter) + len(delimiter))
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, matching how host names are compared."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
