"""TSV serialization for result tables: four tab-separated fields with no quoting or escaping.

Lines are built and parsed with string functions because a CSV codec would quote, trim or skip
some titles, which must be preserved byte for byte.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    regexp_replace,
    split,
    when,
)

from navflow.schemas import RESULT

FIELDS = tuple(RESULT.fieldNames())
SEPARATOR = "\t"
NULL_MARKER = "\\N"
HEADER = SEPARATOR.join(FIELDS)

# Spark's line reader strips a byte order mark (BOM) from the start of a file. Lines with leading
# BOMs are therefore written to separate files, with the BOM count per line in the file name.
BYTE_ORDER_MARK = "\ufeff"
RESTORED_LINE_SQL = f"""
CASE WHEN contains(_metadata.file_name, '.marks-') THEN
    repeat('{BYTE_ORDER_MARK}', int(regexp_extract(_metadata.file_name, '[.]marks-([0-9]+)')))
    || trim(LEADING '{BYTE_ORDER_MARK}' FROM value)
ELSE value END
"""

_NULL_FIELD_PATTERN = r"(?<![^\t])\\N(?![^\t])"


def is_tsv_safe() -> Column:
    """Check that no field of a result row contains a tab or a line break."""
    return ~concat_ws("", "prev", "curr", "type").rlike(r"[\t\r\n]")


def to_line() -> Column:
    """Serialize a result row as a TSV line."""
    fields = [coalesce(col(name).cast("string"), lit(NULL_MARKER)) for name in FIELDS]
    return concat_ws(SEPARATOR, *fields)


def split_line(line: Column) -> Column:
    """Split a line into fields, preserving empty ones."""
    return split(line, SEPARATOR, -1)


def parse_text_fields(fields: Column, *null_markers: str) -> dict[str, Column]:
    """Map the four field names to string columns. Missing fields and null markers become null."""
    columns = {name: get(fields, index) for index, name in enumerate(FIELDS)}
    return {
        name: when(~text.isin(*null_markers), text) for name, text in columns.items()
    }


def parse_typed_fields(fields: Column, *null_markers: str) -> dict[str, Column]:
    """Parse fields with :func:`parse_text_fields` and cast the count to bigint."""
    columns = parse_text_fields(fields, *null_markers)
    return {**columns, "n": columns["n"].try_cast("bigint")}


def strip_null_markers(line: Column) -> Column:
    """Replace fields equal to the null marker with empty strings, keeping markers within titles."""
    return when(
        line.contains(NULL_MARKER), regexp_replace(line, _NULL_FIELD_PATTERN, "")
    ).otherwise(line)


def build_table_query(path: str) -> str:
    """Build a query over a text table's files. Spark's CSV reader would null out empty titles."""
    columns = ", ".join(
        f"try_cast(nullif(get(fields, {index}), r'{NULL_MARKER}') "
        f"AS {column.dataType.simpleString()}) AS {column.name}"
        for index, column in enumerate(RESULT)
    )
    fields = f"split({RESTORED_LINE_SQL}, '{SEPARATOR}') AS fields"
    return (
        f"SELECT {columns} FROM (SELECT {fields} FROM text.`{path.replace('`', '``')}`)"
    )
