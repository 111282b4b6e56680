"""Schema definitions and validation for the input and result tables."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class SchemaError(ValueError):
    """A required column is missing or has the wrong type."""


class IntegrityError(ValueError):
    """A table violates an integrity constraint that downstream jobs rely on."""


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


REQUESTS = _struct(
    request_id=LongType(),
    ts=TimestampNTZType(),
    referer=StringType(),
    referer_class=StringType(),
    uri_path=StringType(),
    pageview_info=MapType(StringType(), StringType()),
    normalized_host=_struct(project_class=StringType(), project=StringType()),
    is_pageview=BooleanType(),
    agent_type=StringType(),
    webrequest_source=StringType(),
    year=IntegerType(),
    month=IntegerType(),
    day=IntegerType(),
    hour=IntegerType(),
)

PAGE = _struct(
    page_id=LongType(),
    page_namespace=IntegerType(),
    page_is_redirect=BooleanType(),
    page_title=StringType(),
)

PAGE_DUMP = StructType([*PAGE, StructField("lang", StringType())])

REDIRECT_DUMP = _struct(
    rd_from=LongType(),
    rd_namespace=IntegerType(),
    rd_title=StringType(),
    lang=StringType(),
)

PAGELINKS_DUMP = _struct(
    pl_from=LongType(),
    pl_namespace=IntegerType(),
    pl_title=StringType(),
    lang=StringType(),
)

RESULT = _struct(prev=StringType(), curr=StringType(), type=StringType(), n=LongType())

RELEASES = StructType(
    [*_struct(release_month=StringType(), lang=StringType()), *RESULT]
)

RELEASE_LINES = _struct(
    table_name=StringType(),
    file_name=StringType(),
    line_no=LongType(),
    line=StringType(),
)

JOB_RUNS = _struct(
    run_id=LongType(),
    table_name=StringType(),
    lang=StringType(),
    start_day=StringType(),
    stop_day=StringType(),
    min_count=IntegerType(),
    refresh_etl=BooleanType(),
)

NAMESPACE_PREFIXES = _struct(prefix=StringType(), page_namespace=IntegerType())


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Validate ``df`` and select the columns of ``schema``; extra columns and fields are ignored.

    Raises:
        SchemaError: Lists every column that is missing or has the wrong type.
    """
    mismatches = list(_find_schema_mismatches(df.schema, schema))
    if mismatches:
        raise SchemaError(f"{table_name}: {'; '.join(mismatches)}")
    return df.select(*schema.fieldNames())


def _find_schema_mismatches(
    actual_schema: StructType, expected_schema: StructType, prefix: str = ""
) -> Iterator[str]:
    actual_types = {field.name: field.dataType for field in actual_schema}
    for field in expected_schema:
        name = prefix + field.name
        expected = field.dataType
        actual = actual_types.get(field.name)
        if actual is None:
            yield f"column {name} is missing"
        elif isinstance(expected, StructType) and isinstance(actual, StructType):
            yield from _find_schema_mismatches(actual, expected, f"{name}.")
        elif actual.simpleString() != expected.simpleString():
            yield f"column {name} is {actual.simpleString()}, not {expected.simpleString()}"
