"""Readers for the input tables, each validated against its declared schema on load."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from navflow import schemas
from navflow.arguments import ArgumentError
from navflow.sources import files
from navflow.vocabulary import DEFAULT_SITE, Site


@dataclass(frozen=True)
class Dumps:
    """The raw page, redirect and link dumps of any number of editions."""

    pages: DataFrame
    redirects: DataFrame
    pagelinks: DataFrame

    def only(self, langs: Sequence[str]) -> Dumps:
        """Filter the dumps to the given editions."""
        predicate = col("lang").isin(*langs)
        return Dumps(
            self.pages.filter(predicate),
            self.redirects.filter(predicate),
            self.pagelinks.filter(predicate),
        )

    def union(self, other: Dumps) -> Dumps:
        """Union each dump with its counterpart in ``other``."""
        return Dumps(
            self.pages.unionByName(other.pages),
            self.redirects.unionByName(other.redirects),
            self.pagelinks.unionByName(other.pagelinks),
        )

    def ids(self) -> DataFrame:
        """Return the ``lang`` and ``id`` of every page, redirect source and link source."""
        return (
            self.pages.select("lang", col("page_id").alias("id"))
            .union(self.redirects.select("lang", "rd_from"))
            .union(self.pagelinks.select("lang", "pl_from"))
        )


@dataclass(frozen=True)
class Inputs:
    """The jobs' input tables, loaded lazily on first access.

    Attributes:
        spark: The session to read with.
        folder: Contains each table as a Parquet file or directory named ``<table>.parquet``.
        site: The site configuration that identifies the encyclopedia in the log.
        tables: Overrides by table name from other sources, such as a catalog or a CSV dump.
    """

    spark: SparkSession
    folder: str | None = None
    site: Site = DEFAULT_SITE
    tables: Mapping[str, DataFrame] = field(default_factory=dict)

    @cached_property
    def requests(self) -> DataFrame:
        """The request log."""
        return self._open("webrequest", schemas.REQUESTS)

    @cached_property
    def pages(self) -> DataFrame:
        """The page dump."""
        return self._open("page_raw", schemas.PAGE_DUMP)

    @cached_property
    def redirects(self) -> DataFrame:
        """The redirect dump."""
        return self._open("redirect_raw", schemas.REDIRECT_DUMP)

    @cached_property
    def pagelinks(self) -> DataFrame:
        """The link dump."""
        return self._open("pagelinks_raw", schemas.PAGELINKS_DUMP)

    @cached_property
    def dumps(self) -> Dumps:
        """The page, redirect and link dumps."""
        return Dumps(self.pages, self.redirects, self.pagelinks)

    @cached_property
    def releases(self) -> DataFrame:
        """The archive of past releases."""
        return self._open("past_releases", schemas.RELEASES)

    @cached_property
    def release_lines(self) -> DataFrame:
        """Stored text tables, one row per line."""
        return self._open("release_lines", schemas.RELEASE_LINES)

    @cached_property
    def job_runs(self) -> DataFrame:
        """The job run queue."""
        return self._open("job_runs", schemas.JOB_RUNS)

    @cached_property
    def namespace_prefixes(self) -> DataFrame:
        """The mapping from title prefixes in the log to namespaces."""
        return self._open("namespace_prefixes", schemas.NAMESPACE_PREFIXES)

    def _open(self, name: str, schema: StructType) -> DataFrame:
        if name in self.tables:
            return schemas.conform_to_schema(self.tables[name], schema, name)
        path = f"{self.folder}/{name}.parquet"
        if self.folder is None or not files.exists(self.spark, path):
            raise ArgumentError(
                f"the input table {name} is neither given nor in {self.folder}"
            )
        return read_parquet(self.spark, path, schema)


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with a declared schema.

    The file schema is validated first, because Spark would fill a missing column with nulls.
    """
    return schemas.conform_to_schema(spark.read.parquet(path), schema, path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read a delimited dump with a header row, failing on missing columns or malformed rows.

    Columns are matched by name. ``options`` are passed to Spark's CSV reader.
    """
    reader = spark.read.options(
        **{"header": True, "mode": "FAILFAST", "escape": '"', **options}
    )
    fields_by_name = {column.name: column for column in schema}
    read_schema = StructType(
        [fields_by_name.get(column.name, column) for column in reader.csv(path).schema]
    )
    return schemas.conform_to_schema(
        reader.schema(read_schema).csv(path, enforceSchema=False), schema, path
    )


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    schema: StructType,
    lang: str,
    n_connections: int = 16,
    **properties: str,
) -> DataFrame:
    """Read one edition's dump over JDBC in parallel, partitioned by ID range.

    The ID is the first column of ``schema``. Databases often store titles as bytes and flags
    as numbers, so the columns are cast to their declared types.
    """
    source_df = spark.read.jdbc(url, table, properties=properties)
    db_fields = [column for column in schema if column.name != "lang"]
    cast_cols = [
        col(c.name).cast(c.dataType) for c in db_fields if c.name in source_df.columns
    ]
    schemas.conform_to_schema(
        source_df.select(*cast_cols), StructType(db_fields), table
    )

    id_col = schema[0].name
    bounds_query = (
        f"(SELECT MIN({id_col}) AS low, MAX({id_col}) AS high FROM {table}) bounds"
    )
    min_id, max_id = spark.read.jdbc(url, bounds_query, properties=properties).first()
    partitioned_df = spark.read.jdbc(
        url,
        table,
        id_col,
        min_id or 0,
        (max_id or 0) + 1,
        n_connections,
        properties=properties,
    )
    return partitioned_df.select(*cast_cols, lit(lang).alias("lang"))
