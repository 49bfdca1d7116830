"""Reading the source extracts with their declared schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vivero.operators.conform import conform_columns
from vivero.session import fit_shuffles
from vivero.sources.schemas import EXTRACT_SCHEMAS


class SchemaMismatch(ValueError):
    """An extract's stored columns or types differ from its declared schema."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def extract_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def check_schema(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Compare the stored Parquet schema (footer only) with the declared one."""
    stored = spark.read.parquet(path).schema
    if _shape(stored) != _shape(declared):
        raise SchemaMismatch(
            f"{path}: stored columns {_shape(stored)} differ from declared {_shape(declared)}")


def read_extract(spark: SparkSession, source_dir: str, name: str,
                 verify: bool = True) -> DataFrame:
    """Read one extract with its declared schema; fail on a mismatch."""
    declared = EXTRACT_SCHEMAS[name]
    path = extract_path(source_dir, name)
    if verify:
        check_schema(spark, path, declared)
    table = spark.read.schema(declared).parquet(path)
    fit_shuffles(table)
    return table


class Source:
    """The seven extracts of one source folder, read lazily and at most once."""

    def __init__(self, spark: SparkSession, source_dir: str, verify: bool = True):
        self.spark = spark
        self.source_dir = source_dir
        self.verify = verify
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_extract(self.spark, self.source_dir, name, self.verify)
        return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in EXTRACT_SCHEMAS:
            return self[name]
        raise AttributeError(name)


class Tables(Source):
    """Extract-shaped tables given as DataFrames (e.g. read back from staging)."""

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame]):
        super().__init__(spark, "", verify=False)
        self._tables = dict(tables)


def as_declared(df: DataFrame, name: str) -> DataFrame:
    """A database table in the shape that extract ``name`` has in Parquet.

    Databases differ in the case of column names and in their number and text
    types, so names are matched without case and values are cast.  A missing or
    unknown column, or a type that Spark can't cast, raises ``SchemaMismatch``;
    a value that does not fit its declared type fails the job that reads it.
    """
    declared, found = EXTRACT_SCHEMAS[name], {c.lower(): c for c in df.columns}
    if sorted(found) != sorted(f.name.lower() for f in declared) or len(found) < len(df.columns):
        raise SchemaMismatch(f"{name}: columns {df.columns} differ from declared {declared.names}")
    try:
        return conform_columns(df, {f.name: found[f.name.lower()] for f in declared}, declared, strict=True)
    except AnalysisException as error:
        raise SchemaMismatch(f"{name}: {error}") from error


def read_jdbc_extract(spark: SparkSession, url: str, name: str, table: str | None = None,
                      partition_column: str | None = None, lower_bound: int | None = None,
                      upper_bound: int | None = None, num_partitions: int | None = None,
                      properties: dict | None = None) -> DataFrame:
    """Read one extract straight from the order-entry database over JDBC.

    With ``partition_column`` and bounds, Spark opens ``num_partitions``
    connections, each reading one range of that numeric column.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table or name)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions or spark.sparkContext.defaultParallelism))
    return as_declared(reader.load(), name)
