"""Scan the raw extracts and master data with their declared schemas.

A source folder holds one Parquet data set per table, named ``<table>.parquet``
(a file or a directory of part files). Every read declares its schema, so
Catalyst prunes columns and pushes filters straight into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from supply_metrics import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one table of a source folder with its declared schema."""
    if schema is None:
        schema = {**schemas.EXTRACTS, **schemas.MASTER}[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


class Sources:
    """Lazy handles on the five extracts and the master data of one folder.

    A table is resolved (its files listed) the first time it is used, so a job
    touching three tables never lists the other eight.
    """

    TABLES = list(schemas.EXTRACTS) + list(schemas.MASTER)

    def __init__(self, spark: SparkSession, raw_dir: str, tables: dict[str, DataFrame] | None = None):
        self._spark = spark
        self._raw_dir = raw_dir
        self._tables: dict[str, DataFrame] = dict(tables or {})

    @classmethod
    def read(cls, spark: SparkSession, raw_dir: str) -> "Sources":
        return cls(spark, raw_dir)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in Sources.TABLES:
            raise AttributeError(name)
        if name not in self._tables:
            self._tables[name] = read_table(self._spark, self._raw_dir, name)
        return self._tables[name]

    def extracts(self) -> dict[str, DataFrame]:
        return {n: getattr(self, n) for n in schemas.EXTRACTS}

    def replace(self, **tables: DataFrame) -> "Sources":
        """A copy with some tables swapped, e.g. extracts cut at a point in time."""
        return Sources(self._spark, self._raw_dir, {**self._tables, **tables})
