"""Catalog scans.

A catalog is a folder holding one Parquet dataset per table
(``<base>/<table>.parquet``).  Reads are lazy and typed; Catalyst prunes the
columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunekeep.sources import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one catalog table with its explicit schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name))


def read_jdbc_table(spark: SparkSession, url: str, name: str, *, partition_column: str,
                    lower_bound: int, upper_bound: int, num_partitions: int,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table from a live database in parallel slices of a numeric column.

    The result is cast to the catalog schema so downstream jobs see the same
    types as from Parquet.
    """
    df = spark.read.jdbc(url, name, column=partition_column, lowerBound=lower_bound,
                         upperBound=upper_bound, numPartitions=num_partitions,
                         properties=properties or {})
    schema = schemas.TABLES[name]
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class Catalog:
    """Lazy handles on the tables of one catalog folder; ``changed`` tables stand in for those there."""

    def __init__(self, spark: SparkSession, base_dir: str, changed: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self._frames: dict[str, DataFrame] = dict(changed or {})

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.base_dir, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return self.table(name)
        raise AttributeError(name)
