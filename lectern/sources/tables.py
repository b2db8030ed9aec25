"""Reading and writing school tables.

A dataset root holds one Parquet directory (or file) per table, named
``<table>.parquet``.  Tables are always read under their declared schema, never
inferred, so a job reads only the columns it selects and Parquet receives the
pushed-down filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectern.sources.schema import SPECS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table as it arrives: declared types, except form dates that are still text."""
    return spark.read.schema(SPECS[name].raw_schema).parquet(table_path(root, name))


def read_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A validated, stored table under its declared schema."""
    return spark.read.schema(SPECS[name].schema).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    """Several raw tables by name, as a mapping ``name -> DataFrame``."""
    return {n: read_raw(spark, root, n) for n in names}


def write_table(df: DataFrame, root: str, name: str, mode: str = "overwrite") -> str:
    """Write a table under a dataset root and return its path."""
    path = table_path(root, name)
    df.write.mode(mode).parquet(path)
    return path
