"""Warehouse table access.

Tables are Parquet folders or files named ``<name>.parquet`` under one base
path.  Reads are lazy: filters and column selections made later by the jobs
reach the Parquet scan, so a job touching two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class Tables:
    """Named tables under a base path, read lazily as DataFrames."""

    def __init__(self, spark: SparkSession, base: str, fmt: str = "parquet"):
        self.spark = spark
        self.base = base.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.base}/{name}.{self.fmt}"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.format(self.fmt).load(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)


def read_table(spark: SparkSession, name_or_path: str) -> DataFrame:
    """Read a catalog table by name, or a Parquet path when given one."""
    if "/" in name_or_path:
        return spark.read.parquet(name_or_path)
    return spark.read.table(name_or_path)
