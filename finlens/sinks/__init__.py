"""Writers: overwrites, partition replacement, versioned tables and JDBC loads.

Every write is idempotent: rerunning a job for the same input leaves the
same table.  Writes go through Spark's file committers, so a table or a
partition becomes visible only when its write job commits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def overwrite(df: DataFrame, target: str, fmt: str = "parquet") -> DataFrame:
    """Replace the whole table at ``target``; an empty input leaves an empty table."""
    df.write.mode("overwrite").format(fmt).save(target)
    return df.sparkSession.read.format(fmt).load(target)


def replace_partitions(df: DataFrame, target: str, partition_cols: str | list[str],
                       fmt: str = "parquet") -> None:
    """Replace only the partitions present in ``df``; other partitions stay untouched."""
    cols = [partition_cols] if isinstance(partition_cols, str) else list(partition_cols)
    (df.write.mode("overwrite").format(fmt)
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols).save(target))


def counted_write(df: DataFrame, target: str, fmt: str = "parquet") -> int:
    """Overwrite ``target`` and return the number of rows the written table holds.

    The count reads the new files' footers, not the source again.  An
    ``Observation`` would count on the way, but it leaves a manager in the session
    that can't be serialized, and logistic regression models fitted later in the
    same session then fail to score.
    """
    return overwrite(df, target, fmt).count()


# --------------------------------------------------------------------------
# Versioned tables: each write is a new directory; readers take the newest
# directory whose write committed (Spark's ``_SUCCESS`` marker).
# --------------------------------------------------------------------------

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_versions(spark: SparkSession, base: str, name: str = "v") -> list[int]:
    """Numbers of the folders ``<name>=<number>`` under ``base`` whose write completed."""
    fs, p, jvm = _fs(spark, base)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        kind, _, number = st.getPath().getName().partition("=")
        if st.isDirectory() and kind == name and number.isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(number))
    return sorted(out)


def latest_version_path(spark: SparkSession, base: str) -> str | None:
    versions = committed_versions(spark, base)
    return f"{base}/v={versions[-1]:012d}" if versions else None


def write_new_version(df: DataFrame, base: str, version: int | None = None) -> str:
    """Write ``df`` as the next version of the table at ``base`` and return its path.

    Readers switch to the new version only once its commit marker exists, so
    they see the old or the new table, never half of one.
    """
    spark = df.sparkSession
    fs, p, jvm = _fs(spark, base)
    existing = []
    if fs.exists(p):
        existing = [int(st.getPath().getName()[2:]) for st in fs.listStatus(p)
                    if st.getPath().getName().startswith("v=") and st.getPath().getName()[2:].isdigit()]
    number = version if version is not None else (max(existing) + 1 if existing else 1)
    path = f"{base}/v={number:012d}"
    df.write.mode("overwrite").parquet(path)
    return path


def read_latest(spark: SparkSession, base: str, schema: str | None = None) -> DataFrame | None:
    path = latest_version_path(spark, base)
    if path is None:
        return None
    return spark.read.parquet(path)
