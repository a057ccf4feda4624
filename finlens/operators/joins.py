"""Join helpers that keep NULL keys out of shuffles and make lookups explicit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _salted_key(df: DataFrame, key: str) -> Column:
    """The key as text, or for a NULL key a hash of the whole row.

    NULL keys never match, but hashed on their own they would all land in
    one shuffle partition.  The row hash is deterministic, so a retried task
    sends every row to the same partition again.
    """
    salt = F.concat(F.lit("\u0000"), F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).cast("string"))
    return F.when(F.col(key).isNull(), salt).otherwise(F.col(key).cast("string"))


def _salted_join(df: DataFrame, other: DataFrame, key: str, how: str) -> DataFrame:
    left = df.withColumn("_join_key", _salted_key(df, key))
    right = other.select(F.col(key).cast("string").alias("_right_key"),
                         *[F.col(f"`{c}`") for c in other.columns if c != key])
    cond = (F.col("_join_key") == F.col("_right_key")) & F.col(key).isNotNull()
    return left.join(right, cond, how).drop("_join_key", "_right_key")


def anti_join_keep_nulls(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """``df`` rows whose ``key`` is not in ``other``; rows with a NULL key are kept.

    NULL keys are spread over the shuffle by a row hash instead of piling
    into one partition (a NULL key can be most of a table), and can never
    match, so they survive the anti join.
    """
    right = other.select(key).filter(F.col(key).isNotNull()).distinct()
    return _salted_join(df, right, key, "left_anti")


def left_join_nonnull(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Left join on ``key``; NULL-key rows are spread over the shuffle and get NULL columns."""
    return _salted_join(df, other, key, "left")


def lookup(df: DataFrame, col: str, dim: DataFrame, code: str = "code", label: str = "label",
           out: str = "label") -> DataFrame:
    """Map ``col`` through a code-to-label dimension, falling back to the code.

    The dimension is a caller-supplied lookup list (bounded by its
    definition, not by the data), so it is broadcast.
    """
    d = dim.select(F.col(code).alias("_code"), F.col(label).alias("_label"))
    joined = df.join(F.broadcast(d), F.col(col) == F.col("_code"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_label"), F.col(col))).drop("_code", "_label")
