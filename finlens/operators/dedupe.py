"""Latest row per key without a window.

``ROW_NUMBER() OVER (PARTITION BY key ORDER BY ts DESC) = 1`` needs every row
of a key in one task, which stalls when one key holds a large share of the
rows.  Here the winner is the maximum of a struct (ordering fields first,
payload after) under a grouped aggregate, which combines partial results on
the map side and so handles hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column], payload: list[str]) -> DataFrame:
    """One row per ``keys``: the payload of the row with the greatest ``order`` tuple.

    The greatest ``order`` tuple wins; negate a numeric field to make its
    smaller values win.
    """
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(p).alias(p) for p in payload]
    best = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_best"))
    return best.select(*keys, *[F.col("_best").getField(p).alias(p) for p in payload])

