"""Customer populations and the device exclusions built from them.

* real: ``test_tag`` is NULL.
* live: real and ``status`` exactly ``'Live'``.
* active: live and the device was never uninstalled (``NOT IN`` semantics:
  a NULL device is active only when no uninstall carries a device).

Two device exclusions exist and differ on purpose: ``tagged_devices`` drops
a device linked to *any* test-tagged customer; the platform and uninstall counts
(``plans.adoption``) drop a device only when *every* linked customer is tagged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .joins import anti_join_keep_nulls


def real(customers: DataFrame) -> DataFrame:
    return customers.filter(F.col("test_tag").isNull())


def live(customers: DataFrame) -> DataFrame:
    return customers.filter(F.col("test_tag").isNull() & (F.col("status") == "Live"))


def not_in(df: DataFrame, key: str, other: DataFrame, other_key: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``key`` is NOT IN ``other``'s key, with SQL NULL rules.

    NULLs on the right are ignored; a NULL left key survives only when the
    right side holds no non-NULL key.  Written as one anti join (which
    shuffles and scales, with NULL keys spread by a row hash) plus a scalar
    emptiness test, instead of a null-aware broadcast of the whole right side.
    """
    other_key = other_key or key
    right = (other.select(F.col(other_key).alias(key))
             .filter(F.col(key).isNotNull()).distinct())
    right_empty = right.agg(F.count(F.lit(1)) == 0).scalar()
    return anti_join_keep_nulls(df, right, key).filter(F.col(key).isNotNull() | right_empty)


def uninstalled_devices(uninstalls: DataFrame) -> DataFrame:
    return uninstalls.select("device_id").filter(F.col("device_id").isNotNull())


def active(customers: DataFrame, uninstalls: DataFrame) -> DataFrame:
    return not_in(live(customers), "device_id", uninstalled_devices(uninstalls))


def tagged_devices(customers: DataFrame) -> DataFrame:
    """Distinct devices linked to at least one test-tagged customer."""
    return (customers.filter(F.col("test_tag").isNotNull() & F.col("device_id").isNotNull())
            .select("device_id").distinct())
