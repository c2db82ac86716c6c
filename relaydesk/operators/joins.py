"""Left joins whose left side has many NULL keys.

A NULL key matches nothing, but a sort-merge join still hashes every NULL-key row to
the same partition, so a left side where most rows have no key (requests with no
document id, requests whose company has no page) would funnel them into one task.
Here each such row gets a key of its own that cannot match, built from a column that
identifies the row, so those rows spread like any others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_spread(left: DataFrame, right: DataFrame, key: str, row_id: str) -> DataFrame:
    """``left`` left-joined to ``right`` on ``key``; ``right`` holds ``key`` plus the
    columns to attach. ``row_id`` identifies left rows and spreads the NULL keys."""
    missing = F.col(key).isNull()
    left_key = F.struct(missing.alias("n"), F.when(missing, F.col(row_id).cast("string"))
                        .otherwise(F.col(key).cast("string")).alias("v"))
    right_key = F.struct(F.lit(False).alias("n"), F.col(key).cast("string").alias("v"))
    lhs = left.withColumn("_jk", left_key)
    rhs = right.where(F.col(key).isNotNull()).withColumn("_jk", right_key).drop(key)
    return lhs.join(rhs, "_jk", "left").drop("_jk")
