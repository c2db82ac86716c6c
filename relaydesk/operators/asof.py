"""As-of join: for each left row, the latest right row of the same key at or before it.

Spark has no as-of join, and joining every left row to every right row of its key
grows with the product of the two. This operator stays linear and tolerates hot keys
by cutting time into buckets:

1. left and right rows are merged by a window per (key, bucket, salt), ordered by time
   with right rows first on ties, so each left row sees the latest right row so far
   in its own bucket;
2. the right side is reduced to its latest row per (key, bucket) with a partial
   aggregate; a window over that small table, plus the buckets of left rows that
   found nothing in their own bucket, carries the latest row of all earlier buckets
   forward (only this table is partitioned by key alone, and it holds one row per
   key and bucket however many rows the key has);
3. those left rows take the carried row.

A key may have most of the left rows of a bucket. They are dealt over ``salts`` windows by
a hash of their id, and the right rows, which are few, are repeated for each.

The left side is read once: every left row, with all its columns, travels through
the merge. Left rows with a NULL key get a key of their own that matches nothing, so
they spread across tasks instead of meeting in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_latest(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                right_order: list[str], right_values: list[str], left_id: str,
                bucket_seconds: int = 3600, salts: int = 16) -> DataFrame:
    """``left`` plus ``right_values`` of the right row with the same ``key`` and the largest
    ``(right_time, *right_order)`` whose ``right_time <= left_time`` (NULL when none).

    ``left_id`` must identify left rows. Rows with a NULL key or time match nothing.
    """
    def bucket(col: str):
        return F.floor(F.unix_micros(F.col(col)) / F.lit(bucket_seconds * 1_000_000)).cast("long")

    packed_fields = list(dict.fromkeys([right_time, *right_order, *right_values]))
    img_type = right.select(F.struct(*[F.col(c) for c in packed_fields]).alias("i")).schema["i"].dataType
    row_type = left.select(F.struct(*[F.col(c) for c in left.columns]).alias("r")).schema["r"].dataType

    usable = F.col(key).isNotNull() & F.col(left_time).isNotNull()
    l_key = F.struct(F.when(usable, F.lit(0)).otherwise(F.lit(1)).alias("orphan"),
                     F.when(usable, F.col(key).cast("string"))
                     .otherwise(F.col(left_id).cast("string")).alias("k"))
    lefts = left.select(l_key.alias("_k"), F.coalesce(bucket(left_time), F.lit(0)).alias("_b"),
                        F.pmod(F.xxhash64(left_id), F.lit(salts)).cast("int").alias("_s"),
                        F.col(left_time).alias("_t"), F.lit(1).alias("_side"),
                        F.struct(*[F.col(c) for c in left.columns]).alias("_row"),
                        F.lit(None).cast(img_type).alias("_img"))
    r = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull())
    rights = r.select(F.struct(F.lit(0).alias("orphan"), F.col(key).cast("string").alias("k")).alias("_k"),
                      bucket(right_time).alias("_b"), F.col(right_time).alias("_t"), F.lit(0).alias("_side"),
                      F.lit(None).cast(row_type).alias("_row"),
                      F.struct(*[F.col(c) for c in packed_fields]).alias("_img"))

    every_salt = F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_s")

    # 1. merge inside each (key, bucket, salt).
    seen_w = (Window.partitionBy("_k", "_b", "_s").orderBy("_t", "_side")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = (lefts.unionByName(rights.select("*", every_salt)).withColumn("_seen", F.max("_img").over(seen_w))
              .where(F.col("_side") == 1).select("_k", "_b", "_s", "_row", "_seen"))

    # 2. latest right row per (key, bucket), carried to later buckets.
    per_bucket = rights.groupBy("_k", "_b").agg(F.max("_img").alias("_in_bucket"))
    wanting = merged.where(F.col("_seen").isNull() & (F.col("_k.orphan") == 0)).select("_k", "_b").distinct()
    carry_w = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = (per_bucket.unionByName(wanting.withColumn("_in_bucket", F.lit(None).cast(img_type)))
               .groupBy("_k", "_b").agg(F.max("_in_bucket").alias("_in_bucket"))
               .select("_k", "_b", F.max("_in_bucket").over(carry_w).alias("_carry")))

    # 3. left rows with nothing in their own bucket take the carried row. The merge is
    # already partitioned by (key, bucket, salt), so this join does not move it again.
    out = (merged.join(carried.select("*", every_salt), ["_k", "_b", "_s"], "left")
           .select("_row", F.coalesce("_seen", "_carry").alias("_match")))
    return out.select(*[F.col(f"_row.{c}").alias(c) for c in left.columns],
                      *[F.col(f"_match.{c}").alias(c) for c in right_values])
