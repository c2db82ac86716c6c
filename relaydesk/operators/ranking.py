"""Ranking operators: global top-n and first-n per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order, n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: every partition keeps its own
    best ``n`` rows, so only ``n`` rows per partition reach the final task however large
    the input is. The rank is then numbered over those ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def first_n_per_group(df: DataFrame, keys, order, n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order``, numbered 1..n.

    The ``row_number() <= n`` filter plans as a WindowGroupLimit, which trims each
    group before the shuffle as well as after it.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= n)


def latest_by_key(df: DataFrame, keys, order, values) -> DataFrame:
    """The values of the last row of each key, where ``order`` sorts older rows first.

    Written as ``max(struct(order..., values...))`` per key rather than a window, so the
    aggregate runs partially on the map side: a key holding a large share of the rows is
    reduced to one row per input partition before the shuffle.
    """
    order_names = [f"_o{i}" for i in range(len(order))]
    packed = F.struct(*[F.col(c).alias(a) if isinstance(c, str) else c.alias(a)
                        for c, a in zip(order, order_names)],
                      *[F.col(v) for v in values])
    return (df.groupBy(*keys).agg(F.max(packed).alias("_last"))
            .select(*keys, *[F.col(f"_last.{v}").alias(v) for v in values]))
