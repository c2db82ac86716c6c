"""Sharding by jump consistent hashing.

A document's shard depends on its id and the number of shards only. Adding a shard moves
about ``1 / shards`` of the documents, all of them into the new shard, and no ring table
has to be kept or shipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relaydesk.llm.shared import stored, with_running_total

#: Jumps tried in the first pass; a key needs about ln(shards) of them.
USUAL_JUMPS = 48


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of ``key``.

    The jump sequence of a key is fixed: from shard ``b`` the next jump goes to
    ``floor((b + 1) / u)`` with ``u`` drawn in (0, 1] from a hash of the key and the jump's
    number. The shard is the last one reached below ``shards``. Each jump moves at least
    one shard up, so ``shards`` jumps always suffice. Null keys share one shard.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(state: Column, number: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, number), 33) + F.lit(1)
        landing = F.floor((state["next"] + F.lit(1)) * (F.lit(float(1 << 31)) / draw))
        return F.when(state["next"] < F.lit(shards),
                      F.struct(state["next"].alias("at"), landing.cast("long").alias("next"))).otherwise(state)

    start = F.struct(F.lit(-1).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    first = F.aggregate(F.sequence(F.lit(0), F.lit(min(shards, USUAL_JUMPS) - 1)), start, jump)
    if shards <= USUAL_JUMPS:
        return first["at"].cast("int")
    rest = F.sequence(F.lit(USUAL_JUMPS), F.lit(shards - 1))
    done = F.transform(F.array(first), lambda s: F.when(s["next"] >= F.lit(shards), s)
                       .otherwise(F.aggregate(rest, s, jump)))
    return done[0]["at"].cast("int")


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1),
    ``text_crc32``, ``shard``, ``slot`` (0, 1, ... within the shard, no gaps) and
    ``grown_shard`` (the shard if there were one shard more).

    A null text counts as empty, other columns are ignored, and repeated rows get the
    same shard and slots of their own. An empty table gives no rows.
    """
    content = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    placed = docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(content) + 1).cast("long").alias("size"),
                         F.crc32(content).alias("text_crc32"),
                         jump_shard(F.col(id_col), shards).alias("shard"),
                         jump_shard(F.col(id_col), shards + 1).alias("grown_shard"))
    return with_running_total(stored(placed, "shards"), "shard", "doc_id", "slot")


def document_shards(spark: SparkSession, base: str, shards: int = 16) -> DataFrame:
    """The shard of every document in ``base``, with the law that placed it (``key``)."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    return assign_shards(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
