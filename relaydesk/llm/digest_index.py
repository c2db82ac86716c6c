"""Exact deduplication against a persistent index of text digests.

The index holds one row per distinct text, bucketed and sorted by digest. New data is
reduced to one row per digest, sort-merge anti-joined with the index and appended, so
the first batch that brings a text decides which document stays. Feeding the batches in
falling order of preference (here: the longest originals first) therefore keeps the
preferred document of every group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relaydesk.llm.shared import SPACES, SortedTable, stored
from relaydesk.session import new_work_dir

#: Batches a table is fed in; each holds about as many documents.
BATCHES = 3


def normalised(text: Column) -> Column:
    """The text without its ASCII space characters; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), SPACES, "")


class DigestIndex:
    """Digests seen so far and the document kept for each; ``path`` holds the table."""

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.table = SortedTable(spark, path, "digest binary, keep_id bigint", "digest", buckets)

    def add(self, digests: DataFrame) -> None:
        """Take in a batch (``doc_id``, ``digest``, ``n_chars``): of each text not in the
        index yet, the longest original, then the smallest id, is appended."""
        best = (digests.groupBy("digest")
                .agg(F.max(F.struct("n_chars", (-F.col("doc_id")).alias("low"))).alias("best"))
                .select("digest", (-F.col("best.low")).alias("keep_id")))
        self.table.append(best.join(self.table.read().hint("merge"), "digest", "left_anti"))

    def entries(self) -> DataFrame:
        return self.table.plain()


def deduplicate(docs: DataFrame, index: DigestIndex, batches: int = BATCHES) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size`` (rows with this
    text), ``kept`` and ``digest`` (SHA-256 of the text without spaces).

    Null and empty texts are one group. Other columns are ignored. One row of each group is
    ``kept``; if several have the id ``keep_id``, or none has an id, it is the longest
    original of these. With an index that already holds a text, ``keep_id`` names the
    document kept earlier, and a row is kept only if it has that id again.
    """
    digests = stored(docs.select("doc_id", F.monotonically_increasing_id().alias("number"), F.unhex(F.sha2(normalised(F.col("text")), 256)).alias("digest"),
                                 F.coalesce(F.char_length("text"), F.lit(0)).alias("n_chars")), "digests")
    shares = [i / batches for i in range(1, batches)]
    cuts = digests.agg(F.percentile_approx("n_chars", shares, 1000)).first()[0] if shares else []
    edges = [None, *sorted(set(cuts or []), reverse=True), None]
    for above, least in zip(edges, edges[1:]):
        batch = digests if above is None else digests.where(F.col("n_chars") < above)
        index.add(batch if least is None else batch.where(F.col("n_chars") >= least))
    groups = digests.groupBy("digest").agg(F.count("*").alias("group_size")).join(index.entries(), "digest")
    # Rows that repeat an id are reduced first, so each group has one row with the id to keep.
    best = (digests.groupBy(F.col("digest").alias("of"), "doc_id")
            .agg(F.min(F.struct(-F.col("n_chars"), "number")).alias("best")).select("of", "doc_id", "best.number"))
    first = (index.entries().join(best, (F.col("digest") == F.col("of")) & F.col("keep_id").eqNullSafe(F.col("doc_id")))
             .select("digest", F.col("number").alias("first")))
    return (digests.join(groups.join(first, "digest", "left"), "digest")
            .select("doc_id", "keep_id", "group_size", F.col("number").eqNullSafe(F.col("first")).alias("kept"), "digest"))


def duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document in ``base`` with the document that stands for its text."""
    index = DigestIndex(spark, new_work_dir(spark, "digest-index"))
    return (deduplicate(spark.read.parquet(f"{base}/documents.parquet"), index)
            .select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")))
