"""The corpus pipeline: from raw documents to packed training windows.

Each stage takes what the one before it kept, as a Parquet table, and applies its
decisions to it:

1. ``quality``: documents that the compression classifier rejects are removed;
2. ``lines``: lines that an earlier document holds are cut from the texts;
3. ``near_duplicates``: one document of each group of similar texts stays;
4. ``mixture``: texts are taken, cut or repeated so that the sources reach their weights;
5. ``packing``: the texts become token windows (one row per packed piece).

All stages but the last return the columns of the documents table. After ``mixture`` a
document has a row for each pass over its source that takes a part of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaydesk.llm import compression_quality, line_runs, signature_join, source_mix, window_packing
from relaydesk.llm.shared import stored
from relaydesk.session import new_work_dir

#: Documents scoring below this are removed.
LEAST_QUALITY = 0.5


def quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Remove low-quality documents; the classifier learns from the ``labels`` table."""
    labels = spark.read.parquet(f"{base}/labels.parquet")
    model = compression_quality.fit_quality(compression_quality.labelled_documents(docs, labels))
    return docs.where(compression_quality.quality_score(docs["text"], model) >= LEAST_QUALITY)


def lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut the lines that a document with a smaller id holds."""
    found = line_runs.without_repeated_lines(docs, line_runs.LineRuns(spark, new_work_dir(spark, "line-runs")))
    new = {"text": F.col("kept_text"), "n_chars": F.char_length("kept_text").cast("long")}
    return found.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar texts. Equal rows are
    such a group. Rows whose id other rows have too come behind all others, and rows without an
    id last, so these stay only if nothing else in their group does."""
    repeated = stored(docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1")
                      .select("doc_id", F.lit(True).alias("_repeated")), "repeated-ids")
    own = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 3)
    number = (F.when(F.col("doc_id").isNull(), own.bitwiseOR(F.lit(1 << 62)))
              .when(F.col("_repeated"), own.bitwiseOR(F.lit(1 << 61))).otherwise(F.col("doc_id").cast("long")))
    rows = docs.join(repeated, "doc_id", "left").withColumn("_number", number).select(*docs.columns, "_number")
    groups = stored(signature_join.similar_documents(rows.select(F.col("_number").alias("doc_id"), "text"))
                    .groupBy(F.col("doc_id").alias("_number"))
                    .agg(F.count("*").alias("copies"), F.min("component_id").alias("first"))
                    .where("copies > 1 OR first <> _number"), "groups")
    # Most documents are in no group, so the join leaves out the few that are, by number alone.
    copies = groups.where("first = _number").select("_number")
    return (rows.join(groups, "_number", "left_anti")
            .unionByName(rows.join(copies, "_number", "left_semi").dropDuplicates(["_number"])).select(*docs.columns))


def mixture(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Take, cut and repeat texts so that the sources reach their target weights."""
    return source_mix.mixed_texts(docs)


def packing(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pack the texts into token windows."""
    return window_packing.pack(docs)


STAGES = [
    ("quality", quality),
    ("lines", lines),
    ("near_duplicates", near_duplicates),
    ("mixture", mixture),
    ("packing", packing),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents in ``base``."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), f"corpus-{name}")
    return docs
