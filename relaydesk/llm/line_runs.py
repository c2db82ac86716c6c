"""Removing lines that repeat across documents, with levelled sorted runs.

The lines seen so far are kept as runs: tables of line hashes, bucketed and sorted by
hash, each with the document that owns the line. A new batch is merge-anti-joined with
every run, and what is left becomes a run of its own. When a level holds ``fan_in`` runs
they are compacted into one run of the next level, so a batch meets a number of runs
that grows with the logarithm of the batches. Batches are fed in rising order of
document id, which makes the owner the smallest id that holds the line.
"""

from __future__ import annotations

import json
import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relaydesk.llm.shared import SPACES, SortedTable, latest_note, stored, write_note
from relaydesk.session import new_work_dir

#: Shorter lines are never removed.
MIN_CHARS = 10
BATCHES, FAN_IN = 4, 2


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z, and no other letters, in lower case."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def document_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """The lines that can be removed: doc_id, text_hash, position (from 0), and the line's
    key as two 64-bit hashes. A key is the line without spaces around it, A-Z lowered."""
    key = F.btrim("line", F.lit(SPACES))
    return (docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
            .select("doc_id", F.xxhash64("text").alias("text_hash"),
                    F.posexplode(F.split(lower_ascii(F.col("text")), "\n", -1)).alias("position", "line"))
            .withColumn("key", key).where(F.char_length("key") >= min_chars)
            .select("doc_id", "text_hash", "position", F.xxhash64("key").alias("line_hash"),
                    F.xxhash64(F.lit("second"), "key").alias("line_check")))


class LineRuns:
    """The runs of one corpus, under ``path``. Compacted runs are replaced, not deleted.

    A file lists the runs of every level after each batch, so a later session that opens the same
    folder goes on where the last complete batch ended.
    """

    def __init__(self, spark: SparkSession, path: str, fan_in: int = FAN_IN, buckets: int | None = None):
        self.spark, self.path, self.fan_in, self.buckets = spark, path, fan_in, buckets
        self.batches, listed = latest_note(spark, path)
        self.levels = [[self._run(f"{path}/{name}") for name in level] for level in json.loads(listed or "[[]]")]

    def _run(self, path: str) -> SortedTable:
        return SortedTable(self.spark, path, "line_hash bigint, line_check bigint, owner bigint", "line_hash", self.buckets)

    def _write(self, rows: DataFrame) -> SortedTable:
        run = self._run(f"{self.path}/run-{uuid.uuid4().hex}")
        run.append(rows)
        return run

    def add(self, lines: DataFrame) -> None:
        """Take in a batch of lines whose documents all come after those seen so far."""
        new = lines.groupBy("line_hash", "line_check").agg(F.min("doc_id").alias("owner"))
        for run in (run for level in self.levels for run in level):
            new = new.join(run.read().hint("merge"), ["line_hash", "line_check"], "left_anti")
        self.levels[0].append(self._write(new))
        for k, level in enumerate(self.levels):
            if len(level) >= self.fan_in:
                merged = level[0].read()
                for run in level[1:]:
                    merged = merged.unionByName(run.read())
                if k + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[k + 1].append(self._write(merged))
                level.clear()
        self.batches += 1
        write_note(self.spark, self.path, self.batches,
                   json.dumps([[run.path.rsplit("/", 1)[1] for run in level] for level in self.levels]))

    def owners(self) -> DataFrame:
        """Every line seen, with the document that owns it."""
        runs = [run.plain() for level in self.levels for run in level]
        found = runs[0]
        for run in runs[1:]:
            found = found.unionByName(run)
        return found


def repeated_lines(docs: DataFrame, runs: LineRuns, min_chars: int = MIN_CHARS, batches: int = BATCHES) -> DataFrame:
    """The lines to remove, a row per document that has any: doc_id, text_hash and
    ``dropped``, their positions in rising order."""
    lines = stored(document_lines(docs, min_chars), "lines")
    cuts = lines.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)], 1000)).first()[0]
    edges = [None, *sorted(set(cuts or [])), None]
    for after, upto in zip(edges, edges[1:]):
        batch = lines if after is None else lines.where(F.col("doc_id") > after)
        runs.add(batch if upto is None else batch.where(F.col("doc_id") <= upto))
    return (lines.join(runs.owners(), ["line_hash", "line_check"]).where("doc_id <> owner")
            .groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("position")).alias("dropped")))


def without_repeated_lines(docs: DataFrame, runs: LineRuns, min_chars: int = MIN_CHARS,
                           batches: int = BATCHES) -> DataFrame:
    """``row`` (the columns of ``docs``), ``kept_text``, ``n_lines`` and ``n_dropped``.

    A line found in several documents stays only in the one with the smallest id. Lines
    are split at a newline; null and empty texts have one empty line, which stays. Rows
    without an id keep all their lines; repeated rows lose the same lines.
    """
    found = repeated_lines(docs, runs, min_chars, batches).select(F.struct("*").alias("_lost"))
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    text = F.coalesce(F.col("row.text"), F.lit(""))
    joined = rows.join(found, (F.col("row.doc_id") == F.col("_lost.doc_id"))
                       & (F.xxhash64("row.text") == F.col("_lost.text_hash")), "left")
    dropped = F.col("_lost.dropped")

    def kept(lines: Column) -> Column:
        # The stretches between dropped lines, so the work is linear in the lines.
        stops = F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(lines)))
        return F.transform(F.array(stops), lambda s: F.flatten(F.transform(
            F.slice(s, 1, F.size(s) - 1),
            lambda stop, i: F.slice(lines, stop + 2, F.get(s, i + 1) - stop - 1))))[0]

    cut = F.transform(F.array(F.split(text, "\n", -1)), lambda lines: F.array_join(kept(lines), "\n"))[0]
    breaks = F.char_length(text) - F.char_length(F.replace(text, F.lit("\n"), F.lit("")))
    return joined.select("row", F.when(dropped.isNull(), text).otherwise(cut).alias("kept_text"),
                         (breaks + 1).cast("long").alias("n_lines"),
                         F.coalesce(F.size(dropped), F.lit(0)).cast("long").alias("n_dropped"))


def deduplicated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document in ``base`` after losing the lines that an earlier document holds."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    runs = LineRuns(spark, new_work_dir(spark, "line-runs"))
    return without_repeated_lines(docs, runs).select(
        F.col("row.doc_id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
