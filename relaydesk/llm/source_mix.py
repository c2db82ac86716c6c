"""Mixing sources to target weights in fixed-length blocks.

Each source's words are laid end to end and cut into blocks of ``block_words``. Output
shards are filled slot by slot: how many slots of a shard each source gets is a
multinomial draw with the target weights, conditioned on the whole run reaching the
targets (which is what dealing a fixed number of slots per source through a random
permutation gives). A source's slots take its blocks through a pseudorandom permutation
of the block numbers, one permutation per pass over the source, and slots and blocks are
joined by number. All of it is arithmetic on numbers: texts are read once to count words
and once more only if the mixed texts are wanted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relaydesk.llm.shared import SPACE_CLASS, numbered, stored, with_running_total

#: Weights given to the sources in turn, ordered by name.
WEIGHTS = (3, 1, 2)
#: Words of the mix as a share of all words, and the most a source may be repeated.
SHARE, REPEATS = 1.5, 2
BLOCK_WORDS = 128
SHARD_SLOTS = 8192
#: Slots made by one task from one row.
CHUNK = 16384


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE_CLASS}]+")), F.lit(0)).cast("long")


def permuted(index: Column, size: Column, *key: Column, rounds: int = 24) -> Column:
    """A pseudorandom permutation of 0 ... ``size`` - 1, chosen by ``key``.

    A swap-or-not shuffle: each round pairs every index with its mirror image around a
    drawn point and swaps the pair on a hash bit, so any ``size`` works without tables.
    """
    def swap(at: Column, number: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(number, *key), size) - at, size)
        bit = F.xxhash64(number, F.greatest(at, mirror), *key).bitwiseAND(F.lit(1))
        return F.when(bit == 1, mirror).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), index.cast("long"), swap)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   repeats: float = REPEATS) -> DataFrame:
    """Add ``target`` to a table with one row per source (``source``, ``source_size``).

    The sources, ordered by name with null last, weigh ``weights`` in turn and divide
    ``share`` of all words. No target exceeds ``repeats`` times its source's size; what is
    above goes to the others by weight. Sources are ranked by the level at which they fill
    up; the largest level that the sources not yet full can share is the answer.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_level = Window.orderBy("_full_at", "_number")
    everything = Window.partitionBy()
    before, onward = (by_level.rowsBetween(Window.unboundedPreceding, -1),
                      by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (sizes.withColumn("_number", F.row_number().over(by_name) - 1)
            .withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                (F.col("_number") % len(weights) + 1).cast("int")))
            .withColumn("_most", F.col("source_size") * F.lit(float(repeats)))
            .withColumn("_full_at", F.col("_most") / F.col("_weight"))
            .withColumn("_budget", F.sum("source_size").over(everything) * F.lit(float(share)))
            .withColumn("_level", (F.col("_budget") - F.coalesce(F.sum("_most").over(before), F.lit(0.0)))
                        / F.sum("_weight").over(onward))
            .withColumn("target", F.least("_most", F.max("_level").over(everything) * F.col("_weight")))
            .select(*sizes.columns, F.col("_number").alias("source_number"), "target"))


class SourceMix:
    """The mix of one documents table.

    ``documents``: number (of the row), doc_id, size, source_size, target and start (the
    words of its source before it). ``blocks``: one row per part of a document in a filled
    slot: shard, slot, pass (0 for the first use of a block), number, doc_id, from_word,
    to_word (end exclusive).

    A null text has no words and is never taken; null sources form one source. Every row
    is a document of its own, also without an id or with one that other rows have. Rows are laid
    out by id and text, so the same documents give the same mix however they are partitioned.
    ``number`` may name a column of distinct row numbers; by default rows are counted.
    """

    def __init__(self, docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                 repeats: float = REPEATS, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS,
                 seed: int = 0, number: str | None = None):
        length, key = F.lit(block_words), F.lit(seed)
        row = F.col(number) if number else F.monotonically_increasing_id()
        sized = stored(docs.select(row.alias("number"), "doc_id", F.col("source").cast("string").alias("source"),
                                   F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
                                   .alias("source_key"), word_count(F.col("text")).alias("size"),
                                   F.struct("doc_id", F.xxhash64("text")).alias("place")), "mix-sizes")
        totals = sized.groupBy("source", "source_key").agg(F.sum("size").alias("source_size"))
        blocks = F.ceil(F.col("source_size") / length)
        slots = F.when(F.col("source_size") > 0, F.least(
            F.round(F.col("target") * blocks / F.col("source_size")), F.floor(blocks * F.lit(repeats))))
        by_number = Window.orderBy("source_number").rowsBetween(Window.unboundedPreceding, -1)
        sources = stored(source_targets(totals, weights, share, repeats)
                         .withColumn("n_blocks", blocks.cast("long"))
                         .withColumn("n_slots", F.coalesce(slots, F.lit(0)).cast("long"))
                         .withColumn("first_slot", F.coalesce(F.sum("n_slots").over(by_number), F.lit(0)))
                         .withColumn("all_slots", F.sum("n_slots").over(Window.partitionBy())), "mix-sources")
        self.sources = sources
        placed = with_running_total(sized, "source_key", "place", "start", F.col("size")).drop("place")
        self.documents = placed.join(sources.select("source_key", "source_number", "source_size", "target"),
                                     "source_key")

        # The slots are many although the rows they come from are few: a fixed number of tasks
        # makes them, and the join below must not take them for a small table.
        tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rank = F.col("rank")
        chunks = (sources.where("n_slots > 0")
                  .select("source_number", "n_blocks", "n_slots", "first_slot", "all_slots",
                          F.explode(F.sequence(F.lit(0), F.col("n_slots") - 1, F.lit(CHUNK))).alias("chunk"))
                  .repartition(tasks, "source_number", "chunk"))
        dealt = chunks.select("*", F.explode(F.sequence(
            F.col("chunk"), F.least(F.col("chunk") + CHUNK, F.col("n_slots")) - 1)).alias("rank"))
        use = F.floor(rank / F.col("n_blocks"))
        filled = (dealt.withColumn("pass", use)
                  .withColumn("block", permuted(rank % F.col("n_blocks"), F.col("n_blocks"), key,
                                                F.col("source_number"), use))
                  .withColumn("_slot", permuted(F.col("first_slot") + rank, F.col("all_slots"), key))
                  .select("source_number", "block", "pass", F.floor(F.col("_slot") / shard_slots).alias("shard"),
                          (F.col("_slot") % shard_slots).alias("slot")))
        begin, end = F.col("start"), F.col("start") + F.col("size")
        parts = (self.documents.where("size > 0")
                 .select("source_number", "number", "doc_id", "start", "size",
                         F.explode(F.sequence(F.floor(begin / length), F.floor((end - 1) / length))).alias("block"))
                 .select("source_number", "block", "number", "doc_id",
                         (F.greatest(begin, F.col("block") * length) - begin).alias("from_word"),
                         (F.least(end, (F.col("block") + 1) * length) - begin).alias("to_word")))
        self.blocks = filled.hint("merge").join(parts, ["source_number", "block"])

    def taken(self) -> DataFrame:
        """``number``, ``doc_id`` and ``taken``: the words the mix takes of it, repeats counted."""
        return self.blocks.groupBy("number", "doc_id").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))


def mixed_texts(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as mixed: a row per document and pass that takes any of it, its text cut to
    the words taken (with the spaces after them) and ``n_chars`` to match. All other
    columns stay as they are. ``options`` are those of :class:`SourceMix`."""
    rows = numbered(docs, "mix-documents")
    mix = SourceMix(rows.select("number", *[F.col("document")[c].alias(c) for c in ("doc_id", "source", "text")]),
                    number="number", **options)
    spans = (mix.blocks.groupBy("number", "pass")
             .agg(F.sort_array(F.collect_set(F.struct("from_word", "to_word"))).alias("spans")))
    words = F.regexp_extract_all(F.col("document.text"), F.lit(f"([^{SPACE_CLASS}]+[{SPACE_CLASS}]*)"))
    cut = F.transform(F.array(words), lambda w: F.array_join(F.flatten(F.transform(
        F.col("spans"),
        lambda s: F.slice(w, (s["from_word"] + 1).cast("int"), (s["to_word"] - s["from_word"]).cast("int")))),
        ""))[0]
    mixed = rows.join(spans, "number").select("document", cut.alias("mixed_text"))
    new = {"text": F.col("mixed_text"), "n_chars": F.char_length("mixed_text").cast("long")}
    return mixed.select(*[new.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """How many words the mix takes of every document in ``base``."""
    mix = SourceMix(spark.read.parquet(f"{base}/documents.parquet"))
    return (mix.documents.join(mix.taken().drop("doc_id"), "number", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))
