"""Similar documents: an exact n-gram Jaccard join with signature trees.

A document is the set of its word shingles. Documents with equal sets are joined first and
only one of them goes on. Then:

1. Every set is sorted by one global order, rare shingles first. Two sets that are similar
   enough must share a known number of shingles in a short leading part, so documents
   whose leading shingles hardly occur elsewhere drop out, and the others form families
   that share such shingles. Similar sets are also of similar size, so families are formed
   in each range of sizes by itself, and ranges overlap: a passage that texts of all lengths
   quote does not make one family of them. No similar pair is ever split.
2. In each family a signature tree is built: its nodes hold the OR of their documents'
   shingle bitmaps and the range of their set sizes. A traversal of the tree against
   itself skips node pairs whose largest possible overlap is too small, and pairs that are
   already connected; what remains is compared exactly. Large families are cut into
   blocks, and each pair of blocks is a task of its own.

The outcome is one row per document with the component it belongs to; pairs within a group
of copies are never listed.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaydesk.llm.components import components
from relaydesk.llm.shared import outcome, stored

# Tasks carry this module's code, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORDS, PERCENT = 5, 80
#: Share of a set added to its leading part. Similar sets then share about as many leading
#: shingles, which tells them from texts that have one passage in common.
EXTRA_PERCENT = 6
#: Shingles are counted in 2 ** SLOT_BITS slots, which are summed in parts of PART_SLOTS; one
#: is frequent if FREQUENT documents hold it. This only orders shingles; it never changes the result.
SLOT_BITS, PART_SLOTS, FREQUENT = 20, 1024, 4
#: Shingles in a block of a family.
BLOCK_SHINGLES = 1_000_000
LEAF_DOCUMENTS = 16
#: Bytes hashed at a time; pieces end at a space.
PIECE = 1 << 20

_tables: dict[str, np.ndarray] = {}


def _table(name: str, length: int = 0) -> np.ndarray:
    """Constants of the word hash: a random value per byte (A-Z as a-z) and the powers of
    an odd base and of its inverse."""
    if name not in _tables or len(_tables[name]) < length:
        if name == "bytes":
            values = np.random.default_rng(20240229).integers(0, 1 << 64, 256, np.uint64)
            values[65:91] = values[97:123]
            _tables[name] = values
        else:
            base = 0x9E3779B97F4A7C13 if name == "powers" else pow(0x9E3779B97F4A7C13, -1, 1 << 64)
            steps = np.full(max(length, 1 << 14), base, np.uint64)
            steps[0] = 1
            _tables[name] = np.multiply.accumulate(steps)
    return _tables[name]


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective mix of 64-bit values."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word, A-Z in lower case; words end at ASCII spaces."""
    data, found, at = np.frombuffer(text.encode("utf-8", "replace"), np.uint8), [], 0
    while at < len(data):
        part = data[at:at + PIECE]
        spaces = (part == 32) | ((part >= 9) & (part <= 13))
        if at + PIECE < len(data) and not spaces[-1]:
            last = np.flatnonzero(spaces)
            if len(last):
                part, spaces = part[:last[-1] + 1], spaces[:last[-1] + 1]
            else:
                rest = data[at:]
                gaps = np.flatnonzero((rest == 32) | ((rest >= 9) & (rest <= 13)))
                part = rest[:gaps[0] + 1] if len(gaps) else rest
                spaces = (part == 32) | ((part >= 9) & (part <= 13))
        edges = np.flatnonzero(np.diff(np.concatenate(([True], spaces, [True])).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(
            _table("bytes")[part] * _table("powers", len(part))[:len(part)], dtype=np.uint64)))
        found.append((sums[ends] - sums[starts]) * _table("inverse", len(part) + 1)[starts])
        at += len(part)
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """The distinct shingles of ``words`` words as sorted hashes; a shorter text is one
    shingle, and a text without words has none."""
    hashes = mixed(word_hashes(text)) if isinstance(text, str) else np.empty(0, np.uint64)
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    total = np.full(len(hashes) - width + 1, width, np.uint64)
    for k in range(width):
        total = total * np.uint64(0xD6E8FEB86659FD93) + hashes[k:len(hashes) - width + 1 + k]
    return np.unique(mixed(total))


def slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def shingle_ranks(texts: DataFrame, words: int) -> np.ndarray:
    """For each slot the magnitude of the number of documents that hold its shingles, over all
    ``texts``; 0 if it is not frequent. What a usual slot holds by chance is taken off."""
    parts = (1 << SLOT_BITS) // PART_SLOTS

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << SLOT_BITS, np.int64)
        for rows in batches:
            for text in rows["text"]:
                np.add.at(counts, slots(shingle_set(text, words)), 1)
        filled = [(k, c.tobytes()) for k, c in enumerate(counts.reshape(parts, PART_SLOTS)) if c.any()]
        yield pd.DataFrame(filled, columns=["part", "counts"])

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for rows in batches:
            for part, counts in zip(rows["part"], rows["counts"]):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int64)
        yield pd.DataFrame([(k, c.tobytes()) for k, c in sums.items()], columns=["part", "counts"])

    layout = "part long, counts binary"
    total = np.zeros((parts, PART_SLOTS), np.int64)
    sums = texts.select("text").mapInPandas(count, layout).repartition("part").mapInPandas(add, layout)
    for row in stored(sums, "shingle-counts").collect():
        total[row["part"]] = np.frombuffer(row["counts"], np.int64)
    above = total.ravel() - int(np.median(total))
    return np.where(above >= FREQUENT, np.log2(np.maximum(above, 1)), 0).astype(np.uint8)


def least_overlap(size, percent: int):
    """Shingles that a set of ``size`` shares with any set similar to it, at least."""
    return (size * percent + 99) // 100


def spare(size):
    return np.maximum(1, size * EXTRA_PERCENT // 100)


class SignatureTree:
    """Documents in order of set size under nodes of OR-combined bitmaps.

    Level 0 has the documents; a node of level k + 1 covers LEAF_DOCUMENTS nodes of level k.
    """

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets])
        bits = 1 << int(np.clip(np.ceil(np.log2(8 * max(1.0, sizes.mean()))), 8, 20))
        maps = np.zeros((len(sets), bits // 64), np.uint64)
        for row, shingles in zip(maps, sets):
            places = shingles & np.uint64(bits - 1)
            np.bitwise_or.at(row, (places >> np.uint64(6)).astype(np.int64), np.uint64(1) << (places & np.uint64(63)))
        # Shingles that share a bit with another of their set can add to any overlap.
        hidden = sizes - np.bitwise_count(maps).sum(axis=1).astype(np.int64)
        self.levels = [(maps, sizes, sizes, hidden)]
        while len(self.levels[-1][0]) > 1:
            maps, low, high, hidden = self.levels[-1]
            cuts = np.arange(0, len(maps), LEAF_DOCUMENTS)
            self.levels.append((np.bitwise_or.reduceat(maps, cuts), np.minimum.reduceat(low, cuts),
                                np.maximum.reduceat(high, cuts), np.maximum.reduceat(hidden, cuts)))

    def possible(self, level: int, left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
        """Whether each node of ``left`` and each of ``right`` may hold a similar pair."""
        maps, low, high, hidden = self.levels[level]
        overlap = np.empty((len(left), len(right)), np.int64)
        for row, node in zip(overlap, left):
            row[:] = np.bitwise_count(maps[right] & maps[node]).sum(axis=1)
        overlap += np.minimum(hidden[left][:, None], hidden[right][None, :])
        np.minimum(overlap, np.minimum(high[left][:, None], high[right][None, :]), out=overlap)
        return 100 * overlap >= percent * (low[left][:, None] + low[right][None, :] - overlap)


def connected(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the number of the first set in its component, where sets are linked at
    a Jaccard similarity of ``percent`` % or more."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets = [sets[i] for i in order]
    tree, group = SignatureTree(sets), np.arange(len(sets))
    todo = [(len(tree.levels) - 1, 0, 0)]
    while todo:
        level, x, y = todo.pop()
        if level == 0:
            if x != y and group[x] != group[y]:
                both = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                if 100 * both >= percent * (len(sets[x]) + len(sets[y]) - both):
                    group[group == group[y]] = group[x]
            continue
        width = LEAF_DOCUMENTS ** level
        members = group[x * width:(x + 1) * width]
        if (members == members[0]).all() and (group[y * width:(y + 1) * width] == members[0]).all():
            continue
        count = len(tree.levels[level - 1][0])
        left, right = (np.arange(n * LEAF_DOCUMENTS, min(count, (n + 1) * LEAF_DOCUMENTS)) for n in (x, y))
        rows, columns = np.nonzero(tree.possible(level - 1, left, right, percent))
        # The last pairs come first: nodes against themselves, whose documents are most alike.
        pairs = [(level - 1, int(a), int(b)) for a, b in zip(left[rows], right[columns]) if a <= b]
        todo += sorted(pairs, key=lambda p: p[1] != p[2], reverse=True)
    first = np.full(len(sets), len(sets))
    np.minimum.at(first, group, order)
    answer = np.empty(len(sets), np.int64)
    answer[order] = first[group]
    return answer


def families(shared: DataFrame, percent: int) -> DataFrame:
    """``doc_id`` and ``family`` of the documents that may be similar to another one, which is
    then in a family with it. A document can be in two families.

    ``shared`` has a row for each leading ``shingle`` of a document (``first_id``,
    ``n_shingles``) that others have too.
    """
    # Sizes of similar sets lie in the same or in neighbouring steps of this width; the addition is
    # for rounding. Range r finds the pairs with a set in step r and the other in step r or r - 1,
    # so a shingle counts there only if a set in step r has it.
    size = F.col("n_shingles")
    step = F.floor(F.log(size) / (math.log(100 / percent) + 0.001))
    ranged = shared.withColumn("range", F.explode(F.array(step, step + 1)))
    often = (ranged.groupBy("range", "shingle")
             .agg(F.min("first_id").alias("low"), F.max("first_id").alias("high"), F.max(step).alias("top"))
             .where("low <> high AND top = range").select("range", "shingle"))
    ranged = stored(ranged.join(often, ["range", "shingle"]), "ranged-shingles")
    least = F.floor((size * percent + 99) / 100)
    enough = (ranged.groupBy("range", "first_id", "n_shingles").count()
              .where(F.col("count") >= F.greatest(F.lit(1), F.floor(least * EXTRA_PERCENT / 100)))
              .select("range", "first_id").distinct())
    alike = stored(ranged.join(enough, ["range", "first_id"]), "alike")
    # A document is a node of its own in each range. Nodes with equal hashes only share a family.
    nodes = alike.withColumn("node", F.xxhash64("range", "first_id"))
    hubs = nodes.groupBy("range", "shingle").agg(F.min("node").alias("a"))
    found = components(nodes.join(hubs, ["range", "shingle"]).select("a", F.col("node").alias("b")))
    return stored(nodes.select("node", F.col("first_id").alias("doc_id")).distinct().join(found, "node")
                  .select("doc_id", F.col("component").alias("family")).distinct(), "families")


def similar_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per row of ``docs`` (``doc_id`` and the whole ``text`` are used): ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest id that can be reached over pairs with
    a Jaccard similarity of ``percent`` % or more.

    Texts without words have no shingles and are linked with nothing. Texts that share an
    id are linked with each other's partners. A row without an id belongs to the component
    of the documents with an equal set, or to none (null).
    """
    return outcome(lambda: _joined(docs, words, percent), "similar-documents")


def _joined(docs: DataFrame, words: int, percent: int) -> DataFrame:
    size = F.col("n_shingles")
    texts = docs.select("doc_id", "text")
    ranks = shingle_ranks(texts, words)

    @F.pandas_udf("n_shingles long, sum_a long, sum_b long, leading array<long>")
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, firsts, seconds, leading = [], [], [], []
            for text in batch:
                shingles = shingle_set(text, words)
                n = len(shingles)
                sizes.append(n)
                firsts.append(int(mixed(shingles + np.uint64(1)).sum(dtype=np.uint64).astype(np.int64)))
                seconds.append(int(mixed(shingles ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64).astype(np.int64)))
                shingles = shingles[np.argsort(ranks[slots(shingles)], kind="stable")]
                leading.append(shingles[:n - least_overlap(n, percent) + int(spare(n))].view(np.int64) if n else [])
            yield pd.DataFrame({"n_shingles": sizes, "sum_a": firsts, "sum_b": seconds, "leading": leading})

    sketches = stored(texts.select("doc_id", sketch("text").alias("found")).select("doc_id", "found.*"), "sketches")
    content = ["n_shingles", "sum_a", "sum_b"]
    kept = (sketches.where((size > 0) & F.col("doc_id").isNotNull()).groupBy(*content).agg(F.min(F.struct("doc_id", "leading")).alias("first"))
            .select(*content, F.col("first.doc_id").alias("first_id"), F.col("first.leading").alias("leading")))
    kept = stored(kept, "distinct-sets")

    # Leading shingles that at least two documents have, and the documents with enough of them.
    leading = kept.select("first_id", "n_shingles", F.explode("leading").alias("shingle"))
    often = leading.groupBy("shingle").count().where("count > 1").select("shingle")
    shared = stored(leading.join(often, "shingle"), "shared-shingles")
    places = families(shared, percent)

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"doc_id": rows["doc_id"],
                                "shingles": [shingle_set(t, words).tobytes() for t in rows["text"]]})

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id")
        ids = rows["doc_id"].to_numpy()
        first = connected([np.frombuffer(s, np.uint64) for s in rows["shingles"]], percent)
        return pd.DataFrame({"a": ids[first], "b": ids})

    members = stored(texts.join(places.select("doc_id").distinct(), "doc_id")
                     .mapInPandas(sets, "doc_id long, shingles binary"), "sets")
    lengths = members.select("doc_id", F.octet_length("shingles").alias("length"))
    blocks = lengths.join(places, "doc_id").groupBy("family").agg(
        F.ceil(F.sum("length") / (8 * BLOCK_SHINGLES)).alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    tasks = (members.join(places.join(blocks, "family"), "doc_id").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("family", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"),
                     "doc_id", "shingles")
             # Without this, Spark would leave all blocks of a family in the task that joined them.
             .repartition("family", "x", "y"))
    links = components(tasks.groupBy("family", "x", "y").applyInPandas(link, "a long, b long"))

    groups = (kept.drop("leading").join(links, F.col("first_id") == F.col("node"), "left")
              .select(*content, F.coalesce("component", "first_id").alias("component_id")))
    return (sketches.drop("leading").join(groups, content, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def document_components(spark: SparkSession, base: str) -> DataFrame:
    """The group of similar texts of every document in ``base``, by shingles of four words
    and a similarity of 85 % or more."""
    return similar_documents(spark.read.parquet(f"{base}/documents.parquet"), words=4, percent=85)
