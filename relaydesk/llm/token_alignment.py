"""Which tokens of one tokenizer correspond to which of another.

Every text is tokenised whole by both: by a byte-level BPE, which gets a space before the
text, and by a piece model, which adds that space itself. Where a token that begins with a
space starts at the same byte in both, the text is cut into windows, mostly of one word.
A window's alignment depends on its token ids alone, so it is worked out once and then
remembered by them.

Two tokens that end at the same byte are linked. One of them is then a suffix of the other,
so all links that can ever occur follow from the two vocabularies: a few hundred thousand,
whatever the corpus. They are numbered, and counts over the corpus are one array of fixed
length.
"""

from __future__ import annotations

import json
import os
import sys
import types
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relaydesk.llm.shared import stored

# Tasks carry this module's code, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: How the byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Windows that a Python worker remembers before it starts anew.
MAX_WINDOWS = 400_000
#: Link counts are summed in parts of this many links.
PART_LINKS = 8192
#: Stands between the ids of the two tokenizers; no token has this id.
BETWEEN = 0xFFFF
#: Characters of text after which aligned rows are passed on.
CHUNK = 1 << 19

ALIGNED = "doc_id {0}, n_a long, n_b long, n_groups long, groups string, links binary"


def byte_vocabulary(path: str) -> dict[bytes, int]:
    """The ordinary tokens of a byte-level vocabulary file. Its printable characters stand for
    themselves and those from 256 on for the other bytes, in order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"] for t in content["added_tokens"]}
    return {bytes(map(byte.__getitem__, t)): i for t, i in content["model"]["vocab"].items() if t not in special}


def piece_vocabulary(model) -> list[bytes]:
    """The bytes of every piece of a piece model."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)]


class Tokens:
    """The vocabulary of one tokenizer: the bytes of each token, as a list and end to end."""

    def __init__(self, tokens: list[bytes]):
        self.tokens, self.sizes = tokens, np.array([*map(len, tokens)])
        self.spaced = np.array([t.startswith(b" ") for t in tokens])
        self.line, self.at = np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(self.sizes) - self.sizes

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that ``ids`` stand for."""
        sizes = self.sizes[ids]
        return self.line[np.arange(sizes.sum()) + np.repeat(self.at[ids] - np.cumsum(sizes) + sizes, sizes)]


class Aligner:
    """Aligns the tokens of the tokenizers stored in ``folder``."""

    def __init__(self, folder: str):
        import sentencepiece
        import tiktoken

        ranks = byte_vocabulary(os.path.join(folder, BYTE_FILE))
        # The ids of ordinary tokens are their merge ranks.
        self.encode_a = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_FILE))
        self.encode_b = lambda text: model.encode(text, num_threads=1)
        self.a, self.b = Tokens(sorted(ranks, key=ranks.get)), Tokens(piece_vocabulary(model))
        self.links = self._possible_links()
        # Decimal ids of inner and of last tokens of a group, for a and for b.
        self.decimals = [f"{i}{mark}" for ids, marks in ((self.a, ",|"), (self.b, ",;")) for mark in marks for i in range(1 << 16)]
        self.known: dict[bytes, tuple[str, bytes]] = {}

    def _possible_links(self) -> np.ndarray:
        """Every pair of tokens of which one is a suffix of the other, as a << 16 | b, sorted."""
        ids_a: dict[bytes, list[int]] = {}
        ids_b: dict[bytes, list[int]] = {}
        for ids, tokens in ((ids_a, self.a.tokens), (ids_b, self.b.tokens)):
            for i, token in enumerate(tokens):
                ids.setdefault(token, []).append(i)
        pairs = {a << 16 | b for a, token in enumerate(self.a.tokens) for k in range(len(token)) for b in ids_b.get(token[k:], ())}
        pairs |= {a << 16 | b for b, token in enumerate(self.b.tokens) for k in range(len(token)) for a in ids_a.get(token[k:], ())}
        return np.array(sorted(pairs), np.int64)

    def tokenise(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of both tokenizers; none if one of them doesn't reproduce the text."""
        if text:
            whole = np.frombuffer((" " + text).encode("utf-8", "replace"), np.uint8)
            lists = self.encode_a(" " + text), self.encode_b(text)
            a, b = (np.fromiter(ids, np.uint16, len(ids)) for ids in lists)
            if np.array_equal(self.a.spell(a), whole) and np.array_equal(self.b.spell(b), whole):
                return a, b
        return np.empty(0, np.uint16), np.empty(0, np.uint16)

    def align_windows(self, keys: list[bytes]) -> list[tuple[str, bytes]]:
        """The groups of each window, each with a semicolon behind it, and the numbers of its
        links (32-bit). A window is given by its ids of a, BETWEEN, and its ids of b."""
        ids = np.frombuffer(b"".join(keys), np.uint16)
        stops, middles = np.cumsum([0, *map(len, keys)]) // 2, np.flatnonzero(ids == BETWEEN)
        cuts_a = np.append(0, np.cumsum(middles - stops[:-1]))
        cuts_b = stops - cuts_a - np.arange(len(stops))
        side = np.arange(len(ids)) - np.repeat(middles, np.diff(stops))
        a, b = ids[side < 0], ids[side > 0]
        ends_a, ends_b = np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b])
        shared = np.zeros(int(ends_a[-1]) + 1, np.int8)
        shared[ends_a] += 1
        shared[ends_b] += 1
        last_a, last_b = shared[ends_a] == 2, shared[ends_b] == 2
        at_a, at_b = np.flatnonzero(last_a), np.flatnonzero(last_b)
        links = np.searchsorted(self.links, a[at_a].astype(np.int64) << 16 | b[at_b]).astype("<i4").tobytes()
        # A group's tokens of a, then those of b: each goes behind all of the earlier groups.
        before_a, before_b = np.append(0, at_a + 1), np.append(0, at_b + 1)
        merged = np.empty(len(a) + len(b), np.int64)
        merged[np.arange(len(a)) + before_b[np.cumsum(last_a) - last_a]] = a + (last_a.astype(np.int64) << 16)
        merged[np.arange(len(b)) + before_a[np.cumsum(last_b) - last_b + 1]] = b + (last_b + np.int64(2) << 16)
        text = [*map(self.decimals.__getitem__, merged.tolist())]
        cuts, ends = (cuts_a + cuts_b).tolist(), (4 * np.searchsorted(at_a, cuts_a)).tolist()
        return [("".join(text[i:j]), links[k:m]) for i, j, k, m in zip(cuts, cuts[1:], ends, ends[1:])]

    def align(self, texts: list[str | None]) -> list[tuple[int, int, int, str, bytes]]:
        """For each text its tokens of both kinds, groups, the groups in full and the numbers of
        their links; all empty if a tokenizer doesn't reproduce the text."""
        tokenised = [self.tokenise(t) for t in texts]
        a, b = (np.concatenate([np.empty(0, np.uint16), *[ids[side] for ids in tokenised]]) for side in (0, 1))
        anchors = []
        for ids, vocabulary in ((a, self.a), (b, self.b)):
            at, size = np.flatnonzero(vocabulary.spaced[ids]), vocabulary.sizes[ids]
            anchors.append((at, (np.cumsum(size) - size)[at]))
        (at_a, bytes_a), (at_b, bytes_b) = anchors
        shared = np.zeros(int(self.a.sizes[a].sum()), np.int8)
        shared[bytes_a] += 1
        shared[bytes_b] += 1
        # Every text begins with the added space, so windows begin where texts do.
        starts_a, starts_b = at_a[shared[bytes_a] == 2], at_b[shared[bytes_b] == 2]
        # One line of ids: for each window those of a, BETWEEN, and those of b.
        number = np.arange(len(starts_a))
        line = np.full(len(a) + len(b) + len(number), BETWEEN, np.uint16)
        opened = [np.zeros(len(ids) + 1, np.int64) for ids in (a, b)]
        for mark, starts in zip(opened, (starts_a, starts_b)):
            mark[starts] = 1
        window_a, window_b = (np.cumsum(mark)[:-1] for mark in opened)
        line[np.arange(len(a)) + (starts_b + number)[window_a - 1]] = a
        line[np.arange(len(b)) + (np.append(starts_a, len(a))[1:] + number + 1)[window_b - 1]] = b
        cuts, raw = (2 * np.append(starts_a + starts_b + number, len(line))).tolist(), line.tobytes()
        keys = [raw[i:j] for i, j in zip(cuts, cuts[1:])]
        found = [*map(self.known.get, keys)]
        new = [*{k for k, f in zip(keys, found) if f is None}]
        if new:
            if len(self.known) + len(new) > MAX_WINDOWS:
                self.known.clear()
            aligned = dict(zip(new, self.align_windows(new)))
            self.known |= aligned
            found = [f or aligned[k] for k, f in zip(keys, found)]
        firsts = np.searchsorted(starts_a, np.cumsum([0, *[len(ids[0]) for ids in tokenised]])).tolist()
        rows = []
        for (own_a, own_b), i, j in zip(tokenised, firsts, firsts[1:]):
            links = b"".join([f[1] for f in found[i:j]])
            rows.append((len(own_a), len(own_b), len(links) // 4, "".join([f[0] for f in found[i:j]])[:-1], links))
        return rows


def worker_aligner(folder: str) -> Aligner:
    """The aligner of this Python worker, made by its first task. It lives in a module of its
    own because this one arrives anew with every task."""
    kept = sys.modules.setdefault("relaydesk_worker_aligner", types.ModuleType("relaydesk_worker_aligner"))
    if folder not in vars(kept):
        vars(kept)[folder] = Aligner(folder)
    return vars(kept)[folder]


def align_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """A row for every row of ``docs`` (``doc_id`` and the whole ``text`` are used): ``n_a`` and
    ``n_b`` tokens of the byte-level and the piece tokenizer, ``n_groups``, ``groups`` (ids like
    ``a1,a2|b1;a3|b2,b3``, cut wherever both tokenizers end a token) and ``links``, the numbers
    of the token pairs that end the groups.

    Null and empty texts, and texts that a tokenizer doesn't reproduce byte for byte, have no
    tokens. ``tokenizer_dir`` defaults to the environment's TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = worker_aligner(folder)
        for batch in batches:
            texts, size, first = [], 0, 0
            for at, text in enumerate(batch.column(1).to_pylist(), 1):
                texts.append(text)
                size += len(text or "")
                if size >= CHUNK or at == batch.num_rows:
                    columns = zip(zip(*aligner.align(texts)), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(first, len(texts)), *[pa.array(values, kind) for values, kind in columns]],
                        ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])
                    texts, size, first = [], 0, at

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, ALIGNED.format(rows.schema["doc_id"].dataType.simpleString()))


def link_counts(aligned: DataFrame) -> np.ndarray:
    """How often each numbered link occurs in all rows (a column ``links``), up to the highest
    that does. The array's length is bounded by the vocabularies."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, np.int64)
        for rows in batches:
            counts = np.bincount(np.frombuffer(b"".join(rows["links"]), "<i4"), minlength=len(total))
            counts[:len(total)] += total
            total = counts
        parts = [(k, total[k * PART_LINKS:(k + 1) * PART_LINKS].tobytes()) for k in range(-(-len(total) // PART_LINKS))]
        yield pd.DataFrame(parts, columns=["part", "counts"])

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for rows in batches:
            for part, data in zip(rows["part"], rows["counts"]):
                total = sums.setdefault(part, np.zeros(PART_LINKS, np.int64))
                total[:len(data) // 8] += np.frombuffer(data, np.int64)
        yield pd.DataFrame([(k, c.tobytes()) for k, c in sums.items()], columns=["part", "counts"])

    layout = "part long, counts binary"
    found = {r["part"]: np.frombuffer(r["counts"], np.int64) for r in
             aligned.select("links").mapInPandas(count, layout).repartition("part").mapInPandas(add, layout).collect()}
    none = np.zeros(PART_LINKS, np.int64)
    return np.concatenate([none[:0], *[found.get(k, none) for k in range(max(found, default=-1) + 1)]])


def best_links(counts: np.ndarray, links: np.ndarray) -> np.ndarray:
    """Whether each link occurs as often as any of the same piece (ties included)."""
    piece = links[:len(counts)] & 0xFFFF
    most = np.zeros(1 << 16, np.int64)
    np.maximum.at(most, piece, counts[:len(links)])
    return counts[:len(links)] == most[piece]


def link_agreement(links: Column, counts: np.ndarray, best: np.ndarray) -> Column:
    """For each row the number of its links that are the ``best`` of their piece, and the sum of
    the ``counts`` of all its links."""
    @F.pandas_udf("n_best long, count_sum long")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for column in batches:
            own = [np.frombuffer(data, "<i4") for data in column]
            yield pd.DataFrame({"n_best": [int(best[i].sum()) for i in own], "count_sum": [int(counts[i].sum()) for i in own]})

    return run(links)


def document_alignment(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How two tokenizers' tokens align in every document in ``base``, with a checksum of the
    groups. ``n_best`` counts the links that are their piece's most frequent in the corpus."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = stored(align_tokens(spark.read.parquet(f"{base}/documents.parquet"), folder)
                     .withColumn("groups_sha256", digest).drop("groups"), "aligned-tokens")
    counts = link_counts(aligned)
    agreement = link_agreement(F.col("links"), counts, best_links(counts, Aligner(folder).links))
    return aligned.withColumn("agreement", agreement).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "agreement.n_best", "agreement.count_sum",
        "groups_sha256")
