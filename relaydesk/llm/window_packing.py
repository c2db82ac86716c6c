"""Packing token sequences into fixed windows by the sum-of-squares rule.

Documents arrive one by one. What does not fill whole windows goes where the sum over all
fill levels of (windows at that level) squared becomes smallest, which keeps many levels
in stock and so nearly always a window with just the right gap. A level array holds the
counts. Each task packs its own rows and at the end pours its emptiest windows into the
gaps of the fullest; the last remainder is cut into windows whose lengths are powers of
two, which need no padding.
"""

from __future__ import annotations

import ctypes
import os
import string
import struct
import sys
import types
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tasks carry this module's code, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW = 2048
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
#: Partly filled windows a task holds in memory; when there are more, it finishes the fuller half.
MAX_OPEN = 4096
#: Pieces a task hands on at a time.
READY = 500
#: Words whose ids a Python worker remembers, from one task to the next. Words with punctuation
#: behind them are put together from the two parts each time, which saves a third of the memory.
MAX_WORDS = 600_000
#: Texts of only these characters mean the same to the tokenizer word by word: no space
#: or letter here is treated differently by Python and by the tokenizer's normaliser.
PLAIN = r"[\t-\r\x20-\x7e\xa1-įĲ-ɏ]*+"
#: Characters handed to the tokenizer at a time, cut at a space.
PIECE = 1 << 17


class WordIds(dict):
    """Token ids (little-endian 32-bit) of words. The tokenizer drops white space and
    never joins across it, so a text's ids are those of its words in a row."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.plain = regex.compile(PLAIN)

    def encoded(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(string.punctuation)
        if letters and letters != word and letters.isalpha():
            return self[letters] + self[word[len(letters):]]
        ids = self.encoded(word)
        if len(self) >= MAX_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        if self.plain.fullmatch(text):
            return b"".join(map(self.__getitem__, text.lower().split()))
        found, at = [], 0
        while at < len(text):
            end = at + PIECE
            if end < len(text):
                cut = text.rfind(" ", at, end)
                end = cut if cut > at else (text.find(" ", end) + 1 or len(text) + 1) - 1
            found.append(self.encoded(text[at:end]))
            at = end
        return b"".join(found)


def worker_words(path: str) -> WordIds:
    """The word ids of this Python worker, made by its first task. They live in a module of
    their own because this one arrives anew with every task."""
    kept = sys.modules.setdefault("relaydesk_worker_words", types.ModuleType("relaydesk_worker_words"))
    if path not in vars(kept):
        vars(kept)[path] = WordIds(path)
    return vars(kept)[path]


def give_back_memory() -> None:
    """Return freed memory to the system: an idle Python worker would keep it while others need it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


class Packer:
    """Packs documents into windows; finished pieces gather in ``done``.

    A piece is (document, start, ids, tokens of the document); with its window and offset
    it becomes a row of ``done``.
    """

    def __init__(self, window: int = WINDOW, first_id: int = 0, max_open: int = MAX_OPEN):
        self.window, self.next_id, self.max_open = window, first_id, max_open
        self.counts = np.zeros(window + 1, np.int64)
        self.open: dict[int, list[list[tuple]]] = {}
        self.n_open = 0
        self.done: list[tuple] = []

    def _finish(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            self.done.append((doc, start, len(ids) // 4, ids, total, self.next_id, offset))
            offset += len(ids) // 4
        self.next_id += 1

    def add(self, doc, ids: bytes) -> None:
        total, size = len(ids) // 4, self.window
        whole = total // size * size
        for start in range(0, whole, size):
            self._finish([(doc, start, ids[4 * start:4 * (start + size)], total)])
        if whole < total:
            self._place((doc, whole, ids[4 * whole:], total), total - whole)

    def _place(self, piece: tuple, length: int) -> None:
        # Moving a window from level h to h + length changes the sum by 2 (N[h + length] - N[h] + 1);
        # level 0 stands for a new window, and full windows leave the sum.
        counts = self.counts
        change = 2 * (counts[length:] - counts[:len(counts) - length]) + 2
        change[-1] -= 1
        change[0] = 2 * counts[length] + 1
        usable = counts[:len(counts) - length] > 0
        usable[0] = True
        change = np.where(usable, change, np.iinfo(np.int64).max)
        level = len(change) - 1 - int(np.argmin(change[::-1]))
        if level:
            pieces = self.open[level].pop()
            counts[level] -= 1
            self.n_open -= 1
        else:
            pieces = []
        pieces.append(piece)
        if level + length == self.window:
            self._finish(pieces)
            return
        self.open.setdefault(level + length, []).append(pieces)
        counts[level + length] += 1
        self.n_open += 1
        if self.n_open >= self.max_open:
            self.close(keep=self.max_open // 2)

    def close(self, keep: int = 0) -> None:
        """Finish the fullest open windows without padding until at most ``keep`` are left: the
        emptiest are poured into their gaps. Without ``keep`` the last one is cut at powers of two."""
        stock = [pieces for level in sorted(self.open) for pieces in self.open[level]]
        self.open, self.n_open = {}, 0
        self.counts[:] = 0
        supply: list[tuple] = []

        def take(room: int) -> list[tuple]:
            taken = []
            while room and (supply or stock):
                if not supply:
                    supply.extend(reversed(stock.pop(0)))
                doc, start, ids, total = supply.pop()
                length = min(room, len(ids) // 4)
                taken.append((doc, start, ids[:4 * length], total))
                if 4 * length < len(ids):
                    supply.append((doc, start + length, ids[4 * length:], total))
                room -= length
            return taken

        while len(stock) > keep:
            fullest = stock.pop()
            room = self.window - sum(len(p[2]) // 4 for p in fullest)
            filled = fullest + take(room)
            if stock or supply or sum(len(p[2]) // 4 for p in filled) == self.window:
                self._finish(filled)
            else:
                supply.extend(reversed(filled))
        if keep:
            for pieces in [*stock, supply[::-1]] if supply else stock:
                level = sum(len(p[2]) // 4 for p in pieces)
                self.open.setdefault(level, []).append(pieces)
                self.counts[level] += 1
                self.n_open += 1
            return
        while supply:
            left = sum(len(p[2]) // 4 for p in supply)
            self._finish(take(min(self.window, 1 << (left.bit_length() - 1))))


def pack(docs: DataFrame, tokenizer_dir: str | None = None, window: int = WINDOW) -> DataFrame:
    """Pack ``doc_id`` and the whole ``text`` of every row; other columns are ignored.

    A row per piece: ``doc_id``, ``start`` (ids of the document before it), ``length``,
    ``ids`` (little-endian 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in that
    sequence. A null text counts as empty: only the end id is packed. Repeated rows are
    packed once each. ``tokenizer_dir`` defaults to the environment's TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    end = np.array([END_ID], "<u4").tobytes()
    row = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packer = worker_words(path), Packer(window, TaskContext.get().partitionId() << 40)

        def ready() -> pa.RecordBatch:
            pieces, packer.done = packer.done, []
            return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in
                                               zip(zip(*pieces) if pieces else [[]] * len(row), row.types)], schema=row)

        for batch in batches:
            # Texts become Python strings one at a time: a batch may hold thousands of long ones.
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(doc, words.ids(text.as_py() or "") + end)
                if len(packer.done) >= READY:
                    yield ready()
        packer.close()
        yield ready()
        batch = text = None
        give_back_memory()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Where every token of every document in ``base`` is packed, with a checksum of each piece."""
    return pack(spark.read.parquet(f"{base}/documents.parquet")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
