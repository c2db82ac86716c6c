"""Text that repeats itself at once: runs of words with a period.

A run is a stretch of words in which words ``period`` apart are identical, that holds its
smallest period at least four times and has at least six words. Every word of a run occurs
at least four times in it, so words that are rarer than that in their segment can be in no
run: they split it. The parts are counted and split again until none changes; in ordinary
prose hardly anything is left. The survivors are scanned for lags at which they repeat.

Lags are scanned by powers of two. A run with a period of Q to 2Q - 1 words holds a block of
Q words that begins at a multiple of Q and comes again one period later, so comparing each
such block with those that begin in the next Q places finds every candidate in time linear
in the text. Candidates are then extended word by word and checked exactly.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tasks carry this module's code, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REPEATS, LEAST_WORDS = 4, 6
#: Characters of text searched at a time; a longer text is searched whole.
CHUNK = 1 << 20

FOUND = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


def surviving(words: np.ndarray, segments: np.ndarray) -> np.ndarray:
    """The places of the words that can be in a run. ``words`` are numbers that stand for the
    words, ``segments`` rises by 1 or more where a text ends."""
    places, kept = np.arange(len(words)), []
    while len(places):
        # Number the segments from 0 and count each word in each of them.
        segments = np.cumsum(np.diff(segments, prepend=segments[0]) != 0)
        sizes = np.bincount(segments)
        _, number, counts = np.unique(segments * (int(words.max()) + 1) + words[places],
                                      return_inverse=True, return_counts=True)
        rare = (counts[number] < REPEATS) | (sizes[segments] < LEAST_WORDS)
        changed = np.zeros(len(sizes), bool)
        changed[segments[rare]] = True
        stable = ~changed[segments]
        kept.append(places[stable])
        again = ~rare & ~stable
        # Each rare word raises the number of the segment behind it.
        segments = (segments + np.cumsum(rare))[again]
        places = places[again]
    return np.sort(np.concatenate(kept)) if kept else places


def same_ahead(words: np.ndarray, at: int, lag: int) -> int:
    """How many words from ``at`` on equal the word ``lag`` places later."""
    count, step = 0, 16
    while True:
        later = words[at + count + lag:at + count + lag + step]
        differ = np.flatnonzero(words[at + count:at + count + len(later)] != later)
        if len(differ):
            return count + int(differ[0])
        count += len(later)
        if len(later) < step:
            return count
        step *= 2


def primitive(words: np.ndarray, start: int, period: int) -> bool:
    """Whether a run that starts at ``start`` has no smaller period than ``period``."""
    rest, factor = period, 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor == 0:
            part = period // factor
            if np.array_equal(words[start:start + period], words[start + part:start + part + period]):
                return False
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return True


def scan_lags(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Every run (start, length, period) in ``words``, ordered by start and period."""
    found: list[tuple[int, int, int]] = []
    backward = words[::-1]
    hashes, block = words.astype(np.uint64), 1
    while REPEATS * block <= len(words):
        # Row k holds the hashes of the blocks that begin at k * block and the places behind it.
        rows = len(hashes) // block
        table = hashes[:rows * block].reshape(rows, block)
        row, column = np.nonzero(table[1:] == table[:-1, :1])
        begin, lag = row * block, column + block
        # Inside a known run with a smaller period, only multiples of that period repeat.
        reach = np.zeros(len(words), np.int64)
        for start, length, _ in found:
            reach[start] = max(reach[start], start + length)
        new = np.maximum.accumulate(reach)[begin] < begin + lag + block
        begin, lag = begin[new], lag[new]
        order = np.lexsort((begin, lag))
        last_lag, last_end = 0, 0
        for at, period in zip(begin[order].tolist(), lag[order].tolist()):
            if period == last_lag and at < last_end:
                continue
            same = same_ahead(words, at, period)
            last_lag, last_end = period, at + same
            start = at - same_ahead(backward, len(words) - at - period, period)
            length = at + same + period - start
            if length >= max(LEAST_WORDS, REPEATS * period) and primitive(words, start, period):
                found.append((start, length, period))
        hashes = (hashes[:-block] * np.uint64(0x9E3779B97F4A7C15) + hashes[block:]) if len(hashes) > block else hashes[:0]
        hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
        block *= 2
    return sorted(found, key=lambda run: (run[0], run[2]))


def find_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as its words."""
    numbers: dict[bytes, int] = {}
    words = np.array([numbers.setdefault(w, len(numbers)) for text in texts for w in text], np.int64)
    sizes = np.array([len(t) for t in texts], np.int64)
    text_of, first = np.repeat(np.arange(len(texts)), sizes), np.cumsum(sizes) - sizes
    places = surviving(words, text_of)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    # Between segments stands a number that no word has and that is used only once.
    gaps = np.flatnonzero((np.diff(places) != 1) | (np.diff(text_of[places]) != 0)) + 1
    line = np.insert(words[places], gaps, len(numbers) + np.arange(len(gaps)))
    place = np.insert(places, gaps, -1)
    for start, length, period in scan_lags(line):
        text = int(text_of[place[start]])
        runs[text].append((int(place[start] - first[text]), length, period))
    return runs


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words, joined by spaces, without those that a run holds after its first period."""
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def periodic_runs(text: Column) -> Column:
    """A struct of ``runs`` (start, length and period in words, ordered by start, then period)
    and ``collapsed``, the text with each run cut to its first period and its words joined by
    one space. Words end at ASCII spaces. Null, empty and blank texts have no runs and
    collapse to an empty text."""
    def search(texts: list) -> pd.DataFrame:
        # bytes.split() splits at ASCII spaces only.
        split = [t.encode("utf-8", "replace").split() if isinstance(t, str) else [] for t in texts]
        found = find_runs(split)
        return pd.DataFrame({"runs": found, "collapsed": [collapse(w, r).decode("utf-8") for w, r in zip(split, found)]})

    @F.pandas_udf(FOUND)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            done, waiting, size = [], [], 0
            for text in texts:
                waiting.append(text)
                size += len(text) if isinstance(text, str) else 0
                if size >= CHUNK:
                    done.append(search(waiting))
                    waiting, size = [], 0
            yield pd.concat([*done, search(waiting)], ignore_index=True)

    return run(text)


def document_runs(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (``doc_id`` and the whole ``text`` are used) the number of
    runs, the run that repeats most often (``start``, ``length``, ``period`` and a thousand
    times its repeats, rounded down; null without runs; ties go to the first, then to the
    shortest period), and checksums of all runs and of the collapsed text."""
    # Exact: two different quotients of such small numbers are different doubles.
    most = F.array_max(F.transform("found.runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("repeats"), (-r["start"]).alias("first"), (-r["period"]).alias("shortest"),
        r["length"].alias("length"))))
    lines = F.array_join(F.transform("found.runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return (docs.select("doc_id", periodic_runs(F.col("text")).alias("found"))
            .select("doc_id", "found", most.alias("most"), lines.alias("lines"))
            .select("doc_id", F.size("found.runs").cast("long").alias("n_runs"), (-F.col("most.first")).alias("start"),
                    "most.length", (-F.col("most.shortest")).alias("period"),
                    F.expr("most.length * 1000 DIV -most.shortest").alias("exponent_milli"),
                    F.sha2(F.when(F.col("lines") == "", "").otherwise(F.concat("lines", F.lit("\n"))), 256).alias("runs_sha256"),
                    F.sha2("found.collapsed", 256).alias("collapsed_sha256")))
