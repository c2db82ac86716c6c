"""Periodic runs against a search of every lag and place."""

import random

from relaydesk.llm import periodic_runs


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(6, 4 * period) and not any(
                    words[start:start + length - d] == words[start + d:start + length] for d in range(1, period)):
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_plain_search():
    draws = random.Random(3)
    texts = [[], [b"a"], [b"a"] * 5, [b"a"] * 6, [b"a", b"b"] * 4, [b"a", b"b"] * 3]
    for _ in range(600):
        words = [draws.choice("abcdefgh"[:draws.choice([1, 2, 3, 8])]).encode() for _ in range(draws.randint(0, 60))]
        for _ in range(draws.randint(0, 4)):
            at, period = draws.randint(0, len(words)), draws.randint(1, 12)
            words[at:at] = (words[at:at + period] * draws.randint(2, 8))[:draws.randint(1, 70)]
        texts.append(words)
    assert periodic_runs.find_runs(texts) == [plain_runs(t) for t in texts]


def test_long_texts():
    cycle = [b"%d" % (i % 5000) for i in range(300_000)]
    assert periodic_runs.find_runs([cycle, [b"x"] * 300_000]) == [[(0, 300_000, 5000)], [(0, 300_000, 1)]]


def test_only_repeats_are_cut(spark):
    rows = [(1, "now go on  go on go on\tgo on and rest"), (1, "a plain text\nwith  spaces"), (None, "x x x x x x"),
            (4, None), (5, " \n"), (6, "a a a a a a")]
    table = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, runs int")
    found = table.select("doc_id", periodic_runs.periodic_runs(table.text).alias("f")).select("doc_id", "f.*").collect()
    assert [(r.doc_id, r.collapsed, [tuple(x) for x in r.runs]) for r in found] == [
        (1, "now go on and rest", [(1, 8, 2)]), (1, "a plain text with spaces", []), (None, "x", [(0, 6, 1)]),
        (4, "", []), (5, "", []), (6, rows[5][1], [])]
    best = periodic_runs.document_runs(table).collect()
    assert [(r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in best] == [
        (1, 1, 8, 2, 4000), (0, None, None, None, None), (1, 0, 6, 1, 6000), *[(0, None, None, None, None)] * 3]
    assert periodic_runs.document_runs(table.limit(0)).count() == 0
