"""Deduplication operators against brute-force versions."""

import hashlib
import re
import string

import pytest

from relaydesk.llm import digest_index, line_runs, signature_join
from relaydesk.llm.components import components
from relaydesk.session import new_work_dir

SPACES = " \t\n\x0b\x0c\r"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def test_exact_copies(spark, docs, rows, no_docs):
    index = digest_index.DigestIndex(spark, new_work_dir(spark, "test-index"))
    found = {r.doc_id: r for r in digest_index.deduplicate(docs, index).collect()}
    groups: dict[str, list] = {}
    for i, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    assert len(found) == len(rows)
    for text, members in groups.items():
        for _, i in members:
            assert (found[i].keep_id, found[i].group_size) == (min(members)[1], len(members))
            assert bytes(found[i].digest) == hashlib.sha256(text.encode()).digest()
    # The index goes on: a later batch of the same texts keeps the documents kept before.
    again = spark.createDataFrame([(900, rows[5][1]), (901, "never seen before")], "doc_id long, text string")
    later = {r.doc_id: r.keep_id for r in digest_index.deduplicate(again, index).collect()}
    assert later == {900: found[5].keep_id, 901: 901}
    assert digest_index.deduplicate(no_docs, digest_index.DigestIndex(spark, new_work_dir(spark, "none"))).count() == 0


@pytest.mark.parametrize("partitions", ["3", "13"])
def test_index_reopened_with_other_shuffle_partitions(spark, docs, rows, partitions):
    path, before = new_work_dir(spark, "test-index"), spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        first = {r.doc_id: r.keep_id for r in digest_index.deduplicate(docs, digest_index.DigestIndex(spark, path)).collect()}
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        later = docs.withColumn("doc_id", docs["doc_id"] + 1000)
        again = digest_index.deduplicate(later, digest_index.DigestIndex(spark, path)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(again) == len(rows) and {r.doc_id - 1000: r.keep_id for r in again} == first


@pytest.mark.parametrize("batches, fan_in", [(4, 2), (1, 2), (6, 3)])
def test_repeated_lines(spark, docs, rows, batches, fan_in):
    def key(line: str) -> str:
        return line.strip(SPACES).translate(LOWER)

    runs = line_runs.LineRuns(spark, new_work_dir(spark, "test-runs"), fan_in)
    found = {r.row.doc_id: r for r in line_runs.without_repeated_lines(docs, runs, batches=batches).collect()}
    owner: dict[str, int] = {}
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            owner.setdefault(key(line), i)
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or owner[key(x)] == i]
        assert (found[i].kept_text, found[i].n_lines, found[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_a_later_session_knows_the_lines_of_earlier_ones(spark, docs):
    def kept(found):
        return {(r.row.doc_id, r.kept_text) for r in found.collect()}

    folder = new_work_dir(spark, "test-runs")
    once = kept(line_runs.without_repeated_lines(docs, line_runs.LineRuns(spark, new_work_dir(spark, "test-runs"))))
    middle = docs.selectExpr("percentile_approx(doc_id, 0.5)").first()[0]
    steps = set()
    for part, batches in ((docs.where(f"doc_id <= {middle}"), 3), (docs.where(f"doc_id > {middle}"), 1)):
        steps |= kept(line_runs.without_repeated_lines(part, line_runs.LineRuns(spark, folder), batches=batches))
    assert steps == once


def test_repeated_lines_of_nothing(spark, no_docs):
    runs = line_runs.LineRuns(spark, new_work_dir(spark, "test-runs"))
    assert line_runs.without_repeated_lines(no_docs, runs).count() == 0


@pytest.mark.parametrize("words, percent", [(5, 80), (4, 85), (2, 50)])
def test_similar_documents(docs, rows, words, percent):
    sets = {}
    for i, text, *_ in rows:
        parts = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").translate(LOWER)) if w]
        sets[i] = {tuple(parts[k:k + words]) for k in range(max(1, len(parts) - words + 1))} if parts else set()
    root = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root[i], root[j]))
                root = {k: a if v == b else v for k, v in root.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in signature_join.similar_documents(docs, words, percent).collect()}
    assert found == {i: (len(sets[i]), root[i]) for i in sets}


def test_shingles_are_counted_over_all_documents(spark):
    shared = "one line that few documents share"
    texts = spark.range(20_000).selectExpr(
        "id AS doc_id", f"IF(id % 2000 = 7, '{shared}', concat_ws(' ', id, id + 1, id * 3, id * 5, id * 7)) AS text")
    ranks = signature_join.shingle_ranks(texts, 5)
    assert all(ranks[signature_join.slots(signature_join.shingle_set(shared, 5))] == 3)
    assert (ranks > 0).sum() < 10


def test_a_passage_in_texts_of_all_lengths_makes_no_family(spark):
    # Texts of 40 to 640 shingles quote the same 30; only those of 100 and 110 are of similar size.
    sizes = {1: 40, 2: 100, 3: 110, 4: 200, 5: 320, 6: 640}
    shared = spark.createDataFrame([(shingle, doc, n) for doc, n in sizes.items() for shingle in range(30)],
                                   "shingle long, first_id long, n_shingles int")
    found = {}
    for row in signature_join.families(shared, 85).collect():
        found.setdefault(row.family, set()).add(row.doc_id)
    assert list(found.values()) == [{2, 3}]


def test_similar_documents_of_nothing(no_docs):
    assert signature_join.similar_documents(no_docs).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(60)] + [(100, k) for k in range(101, 140)] + [(7, 7), (200, 199)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 140), 100), 199: 199, 200: 199}
