"""Rows without an id, repeated rows and ids too large for a float, in every operator and stage."""

from collections import Counter

import pytest

import corpus_pipeline
from relaydesk.llm import (compression_quality, digest_index, jump_shards, language_mix, line_runs, personal_data,
                           signature_join, source_mix, vector_tree, window_packing)
from relaydesk.session import new_work_dir

LARGE = (1 << 60) + 1
GREEK = "alpha beta gamma delta epsilon zeta eta theta\nA shared first line here"
OTHER = "other words stand in this text and nowhere else"
ROWS = [(None, GREEK), (None, None), (1, GREEK), (1, GREEK), (LARGE, OTHER), (LARGE, OTHER), (4, "")]
IDS = Counter(i for i, _ in ROWS)


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(*r, "a", "s", 1) for r in ROWS],
                                 "doc_id long, text string, lang string, source string, n_chars long").coalesce(1)


@pytest.fixture(scope="module")
def model(odd):
    return compression_quality.fit_quality(odd.selectExpr("doc_id", "text", "INT(text > '') AS quality"))


def test_every_row_gets_its_result(spark, odd, model):
    index = digest_index.DigestIndex(spark, new_work_dir(spark, "odd-index"))
    runs = line_runs.LineRuns(spark, new_work_dir(spark, "odd-runs"))
    for result in (language_mix.identify(odd, language_mix.fit_languages(odd)),
                   compression_quality.score_quality(odd, model), personal_data.find_personal_data(odd),
                   window_packing.pack(odd), jump_shards.assign_shards(odd, 4), digest_index.deduplicate(odd, index),
                   signature_join.similar_documents(odd), source_mix.SourceMix(odd).documents,
                   line_runs.without_repeated_lines(odd, runs).select("row.doc_id")):
        assert Counter(r.doc_id for r in result.select("doc_id").collect()) == IDS


def test_one_row_of_each_text_is_kept(spark):
    rows = [(None, "a b"), (None, "ab"), (1, "c"), (1, "c "), (1, "c"), (LARGE, "d"), (2, "d"), (2, "d"), (3, "e")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    path = new_work_dir(spark, "odd-index")
    for _ in range(2):  # The same rows again keep the same ids.
        found = digest_index.deduplicate(table, digest_index.DigestIndex(spark, path)).collect()
        assert len(found) == len(rows)
        assert Counter(r.doc_id for r in found if r.kept) == {None: 1, 1: 1, 2: 1, 3: 1}


def test_components_of_rows_without_an_id(odd):
    found = {(r.doc_id, r.n_shingles > 0): r.component_id for r in signature_join.similar_documents(odd).collect()}
    assert found == {(None, True): 1, (None, False): None, (1, True): 1, (LARGE, True): LARGE, (4, False): 4}


def test_repeated_rows_are_mixed_apart(odd):
    texts = [(r.doc_id, r.text) for r in source_mix.mixed_texts(odd, repeats=1, share=1.0).collect()]
    assert Counter(texts) == Counter((i, t) for i, t in ROWS if t)


def test_stages_keep_clean_rows(spark, odd, scratch_dir):
    odd.where("doc_id IS NOT NULL").distinct().selectExpr("doc_id", "INT(text > '') AS quality").write.parquet(
        f"{scratch_dir}/labels.parquet")
    stages = dict(corpus_pipeline.STAGES)
    good = Counter(r.doc_id for r in stages["quality"](spark, odd, scratch_dir).where("text > ''").collect())
    assert good == {None: 1, 1: 2, LARGE: 2}
    one_each = Counter(r.doc_id for r in stages["near_duplicates"](spark, odd, scratch_dir).collect())
    assert one_each == {None: 1, 1: 1, LARGE: 1, 4: 1}


def test_repeated_ids_with_other_texts_stay(spark):
    rows = [(1, GREEK), (1, OTHER), (1, OTHER), (2, GREEK + " more"), (None, OTHER), (None, "a text of its own"), (3, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = dict(corpus_pipeline.STAGES)["near_duplicates"](spark, table, "").collect()
    assert sorted(map(str, kept)) == sorted(map(str, spark.createDataFrame(
        [(2, GREEK + " more"), (1, OTHER), (None, "a text of its own"), (3, None)], table.schema).collect()))


def test_vectors_without_an_id_or_repeated(spark):
    rows = [(None, [1.0, 2.0]), (LARGE, [1.0, 2.0]), (LARGE, [1.0, 2.0]), (2, [1.0, 3.0]), (2, [1.0, 3.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, vector_tree.search(table, table).collect())) == [(2, 1, LARGE, 1.0), (LARGE, 1, 2, 1.0)]


def test_crowded_leaves_are_split(spark, monkeypatch):
    monkeypatch.setattr(vector_tree, "CHUNK_ROWS", 7)
    table = spark.createDataFrame([(i, [float(i // 3), 1.0]) for i in range(60)], "vec_id long, embedding array<double>")
    found = {}
    for r in vector_tree.search(table, table, 4).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert found == {i: sorted((abs(float(i // 3 - j // 3)), j) for j in range(60) if j != i)[:4] for i in range(60)}


def test_loose_candidates_apart_from_strict_ones():
    taken = [(0, 10, 20), (1, 12, 15), (2, 40, 50)]
    spans = [(3, a, a + 5) for a in range(0, 60)]
    assert personal_data.apart(spans, taken) == [
        s for s in spans if not any(s[1] < end and start < s[2] for _, start, end in taken)]
    assert personal_data.apart(spans, []) == spans
