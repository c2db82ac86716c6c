"""Learned operators: accuracy on made-up text that was not learned from, and odd rows."""

import random

import numpy as np

from relaydesk.llm import compression_quality, language_mix, personal_data, vector_tree


def sentences(letters: str, seed: int, n: int) -> list[str]:
    draws = random.Random(seed)
    words = ["".join(draws.choice(letters) for _ in range(draws.randint(2, 6))) for _ in range(80)]
    return [" ".join(draws.choice(words) for _ in range(40)) for _ in range(n)]


def test_languages(spark, docs, rows, no_docs):
    texts = [(t, "x") for t in sentences("aeioubd", 1, 80)] + [(t, "y") for t in sentences("aeioukt", 2, 80)]
    table = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    model = language_mix.fit_languages(table.where("doc_id % 4 <> 0"))
    found = {r.doc_id: r for r in language_mix.identify(table, model).collect()}
    assert all(found[i].lang_pred == lang for i, (_, lang) in enumerate(texts))
    both = model.proportions(texts[0][0] + " " + texts[100][0])
    assert set(both) == {"x", "y"} and abs(both["x"] - 0.5) < 0.15
    odd = {r.doc_id: r for r in language_mix.identify(docs, model).collect()}
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in rows[i][1] or "")) for i, r in odd.items())
    nothing = language_mix.fit_languages(no_docs)
    assert {r.lang_pred for r in language_mix.identify(docs, nothing).collect()} == {"und"}


def test_long_texts_count_like_short_ones():
    text = sentences("abcdef", 3, 1)[0] + " "
    cells, weights = language_mix.text_cells(text * (language_mix.PIECE // len(text) + 2))
    assert set(cells) >= set(language_mix.trigram_cells(text)) and weights.sum() > language_mix.PIECE * 0.9


def test_quality(spark, docs, no_docs):
    good, bad = sentences("abcdefgh", 4, 120), [t.upper().replace(" ", "!! ") for t in sentences("abcdefgh", 5, 120)]
    table = spark.createDataFrame([(i, t, int(i < 120)) for i, t in enumerate(good + bad)],
                                  "doc_id long, text string, quality int")
    model = compression_quality.fit_quality(table.where("doc_id % 3 <> 1"))
    scores = {r.doc_id: r.score for r in compression_quality.score_quality(table, model).collect()}
    held_out = [i for i in scores if i % 3 == 1]
    assert np.mean([(scores[i] >= 0.5) == (i < 120) for i in held_out]) > 0.95
    odd = compression_quality.score_quality(docs, model).collect()
    assert len(odd) == docs.count() and all(0 <= r.score <= 1 for r in odd)
    unlabelled = compression_quality.fit_quality(table.limit(0))
    assert {r.score for r in compression_quality.score_quality(docs, unlabelled).collect()} == {0.5}


def test_long_texts_are_judged_as_a_whole():
    good, bad = sentences("abcdefgh", 4, 400), sentences("ijklmnop", 5, 400)
    model = compression_quality.QualityModel(*map(compression_quality.build_dictionary, (good[:200], bad[:200])))
    model.calibrate(model.features(good[200:] + bad[200:]), np.repeat([1, 0], 200))
    start, rest = " ".join(good * 10), " ".join(bad * 30)
    assert len(start) > 1 << 19
    scores = model.scores([start, rest, start + rest, " ".join(bad * 10) + " ".join(good * 30)])
    assert list(scores >= 0.5) == [True, False, False, True]


def test_personal_data(spark, docs, no_docs):
    # Made-up addresses and numbers.
    texts = ["write to a.b@c.example.org or +1 (555) 010-9999 now", "4111 1111 1111 1112 4",
             "1.2.3.4.5.6.7.8 300.1.1.1", "a@b@c.de.", "card 4111 1111-1111 1111", None, "É x@y.zz"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(personal_data.KINDS[s.kind], s.start, s.end) for s in r.base]
             for r in personal_data.find_personal_data(table).collect()}
    assert found == {0: [("email", 9, 26), ("phone", 30, 47)], 1: [],
                     2: [("ip", 0, 7), ("ip", 8, 15)], 3: [("email", 2, 8)], 4: [("card", 5, 24)], 5: [], 6: [("email", 2, 8)]}
    assert personal_data.find_personal_data(docs).count() == docs.count()
    assert personal_data.find_personal_data(no_docs).count() == 0


def test_numbers_next_to_each_other(spark):
    # Made-up numbers.
    texts = {"7536784127813050 4845168114407329": [("card", 0, 16), ("card", 17, 33)],
             "4111 1111 1111 1111 5500-0000-0000-0004": [("card", 0, 19), ("card", 20, 39)],
             "4845168114407328 4845168114407329": [("card", 17, 33)],
             "+1 (826) 555-4081 190.137.223.204": [("ip", 18, 33), ("phone", 0, 17)],
             "+1 (826) 555-4081 4845168114407329": [("card", 18, 34), ("phone", 0, 17)],
             "+1 (826) 555-4081 2024-05-01": [("phone", 0, 17)]}
    plain = ["card 4111 1111 1111 1111", "call +1 (555) 010-9999", "host 10.1.2.3"] * 20
    table = spark.createDataFrame(list(enumerate([*texts, *plain])), "doc_id long, text string")
    found = {r.doc_id: sorted((personal_data.KINDS[s.kind], s.start, s.end) for s in r.spans)
             for r in personal_data.find_personal_data(table).collect()}
    assert [found[i] for i in range(len(texts))] == list(texts.values())


def test_labelers_that_agree_are_trusted():
    votes = np.array([[2, 2, 2, 1], [0, 0, 1, 1], [2, 2, 1, 1], [0, 2, 1, 1]])
    chances = personal_data.label_chances(votes, np.array([500.0, 400.0, 90.0, 10.0]))
    assert chances[0] > 0.9 and chances[2] > 0.8 and chances[1] < 0.2


def test_nearest_vectors(spark):
    draws = np.random.default_rng(1)
    centres = draws.normal(size=(20, 16))
    points = centres[draws.integers(0, 20, 3000)] + 0.3 * draws.normal(size=(3000, 16))
    points[100:900] = points[100]  # a crowd of equal vectors
    data = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    data += [(5000, None), (5100, [0.0] * 16), (5200, [float("nan")] * 16), (5300, [None] * 16)]
    table = spark.createDataFrame(data, "vec_id long, embedding array<double>").selectExpr("*", "1 AS leaf", "2 AS rank")
    found: dict[int, list] = {}
    for r in vector_tree.search(table, table.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert set(found) == set(range(0, 3000, 100))
    hits = 0
    for query, near in found.items():
        gaps = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        true = sorted((g, i) for i, g in enumerate(gaps) if i != query)[:10]
        assert near == sorted(near) and len(near) == 10
        hits += len({i for _, i in true} & {i for _, i in near})
    assert hits >= 0.9 * 10 * len(found)
    assert vector_tree.search(table.limit(0), table).count() == 0
    assert vector_tree.search(table.where("vec_id < 4"), table.where("vec_id = 0")).count() == 3
