"""Packing, mixing and sharding, and the whole pipeline."""

import os
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from relaydesk.llm import jump_shards, source_mix, window_packing


@pytest.mark.parametrize("window", [64, 2048])
def test_packing_is_a_round_trip_without_padding(docs, rows, window):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], window_packing.TOKENIZER_FILE))
    pieces = window_packing.pack(docs, window=window).toPandas().sort_values(["doc_id", "start"])
    for i, text, *_ in rows:
        own = pieces[pieces.doc_id == i]
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [window_packing.END_ID]
        assert list(np.frombuffer(b"".join(own.ids), "<u4")) == ids and set(own.doc_tokens) == {len(ids)}
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *np.cumsum(sequence.length)[:-1]]
        total = int(sequence.length.sum())
        assert total <= window and total & (total - 1) == 0


def test_a_task_with_many_open_windows_keeps_to_the_rule():
    packer = window_packing.Packer(window=64, max_open=8)
    sizes = [33 + i % 7 for i in range(200)] + [64, 130, 1]
    for i, size in enumerate(sizes):
        packer.add(i, np.arange(size, dtype="<u4").tobytes())
        assert packer.n_open == packer.counts.sum() == sum(map(len, packer.open.values())) < 8
    packer.close()
    found: dict[int, dict[int, bytes]] = {}
    room: dict[int, int] = {}
    for doc, start, length, ids, total, sequence, offset in packer.done:
        assert total == sizes[doc] and offset == room.get(sequence, 0)
        found.setdefault(doc, {})[start] = ids
        room[sequence] = offset + length
    for i, size in enumerate(sizes):
        assert b"".join(found[i][k] for k in sorted(found[i])) == np.arange(size, dtype="<u4").tobytes()
    assert all(n == 64 or n & (n - 1) == 0 for n in room.values()) and sum(n < 64 for n in room.values()) < 7


def test_mix_is_the_same_for_other_partitions_and_repeated_ids(spark):
    # Made-up texts; every id names three different documents.
    rows = [(i % 50, "w " * (1 + i * 7 % 90) + str(i), "ab"[i % 2]) for i in range(150)] + [(None, "w " * 40, "a")] * 3
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixes = [source_mix.SourceMix(df.repartition(n, "text"), block_words=32) for n in (1, 5)]
    first, second = (sorted(map(str, m.documents.join(m.taken().drop("doc_id"), "number", "left")
                                .select("doc_id", "size", "source_size", "taken").collect())) for m in mixes)
    assert first == second


def test_words_and_whole_texts_have_the_same_ids():
    words = window_packing.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], window_packing.TOKENIZER_FILE))
    for text in ["It's DON'T! 'start' a--b 12,5 x_y", "Éa é́ ΑΣ. İx y\x1cz", "中文 words 🙂", "a\tb\n\nc  d", ""]:
        assert words.ids(text) == words.encoded(text)


def test_mix_reaches_its_targets(docs, rows, no_docs):
    mix = source_mix.SourceMix(docs, block_words=32)
    taken = {r.doc_id: r.taken for r in mix.taken().collect()}
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in rows}
    sources = {r.source: r for r in mix.sources.collect()}
    assert set(sources) == {r[3] for r in rows}
    assert abs(sum(s.target for s in sources.values()) - 1.5 * sum(sizes.values())) < 1
    for name, source in sources.items():
        own = [i for i, *_, in [(r[0],) for r in rows if r[3] == name]]
        assert source.target <= 2 * source.source_size + 1e-6
        assert abs(sum(taken.get(i, 0) for i in own) - source.target) <= 64
        assert all(taken.get(i, 0) <= 2 * sizes[i] for i in own)
    texts = source_mix.mixed_texts(docs, block_words=32)
    assert texts.columns == docs.columns
    mixed: dict[int, int] = {}
    for r in texts.collect():
        mixed[r.doc_id] = mixed.get(r.doc_id, 0) + len(r.text.split())
        assert r.n_chars == len(r.text)
    assert mixed == taken
    assert source_mix.mixed_texts(no_docs).count() == 0


def test_permutations(spark):
    for size in (1, 2, 7, 100):
        got = spark.range(size).select(source_mix.permuted(
            source_mix.F.col("id"), source_mix.F.lit(size), source_mix.F.lit(3)).alias("p")).collect()
        assert sorted(r.p for r in got) == list(range(size))


def test_shards_grow_into_the_new_one(spark, docs, no_docs):
    table = spark.range(20_000).selectExpr("id AS doc_id", "CAST(id AS STRING) AS text")
    for shards in (1, 16, 100):
        placed = jump_shards.assign_shards(table, shards).toPandas()
        moved = placed[placed["shard"] != placed.grown_shard]
        assert set(moved.grown_shard) == {shards}
        assert abs(len(moved) / len(placed) - 1 / (shards + 1)) < 0.25 / (shards + 1) + 0.005
        for _, own in placed.groupby("shard"):
            assert sorted(own.slot) == list(range(len(own)))
            assert abs(len(own) / len(placed) * shards - 1) < 0.4
    assert jump_shards.assign_shards(docs.union(docs), 4).count() == 2 * docs.count()
    assert jump_shards.assign_shards(no_docs, 4).count() == 0


def test_pipeline_stages_keep_the_columns(spark, docs, no_docs, scratch_dir):
    docs.selectExpr("doc_id", "CAST(doc_id % 2 AS INT) AS quality", "0 AS toxic").write.parquet(f"{scratch_dir}/labels.parquet")
    for table in (docs, no_docs):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, table, scratch_dir).columns == docs.columns, name
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() > 0
