"""Token alignment against a version that compares the ends of all tokens."""

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from relaydesk.llm import token_alignment

ODD = ["a▁b", "中文 词 🙂🙂 x", "\x00\n\n \t  x  ", "<|endoftext|> </s><s> hi", " lead", "tail ", "  ", "é́ 'sq don't we'll",
       "x" * 3000, "the same the same the same"]


@pytest.fixture(scope="module")
def plain():
    """Both tokenizers as their own libraries load them, and each token's bytes."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_FILE))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECE_FILE))
    odd = [b for b in range(256) if not (33 <= b < 127 or 161 <= b < 173 or 174 <= b)]
    letters = {chr(256 + i): b for i, b in enumerate(odd)} | {chr(b): b for b in range(256) if b not in odd}

    def tokens(text: str):
        a = first.encode(" " + text, add_special_tokens=False).ids
        b = second.encode(text)
        bytes_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        pieces = [second.id_to_piece(i) for i in b]
        bytes_b = [bytes([int(p[3:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        whole = (" " + text).encode()
        if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            return [], [], [], []
        return a, b, np.cumsum([*map(len, bytes_a)]).tolist(), np.cumsum([*map(len, bytes_b)]).tolist()

    return tokens


def expected(texts: list, tokens) -> list[tuple]:
    rows, links = [], []
    for text in texts:
        a, b, ends_a, ends_b = tokens(text or "")
        place_a, place_b = ({e: i + 1 for i, e in enumerate(ends)} for ends in (ends_a, ends_b))
        groups, own, i, j = [], [], 0, 0
        for end in sorted(place_a.keys() & place_b.keys()):
            groups.append(",".join(map(str, a[i:place_a[end]])) + "|" + ",".join(map(str, b[j:place_b[end]])))
            i, j = place_a[end], place_b[end]
            own.append((a[i - 1], b[j - 1]))
        rows.append((len(a), len(b), ";".join(groups)))
        links.append(own)
    counts = Counter(pair for own in links for pair in own)
    most: dict[int, int] = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    return [(a, b, len(own), len(own), sum(counts[p] == most[p[1]] for p in own), sum(counts[p] for p in own),
             sha256(groups.encode()).hexdigest() if groups else "") for (a, b, groups), own in zip(rows, links)]


def test_alignment_equals_a_plain_version(spark, scratch_dir, rows, plain, monkeypatch):
    monkeypatch.setattr(token_alignment, "CHUNK", 5000)
    texts = [None, "", *ODD, *[r[1] for r in rows], *ODD]
    table = spark.createDataFrame([(None if i == 5 else i // 2, t, "extra") for i, t in enumerate(texts)],
                                  "doc_id long, text string, links string")
    table.coalesce(1).write.parquet(f"{scratch_dir}/documents.parquet")
    found = [tuple(r) for r in token_alignment.document_alignment(spark, scratch_dir).collect()]
    assert Counter(found) == Counter((None if i == 5 else i // 2, *e) for i, e in enumerate(expected(texts, plain)))


def test_few_remembered_windows_change_nothing(rows, monkeypatch):
    aligner, texts = token_alignment.Aligner(os.environ["TOKENIZER_DIR"]), [r[1] for r in rows[:30]]
    whole = aligner.align(texts)
    monkeypatch.setattr(token_alignment, "MAX_WINDOWS", 3)
    assert [aligner.align([t])[0] for t in texts] == whole


def test_no_documents(spark, no_docs, scratch_dir):
    no_docs.write.parquet(f"{scratch_dir}/documents.parquet")
    assert token_alignment.document_alignment(spark, scratch_dir).count() == 0
