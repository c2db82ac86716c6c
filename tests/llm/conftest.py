import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score double, component_id string"


def made_up_documents() -> list[tuple]:
    """Invented rows: plain text, copies, near copies, shared lines, nulls, blanks, one long text."""
    draws = random.Random(5)
    words = ["".join(draws.choice("abcdefgh") for _ in range(draws.randint(2, 7))) for _ in range(400)]

    def prose(n: int) -> list[str]:
        return [draws.choice(words) for _ in range(n)]

    texts: list[str | None] = [" ".join(prose(draws.randint(1, 120))) for _ in range(40)]
    base = prose(150)
    for k in range(12):
        near = list(base)
        near[10 * k] = "changed"
        texts.append(" ".join(near))
    texts += [texts[0], texts[0] + "  ", texts[1].upper(), None, None, "", " \n\t ", "one", "two words", "É é É",
              "A shared first line\n" + texts[2], "  a SHARED first line \n" + texts[3], "A shared first line\nA shared first line",
              "x" * 5000, " ".join(prose(30_000)), "\n".join([texts[4]] * 3)]
    return [(i, t, None if i % 7 == 0 else "ab"[i % 2], None if i % 5 == 0 else f"s{i % 3}", len(t or ""), 0.5, "c")
            for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    return made_up_documents()


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The made-up documents, with extra columns named like the operators' own."""
    return spark.createDataFrame(rows, COLUMNS).repartition(3).persist()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
