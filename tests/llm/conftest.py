"""Small document tables with odd rows."""

from __future__ import annotations

import os
import random

import pytest

SYLLABLES = "ba ce di fo gu ha ki lo mu ne pa ri so tu va we xi yo za".split()


def sentence(seed: int, words: int = 80) -> str:
    """Invented words, the same for the same seed."""
    r = random.Random(seed)
    return " ".join("".join(r.choices(SYLLABLES, k=r.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Null and empty texts, a null id, repeated rows, a very long text, long blanks and ties."""
    rows = [(i, sentence(i)) for i in range(1, 31)]
    rows += [(40, None), (41, ""), (42, " \n\t "), (None, sentence(99)), (43, sentence(5)), (43, sentence(5)),
             (44, sentence(7, 30_000)), (45, "x" * 5000), (46, "one two"), (47, "Ünï cödé 日本語 " * 20), (48, "\n" * 3000 + "end")]
    return rows


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The odd rows, with extra columns whose names operators use themselves."""
    rows = [(i, t, "en", None, 1, "a", 2.5) for i, t in odd_rows]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n int, shard string, score double")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")


@pytest.fixture(scope="session")
def labels(spark):
    return spark.createDataFrame([(i, int(i % 5 > 0), int(i % 7 == 0)) for i in range(1, 31)] + [(None, 1, 1), (40, 1, None)],
                                 "doc_id long, quality int, toxic int")
