"""Small document tables with odd rows."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, size long, id long"
# Made-up words for the tests.
SYLLABLES = "ka lo mi tu ren sa vo pel dri no".split()


def made_up_text(draw: random.Random, length: int) -> str:
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 3))) for _ in range(length))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Random texts, exact and near copies of them, and odd ones."""
    draw = random.Random(4)
    found: dict[int, str | None] = {i: made_up_text(draw, draw.choice([3, 20, 60, 200])) for i in range(40)}
    for i in range(40, 80):
        copied = found[draw.randrange(40)].split()
        for _ in range(draw.choice([0, 1, 2, 5])):
            copied[draw.randrange(len(copied))] = "changed"
        found[i] = " ".join(copied)
    odd = [None, "", " \n\t ", "one", "one", "É é ß 日本 😀", made_up_text(draw, 30_000), "x" * 50_000]
    return found | dict(enumerate(odd, 80))


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as a table; its further columns bear names that the operations use inside."""
    rows = [(i, t, None if i % 7 == 0 else "aa", None if i % 9 == 0 else f"s{i % 5}", i, None) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
