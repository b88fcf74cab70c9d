"""Small document tables that the corpus tests share."""

from __future__ import annotations

import random

import pytest

#: Made-up prose; the words mean nothing.
SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "vas", "el", "dor", "shi", "na", "qu", "é", "ß"]


def made_up_text(rng: random.Random, words: int) -> str:
    made = ["".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4))) for _ in range(words)]
    return " ".join(w.capitalize() + "." if rng.random() < 0.1 else w for w in made)


def edited(rng: random.Random, text: str, changes: int) -> str:
    words = text.split(" ")
    for at in rng.sample(range(len(words)), changes):
        words[at] = "edit"
    return " ".join(words)


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Odd texts, copies, near copies, shared lines and a very long text."""
    rng = random.Random(5)
    long = made_up_text(rng, 300)
    line = "This made-up notice line stands in many of the documents."
    odd = [None, None, "", "", " ", "\n", "\n\n", "a", "A b", "one two three", " x ", "tab\tand\x0bfeed\x0c\r\n", "😀 中文 <s> </s>"]
    same = [long, long, long.upper(), edited(rng, long, 1), edited(rng, long, 2), edited(rng, long, 40)]
    lined = [f"{made_up_text(rng, 12)}\n  {line.upper() if i % 2 else line}\t\n{made_up_text(rng, 5)}\n{line}" for i in range(7)]
    repeated = ["spam ham eggs now then " * 30, "x " * 2000, "y" * 3000, made_up_text(rng, 20_000)]
    return odd + same + lined + repeated + [made_up_text(rng, rng.randint(1, 200)) for _ in range(40)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with ids, groups, and columns whose names the operators use themselves."""
    schema = "doc_id long, text string, lang string, source string, simhash string, n_words int, keys string, fp int, component int, kept string"
    rows = [(i * 3, t, ["en", None, "de"][i % 3], "s" if i % 2 else None, "x", 1, "y", 2, 3, "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, schema).repartition(5)


@pytest.fixture(scope="session")
def real_docs(spark):
    """Rows of the test data with NULLs and repeated texts."""
    from tests.conftest import data_dir

    return spark.read.parquet(data_dir("odd") + "/documents.parquet")
