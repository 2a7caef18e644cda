import random

import pytest

WORDS = "of the and in a stone river ÉTÉ über, Ñandú *** ## | 42 x1 -- end. THE The été".split()


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Made-up texts: none, empty, blank, one very long, repeats, and random ones with odd spaces."""
    rng = random.Random(11)
    spaces = [" ", " ", " ", "  ", "\n", "\t", "\r\n", " ", "\n\n"]
    texts = [None, "", " \n ", "one", "a a a a a", "x y z\nx y z\n\nx y z", "the river " * 40_000]
    for _ in range(200):
        words = rng.choices(WORDS, k=rng.randint(0, 80))
        texts.append("".join(w + rng.choice(spaces) for w in words))
    return texts + texts[10:30]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """``odd_texts`` with extra columns whose names the operators use too."""
    rows = [(i, t, "x", None, i) for i, t in enumerate(odd_texts)]
    schema = "doc_id long, text string, spans string, fingerprint string, length long"
    return spark.createDataFrame(rows, schema).repartition(5)
