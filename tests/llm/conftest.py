import random

import pytest

WORDS = "the of river and stone light to runs under old bridge in market with small boats for evening".split()


def sentence(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(n))


@pytest.fixture(scope="session")
def rows():
    """Invented texts: nulls, empty, blank, repeated rows, near copies, a shared passage, odd white space, a long text."""
    base, shared = sentence(1, 120), sentence(2, 90)
    return [
        (1, base), (2, base.upper()), (3, base.replace("stone", "STONE", 1)), (4, base + " one more"),
        (5, None), (6, ""), (7, " \n\t "), (8, "short text"), (8, "short text"), (9, "Short  text"),
        (10, sentence(3, 60) + " " + shared), (11, shared + "\n" + sentence(4, 70)), (12, "é ü 日本 🙂 " + sentence(5, 40)),
        (13, "a" * 1500), (14, sentence(6, 12_000)), (15, "line one\nline one\n\nline two\r\nline one"),
        (16, " ".join(["again and again we said the same words here"] * 9)), (17, " x y  z "),
    ]


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The rows with extra columns whose names an operator may use itself."""
    extra = [(i, t, "kept", 7, "x") for i, t in rows]
    return spark.createDataFrame(extra, "doc_id bigint, text string, part string, n_words int, place string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("doc_id < 0")
