import random

import pytest
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, lang string, source string, score string, row int"


def sentence(rng: random.Random, n: int, words: str) -> str:
    return " ".join(rng.choice(words.split()) for _ in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with NULLs, repeated rows, empty and very long texts, and
    columns named like those of the operators."""
    rng = random.Random(3)
    english = "the of and river stone walks under bright morning water light house"
    german = "der die und fluss stein geht unter hellem morgen wasser licht haus"
    rows = [(i, sentence(rng, 80, german if i % 3 == 0 else english), "de" if i % 3 == 0 else "en", "a", "x", i)
            for i in range(40)]
    rows += [(100, rows[1][1], "en", "b", None, 1), (100, rows[1][1], "en", "b", None, 1)]
    rows += [(None, "without an id", None, None, None, None), (None, None, None, None, None, None)]
    rows += [(101, None, "en", "a", None, 0), (102, "", "en", None, None, 0), (103, " \n\t ", "de", "a", None, 0)]
    rows += [(104, "12 34 !? 56", None, "a", None, 0), (105, "word " * 30_000, "en", "a", None, 0)]
    rows += [(106, "\n".join([sentence(rng, 9, english)] * 3), "en", "a", None, 0)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.filter(F.lit(False))
