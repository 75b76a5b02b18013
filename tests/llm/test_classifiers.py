import functools
import math
import os
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from remitflow.llm import language_id, toxicity, url_filter
from remitflow.llm.documents import tokenizer_file


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_file("byte_bpe_multi_50k.tiktoken")


def test_word_probability_sums_all_segmentations():
    pieces = [b" ", b"a", b"b", b"ab", b" a", b"ba", b" ab"]
    p = np.array([0.1, 0.2, 0.15, 0.3, 0.05, 0.12, 0.08])
    model = language_id.PieceModel(["x"], language_id.Lattice(pieces), p[:, None])

    def slow(word):
        @functools.cache
        def rest(i):
            return 1.0 if i == len(word) else sum(
                q * rest(i + len(x)) for x, q in zip(pieces, p, strict=True) if word.startswith(x, i))
        return rest(0)

    for word in b"a", b"ab", b"abba", b"babab":
        assert np.exp(model.log_probability([word])[0, 0]) == pytest.approx(slow(b" " + word))
    counts = model.lattice.expected_counts([b" ab"], np.array([3.0]), p)
    assert counts @ [len(x) for x in pieces] == pytest.approx(9)  # three copies of three bytes


def test_long_runs_of_letters_are_scored_whole():
    rng = random.Random(6)
    pieces = [b" ", b"a", b"b", b"ab", b" a", b"bab", b"a" * 20]
    p = np.array([1, 2, 1.5, 3, 0.5, 1.2, 0.8]) * 1e-7
    lattice = language_id.Lattice(pieces)
    words = [b" " + bytes(rng.choice(b"aab") for _ in range(n)) for n in (15, 16, 31, 2000)] + [b" " + b"a" * 900]

    def slow(word):
        """Exact probabilities of all beginnings, as fractions."""
        ahead = [Fraction(1)]
        for i in range(1, len(word) + 1):
            ahead.append(sum((ahead[i - len(x)] * Fraction(q) for x, q in zip(pieces, p, strict=True)
                              if word.endswith(x, 0, i)), Fraction(0)))
        return ahead

    def log(x):
        return math.log(x.numerator) - math.log(x.denominator)

    found = lattice.log_probability(words, p[:, None])[:, 0]
    assert found == pytest.approx([log(slow(word)[-1]) for word in words])
    counts = lattice.expected_counts(words, np.ones(len(words)), p)
    assert counts @ [len(x) for x in pieces] == pytest.approx(sum(map(len, words)))
    # How often one piece is used is the slope of the log probability in its own log probability.
    step = np.where(np.arange(len(pieces)) == 3, 1e-4, 0)
    above, below = (lattice.log_probability(words, (p * np.exp(x))[:, None]).sum() for x in (step, -step))
    assert counts[3] == pytest.approx((above - below) / 2e-4, rel=1e-4)


def test_languages_of_odd_rows(odd_docs, no_docs, vocabulary):
    found = {r.doc_id: r for r in language_id.identify(odd_docs, vocabulary).collect()}
    assert all(found[i].lang_pred == ("de" if i % 3 == 0 else "en") and found[i].score > 0.9 for i in range(40))
    assert {found[i].lang_pred for i in (101, 102, 103, 104)} == {"und"}
    assert language_id.letter_runs("½ 12 Ⅷ m²".encode()) == [" m²"]  # numbers are no letters
    assert language_id.identify(no_docs, vocabulary).count() == 0
    unlabelled = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in language_id.identify(unlabelled, vocabulary).collect()} == {"und"}


def test_accuracy_on_held_out_documents(spark, vocabulary):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")
    found = language_id.identify(docs, vocabulary).join(docs.select("doc_id", "lang"), "doc_id").filter("held_out")
    assert found.filter("lang = lang_pred").count() >= 0.98 * found.count()


def test_context_scales_insults():
    classes = toxicity.word_classes({})
    score = lambda clause: toxicity.clause_score(clause.encode().split(), classes)
    plain = score("what an idiot")
    assert plain == 1
    assert score("you idiot") > plain > score("he said what an idiot") > 0
    assert score("she is not an idiot") < score("she is an idiot")
    assert score("not one of us thinks about any idiot") == plain  # the negation is too far away
    assert score("a quiet morning") == 0


def test_toxic_documents_are_learned(spark, odd_docs, no_docs):
    # Invented insults stand for those that a word list lacks.
    rng = random.Random(5)
    words = [f"word{i}" for i in range(500)]
    rows = [(i, " ".join(["grumblat" if i % 4 == 0 and k % 20 == 7 else rng.choice(words) for k in range(60)]))
            for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(5, None), (900, 1), (None, 1)],
                                   "doc_id long, toxic int")
    found = toxicity.score_toxicity(docs, labels).collect()
    assert len(found) == 402 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    assert {r.doc_id for r in found if r.predicted} == set(range(0, 400, 4))
    assert toxicity.score_toxicity(odd_docs, labels.limit(0)).filter("predicted = 1").count() == 0
    assert toxicity.score_toxicity(no_docs, labels).count() == 0


def test_longest_host_rule_wins_and_patterns_decide_the_rest(spark):
    urls = {
        "http://A.net/x": ("a.net", "/x", "net/", "block"),
        "https://www.example.net/en/1?q#f": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "https://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "https://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://x.org/fr/a": ("x.org", "/fr/a", "org/fr/", "allow"),
        "http://x.org/en/a": ("x.org", "/en/a", None, "allow"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://casino.example.org/": ("casino.example.org", "/", None, "block"),
        "http://x.org/casino": ("x.org", "/casino", None, "allow"),
        "http://x.org/a.zip?b": ("x.org", "/a.zip", None, "block"),
        "no address": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http://x.org?u=http://b.net/": ("x.org", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("clash"))
    found = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(pages).collect()}
    assert found == dict(enumerate(urls.values()))
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_pattern_index_misses_no_match(spark):
    pages = spark.createDataFrame([(1, "http://a.b/wp-login.php"), (2, "http://a.b/login")], "page_id long, url string")
    index = url_filter.index_rules(pages, url_filter.PATTERN_RULES)
    rng = random.Random(1)
    parts = ["http://", "casino", "-", ".", "/", "wp-login.php", "?", "print=1", "&", "zip", "search", "q=", "feed", "x"]
    for _ in range(5000):
        url = "http://" + "".join(rng.choice(parts) for _ in range(8))
        plain = any(p.search(url) for rules in index.values() for p in rules)
        assert url_filter.blocked_by_pattern(url, index) == plain
