import random

from remitflow.llm import decontamination, suffix_dedup
from remitflow.llm.documents import words_of


def text_of(rng, n):
    return " ".join(f"w{rng.randrange(4000)}" for _ in range(n))


def test_shared_passages_are_found_with_their_borders(spark):
    rng = random.Random(4)
    shared = [text_of(rng, n) for n in (50, 55, 70, 200, 49)]
    rows, expected = [], {}
    for i in range(60):
        before = rng.randrange(100)
        passage = shared[i % 5]
        rows.append((i, f"{text_of(rng, before)} {passage.upper()}, {text_of(rng, 40)}"))
        expected[i] = before, before + len(passage.split())
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.first_word, r.end_word) for r in suffix_dedup.repeated_passages(docs).collect()}
    assert found == {i: span for i, span in expected.items() if i % 5 != 4}


def test_passages_are_found_among_many_that_share_a_part(spark):
    rng = random.Random(5)
    common = text_of(rng, 45)
    before, after = ([text_of(rng, 3) for _ in range(n)] for n in (6, 5))
    # 60 documents share 45 words and many of them 48, but only pairs share all 51.
    rows = [(i, f"{text_of(rng, 30 + i)} {before[i % 6]} {common} {after[i % 5]} {text_of(rng, 40)}") for i in range(60)]
    rows += [(100 + i, f"{text_of(rng, 20)} {common} {text_of(rng, 40)}") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = {(i, 30 + i, 81 + i, (i + 30) % 60) for i in range(60)}
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    former = {name: spark.conf.get(name) for name in settings}
    assert {tuple(r) for r in passages(docs)} == expected
    try:
        for name, value in settings.items():  # so that equal suffixes lie in several partitions
            spark.conf.set(name, value)
        assert {tuple(r) for r in passages(docs)} == expected
    finally:
        for name, value in former.items():
            spark.conf.set(name, value)


def passages(docs):
    found = suffix_dedup.repeated_passages(docs)
    return found.select("doc_id", "first_word", "end_word", "other_id").collect()


def test_passages_of_odd_rows(odd_docs, no_docs):
    found = suffix_dedup.repeated_passages(odd_docs).collect()
    assert {(r.doc_id, r.other_id, r.first_word, r.end_word) for r in found} == {(1, 100, 0, 80), (100, 1, 0, 80)}
    assert suffix_dedup.repeated_passages(no_docs).count() == 0


def slow_alignment(item, passage):
    row, best = [0] * (len(passage) + 1), 0
    for a in item:
        new = [0]
        for j, b in enumerate(passage):
            new.append(max(0, row[j] + (2 if a == b else -1), row[j + 1] - 1, new[j] - 1))
        row, best = new, max(best, *new)
    return best / (2 * len(item))


def test_alignment_equals_cell_by_cell_version():
    import numpy as np
    rng = random.Random(6)
    for _ in range(200):
        a, b = ([rng.randrange(1, 5) for _ in range(rng.randrange(1, 15))] for _ in range(2))
        assert decontamination.align(np.array(a), np.array(b)) == slow_alignment(a, b)


def test_exact_and_edited_items_are_found_and_others_are_not(spark, odd_docs, no_docs):
    rng = random.Random(7)
    items = [(i, text_of(rng, 30)) for i in range(20)]
    rows = []
    for i, text in items:
        words = text.split()
        edited = words[:9] + ["new"] + words[10:18] + words[19:25] + ["other"] + words[26:]
        rows += [(i, f"{text_of(rng, 50)} {text}. {text_of(rng, 20)}"), (100 + i, text_of(rng, 9) + " " + " ".join(edited)),
                 (200 + i, text_of(rng, 40) + " " + " ".join(words[:8]))]
    benchmark = spark.createDataFrame(items + [(50, None), (None, "some text here"), (51, ""), (52, "two words")],
                                      "item_id long, text string")
    docs = spark.createDataFrame(rows + [(300, None), (301, "")], "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.leaked_items(docs, benchmark).collect()}
    assert found == {(i, i) for i in range(20)} | {(100 + i, i) for i in range(20)}
    small_blocks = docs.select("doc_id", decontamination.find_leaks(docs, benchmark, items_per_block=7).alias("x"))
    assert {(r.doc_id, x.item_id) for r in small_blocks.collect() for x in r.x} == found
    assert decontamination.leaked_items(odd_docs, benchmark).count() == 0
    assert decontamination.leaked_items(no_docs, benchmark).count() == 0
    assert decontamination.leaked_items(docs, benchmark.limit(0)).count() == 0


def test_items_are_found_where_edited_copies_are_all_there_is(spark):
    rng = random.Random(8)
    items = [(i, text_of(rng, 30)) for i in range(40)]
    edited = lambda text, k: " ".join("new" if i % 6 == k else w for i, w in enumerate(text.split()))
    rows = [(i, f"{text_of(rng, 50)} {edited(text, i % 6)} {text_of(rng, 20)}") for i, text in items]
    rows += [(100 + i, text) for i, text in items[:20]]  # an exact copy elsewhere hides no edited one
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.leaked_items(docs, benchmark).collect()}
    assert found == {(i, i) for i in range(40)} | {(100 + i, i) for i in range(20)}


def test_item_in_a_very_long_text_is_found_across_stretches(spark):
    rng = random.Random(9)
    item = text_of(rng, 40)
    filler = "lorem " * 174_760  # the item lies on the border of the first stretch
    docs = spark.createDataFrame([(1, filler + item + " " + filler)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, item)], "item_id long, text string")
    assert [r.score for r in decontamination.leaked_items(docs, benchmark).collect()] == [1.0]
    assert words_of(None) == []
