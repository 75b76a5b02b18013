import random
import re
from collections import Counter

from remitflow.llm import line_dedup, line_quality


def slow_dedup(rows, window):
    """Remove each window of lines that was seen before, document by document."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        lines = [x for x in text.split("\n") if x.strip(" \t\r")]
        normal = [x.strip(" ").lower() for x in lines]
        gone = set()
        for i in range(len(lines) - window + 1):
            run = tuple(normal[i:i + window])
            if run in seen:
                gone |= set(range(i, i + window))
            seen.add(run)
        out[doc_id] = "\n".join(x for i, x in enumerate(lines) if i not in gone) if gone else text
    return out


def test_repeated_runs_equal_slow_version(spark):
    rng = random.Random(1)
    rows = [(i, "\n".join(rng.choice(["a", "B", "b ", "c", "", "d", f"own {i} {k}"]) for k in range(rng.randrange(25))))
            for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for window in 1, 3:
        found = line_dedup.remove_repeated_lines(docs, window).collect()
        assert {r.doc_id: r.text for r in found} == slow_dedup(rows, window)


def test_one_or_two_repeated_lines_go_if_they_are_long(spark):
    words = lambda name, n: " ".join(f"{name}{k}" for k in range(n))
    long, half, rest = words("long", 12), words("half", 6), words("rest", 5)
    texts = [f"{long}\n{half}\n{rest}\nshort", f"own a\n{long.upper()}\nown b", long, f"own c\n{half}\n\n{rest}\nown d",
             f"own e\n{half}\nown f", f"{long}\n{half}\nown g", "short"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert found == {0: texts[0], 1: "own a\nown b", 2: "", 3: "own c\nown d", 4: texts[4], 5: "own g", 6: "short"}


def test_line_dedup_keeps_rows_and_columns(odd_docs, no_docs):
    found = line_dedup.remove_repeated_lines(odd_docs)
    assert found.columns == odd_docs.columns and found.count() == odd_docs.count()
    texts = {r.doc_id: r.text for r in found.collect()}
    assert texts[101] is None and texts[102] == "" and texts[103] == " \n\t "
    assert line_dedup.remove_repeated_lines(no_docs).count() == 0


def slow_measures(text):
    words = [w for w in re.split("[\x20\x09-\x0D]+", text or "") if w]
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_text_measures_equal_slow_version(spark, odd_docs):
    rng = random.Random(2)
    texts = ["".join(rng.choice(["a ", "b ", "é", "#", "\n", "\t", "c c ", " ", "<x> "])
                     for _ in range(rng.randrange(90))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    for table in docs, odd_docs.filter("doc_id is not null"):
        text = {r.doc_id: r.text for r in table.collect()}
        for r in line_quality.judge_quality(table).collect():
            expected = slow_measures(text[r.doc_id])
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
            assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)


def test_documents_of_common_lines_are_rejected(spark, no_docs):
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(60))
    menu = " ".join(f"menu{k}" for k in range(60))
    rows = [(i, f"{menu}\n{own(i)}", "a") for i in range(12)] + [(50, f"{menu}\nshort", "a"), (51, f"{menu}\nshort", "b")]
    rows += [(60 + i, own(99), "a") for i in range(20)]  # copies of one text are no boilerplate
    found = line_quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert [r.doc_id for r in found.filter("not kept").collect()] == [50]
    assert line_quality.judge_quality(no_docs).count() == 0


def test_boilerplate_is_the_same_in_larger_tables(spark):
    """Removed characters against a count of all lines, at two sizes with the same shares."""
    for size in 200, 2000:
        rng, rows = random.Random(3), []
        for i in range(size):
            shared = [f"notice of {share}" for share in (2, 8, 50) if rng.random() < share / 100]
            rows.append((i, "\n".join([*shared, f"own line {i}"]), "a" if i % 4 else None))
        docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
        texts = {source: [t.split("\n") for _, t, s in rows if s == source] for source in ("a", None)}
        often = {s: {line for line, n in Counter(x for t in held for x in t).items() if n >= 10 and n > 0.05 * len(held)}
                 for s, held in texts.items()}
        expected = {i: sum(len(line) for line in t.split("\n") if line in often[s]) for i, t, s in rows}
        assert {r.doc_id: r.removed_chars for r in line_quality.judge_quality(docs).collect()} == expected
        assert "notice of 2" not in often["a"] and "notice of 50" in often["a"]
