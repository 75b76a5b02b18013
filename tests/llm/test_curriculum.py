import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from remitflow.llm import curriculum, queries

SCHEDULES = "source string, schedule array<struct<time: double, weight: double>>"


def slow_targets(sizes, weights, total, repeats):
    """Hands out the total in rounds until no source is above its limit."""
    fixed = {}
    while True:
        free = [s for s in sizes if s not in fixed]
        unit = (total - sum(fixed.values())) / (sum(weights[s] for s in free) or 1)
        above = [s for s in free if unit * weights[s] > repeats * sizes[s]]
        if not above:
            return fixed | {s: unit * weights[s] for s in free}
        fixed |= {s: repeats * sizes[s] for s in above}


def slow_time(schedule, area):
    """Walks along the schedule in small steps."""
    steps, done = 20_000, 0.0
    for i in range(steps):
        t = (i + 0.5) / steps
        (t0, w0), (t1, w1) = next((a, b) for a, b in zip(schedule, schedule[1:]) if t <= b[0])
        done += (w0 + (w1 - w0) * (t - t0) / (t1 - t0)) / steps
        if done >= area:
            return t
    return 1.0


def made_up_docs(rng):
    names = ["a"] * 5 + ["b", "c", None, "tiny"]
    rows = [(i, " ".join("w" * rng.randrange(1, 60)), rng.choice(names)) for i in range(300)]
    return rows + [(300, None, "a"), (301, "", "b"), (302, " \n", None), (303, "no schedule", "z"), (None, "no id", "a")]


@pytest.mark.parametrize("bucket", [7, 100_000])
def test_sources_follow_their_schedules(spark, monkeypatch, bucket):
    monkeypatch.setattr(curriculum, "DOCUMENTS_PER_BUCKET", bucket)
    rows = made_up_docs(random.Random(4))
    schedules = {"a": [(0.0, 4.0), (1.0, 0.0)], "b": [(0.0, 0.0), (0.5, 0.0), (1.0, 8.0)], "c": [(0.0, 9.0), (1.0, 9.0)],
                 None: [(0.0, 1.0), (0.25, 3.0), (1.0, 0.5)], "tiny": [(0.0, 50.0), (1.0, 50.0)], "empty": [(0.0, 1.0), (1.0, 1.0)]}
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clash"))
    placed = curriculum.place_documents(docs, spark.createDataFrame(list(schedules.items()), SCHEDULES)).collect()
    assert len(placed) == len(rows)

    sizes, taken = defaultdict(int), defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    area = {s: sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(line, line[1:])) for s, line in schedules.items()}
    targets = slow_targets(sizes, defaultdict(float, area), 1.5 * sum(sizes.values()), 2)
    starts = defaultdict(list)
    for r in placed:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        assert r.taken == sum(c.words for c in r.copies) and r.taken <= 2 * r["size"]
        assert r.position == (r.copies[0].position if r.copies else None)
        taken[r.source] += r.taken
        starts[r.source] += [(c.position, c.words) for c in r.copies]
    positions = [r.position for r in placed if r.position is not None]
    assert positions == sorted(positions) and all(r.position is None for r in placed[len(positions):])
    for source, copies in starts.items():
        assert taken[source] == math.floor(targets[source] + 0.5)  # half a word counts as one
        before = 0
        for position, words in sorted(copies)[::9]:
            before = sum(w for p, w in copies if p < position)
            expected = slow_time(schedules[source], before / targets[source] * area[source])
            if before:
                assert position == pytest.approx(expected, abs=2e-3)


def test_documents_come_in_training_order(spark, odd_docs, no_docs):
    schedules = spark.createDataFrame([("a", [(0.0, 1.0), (1.0, 1.0)]), (None, [(0.0, 0.0), (1.0, 2.0)])], SCHEDULES)
    placed = curriculum.place_documents(odd_docs, schedules)
    mixed = curriculum.training_documents(odd_docs, placed)
    assert mixed.columns == [*odd_docs.columns, "position", "copy_words"]
    found = mixed.collect()
    assert [r.position for r in found] == sorted(r.position for r in found)
    assert {r.source for r in found} == {"a", None}
    assert curriculum.place_documents(no_docs, schedules).count() == 0


def test_all_sources_are_mixed_by_weight(spark, sf001):
    found = queries.mixed_sources(spark, sf001)
    rows = found.collect()
    texts = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "source").collect()
    sizes = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in texts}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    totals = defaultdict(int)
    for r in texts:
        totals[r.source] += sizes[r.doc_id]
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(totals, key=lambda s: (s is None, s)))}
    targets = slow_targets(totals, weights, 1.5 * sum(totals.values()), 2)
    assert all(r.target == pytest.approx(targets[r.source]) for r in rows)
    assert sorted(map(str, rows)) == sorted(map(str, queries.mixed_sources(spark, sf001).collect()))
