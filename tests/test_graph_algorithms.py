"""Graph algorithms against plain-Python versions on the stored transfers."""

import random
import time
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from remitflow.operators import graph_algorithms as ga


def _edges(spark, folder):
    rows = spark.read.parquet(f"{folder}/landed_transfers.parquet").select("nameOrig", "nameDest").collect()
    return [(r.nameOrig, r.nameDest) for r in rows if r.nameOrig is not None and r.nameDest is not None]


def _components(edges, vertices=()):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for v in vertices:
        find(v)
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in list(parent):
        groups[find(v)].append(v)
    return {v: min(g, key=lambda s: s.encode()) for g in groups.values() for v in g}


def test_connected_components(spark, sf001):
    edges = _edges(spark, sf001)
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.vertex: r.component for r in ga.connected_components(df).collect()}
    expected = _components(edges)
    expected = {v: c for v, c in expected.items() if any(v in e for e in edges if e[0] != e[1])}
    assert got == expected


def test_entity_components_link_shared_owners(spark):
    df = spark.createDataFrame([("a", "b"), ("c", "d"), ("e", "e")], "src string, dst string")
    got = {r.vertex: r.component for r in ga.connected_components(
        df, vertices=spark.createDataFrame([("e",), ("f",)], "v string")).collect()}
    assert got == {"a": "a", "b": "a", "c": "c", "d": "c", "e": "e", "f": "f"}


def test_dense_ids_are_dense_and_unique(spark, sf001):
    df = spark.read.parquet(f"{sf001}/landed_transfers.parquet").repartition(7)
    ids = ga.dense_ids(df, "nameOrig").collect()
    values = {r.nameOrig for r in df.select("nameOrig").collect() if r.nameOrig is not None}
    assert {r.value for r in ids} == values
    assert sorted(r.idx for r in ids) == list(range(len(values)))


def test_reach_with_cycles_and_tails(spark):
    # A small made-up graph: a 3-cycle with a tail in and out, a closed
    # 2-cycle, a self-loop and a chain.
    edges = [("x", "a"), ("a", "b"), ("b", "c"), ("c", "a"), ("c", "y"), ("y", "z"),
             ("p", "q"), ("q", "p"), ("s", "s"), ("m", "n"), ("n", "o")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.vertex: r.reached for r in ga.reach_counts(df).collect()}
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
    expected = {}
    for src in {a for a, _ in edges}:
        seen, stack = set(), list(adj[src])
        while stack:
            v = stack.pop()
            if v not in seen:
                seen.add(v)
                stack.extend(adj[v])
        seen.discard(src)
        expected[src] = len(seen)
    assert got == expected


def test_reach_when_the_largest_cycle_has_no_exit(spark):
    df = spark.createDataFrame([("a", "b"), ("b", "a"), ("c", "a")], "src string, dst string")
    assert {r.vertex: r.reached for r in ga.reach_counts(df).collect()} == {"a": 1, "b": 1, "c": 2}


def test_long_chain_is_one_component_with_all_hops(spark):
    names = [f"v{i * 37 % 90:03d}" for i in range(24)]
    chain = spark.createDataFrame(list(zip(names, names[1:])), "src string, dst string")
    assert {r.component for r in ga.connected_components(chain).collect()} == {"v000"}
    hops = {r.vertex: r.hops for r in ga.hop_distances(chain.limit(6), names[0]).collect()}
    assert hops == {v: i for i, v in enumerate(names[:7])}


def test_communities_follow_dense_groups(spark):
    groups = [[f"{g}{i}" for i in range(6)] for g in "ab"]
    inside = [(x, y) for group in groups for x in group for y in group if x < y]
    edges = spark.createDataFrame([*inside, ("a0", "b0")], "src string, dst string")
    found = {r.vertex: r.community for r in ga.label_propagation(edges).collect()}
    assert [len({found[v] for v in group}) for group in groups] == [1, 1]
    assert found["a1"] != found["b1"]


def test_no_vertex_wants_another_community(spark):
    rng = random.Random(4)
    pairs = {(f"v{rng.randrange(60):02d}", f"v{rng.randrange(60):02d}") for _ in range(110)}
    pairs |= {("x0", "x1")} | {(f"left{i}", f"right{k}") for i in range(3) for k in range(3)}  # sides that could swap
    near = {}
    for a, b in pairs:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {r.vertex: r.community for r in ga.label_propagation(
        spark.createDataFrame(sorted(pairs), "src string, dst string")).collect()}
    assert found.keys() == near.keys()
    for vertex, neighbours in near.items():
        votes = {}
        for other in neighbours:
            votes[found[other]] = votes.get(found[other], 0) + 10 ** 9 // len(near[other])
        assert votes.get(found[vertex], 0) == max(votes.values())


def close_enough(found, exact):
    assert found.keys() == exact.keys()
    assert all(abs(found[v] - n) <= max(2, 0.1 * n) and found[v] >= 0 for v, n in exact.items())


@pytest.mark.parametrize("back", [0, 40])
def test_estimated_reach_of_large_sets(spark, back):
    rng, n = random.Random(back), 12_000
    edges = {(a, min(n, a * 2 + rng.randrange(300))) for a in range(n) for _ in range(2)}  # mostly forward, so many sets differ
    edges |= {(rng.randrange(n), rng.randrange(n)) for _ in range(back)}
    after = defaultdict(set)
    for a, b in edges:
        after[a].add(b)
    exact = {}
    for start in list(after):
        seen, stack = set(), list(after[start])
        while stack:
            v = stack.pop()
            if v not in seen:
                seen.add(v)
                stack += after.get(v, ())
        exact[start] = len(seen - {start})
    df = spark.createDataFrame([*edges, *list(edges)[:50], (None, 1)], "src long, dst long")
    close_enough({r.vertex: r.reached for r in ga.estimated_reach(df).collect()}, exact)


def test_sketch_state_depends_on_the_set_alone(spark):
    for size in (5, 300, 20_000):
        parts = spark.range(size).selectExpr("id", "id % 7 AS a", "hash(id) % 5 AS b")
        states = [parts.groupBy(c).agg(F.hll_sketch_agg("id", ga.SKETCH_BITS).alias("s"))
                  .agg(F.hll_union_agg("s").alias("s")).select(ga._sketch_state("s")).first()[0] for c in ("a", "b")]
        more = spark.range(size + 3).agg(F.hll_sketch_agg("id", ga.SKETCH_BITS).alias("s"))
        assert states[0] == states[1]
        assert size > 1000 or more.select(ga._sketch_state("s")).first()[0] != states[0]


def test_size_estimates_stay_small_in_long_loops(spark):
    # Joins multiply the estimates of their sides, so the state of a loop must not inherit them.
    rng = random.Random(1)
    edges = spark.createDataFrame([(f"v{rng.randrange(40)}", f"v{rng.randrange(40)}") for _ in range(60)], "src string, dst string")
    for result in (ga.label_propagation(edges), ga.pagerank(edges), ga.connected_components(edges)):
        assert result._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 30


def test_every_cycle_is_collapsed(spark):
    # Three separate rings with a way in each, two of them joined in one direction.
    rings = [[f"{g}{i}" for i in range(5)] for g in "abc"]
    edges = [pair for ring in rings for pair in [*zip(ring, ring[1:] + ring[:1]), (f"in-{ring[0]}", ring[0])]]
    df = spark.createDataFrame([*edges, ("a1", "b2")], "src string, dst string")
    graph = ga.collapse_cycles(df)
    assert sorted(r["size"] for r in graph.sizes.collect()) == [1, 1, 1, 5, 5, 5]
    assert graph.links.count() == 4
    exact = {v: {"a": 9, "b": 4, "c": 4}[v[0]] for ring in rings for v in ring} | {"in-a0": 10, "in-b0": 5, "in-c0": 5}
    assert {r.vertex: r.reached for r in ga.reach_counts(df).collect()} == exact
    close_enough({r.vertex: r.reached for r in ga.estimated_reach(df).collect()}, exact)


def test_loops_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffles = lambda: {name for name in disk.getAllBlocks().mkString(" ").split() if name.startswith("shuffle_")}
    before, end = shuffles(), time.monotonic() + 10
    counts = ga.checkpointed(spark.range(1000).groupBy(F.col("id") % 7).count())
    while shuffles() - before and time.monotonic() < end:
        time.sleep(0.1)
    assert not shuffles() - before and counts.count() == 7
