"""Iterative graph algorithms on edge DataFrames.

Each algorithm is a loop of joins and aggregations over DataFrames. The
driver only holds loop counters and a few scalars (changed-row counts,
total rank moved); the state of every iteration is written to the
shared checkpoint folder so lineage stays short and a lost executor only
recomputes one iteration.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remitflow.session import checkpoint_dir, scratch_dir
from remitflow.sinks import files


REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each query run within as soon as it ends.

    Otherwise they stay until the driver collects garbage, and a driver with much
    memory may keep those of all rounds of a loop.
    """
    before = spark.conf.get(REMOVE_SHUFFLES)
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    with _brief_shuffles(df.sparkSession):
        return df.select("*").checkpoint(eager=True)  # the setting holds for DataFrames made under it


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise an input used several times by a graph job (reliable checkpoint)."""
    return _checkpoint(df)


class _Rounds:
    """The state of a loop, written to a table of its own in the shared checkpoint folder each round.

    A checkpoint would keep Spark's size estimate of the plan behind it. Joins multiply
    estimates, so their digits double each round until the driver runs out of memory.
    A table that is read back has the size of its files. Each round removes the table
    of the round before, so ``keep`` takes a DataFrame that replaces the last one.
    """

    def __init__(self, spark: SparkSession):
        self.spark, self.last = spark, None

    def keep(self, df: DataFrame) -> DataFrame:
        path = scratch_dir(self.spark, "round")
        with _brief_shuffles(self.spark):
            df.select("*").write.parquet(path)
        if self.last is not None:
            files.remove(self.spark, self.last)
        self.last = path
        # Broadcast every round, even small states would add up on the driver.
        return self.spark.read.schema(df.schema).parquet(path).hint("merge")


def undirected_edges(edges: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` in both directions, self-loops and NULLs removed."""
    e = edges.select("src", "dst").filter(
        F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """``(vertex, component)``: each vertex labelled by the least vertex of its
    undirected component (binary string order).

    Min-label propagation with pointer jumping: every round a vertex takes
    the least label among itself and its neighbours, then the label of its
    label. Labels only decrease and always name a vertex of the same
    component, so the fixed point is the component minimum; the jump step
    makes long chains converge in logarithmically many rounds.
    """
    und = _checkpoint(undirected_edges(edges))
    verts = und.select(F.col("src").alias("vertex"))
    if vertices is not None:
        verts = verts.unionByName(vertices.select(F.col(vertices.columns[0]).alias("vertex")))
    verts = verts.filter(F.col("vertex").isNotNull()).distinct()
    loop = _Rounds(edges.sparkSession)
    labels = loop.keep(verts.select("vertex", F.col("vertex").alias("label")))
    while True:
        offered = (und.join(labels, und["src"] == labels["vertex"])
                   .groupBy(F.col("dst").alias("vertex")).agg(F.min("label").alias("_offer")))
        step = (labels.join(offered, "vertex", "left")
                .select("vertex", F.col("label").alias("_old"),
                        F.least("label", F.coalesce("_offer", "label")).alias("label")))
        parent = step.select(F.col("vertex").alias("_p"), F.col("label").alias("_pl"))
        jumped = loop.keep(
            step.join(parent, step["label"] == parent["_p"], "left")
            .select("vertex", "_old", F.least("label", F.coalesce("_pl", "label")).alias("label")))
        changed = jumped.filter(F.col("label") != F.col("_old")).count()
        labels = jumped.drop("_old")
        if changed == 0:
            return labels.select("vertex", F.col("label").alias("component"))


# A vertex with more links than this is spread over several join keys.
LINKS_PER_KEY = 1_000_000


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """``(vertex, rank)`` by power iteration to a total change below ``tolerance``.

    Vertices are every edge end; edges are distinct ``(src, dst)`` with
    ``src != dst``. Rank of vertices without out-edges is spread evenly
    over all vertices, so ranks always sum to 1.

    The links are cached partitioned by source, so a round shuffles only the
    ranks. The links of a hot source are dealt over several keys, and its
    rank is sent to each.
    """
    ends = edges.select("src", "dst").filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
    verts = ends.select(F.col("src").alias("vertex")).unionByName(
        ends.select(F.col("dst").alias("vertex"))).distinct()
    links = ends.filter(F.col("src") != F.col("dst")).distinct()
    # Written out: AQE splits a hot source only where both join sides come straight from a shuffle.
    outdeg = _checkpoint(links.groupBy(F.col("src").alias("vertex")).agg(F.count(F.lit(1)).alias("_out")))
    keys = F.ceil(F.col("_out") / LINKS_PER_KEY)
    links = (_checkpoint(links.join(outdeg.withColumnRenamed("vertex", "src"), "src"))
             .withColumn("_key", F.pmod(F.xxhash64("dst"), keys))
             .repartition(int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions")), "src", "_key").persist())
    links.count()  # Spark only knows how cached rows are partitioned once they are stored
    n = verts.count()
    if n == 0:
        return verts.select("vertex", F.lit(0.0).alias("rank"))
    loop = _Rounds(edges.sparkSession)
    state = loop.keep(verts.join(outdeg, "vertex", "left").select(
        "vertex", F.coalesce("_out", F.lit(0)).alias("_out"), F.lit(1.0 / n).alias("rank")))
    dangling = state.filter(F.col("_out") == 0).agg(F.sum("rank")).first()[0] or 0.0
    while True:
        ranks = state.filter(F.col("_out") > 0).select(
            F.col("vertex").alias("src"), "rank", F.explode(F.sequence(F.lit(0).cast("long"), keys - 1)).alias("_key"))
        # Ranks are few beside the links, which then need no sorting.
        contrib = (links.join(ranks.hint("shuffle_hash"), ["src", "_key"])
                   .groupBy(F.col("dst").alias("vertex"))
                   .agg(F.sum(F.col("rank") / F.col("_out")).alias("_in")))
        base = (1.0 - damping) / n + damping * dangling / n
        nxt = (state.join(contrib, "vertex", "left")
               .select("vertex", "_out", F.col("rank").alias("_prev"),
                       (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("rank")))
        nxt = loop.keep(nxt)
        stats = nxt.agg(F.sum(F.abs(F.col("rank") - F.col("_prev"))).alias("moved"),
                        F.sum(F.when(F.col("_out") == 0, F.col("rank"))).alias("dangling")).first()
        state = nxt.drop("_prev")
        dangling = stats["dangling"] or 0.0
        if stats["moved"] < tolerance:
            links.unpersist()
            return state.select("vertex", "rank")


def hop_distances(edges: DataFrame, start: str) -> DataFrame:
    """``(vertex, hops)``: least number of directed edges from ``start``
    (breadth-first search, one join per level)."""
    links = _checkpoint(edges.select("src", "dst").filter(
        F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct())
    spark = edges.sparkSession
    loop = _Rounds(spark)
    visited = loop.keep(spark.createDataFrame([(start, 0)], "vertex string, hops int"))
    for level in count(1):
        frontier = visited.filter(F.col("hops") == level - 1)
        reached = (frontier.join(links, frontier["vertex"] == links["src"])
                   .select(F.col("dst").alias("vertex")).distinct()
                   .join(visited.select("vertex"), "vertex", "left_anti")
                   .select("vertex", F.lit(level).alias("hops")))
        visited = loop.keep(visited.unionByName(reached))
        if visited.filter(F.col("hops") == level).isEmpty():
            return visited


def label_propagation(edges: DataFrame) -> DataFrame:
    """``(vertex, community)`` by label propagation on the undirected graph.

    A vertex takes the label with the most votes of its neighbours: its own if
    that is among them, else the least. A neighbour's vote is divided by its
    number of neighbours, or one hub would pull all vertices into a single
    community. In each round another half of the vertices, by a hash, may move,
    as neighbours that move together could swap labels for ever. The loop runs
    until no vertex of either half wants another label.
    """
    und = undirected_edges(edges)
    degree = und.groupBy("src").agg((F.lit(10 ** 9) / F.count(F.lit(1))).cast("long").alias("_weight"))
    und = _checkpoint(und.join(degree, "src"))
    loop = _Rounds(edges.sparkSession)
    labels = loop.keep(und.select(F.col("src").alias("vertex")).distinct()
                       .select("vertex", F.col("vertex").alias("label")))
    for turn in count():
        votes = (und.join(labels, und["src"] == labels["vertex"])
                 .groupBy(F.col("dst").alias("vertex"), F.col("label").alias("vote")).agg(F.sum("_weight").alias("_n")))
        rank = F.struct((-F.col("_n")).alias("n"), (F.col("vote") != F.col("label")).alias("other"), "vote")
        wanted = votes.join(labels, "vertex").groupBy("vertex", "label").agg(F.min(rank)["vote"].alias("_wanted"))
        may_move = F.pmod(F.xxhash64("vertex", F.lit(turn)), F.lit(2)) == 0
        step = loop.keep(wanted.select(
            "vertex", F.when(may_move, F.col("_wanted")).otherwise(F.col("label")).alias("label"),
            (F.col("_wanted") != F.col("label")).alias("_unsettled")))
        labels = step.drop("_unsettled")
        if step.filter("_unsettled").isEmpty():
            return labels.select("vertex", F.col("label").alias("community"))


def dense_ids(values: DataFrame, column: str) -> DataFrame:
    """``(value, idx)`` with ``idx`` dense from 0, computed JVM-side.

    The distinct values are checkpointed so their partitions are fixed;
    ``monotonically_increasing_id`` then numbers rows within each partition,
    and each partition's offset comes from a per-partition count (one small
    row per partition), so no single task sorts the values.
    """
    distinct = _checkpoint(values.select(F.col(column).alias("value"))
                           .filter(F.col("value").isNotNull()).distinct())
    numbered = distinct.select(
        "value", F.spark_partition_id().alias("_p"),
        (F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))).alias("_i"))
    sizes = numbered.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_p", F.coalesce(F.sum("_n").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)),
                         F.lit(0)).alias("_off"))
    return _checkpoint(numbered.join(F.broadcast(offsets), "_p")
                       .select("value", (F.col("_off") + F.col("_i")).alias("idx")))


def _spread_back(links: DataFrame, marked: DataFrame, loop: _Rounds) -> DataFrame:
    """Mark all vertices of ``marked (vertex, colour, found)`` from which ``links`` lead to one with ``found``."""
    state = loop.keep(marked.withColumn("_new", F.col("found")))
    while not state.filter("_new").isEmpty():
        before = (links.join(state.filter("_new").select(F.col("vertex").alias("dst")), "dst")
                  .select(F.col("src").alias("vertex")).distinct().withColumn("_hit", F.lit(True)))
        hit = F.col("_hit").isNotNull()
        state = loop.keep(state.join(before, "vertex", "left").select(
            "vertex", "colour", (F.col("found") | hit).alias("found"), (hit & ~F.col("found")).alias("_new")))
    return state.drop("_new")


def _least_before(links: DataFrame, loop: _Rounds) -> DataFrame:
    """``(vertex, colour)``: the least of the vertices that lead to each end of ``links``, in an order by hash."""
    state = loop.keep(links.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct().select(
        "vertex", F.struct(F.xxhash64("vertex").alias("h"), F.col("vertex").alias("v")).alias("colour"), F.lit(True).alias("_new")))
    while not state.filter("_new").isEmpty():
        offers = (links.join(state.filter("_new").select(F.col("vertex").alias("src"), "colour"), "src")
                  .groupBy(F.col("dst").alias("vertex")).agg(F.min("colour").alias("_offer")))
        less = F.coalesce(F.col("_offer") < F.col("colour"), F.lit(False))
        state = loop.keep(state.join(offers, "vertex", "left").select(
            "vertex", F.when(less, F.col("_offer")).otherwise(F.col("colour")).alias("colour"), less.alias("_new")))
    return state.select("vertex", F.col("colour.v").alias("colour"))


def strong_components(edges: DataFrame) -> DataFrame:
    """``(vertex, component)`` for the strongly connected parts of two or more vertices.

    Every vertex takes the colour of the least vertex that leads to it. Those of a
    colour that lead back to its vertex are one part. No part has two colours, so the
    search goes on among the other vertices of each colour, until no link is left that
    could lie on a cycle. All parts of the graph are searched at once, and the hash
    order makes the number of searches grow with the logarithm of the vertices.
    """
    spark, found = edges.sparkSession, []
    rest = _Rounds(spark)
    links = rest.keep(edges.select("src", "dst").dropna().filter("src != dst").distinct())
    while not links.isEmpty():
        # Each search has its own loops, whose last states the next links are made from.
        colours = _least_before(links, _Rounds(spark))
        ends = [colours.toDF(end, f"{end}_colour") for end in ("src", "dst")]
        inner = _checkpoint(links.join(ends[0], "src").join(ends[1], "dst").filter("src_colour = dst_colour").select("src", "dst"))
        state = _spread_back(inner, colours.withColumn("found", F.col("vertex") == F.col("colour")), _Rounds(spark))
        found.append(state.filter("found").select("vertex", F.col("colour").alias("component")))
        others = state.filter("NOT found").select("vertex")
        left = inner.join(others.toDF("src"), "src", "left_semi").join(others.toDF("dst"), "dst", "left_semi")
        # A vertex without links in or out is on no cycle.
        links = rest.keep(left.join(left.select(F.col("dst").alias("src")), "src", "left_semi")
                          .join(left.select(F.col("src").alias("dst")), "dst", "left_semi"))
    parts = reduce(DataFrame.unionByName, found) if found else edges.select(
        F.col("src").alias("vertex"), F.col("src").alias("component")).limit(0)
    return parts


class Collapsed(NamedTuple):
    """A directed graph whose strongly connected parts are one vertex each.

    ``links`` are its edges, without cycles; ``members (vertex, representative)`` names for every vertex the one
    that stands for its part; ``sizes (representative, size)`` counts the vertices of each part.
    """

    links: DataFrame
    members: DataFrame
    sizes: DataFrame


def collapse_cycles(edges: DataFrame) -> Collapsed:
    """Collapse every strongly connected part, as all its vertices reach the same others.

    ``edges (src, dst)`` are distinct and without NULLs.
    """
    ends = edges.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct()
    members = _checkpoint(ends.join(strong_components(edges), "vertex", "left").select(
        "vertex", F.coalesce("component", "vertex").alias("representative")))
    links = (edges.join(members.toDF("src", "_src"), "src").join(members.toDF("dst", "_dst"), "dst")
             .select(F.col("_src").alias("src"), F.col("_dst").alias("dst")).filter("src != dst").distinct())
    sizes = members.groupBy("representative").agg(F.count(F.lit(1)).alias("size"))
    return Collapsed(_checkpoint(links), members, _checkpoint(sizes))


def _reached_beyond(graph: Collapsed) -> DataFrame:
    """``(representative, beyond)``: how many vertices the links lead to from each part that has any.

    Reach sets are exact bitmaps of parts (Spark's 32,768-bit bitmap buckets), grown
    by OR-ing successors' sets until no bit is added. Parts of different size have
    bitmaps of their own, so that a count of bits gives a number of vertices.
    """
    ids = dense_ids(graph.links.select(F.explode(F.array("src", "dst")).alias("v")), "v")
    known = ids.join(graph.sizes.withColumnRenamed("representative", "value"), "value")
    idx = _checkpoint(graph.links.join(ids.toDF("src", "s"), "src").join(
        known.select(F.col("value").alias("dst"), F.col("idx").alias("d"), "size"), "dst").select("s", "d", "size"))
    loop = _Rounds(idx.sparkSession)
    reach = loop.keep(idx.groupBy("s", "size", F.bitmap_bucket_number("d").alias("b"))
                      .agg(F.bitmap_construct_agg(F.bitmap_bit_position("d")).alias("bm")))
    total = reach.agg(F.sum(F.bitmap_count("bm"))).first()[0] or 0
    while True:
        spread = (idx.select("s", "d").join(reach.withColumnRenamed("s", "d"), "d")
                  .select("s", "size", "b", "bm").unionByName(reach))
        reach = loop.keep(spread.groupBy("s", "size", "b").agg(F.bitmap_or_agg("bm").alias("bm")))
        before, total = total, reach.agg(F.sum(F.bitmap_count("bm"))).first()[0] or 0
        if total == before:
            break
    counts = reach.groupBy("s").agg(F.sum(F.col("size") * F.bitmap_count("bm")).alias("beyond"))
    return counts.join(ids.toDF("representative", "s"), "s").select("representative", "beyond")


def reach_counts(edges: DataFrame) -> DataFrame:
    """``(vertex, reached)`` for every edge source: the number of other
    vertices reachable along one or more directed edges.

    Exact. All members of a strongly connected part reach the same set, so each
    part is collapsed into one vertex, and most transfer graphs shrink to little
    more than their fringe. The remaining state is one set of bitmaps per part, so
    the worst case (a graph without cycles) is still quadratic, as any exact
    all-sources reachability is.
    """
    e = _checkpoint(edges.select("src", "dst").filter(
        F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct())
    graph = collapse_cycles(e)
    sources = graph.members.join(e.select(F.col("src").alias("vertex")).distinct(), "vertex", "left_semi")
    reached = F.col("size") - 1 + F.coalesce("beyond", F.lit(0))
    return (sources.join(graph.sizes, "representative").join(_reached_beyond(graph), "representative", "left")
            .select("vertex", reached.cast("bigint").alias("reached")))


# A sketch has 2 ** 13 registers, for a standard error of 1.2 %.
SKETCH_BITS = 13
# Sketches of large sets hold their registers after a head of 40 bytes.
SKETCH_HEAD = 40


def _sketch_state(sketch: str) -> Column:
    """A value that changes exactly if the set in the sketch grew, as far as the sketch can tell.

    Small sets are counted; for large ones the registers are compared, as their estimate is rounded.
    """
    registers = F.substring(sketch, SKETCH_HEAD + 1, 1 << SKETCH_BITS)
    return F.when(F.octet_length(sketch) >= 1 << SKETCH_BITS, F.xxhash64(registers)).otherwise(
        F.hll_sketch_estimate(sketch))


def estimated_reach(edges: DataFrame) -> DataFrame:
    """``(vertex, reached)`` as in ``reach_counts``, estimated with one small sketch for each vertex.

    Every vertex starts with a distinct-count sketch of itself and merges those
    of its successors, until none grows. Only sketches that grew are sent on.
    State is linear in the vertices, however many each of them reaches.
    """
    e = _checkpoint(edges.select("src", "dst").filter(
        F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct())
    links, members, _ = collapse_cycles(e)
    loop = _Rounds(edges.sparkSession)
    state = loop.keep(members.groupBy(F.col("representative").alias("vertex")).agg(
        F.hll_sketch_agg("vertex", SKETCH_BITS).alias("sketch")).withColumn("grew", F.lit(True)))
    while True:
        offers = (links.join(state.filter("grew"), links["dst"] == state["vertex"])
                  .groupBy(F.col("src").alias("vertex")).agg(F.hll_union_agg("sketch").alias("_offer")))
        merged = state.join(offers, "vertex", "left").select(
            "vertex", F.col("sketch").alias("_before"),
            F.when(F.col("_offer").isNull(), F.col("sketch")).otherwise(F.hll_union("sketch", "_offer")).alias("sketch"))
        state = loop.keep(merged.select("vertex", "sketch", (_sketch_state("sketch") != _sketch_state("_before")).alias("grew")))
        if state.filter("grew").isEmpty():
            break
    counts = state.select(F.col("vertex").alias("representative"), (F.hll_sketch_estimate("sketch") - 1).alias("reached"))
    sources = members.join(e.select(F.col("src").alias("vertex")).distinct(), "vertex", "left_semi")
    return sources.join(counts, "representative").select("vertex", F.greatest("reached", F.lit(0)).cast("bigint").alias("reached"))


def directed_triangles(edges: DataFrame) -> DataFrame:
    """``(a, b, c)``: directed 3-cycles a→b→c→a of distinct vertices, with
    ``a`` the least of the three; a cycle and its reverse are separate rows.

    Triangles are listed on the undirected simple graph by the degree-ordered
    wedge method: each undirected edge points from the lower-ranked end
    (degree, then name) to the higher, and wedges are only formed at their
    lowest-ranked vertex. A hub therefore never pairs up its neighbours,
    and the number of wedges stays O(m^1.5). Edge directions are then
    checked with two flags per undirected edge.
    """
    d = edges.select("src", "dst").filter(
        F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))).distinct()
    lo, hi = F.least("src", "dst"), F.greatest("src", "dst")
    pairs = d.groupBy(lo.alias("lo"), hi.alias("hi")).agg(
        F.max((F.col("src") < F.col("dst")).cast("int")).alias("fwd"),
        F.max((F.col("src") > F.col("dst")).cast("int")).alias("bwd"))
    pairs = _checkpoint(pairs)
    ends = pairs.select(F.col("lo").alias("v")).unionByName(pairs.select(F.col("hi").alias("v")))
    degree = _checkpoint(ends.groupBy("v").agg(F.count(F.lit(1)).alias("deg")))
    ranked = (pairs.join(degree.select(F.col("v").alias("lo"), F.col("deg").alias("dlo")), "lo")
              .join(degree.select(F.col("v").alias("hi"), F.col("deg").alias("dhi")), "hi"))
    lo_first = (F.col("dlo") < F.col("dhi")) | ((F.col("dlo") == F.col("dhi")) & (F.col("lo") < F.col("hi")))
    oriented = _checkpoint(ranked.select(
        F.when(lo_first, F.col("lo")).otherwise(F.col("hi")).alias("u"),
        F.when(lo_first, F.col("hi")).otherwise(F.col("lo")).alias("w")))
    left = oriented.select(F.col("u").alias("c"), F.col("w").alias("x"))
    right = oriented.select(F.col("u").alias("c"), F.col("w").alias("y"))
    wedges = left.join(right, "c").filter(F.col("x") < F.col("y"))
    closed = wedges.join(pairs.select(F.col("lo").alias("x"), F.col("hi").alias("y")), ["x", "y"])
    tri = closed.select(F.array_sort(F.array("c", "x", "y")).alias("t")).select(
        F.col("t")[0].alias("p"), F.col("t")[1].alias("q"), F.col("t")[2].alias("r"))

    def flags(a: str, b: str, name: str) -> DataFrame:
        return pairs.select(F.col("lo").alias(a), F.col("hi").alias(b),
                            F.col("fwd").alias(f"{name}_f"), F.col("bwd").alias(f"{name}_b"))

    full = tri.join(flags("p", "q", "pq"), ["p", "q"]).join(flags("q", "r", "qr"), ["q", "r"]) \
              .join(flags("p", "r", "pr"), ["p", "r"])
    clockwise = full.filter((F.col("pq_f") == 1) & (F.col("qr_f") == 1) & (F.col("pr_b") == 1)).select(
        F.col("p").alias("a"), F.col("q").alias("b"), F.col("r").alias("c"))
    counter = full.filter((F.col("pr_f") == 1) & (F.col("qr_b") == 1) & (F.col("pq_b") == 1)).select(
        F.col("p").alias("a"), F.col("r").alias("b"), F.col("q").alias("c"))
    return clockwise.unionByName(counter)
