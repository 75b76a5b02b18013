"""The trie of conversations that start alike, as balanced parentheses.

A node is a distinct sequence of first turns. It shows how many conversations
share a beginning, and how much text a model need not read again if it keeps
what it has read.

Conversations are sorted by their turns, so that every subtree is one stretch
of them, and cut into shards. A shard writes its part of the trie as balanced
parentheses: the matching bracket bounds a subtree, counts of ``()`` pairs give
its leaves and running sums its savings. Nodes on the spine between two shards
occur in both; their parts add up, because only the first shard that has a node
counts it as new.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitflow.operators.graph_algorithms import checkpointed

# A shard has at most 2 ** 16 different conversations, and a part of the sorted table may hold many shards.
SHARD_BITS = 16
BLOCK = 256
# Shared spines are broadcast up to this many nodes, of about 100 bytes each.
MAX_BROADCAST_NODES = 500_000
# Distinct ids in this range make a piece of at most a megabyte of text.
IDS_PER_PIECE = 50_000

PART_SCHEMA = ("spine_key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
               "n_children long, n_leaves long, saved_chars long, end_id string")


class Trie(NamedTuple):
    """``nodes`` has one row for each node; ``members`` names the node in which each conversation ends."""

    nodes: DataFrame
    members: DataFrame


class Parentheses:
    """A tree as brackets in depth-first order, with the least excess of each block of brackets."""

    def __init__(self, opens: np.ndarray):
        self.opens = opens
        self.excess = np.cumsum(np.where(opens, 1, -1))
        padded = np.full(-(-len(opens) // BLOCK) * BLOCK, np.iinfo(np.int64).max)
        padded[:len(opens)] = self.excess
        self.blocks = padded.reshape(-1, BLOCK)
        self.lowest = self.blocks.min(axis=1)
        pairs = np.zeros(len(opens), bool)
        pairs[:-1] = opens[:-1] & ~opens[1:]
        self.pairs = pairs

    def find_close(self, at: np.ndarray) -> np.ndarray:
        """Position of the bracket that closes each bracket opened ``at``."""
        found = np.full(len(at), -1)
        wanted = self.excess[at] - 1
        block, after, left = at // BLOCK, at % BLOCK, np.arange(len(at))
        while len(left):
            for part in np.array_split(left, len(left) // 4096 + 1):
                part = part[self.lowest[block[part]] <= wanted[part]]
                hit = ((self.blocks[block[part]] <= wanted[part, None])
                       & (np.arange(BLOCK) > after[part, None]))
                ended = hit.any(axis=1)
                found[part[ended]] = block[part[ended]] * BLOCK + hit[ended].argmax(axis=1)
            left = left[found[left] < 0]
            block[left] += 1
            after[left] = -1
        return found


def common_turns(left: list, right: list) -> int:
    """Number of first turns that two sequences share."""
    n = min(len(left), len(right))
    return next((i for i in range(n) if left[i] != right[i]), n)


def shard_nodes(rows: pd.DataFrame, before: int, after: int) -> pd.DataFrame:
    """Nodes of one shard, whose ``rows`` are distinct sequences in order.

    ``before`` and ``after`` are the depths down to which the first and the
    last sequence share nodes with the neighbouring shards; -1 without one.
    """
    depth, parent, chars, ends, first, end_id, brackets = [0], [-1], [0], [0], [None], [None], [True]
    stack, previous = [0], []
    for path, lengths, count, conv_id, name in zip(
            rows["path"], rows["chars"], rows["n"], rows["first_id"], rows["end_id"], strict=True):
        path = list(path)
        shared = common_turns(previous, path)
        brackets += [False] * (len(stack) - 1 - shared)
        del stack[shared + 1:]
        for d in range(shared, len(path)):
            parent.append(stack[-1])
            stack.append(len(depth))
            depth.append(d + 1)
            chars.append(lengths[d])
            ends.append(0)
            first.append(None)
            end_id.append(None)
            brackets.append(True)
        ends[stack[-1]], first[stack[-1]], end_id[stack[-1]] = count, conv_id, name
        previous = path
    brackets += [False] * len(stack)

    tree = Parentheses(np.array(brackets))
    depth, parent, chars = np.array(depth), np.array(parent), np.array(chars, np.int64)
    opened = np.nonzero(tree.opens)[0]
    closed = tree.find_close(opened)
    stop = np.arange(len(depth)) + (closed - opened + 1) // 2

    def subtree_sum(values: np.ndarray) -> np.ndarray:
        running = np.concatenate([[0], np.cumsum(values)])
        return running[stop] - running[:-1]

    # Nodes shared with a neighbouring shard. Those above the first sequence are not new here.
    keys: dict[int, bytes] = {}
    for path, on_path in ((rows["path"].iloc[0], range(before + 1)), (previous, stack[:after + 1])):
        digest = hashlib.md5()
        for node, turn in zip(on_path, [b"", *path], strict=False):
            digest.update(turn)
            keys[node] = digest.digest()
    spine, new = np.zeros(len(depth), bool), np.ones(len(depth), bool)
    spine[list(keys)] = True
    new[:before + 1] = False
    if after == len(previous):
        tree.pairs[opened[stack[-1]]] = False  # the last sequence goes on in the next shard
    leaves = np.concatenate([[0], np.cumsum(tree.pairs)])
    n_convs = subtree_sum(np.array(ends, np.int64))
    smallest = np.array([np.iinfo(np.int64).max if f is None else f for f in first])
    for d in range(depth.max(), 0, -1):
        level = np.nonzero(depth == d)[0]
        np.minimum.at(smallest, parent[level], smallest[level])
    above = np.maximum(parent, 0)
    known = (parent >= 0) & ~spine[above]
    return pd.DataFrame({
        "spine_key": [keys.get(i) for i in range(len(depth))],
        "parent_key": [keys.get(p) for p in parent.tolist()],
        "conv_id": smallest, "depth": depth,
        "parent_conv_id": pd.Series(smallest[above], dtype="Int64").where(known),
        "n_convs": n_convs,
        "n_children": np.bincount(parent[new & (parent >= 0)], minlength=len(depth)),
        "n_leaves": leaves[closed + 1] - leaves[opened],
        "saved_chars": subtree_sum(n_convs * chars - np.where(new, chars, 0)),
        "end_id": end_id})


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``(conv_id, path, chars, end_id)``: each conversation as the digests and lengths of its turns in order."""
    text, role = (F.coalesce(F.col(c), F.lit("")) for c in ("text", "role"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    keyed = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", F.struct("turn", digest.alias("digest"), F.length(text).alias("chars")).alias("turn"))
    if conversations is not None:
        keyed = keyed.unionByName(conversations.filter(F.col("conv_id").isNotNull()).select("conv_id"),
                                  allowMissingColumns=True)
    ordered = keyed.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", F.col("turns.digest").alias("path"), F.col("turns.chars").alias("chars"),
                          F.md5(F.array_join(F.transform("turns.digest", F.hex), "")).alias("end_id"))


def _shared_depths(sorted_paths: DataFrame) -> dict[int, tuple[int, int]]:
    """For each shard, how deep it shares nodes with the one before and after it: two numbers a shard."""
    order = Window.orderBy("shard")
    ends = sorted_paths.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))

    def shared(left: Column, right: Column) -> Column:
        differs = F.array_position(F.zip_with(left, right, lambda a, b: a.eqNullSafe(b)), False)
        return F.when(left.isNull() | right.isNull(), -1).when(differs == 0, F.size(left)).otherwise(differs - 1)

    rows = ends.select("shard", shared(F.lag("last").over(order), F.col("first")).alias("before"),
                       shared(F.col("last"), F.lead("first").over(order)).alias("after")).collect()
    return {r["shard"]: (r["before"], r["after"]) for r in rows}


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of all conversations in ``turns (conv_id, turn, role, text)``.

    Turns are ordered by ``turn``, NULL first; equal numbers by their content.
    A NULL role or text counts as empty, and turns without a ``conv_id`` are
    left out. ``conversations`` may name further ones, which have no turns.
    Other columns are ignored. Without any conversation there is no node.

    ``nodes``: ``conv_id`` (the smallest of the conversations that start so),
    ``depth`` (turns), ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes without children in the subtree), ``saved_chars``
    (characters of turns in the subtree that were read before, for another
    conversation) and ``end_id``, set where a conversation ends. ``members``:
    ``(conv_id, end_id)``.

    A conversation takes 20 bytes a turn, whatever its texts. Equal ones are
    merged before they are sorted, and a task holds one shard at a time.
    """
    paths = checkpointed(conversation_paths(turns, conversations))
    distinct = paths.groupBy("end_id").agg(F.first("path").alias("path"), F.first("chars").alias("chars"),
                                           F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("first_id"))
    cut = checkpointed(distinct.repartitionByRange("path").sortWithinPartitions("path")
                       .withColumn("shard", F.shiftright(F.monotonically_increasing_id(), SHARD_BITS)))
    depths = _shared_depths(cut)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = ((shard, rows) for batch in batches for shard, rows in batch.groupby("shard"))
        for shard, held in groupby(pieces, key=lambda piece: piece[0]):
            yield shard_nodes(pd.concat([rows for _, rows in held], ignore_index=True), *depths[shard])

    parts = checkpointed(cut.mapInPandas(encode, PART_SCHEMA))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_chars")]
    spines = checkpointed(parts.filter(F.col("spine_key").isNotNull()).groupBy("spine_key").agg(
        F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        *sums, F.max("end_id").alias("end_id")))
    above = spines.select(F.col("spine_key").alias("parent_key"), F.col("conv_id").alias("_above"))
    if spines.count() <= MAX_BROADCAST_NODES:
        above = F.broadcast(above)
    nodes = (parts.filter(F.col("spine_key").isNull()).unionByName(spines, allowMissingColumns=True)
             .join(above, "parent_key", "left")
             .select("conv_id", "depth", F.coalesce("parent_conv_id", "_above").alias("parent_conv_id"),
                     "n_convs", "n_children", "n_leaves", "saved_chars", "end_id"))
    return Trie(nodes, paths.select("conv_id", "end_id"))


def ending_digests(members: DataFrame) -> DataFrame:
    """``(end_id, ends_sha256)``: SHA-256 of the ids, ascending and joined by commas, of the
    conversations that end in each node. Two tries agree where their digests do.

    Ids are joined in pieces first, so that a node in which very many
    conversations end is hashed from a few rows, read one after another.
    """
    piece = F.floor(F.col("conv_id") / IDS_PER_PIECE)
    pieces = members.groupBy("end_id", piece.alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            done = []
            for end_id, ids in zip(batch["end_id"], batch["ids"], strict=True):
                if end_id != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = end_id, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield pd.DataFrame(done, columns=["end_id", "ends_sha256"])
        if state is not None:
            yield pd.DataFrame([(current, state.hexdigest())], columns=["end_id", "ends_sha256"])

    return (pieces.repartition("end_id").sortWithinPartitions("end_id", "piece")
            .mapInPandas(digest, "end_id string, ends_sha256 string"))


def prefix_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie, each with the digest of the conversations that end in it."""
    trie = build_trie(turns, conversations)
    empty = hashlib.sha256(b"").hexdigest()
    return trie.nodes.join(ending_digests(trie.members), "end_id", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_chars").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(empty)).alias("ends_sha256"))
