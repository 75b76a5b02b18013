import hashlib
import random

import numpy as np
import pytest

from remitflow.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, path string, n int"


def slow_report(turns, extra=()):
    """Every node from a dictionary of all prefixes."""
    talks = {i: [] for i in extra}
    for row in turns:
        if row[0] is not None:
            talks.setdefault(row[0], []).append(row[1:4])
    order = lambda t: (t[0] is not None, t[0] or 0)
    talks = {i: tuple((r or "", t or "") for _, r, t in sorted(rows, key=order)) for i, rows in talks.items()}
    members = {}
    for i, talk in talks.items():
        for d in range(len(talk) + 1):
            members.setdefault(talk[:d], []).append(i)
    out = []
    for node, ids in members.items():
        below = [other for other in members if other[:len(node)] == node]
        children = lambda x: sum(1 for other in members if len(other) == len(x) + 1 and other[:-1] == x)
        ends = ",".join(str(i) for i in sorted(ids) if len(talks[i]) == len(node))
        out.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children(node),
                    sum(1 for x in below if not children(x)),
                    sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up_turns(rng, n):
    """Made-up chats that often start alike; some are equal, some stop where others go on."""
    rows = []
    for i in range(n):
        for t in range(rng.choice([1, 1, 2, 3, 5])):
            text = rng.choice(["hello", "héé", "", None] if t < 2 else ["yes", "no", "why?" * 50])
            rows.append((i * 7 % 101, t or None, rng.choice(["user", None]), text, "x", t))
    return rows


@pytest.mark.parametrize("shard_bits", [0, 2, 16])
def test_nodes_equal_a_dictionary_of_prefixes(spark, monkeypatch, shard_bits):
    monkeypatch.setattr(prefix_trie, "SHARD_BITS", shard_bits)
    rows = made_up_turns(random.Random(shard_bits), 90)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no id", "x", 0)], TURNS)
    talks = spark.createDataFrame([(5,), (900,), (901,), (None,)], "conv_id long")
    found = prefix_trie.prefix_report(turns, talks).collect()
    assert sorted((tuple(r) for r in found), key=str) == slow_report(rows, (5, 900, 901))


def test_a_turn_repeated_as_a_row_is_read_twice(spark):
    rows = [(1, 0, "user", "ab", "x", 0)] * 2 + [(2, 0, "user", "ab", "x", 0)]
    found = prefix_trie.build_trie(spark.createDataFrame(rows, TURNS)).nodes
    assert sorted((r.conv_id, r.depth, r.n_convs, r.saved_chars) for r in found.collect()) == [
        (1, 0, 2, 2), (1, 1, 2, 2), (1, 2, 1, 0)]


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie.prefix_report(spark.createDataFrame([], TURNS)).count() == 0


def test_closing_brackets_equal_a_stack():
    rng, brackets, left = random.Random(1), [], 3000
    excess = 0
    while left or excess:
        opens = left and (excess <= 1 or rng.random() < 0.55)
        brackets.append(bool(opens))
        left, excess = left - bool(opens), excess + (1 if opens else -1)
    stack, close = [], {}
    for i, opens in enumerate(brackets):
        if opens:
            stack.append(i)
        else:
            close[stack.pop()] = i
    at = np.array(sorted(close))
    assert prefix_trie.Parentheses(np.array(brackets)).find_close(at).tolist() == [close[i] for i in at.tolist()]
