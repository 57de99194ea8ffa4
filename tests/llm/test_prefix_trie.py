"""The trie of beginnings against a plain one built from dictionaries."""

import hashlib
import random
from collections import defaultdict

import pytest
from quarry.llm.prefix_trie import prefix_trie, turn_lists

TURNS = "conv_id long, turn long, role string, text string, below string"


def plain_trie(conversations: dict[int, list[str]]) -> list[tuple]:
    members, children, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for conv, turns in conversations.items():
        ends[tuple(turns)].append(conv)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) if children[node] else 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1]) if node else 0)
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest()) for n, m in members.items())


@pytest.mark.parametrize("block_turns", [200_000, 40])
def test_trie_equals_a_plain_one_however_small_the_blocks_are(spark, block_turns):
    r = random.Random(3)
    conversations = {c: [r.choice(["a", "bb", "a longer turn"]) for _ in range(r.choice([1, 2, 3, 5, 9]))] for c in range(0, 400, 2)}
    conversations |= {c: ["a", "bb", "same"] for c in range(1001, 2600)}  # more than one group of ids ends at this node
    rows = [(c, i, "user", t, "x") for c, turns in conversations.items() for i, t in enumerate(turns)]
    r.shuffle(rows)
    found = prefix_trie(turn_lists(spark.createDataFrame(rows, TURNS), "conv_id", "turn", "role", "text"), block_turns)
    assert sorted(tuple(-1 if v is None else v for v in row) for row in found.collect()) == plain_trie(conversations)


def test_nulls_ties_and_empty_tables(spark):
    rows = [(1, None, None, "first", "x"), (1, 0, "user", None, "x"), (1, 0, "user", None, "x"), (None, 0, "user", "nobody's", "x"),
            (2, 5, "", "first", "x"), (2, 6, "user", "", "x")]
    lists = turn_lists(spark.createDataFrame(rows, TURNS), "conv_id", "turn", "role", "text")
    nodes = {(r.conv_id, r.depth): r for r in prefix_trie(lists).collect()}
    assert set(nodes) == {(1, 0), (1, 1), (1, 2), (1, 3)}
    assert [nodes[1, d].n_convs for d in range(4)] == [2, 2, 2, 1]
    assert nodes[1, 0].saved_tokens == len("first") and nodes[1, 0].n_leaves == 1
    assert prefix_trie(lists.limit(0)).count() == 0


def test_a_conversation_without_turns_belongs_to_the_root(spark):
    lists = spark.createDataFrame([(7, [])], "conv_id long, turns array<struct<digest: string, length: long>>")
    (root,) = prefix_trie(lists).collect()
    assert (root.conv_id, root.depth, root.parent_conv_id, root.n_convs, root.n_children, root.n_leaves) == (7, 0, None, 1, 0, 1)
    assert root.ends_sha256 == hashlib.sha256(b"7").hexdigest()
