"""The prefix trie against one built turn by turn in memory."""

import hashlib
import random
from collections import defaultdict

import pytest

from shoprec.llm import trie

SCHEMA = "conv_id long, turn int, role string, text string"


def brute(turns: dict) -> set:
    members, children = defaultdict(list), defaultdict(set)
    for conv, path in turns.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
            if depth:
                children[path[:depth - 1]].add(path[:depth])

    def below(node):
        leaves = 0 if children[node] else 1
        saved = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        for child in children[node]:
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    out = set()
    for node, convs in list(members.items()):
        ends = ",".join(str(c) for c in sorted(convs) if turns[c] == node)
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
                 *below(node), hashlib.sha256(ends.encode()).hexdigest()))
    return out


def made_up(n, seed, choices=3, longest=6):
    """Invented conversations with few distinct turns, so that they share openings."""
    pick = random.Random(seed)
    return {c * 7 - 40: tuple((pick.choice("ua"), " ".join(["w"] * pick.randrange(choices))) for _ in range(pick.randrange(longest)))
            for c in range(n)}


def nodes(spark, turns, **more):
    rows = [(c, i, r, t) for c, path in turns.items() for i, (r, t) in enumerate(path)]
    random.Random(1).shuffle(rows)
    everyone = spark.createDataFrame([(c,) for c in turns], "conv_id long")
    return [tuple(r) for r in trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), everyone, **more).collect()]


@pytest.mark.parametrize("cells", [1, 64, 1 << 16])
def test_equals_a_trie_built_in_memory(spark, cells):
    turns = made_up(300, cells)
    got = nodes(spark, turns, cells=cells)  # a sketch too small to prove anything must not change the result
    assert len(got) == len(set(got)) and set(got) == brute(turns)


def test_many_ends_are_hashed_in_parts(spark, monkeypatch):
    monkeypatch.setattr(trie, "IDS_PER_PART", 10)
    turns = {c: (("user", "same words"),) for c in range(-20, 300)}
    assert set(nodes(spark, turns)) == brute(turns)


def test_order_nulls_and_strangers(spark):
    # Invented turns: null numbers come first, null role and text are empty, rows without a conversation are left out.
    rows = spark.createDataFrame([(1, 2, "a", "x y"), (1, None, None, None), (2, 0, "", ""), (2, 5, "a", "x y"), (None, 1, "a", "b")],
                                 SCHEMA)
    same = (("", ""), ("a", "x y"))
    assert {tuple(r) for r in trie.prefix_trie(rows).collect()} == brute({1: same, 2: same})
    assert not trie.prefix_trie(rows.limit(0)).collect()
