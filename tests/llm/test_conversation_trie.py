"""The conversation trie against a plain one held in memory, on chat turns made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from gridlens.llm import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, head string, n long"


def plain(talks):
    """Nodes of {conversation: [(role, text)]} as (conv_id, depth, parent, n_convs, n_children, n_leaves, saved, conversations that end)."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))

    def below(node):
        parts = [below(x) for x in children[node]]
        words = len(node[-1][1].split()) if node else 0
        return sum(x[0] for x in parts) or 1, sum(x[1] for x in parts) + (len(members[node]) - 1) * words

    return sorted((min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), len(children[node]), *below(node),
                   sorted(c for c in m if len(talks[c]) == len(node))) for node, m in list(members.items()))


@pytest.mark.parametrize("container", [1, 40, 100_000])
def test_nodes_equal_a_plain_trie(spark, container):
    rng = random.Random(container)
    say = ["", "yes", "yes yes", "a longer answer", "no"]
    talks = {i: [(rng.choice(["user", "bot"]), rng.choice(say)) for _ in range(rng.choice([0, 1, 2, 3, 7]))] for i in range(0, 300, 2)}
    talks |= {i: [("user", "yes"), ("bot", "no"), ("user", "yes yes")] for i in range(1001, 1100)}
    rows = [(c, t if t else None, role if role != "bot" else None, text or None) for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    talks = {c: [(role if role != "bot" else "", text) for role, text in turns] for c, turns in talks.items()}
    rng.shuffle(rows)
    turns = spark.createDataFrame([(*r, None, None) for r in [*rows, (None, 1, "user", "lost")]], TURNS)
    found = conversation_trie.paths(turns, spark.createDataFrame([(c,) for c in talks], "conv_id long")).checkpoint()
    ends = defaultdict(list)
    for row in found.collect():
        ends[bytes(row.ending)].append(row.conv_id)
    nodes = sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens,
                    sorted(ends[bytes(r.ending)]) if r.ending else []) for r in conversation_trie.trie(found, container).collect())
    assert nodes == plain(talks)
    digests = {bytes(r.ending): r.sha256 for r in conversation_trie.digests(found).collect()}
    assert digests == {e: hashlib.sha256(",".join(map(str, sorted(c))).encode()).hexdigest() for e, c in ends.items()}


def test_digests_join_their_pieces_in_order(spark):
    ids = [-70_000, 2, 10, 65_535, 65_536, 900_000]
    found = spark.createDataFrame([(i, b"x") for i in reversed(ids)], "conv_id long, ending binary")
    assert conversation_trie.digests(found).first().sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def test_a_trie_of_nothing_and_of_silence(spark):
    none = spark.createDataFrame([], TURNS)
    assert conversation_trie.trie(conversation_trie.paths(none)).count() == 0
    silent = conversation_trie.paths(none, spark.createDataFrame([(4,), (3,)], "conv_id long"))
    root = conversation_trie.trie(silent).collect()
    assert [(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) for r in root] == [(3, 0, None, 2, 0, 1, 0)]
