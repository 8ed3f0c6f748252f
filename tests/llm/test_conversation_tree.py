"""The conversation tree against one built node by node.  All turns are made up for the tests."""

import collections
import hashlib
import random
import re

import pytest

from larder.llm.conversation_tree import prefix_tree

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TURNS = "conv_id long, turn int, role string, text string, depth string, path int"


def brute_force(conversations):
    """``conversations``: id to its list of (role, text)."""
    members = collections.defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = collections.Counter(node[:-1] for node in members if node)
    leaves, saved = collections.Counter(), collections.Counter()
    for node, convs in members.items():
        words = len(WORD.findall(node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * words
    return sorted(
        (
            min(convs),
            len(node),
            min(members[node[:-1]]) if node else -1,
            len(convs),
            children[node],
            leaves[node],
            saved[node],
            hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node)).encode()).hexdigest(),
        )
        for node, convs in members.items()
    )


def found(tree):
    return sorted(tuple(-1 if v is None else v for v in row) for row in tree.collect())


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(8)
    said = [("user", "hi  there"), ("user", "a\tb c"), ("assistant", ""), ("", "yes"), ("assistant", "x " * 500)]
    logs = {c: [rng.choice(said[:3]) for _ in range(rng.randint(1, 5))] for c in range(0, 240, 2)}
    long = [rng.choice(said) for _ in range(600)]
    # Many equal conversations, so that borders between shards fall among them.
    logs |= {c: long[:40] for c in range(1, 201, 2)}
    return logs | {301: long, 302: long[:599], 303: [*long, said[0]], 12_345_678_901: long[:3]}


@pytest.mark.parametrize("shards", ["1", "7", "60"])
def test_prefix_tree(spark, conversations, shards):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = [(c, k or None, r or None, t or None, "d", 1) for c, log in conversations.items() for k, (r, t) in enumerate(log)]
        random.Random(9).shuffle(rows)
        turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", "d", 1)], TURNS)
        silent = spark.createDataFrame([(700,), (1,), (-5,), (None,)], "conv_id long")
        assert found(prefix_tree(turns, silent)) == brute_force(conversations | {700: [], -5: []})
        assert found(prefix_tree(turns)) == brute_force(conversations)
        assert prefix_tree(turns.limit(0)).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
