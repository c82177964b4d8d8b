"""The tree of conversation openings against brute force.  All chat turns are made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from wattwise.llm.conversation_tree import OpeningTree, conversation_ends, ending_checksums, middle_first, opening_tree

SCHEMA = "conv_id bigint, turn bigint, role string, text string, node string, keys string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> Counter:
    members, ends = defaultdict(list), defaultdict(list)
    for key, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(key)
        ends[tuple(turns)].append(key)
    out = Counter()
    for path, own in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:len(p)] == p for q in below if len(q) > len(p))]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ids = ",".join(map(str, sorted(ends[path])))
        out[min(own), len(path), min(members[path[:-1]]) if path else None, len(own), len(children), len(leaves), saved,
            hashlib.sha256(ids.encode()).hexdigest() if ids else None] += 1
    return out


def tree_rows(spark, turns, conversations, **settings) -> Counter:
    ends = conversation_ends(turns, conversations)
    nodes = opening_tree(ends, **settings).join(ending_checksums(ends, run=3), "node", "left")
    return Counter(map(tuple, nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256").collect()))


@pytest.mark.parametrize("range_turns", [8, 100_000])
def test_tree_equals_brute_force_however_it_is_split(spark, range_turns):
    draw = random.Random(2)
    conversations = {i: [(draw.choice(["user", "assistant", ""]), draw.choice(["", "hi", "é\U0001f600"])) for _ in range(draw.choice([0, 1, 2, 3, 3, 6]))]
                     for i in range(120)}
    conversations |= {i: conversations[5] for i in range(120, 160)} | {2**40: [("user", "hi")] * 40, 7: [("user", "hi")] * 39}
    rows = [(key, turn or None, role or None, text or None, "clash", "clash") for key, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(key,) for key in [*conversations, None]], "conv_id bigint")
    assert tree_rows(spark, spark.createDataFrame(rows, SCHEMA), ids, range_turns=range_turns) == brute_force(conversations)


def test_no_conversations_have_no_openings(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert not tree_rows(spark, none, none)


def test_middle_first_insertion_keeps_the_search_short():
    tree = OpeningTree()
    order = list(middle_first(1000))
    assert sorted(order) == list(range(1000))
    for turn in order:
        tree.insert([turn])

    def height(node: int) -> int:
        return 0 if node < 0 else 1 + max(height(tree.low[node]), height(tree.high[node]))

    assert height(tree.next[0]) == 10
