"""Conversation repair and the prefix trie on small made-up conversations."""

from collections import Counter, defaultdict

import pytest

from lodestone.llm.conversation_repair import repair
from lodestone.llm.conversation_trie import build_trie

SCHEMA = "conv_id long, turn long, role string, text string, place int, head string"


def talk(spark, conversations):
    """``{id: [(role, text), ...]}`` as rows, with two more columns whose names the operators use themselves."""
    rows = [(c, i, role, text, 7, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, SCHEMA)


def test_cheapest_repairs(spark):
    # Made-up chats, each with what the repair must do to it.
    cases = [
        ([("system", "Be brief."), ("user", "Why?"), ("assistant", "So.")], 0, "KKK", "s u a"),
        ([("user", "Why?"), ("user", "How?")], 1, "KR", "u a"),
        ([("user", "Why?"), ("user", "Why?"), ("assistant", "So.")], 2, "KDK", "u a"),
        ([("user", "Why?"), ("assistant", " \t")], 4, "DD", ""),
        ([("user", "Why?"), ("assistant", "It is beca")], 4, "DD", ""),
        ([("user", "1?"), ("assistant", "2."), ("user", "3?"), ("assistant", "4."), ("user", "5?")], 2, "KKKKD", "u a u a"),
        ([("tool", "42."), ("assistant", "So.")], 1, "RK", "u a"),
        ([(None, None)], 2, "D", ""),
    ]
    audits, turns = repair(talk(spark, {i: c[0] for i, c in enumerate(cases)}))
    assert {r.conv_id: (r.cost, r.audit) for r in audits.collect()} == {i: c[1:3] for i, c in enumerate(cases)}
    roles = defaultdict(list)
    for r in sorted(turns.collect()):
        roles[r.conv_id].append(r.role[0])
    assert all(" ".join(roles[i]) == c[3] for i, c in enumerate(cases))


def test_long_conversation_and_gaps(spark):
    """A conversation of many blocks of rows, of which one turn number is missing, and one without a number."""
    turns = [(1, 2 * i // 2 + (i > 5000), ("user", "assistant")[i % 2], f"{i}.", 0, "") for i in range(10_000)]
    audits, repaired = repair(spark.createDataFrame([*turns, (1, None, "system", "Be brief.", 0, "")], SCHEMA))
    row = audits.first()
    assert (row.n_turns, row.gaps, row.cost, row.audit) == (10_001, 1, 0, "K" * 10_001)
    assert [r.text for r in repaired.orderBy("position").collect()] == ["Be brief."] + [t[3] for t in turns]


def test_no_conversations(spark):
    none = spark.createDataFrame([(None, 0, "user", "Why?", 0, "")], SCHEMA)
    assert not repair(none).audits.count() and not repair(none).turns.count()
    assert not build_trie(none).nodes.count() and not build_trie(none).members.count()


@pytest.mark.parametrize("most_paths", [1, 3, 1000])
def test_trie_is_the_same_however_often_containers_burst(spark, most_paths):
    # Made-up turns: a long common beginning, exact copies, one conversation inside another, and null texts.
    a, b, c = ("user", "one two"), ("assistant", "three"), ("user", None)
    talks = {10: [a, b, a, b, c], 11: [a, b, a, b, c], 12: [a, b, a, b], 13: [a, b, a, b, a], 14: [a], 15: [b, a],
             16: [a, b, a, b, b], 17: [c], 18: [a, b, a, b, c, a], 9: [a, b, a, b, b, b]}
    trie = build_trie(talk(spark, talks), spark.range(8, 11).withColumnRenamed("id", "conv_id"), most_paths)
    members, ends = defaultdict(set), {8: ()}
    for conv, turns in [*talks.items(), (8, [])]:
        ends[conv] = tuple(turns)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv)
    children = Counter(p[:-1] for p in members if p)
    saved, leaves = Counter(), Counter()
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += path not in children
            saved[path[:depth]] += (len(convs) - 1) * len((path[-1][1] or "").split()) if path else 0
    want = sorted((len(p), min(m), min(members[p[:-1]]) if p else -1, len(m), children[p], leaves[p], saved[p])
                  for p, m in members.items())
    nodes = trie.nodes.collect()
    assert want == sorted((n.depth, n.conv_id, -1 if n.parent_conv_id is None else n.parent_conv_id, n.n_convs, n.n_children,
                           n.n_leaves, n.saved_tokens) for n in nodes)
    place = {n.node_id: (n.depth, n.conv_id) for n in nodes}
    assert {m.conv_id: place[m.node_id] for m in trie.members.collect()} == {
        conv: (len(p), min(members[p])) for conv, p in ends.items()}
