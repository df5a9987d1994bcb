"""The prefix trie against one built turn by turn. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random

from tablesmith.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for prefix, convs in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        children = [p for p in below if len(p) == len(prefix) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:-1] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(prefix))
        rows.append((min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs), len(children), len(leaves), saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
    return set(rows)


def test_trie_equals_plain_one(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "_TURNS_LOG", 2)
    monkeypatch.setattr(prefix_trie, "_IDS_LOG", 3)
    rng = random.Random(2)
    texts = ["hello there", "ok", "", "a b\tc", "é"]
    conversations = {c: [(rng.choice(["user", "assistant"]), rng.choice(texts)) for _ in range(rng.choice([0, 1, 2, 5]))] for c in range(-40, 60)}
    shared = [("user", "one two three"), ("assistant", "four")]
    conversations |= {c: shared * rng.randint(1, 3) for c in range(100, 160)} | {200: shared * 30, 201: shared * 25 + [("", "")]}
    rows = [(c, turn, role or None, text or None, "clash") for c, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "of no conversation", "")], SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    found = [tuple(r) for r in prefix_trie.prefix_trie(turns, ids).collect()]
    expected = plain_trie(conversations)
    assert len(found) == len(expected) and set(found) == expected


def test_turn_order_and_positions(spark):
    rows = [(1, 5, "b", "x", ""), (1, None, "z", "x", ""), (1, 5, "a", "y", ""), (1, 5, "a", "y", ""), (2, 0, None, None, "")]
    columns = {name: prefix_trie.F.col(name) for name in ("role", "text")}
    found = prefix_trie.number_turns(spark.createDataFrame(rows, SCHEMA).repartition(4), **columns).collect()
    assert sorted(map(tuple, found)) == [(1, 1, "z", "x"), (1, 2, "a", "y"), (1, 3, "a", "y"), (1, 4, "b", "x"), (2, 1, "", "")]


def test_no_conversations_and_stored_table(spark, odd_dir):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.prefix_trie(empty).count() == 0
    turns = spark.read.parquet(f"{odd_dir}/conversations.parquet")
    conversations: dict = {}
    for r in sorted(turns.collect(), key=lambda r: (r.turn is not None, r.turn or 0, r.role or "", r.text or "")):
        conversations.setdefault(r.conv_id, []).append((r.role or "", r.text or ""))
    conversations.pop(None, None)
    assert {tuple(r) for r in prefix_trie.conversation_trie(spark, odd_dir).collect()} == plain_trie(conversations)
