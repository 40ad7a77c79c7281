"""Periodic runs and the conversation trie against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from ridelake.llm.periodic_runs import SquareCatcher, periodic_runs
from ridelake.llm.turn_trie import turn_trie


def _plain_runs(words, least=12):
    """Start, length and smallest period of every run, by comparing the words at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(least, 2 * period):
                found.setdefault((start, at + period), period)
            at += 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def _repetitive(rng, size=160):
    words = [rng.choice("abcd"[: rng.choice((1, 2, 3, 4))]) for _ in range(rng.randrange(60))]
    for _ in range(3):
        start = rng.randrange(len(words) + 1)
        end = rng.randrange(start, len(words) + 1)
        words[end:end] = words[start:end] * rng.randrange(4)
    return words[:size]


def test_runs_match_a_plain_search(spark):
    rng = random.Random(4)
    thue_morse = ["ab"[bin(i).count("1") % 2] for i in range(2100)]
    texts = [None, "", " \t\n", "a", "é É " * 9, " ".join(thue_morse), "x y " * 20, "z" * 100_000]
    texts += [" ".join(_repetitive(rng)) for _ in range(300)]
    docs = spark.createDataFrame([(None if i == 5 else 2**60 + i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, runs long")
    rows = periodic_runs(docs).collect()
    assert sorted(r["doc_id"] or 0 for r in rows) == [0] + [2**60 + i for i in range(len(texts)) if i != 5]
    got = {5 if r["doc_id"] is None else r["doc_id"] - 2**60: r for r in rows}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = _plain_runs(words)
        assert [tuple(r) for r in got[i]["runs"]] == runs and got[i]["n_words"] == len(words)
        dropped = {place for start, length, period in runs for place in range(start + period, start + length)}
        kept = b" ".join(w for place, w in enumerate(words) if place not in dropped).decode()
        assert got[i]["collapsed"] == (None if text is None else kept)
    assert periodic_runs(docs.where("false")).count() == 0


def test_runs_do_not_depend_on_how_words_are_appended():
    rng = random.Random(9)
    for _ in range(60):
        words = _repetitive(rng)
        hashes, at = np.array([ord(w) * 7919 for w in words], np.uint64), 0
        catcher = SquareCatcher(max(1, len(words)))
        while at < len(words):
            step = rng.choice((1, 1, 2, 9))
            catcher.append(hashes[at : at + step])
            at += step
            assert [(s, e - s, p) for s, e, p in catcher.runs().tolist()] == _plain_runs(words[:at])


def _plain_trie(conversations):
    """Every node as the operator states it, from a dictionary of beginnings."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
    children = {node: sum(len(other) == len(node) + 1 and other[:-1] == node for other in members) for node in members}
    rows = set()
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.add((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node],
            sum(children[other] == 0 for other in below),
            sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


@pytest.mark.parametrize("shard_turns", [40, 1_000_000])
def test_trie_matches_a_plain_one(spark, shard_turns):
    # chat turns made up for the test
    rng = random.Random(6)
    pool = [(role, text) for role in ("user", "assistant") for text in ("", "é", "hello there", "yes")]
    conversations = {2**60 + i: tuple(rng.choice(pool[: 2 + i % 7]) for _ in range(rng.randrange(6))) for i in range(150)}
    conversations |= {i: (pool[2], pool[3]) for i in range(100)}
    conversations[500] = tuple(pool[i % 5] for i in range(150))
    conversations[501] = (*conversations[500][:130], pool[7])
    rows = [
        (conv, turn or None, role if role == "user" else "assistant", text or None, turn)
        for conv, turns in conversations.items() for turn, (role, text) in enumerate(turns)
    ]
    rng.shuffle(rows)
    schema = "conv_id long, turn long, role string, text string, depth long"
    turns = spark.createDataFrame([*rows, (None, 1, "user", "belongs to no conversation", 0)], schema)
    listed = spark.createDataFrame([(conv,) for conv in conversations], "conv_id long")
    got = turn_trie(turns, listed, shard_turns).collect()
    assert {tuple(r) for r in got} == _plain_trie(conversations) and len(got) == len({tuple(r) for r in got})
    assert turn_trie(turns.where("false")).count() == 0
