"""Merkle manifest, conversation trie and repeated strings against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from shoplens.llm import prefix_trie, suffix_dedup
from shoplens.llm.merkle import folded, leaf_digest, siblings_of, with_manifest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for every leaf the texts left and right of its node, level by level."""
    places, paths = [*range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        for i, place in enumerate(places):
            first = place - place % fanout
            paths[i].append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + fanout])))
            places[i] = place // fanout
        nodes = [sha("".join(nodes[i : i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0], paths


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_proofs_lead_to_the_root(spark, fanout):
    # Groups of one to thirteen rows, a null and an empty group, a null key, two equal rows, names like the manifest's own.
    rows = [(i, f"g{n}", f"t{i}", "x", i) for n in range(1, 14) for i in range(100 * n, 101 * n)]
    rows += [(1, None, "a", "x", 1), (2, "", None, None, None), (None, "g3", "n", "x", 1), (7, "g5", "same", "x", 1), (7, "g5", "same", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, at string, part long")
    docs = docs.withColumn("leaf", leaf_digest(["doc_id", "text"]))
    found = with_manifest(docs, "leaf", "lang", "doc_id", fanout).select(
        "*", folded("leaf", "proof").alias("again"), siblings_of().alias("siblings")
    ).collect()

    def leaf(row):
        values = [None if v is None else str(v) for v in (row[0], row[2])]
        return sha("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))

    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append((row[0] is not None, row[0] or 0, leaf(row)))
    names = sorted(groups, key=lambda g: (g is not None, g or ""))
    made = {g: tree([digest for *_, digest in sorted(groups[g])], fanout) for g in names}
    root, above = tree([made[g][0] for g in names], fanout)
    want = Counter()
    for g, rest in zip(names, above, strict=True):
        for (*_, digest), path in zip(sorted(groups[g]), made[g][1], strict=True):
            want[g, digest, made[g][0], root, "".join(a + b for a, b in path + rest)] += 1
    assert Counter((r.lang, r.leaf, r.subroot, r.root, r.siblings) for r in found) == want
    assert all(r.again == r.root for r in found)
    assert Counter((r.doc_id, r.lang, r.text, r.at, r.part) for r in found) == Counter(rows)


def test_manifest_of_an_empty_table_is_empty(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    assert with_manifest(docs, "leaf", "lang", "doc_id").collect() == []


@pytest.mark.parametrize("block_bytes", [40, 8_000_000])
def test_trie_counts_every_beginning(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(prefix_trie, "BLOCK_BYTES", block_bytes)
    rng = random.Random(5)
    # Made-up chat turns, drawn from few so that conversations share them; one is long, some are null or have no number.
    chats = {c: [(t, rng.choice(["user", "bot", None]), rng.choice(["hi", "", None, "中文"])) for t in range(rng.randint(1, 5))] for c in range(80)}
    chats |= {c: [(0, "user", "hi"), (1, "bot", "same")] for c in range(5000, 5040)}
    chats[900] = [(t, "user", "hi") for t in range(300)]
    chats[901] = [(3, "user", "last"), (None, "user", "first")]
    rows = [(c, *turn, "extra") for c, turns in chats.items() for turn in turns] + [(None, 0, "user", "lost", "extra")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, unit string")
    others = spark.createDataFrame([(7777,), (None,)], "conv_id long")
    found = prefix_trie.prefix_trie(prefix_trie.turn_keys(table), others).collect()

    whole = {c: tuple((r or "", t or "") for _, r, t in sorted(turns, key=lambda x: (x[0] is not None, x[0] or 0))) for c, turns in chats.items()}
    whole[7777] = ()
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for c, turns in whole.items():
        ends[turns].append(c)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                children[turns[: d - 1]].add(turns[:d])
    leaves, saved = Counter(), Counter()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1])
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    want = Counter(
        (min(members[n]), len(n), min(members[n[:-1]]) if n else None, len(members[n]), len(children[n]), leaves[n], saved[n],
         sha(",".join(map(str, sorted(ends[n])))))
        for n in members
    )
    assert Counter(map(tuple, found)) == want


def test_trie_of_nothing_has_no_nodes(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(prefix_trie.turn_keys(table)).collect() == []


@pytest.mark.parametrize("length", [40, 200])
def test_repeated_strings_go_and_all_else_stays(spark, monkeypatch, length):
    monkeypatch.setattr(suffix_dedup, "PIECE", 1500)  # texts longer than this are read in pieces
    rng = random.Random(length)

    def noise(n):
        return "".join(rng.choices("abcdefgh é中\n", k=n))

    shared = noise(3 * length)
    texts = [noise(rng.randint(0, 2 * length)) + shared[rng.randint(0, length):][: rng.randint(length // 2, 2 * length)] + noise(rng.randint(0, length)) for _ in range(40)]
    texts += [shared, shared, shared[:length], shared[1 : length + 1], "a" * (3 * length), "ab" * length, "", None, noise(6000) + shared + noise(50)]
    rows = [(i, t, "x", i) for i, t in enumerate(texts)] + [(None, noise(50) + shared[:-5], "x", 0), (3, texts[3], "x", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_key string, places long")
    found = suffix_dedup.without_repeats(docs, length).collect()

    data = [(t or "").encode() for _, t, *_ in rows]
    starts = Counter(b[i : i + length] for b in data for i in range(len(b) - length + 1))
    want = Counter()
    for (doc_id, text, key, places), b in zip(rows, data, strict=True):
        gone = np.zeros(len(b) + 1, dtype=bool)
        for i in range(len(b) - length + 1):
            if starts[b[i : i + length]] > 1:
                gone[i : i + length] = True
        kept = bytes(x for x, g in zip(b, gone, strict=False) if not g)
        want[doc_id, key, places, text, kept, int(gone.sum()), int((gone[:-1] & ~gone[1:]).sum())] += 1
    got = Counter((r.row.doc_id, r.row.text_key, r.row.places, r.text, bytes(r.kept.bytes), r.kept.n_removed, r.kept.n_spans) for r in found)
    assert got == want


def test_repeated_strings_of_an_empty_table(spark):
    assert suffix_dedup.without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
