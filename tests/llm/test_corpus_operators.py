"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up texts."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tiktoken
import xxhash

import corpus_pipeline
from shoplens.llm import byte_bpe, token_counts
from shoplens.llm.decontaminate import benchmark_hits, drop_contaminated
from shoplens.llm import katz
from shoplens.llm.katz import discounts, fit_katz, katz_scores, score_katz
from shoplens.llm.line_dedup import drop_repeated_passages
from shoplens.llm.neighbours import nearest
from shoplens.llm.quality import fit_quality, score_quality
from shoplens.llm.sharding import assign_shards
from shoplens.llm.simhash import drop_near_duplicates, simhash, simhash_groups, spanning_links
from shoplens.operators.components import connected_components

DOCS = "doc_id long, text string, lang string, text_key string"
# Names that the stages give to columns of their own.
TAKEN = ("text_key", "own_key", "other_id", "other_key", "cut_key", "cut_id", "cuts", "toxicity", "_text_key", "_id", "_key", "_cuts", "_toxicity")
WORDS = [a + b for a in "ka lo mi ne ru sa ti vo".split() for b in "dan fel gor hin jus kem lar".split()]
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def words(rng: random.Random, n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


def frame(spark, texts, schema="doc_id long, text string"):
    return spark.createDataFrame(texts, schema)


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_byte_bpe_equals_the_library_and_decodes_back(spark, vocabulary):
    rng = random.Random(1)
    bits = ["'", "s", "re", "ll", " ", "  ", "\n", "\t", "\u3000", "1", "\u00b2", "\u00e9", "\u4e2d", "!", "\x00", "\U0001f600", "Ab"]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 40))) for _ in range(3000)] + ["a" * 3000 + " " * 999, "", None]
    own = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    shared = spark.sparkContext.broadcast(vocabulary)
    rows = byte_bpe.decode(byte_bpe.encode(frame(spark, list(enumerate(texts))), shared, decoded=True), shared).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.tokens.ids == own.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == bytes(row.tokens.decoded) == (row.text or "").encode()


def test_pipeline_keeps_token_ids_that_decode_to_the_texts(spark, vocabulary):
    texts = {1: "One text, encoded.", 2: "\u4e2d\u6587 caf\u00e9", 3: "", 4: None}
    rows = corpus_pipeline.encoded(spark, frame(spark, [*texts.items()]).coalesce(1), "").collect()
    assert sorted(r.doc_id for r in rows) == [*texts]
    for row in rows:
        ids, offsets = np.array(row.ids, dtype=np.int64), np.array(row.offsets, dtype=np.int64)
        assert byte_bpe.decode_ids(ids, offsets, vocabulary).decode() == (texts[row.doc_id] or "")


def test_prefix_counts_equal_the_library_at_every_prefix():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        content = file.read()
    library, model = sentencepiece.SentencePieceProcessor(model_proto=content), token_counts.PieceModel(content)
    rng = random.Random(3)
    bits = [" ", "  ", "a", "the", "ing", "\u2581", "\n", "\u4e2d", "\U0001f600", "\x00", "23", "...", "<s>", "tion", " " * 9]
    for _ in range(400):
        text = "".join(rng.choices(bits, k=rng.randint(0, 12)))
        counts = token_counts.prefix_counts(text, model)
        assert counts.tolist() == [len(library.encode(text[:i])) for i in range(len(text) + 1)]
        for limit in (1, 4):
            fits = max(i for i, n in enumerate(counts) if n <= limit)
            assert token_counts.count_and_fit(text, limit, model) == (counts[-1], fits)


def test_simhash_bits_and_links_equal_brute_force():
    text = "One two  three\tFOUR \u00c9t\u00e9"
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in ("one two three", "two three four", "three four \u00c9t\u00e9")]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash(text.encode()) == want and simhash(b"") == 0
    rng = np.random.default_rng(2)
    prints = np.unique(np.array([int(x) ^ (1 << int(b)) for x in rng.integers(0, 1 << 62, 40) for b in rng.integers(0, 62, 12)], dtype=np.uint64))
    a, b = spanning_links(prints, 2)

    def groups(links):
        root = {int(x): int(x) for x in prints}
        for x, y in links:
            old, new = root[int(x)], root[int(y)]
            root = {k: new if v == old else v for k, v in root.items()}
        return len(set(root.values()))

    near = [(x, y) for x in prints for y in prints if (int(x) ^ int(y)).bit_count() <= 2]
    assert groups(zip(a, b, strict=True)) == groups(near) == len(prints) - len(a)


def test_near_duplicates_keep_one_document_of_each_group(spark):
    rng = random.Random(4)
    long = words(rng, 4000)
    texts = [(5, long, "x", "k"), (3, long, None, "k"), (9, long + " end", "x", None), (1, words(rng, 50), "x", "k"),
             (7, None, None, None), (8, "", "x", "k"), (8, "", "x", "k"), (None, words(rng, 60), "x", "k")]
    docs = frame(spark, texts, DOCS)
    groups = {(r.doc_id, r.component_id) for r in simhash_groups(docs).collect()}
    assert groups == {(5, 3), (3, 3), (9, 3), (1, 1), (7, 7), (8, 7), (None, None)}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "7", "None"]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_components_follow_long_chains(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (100, 102), (5, 5)]
    roots = {r.node: r.root for r in connected_components(frame(spark, edges, "a long, b long")).collect()}
    assert roots == {**dict.fromkeys(range(61), 0), **dict.fromkeys((100, 101, 102), 100)}


def test_later_copies_of_long_passages_are_cut(spark):
    rng = random.Random(5)
    passage, three = words(rng, 55), [words(rng, 20) for _ in range(3)]
    own = [words(rng, 30) for _ in range(6)]
    texts = [(1, "\n".join([own[0], passage])), (2, "\n".join([passage, own[1]])), (3, "\n".join([own[2], *three, own[3]])),
             (4, "\n".join([own[4], *three])), (5, "\n".join([three[0], own[5]])), (6, None), (7, "")]
    got = {r.doc_id: r.text for r in drop_repeated_passages(frame(spark, texts)).collect()}
    want = dict(texts) | {2: own[1], 4: own[4]}  # document 5 repeats too few words
    assert got == want


def test_language_model_without_training_texts(spark):
    docs = frame(spark, [(1, "a b"), (2, None)])
    rows = {r.doc_id: r for r in katz_scores(docs, "true", order=3).collect()}
    assert {i: (r.held_out, r.n_tokens, r.n_known, r.train_tokens) for i, r in rows.items()} == {1: (True, 3, 0, 0), 2: (True, 1, 0, 0)}
    assert all(math.isfinite(r.score) and math.isfinite(r.base_score) for r in rows.values())
    assert katz_scores(docs.limit(0), "false", order=3).collect() == []


def test_texts_that_repeat_themselves_keep_their_first_copy(spark):
    line, a, b = (" ".join([w] * 10) for w in ("same", "one", "two"))
    texts = [(1, "\n".join([line] * 12)), (2, "\n".join([a, b] * 12)), (3, "\n".join([line] * 12))]
    got = {r.doc_id: r.text for r in drop_repeated_passages(frame(spark, texts)).collect()}
    assert got == {1: "\n".join([line] * 5), 2: "\n".join([a, b, a, b, a]), 3: ""}


def test_stages_keep_columns_of_any_name(spark):
    rng = random.Random(9)
    passage = "\n".join(words(rng, 30) for _ in range(2))
    texts = {1: words(rng, 40) + "\n" + passage, 2: passage + "\n" + words(rng, 40), 3: None, 4: words(rng, 30)}
    rows = [(i, t, *(f"{name} {i}" for name in TAKEN)) for i, t in texts.items()]
    docs = frame(spark, rows, "doc_id long, text string, " + ", ".join(f"{name} string" for name in TAKEN))
    items = frame(spark, [(1, texts[4])], "item_id long, text string")
    for stage, gone in ((drop_near_duplicates, set()), (drop_repeated_passages, set()), (lambda d: drop_contaminated(d, items), {4})):
        found = stage(docs)
        assert found.columns == docs.columns
        assert sorted((r[0], *r[2:]) for r in found.collect()) == [(r[0], *r[2:]) for r in rows if r[0] not in gone]


def test_benchmark_windows_equal_brute_force(spark):
    rng = random.Random(6)
    items = [(i, words(rng, rng.choice([3, 9, 10, 25]))) for i in range(12)] + [(50, "..."), (51, None)]
    docs = []
    for i in range(60):
        parts = [words(rng, rng.randint(0, 30))]
        if i % 2:
            item = rng.choice(items[:12])[1].split()
            start = rng.randint(0, len(item) - 1)
            parts += [", ".join(item[start : start + 12]).upper(), words(rng, 5)]
        docs.append((i, " ".join(parts)))
    docs += [(60, None), (60, None), (None, items[0][1])]
    for row in benchmark_hits(frame(spark, docs), frame(spark, items, "item_id long, text string")).collect():
        text = next((t for i, t in docs if i == row.doc_id), None) or ""
        own, hit, found = text.lower().replace(",", "").split(), set(), set()
        for item, content in items:
            need = (content or "").replace(".", "").split()
            size = min(10, len(need))
            windows = {tuple(need[i : i + size]) for i in range(len(need) - size + 1)} if need else set()
            for at in range(len(own)):
                if size and tuple(own[at : at + size]) in windows:
                    hit |= set(range(at, at + size))
                    found.add(str(item))
        assert (row.n_words, row.n_hit, row["items"]) == (len(own), len(hit), sorted(found))
    kept = drop_contaminated(frame(spark, docs[-3:]), frame(spark, items, "item_id long, text string")).collect()
    assert [r.doc_id for r in kept] == [60, 60]


def test_shards_move_rows_only_to_the_new_one(spark):
    docs = frame(spark, [(i % 3000, "x") for i in range(4000)] + [(None, None)])
    weights = {0: 1.0, 1: 1.0, 2: 2.0}
    old = assign_shards(docs, "doc_id", weights).collect()
    new = {r.doc_id: r.shard for r in assign_shards(docs, "doc_id", weights | {3: 1.0}).collect()}
    assert all(new[r.doc_id] in (r.shard, 3) for r in old)
    size = Counter(r.shard for r in old)
    assert sorted((r.shard, r.slot) for r in old) == sorted((s, i) for s, n in size.items() for i in range(n))
    assert abs(size[2] / len(old) - 0.5) < 0.05


@pytest.mark.parametrize("block", [20_000, 60])
def test_nearest_vectors_equal_brute_force(spark, block):
    rng = np.random.default_rng(8)
    base = rng.normal(size=(600, 16))
    base[200:420] = base[7]  # many equal vectors
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(base)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16)]
    got = defaultdict(list)
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    for r in nearest(vectors, "vec_id % 100 = 0", block=block).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    hits = 0
    for q in range(0, 600, 100):
        distance = np.sqrt(((base - base[q]) ** 2).sum(axis=1))
        want = [i for i in np.lexsort((np.arange(600), distance)) if i != q][:10]
        hits += len(set(want) & set(got[q]))
        if 200 <= q < 420:
            assert got[q] == want
    assert {q: len(near) for q, near in got.items()} == dict.fromkeys(range(0, 600, 100), 10) and hits >= 0.9 * 60


def test_katz_scores_equal_brute_force_and_sum_to_one(spark):
    rng = random.Random(9)
    texts = [(i, " ".join(rng.choices(WORDS, weights=range(1, len(WORDS) + 1), k=rng.randint(0, 60)))) for i in range(300)]
    texts += [(300, "never met words"), (301, None)]
    pairs, single = defaultdict(Counter), Counter()
    sequence = {i: ["<", *(t or "").split(), ">"] for i, t in texts}
    held = {i for i in sequence if i % 10 == 0}
    for i, seq in sequence.items():
        if i not in held:
            single.update(seq[1:])
            for a, b in zip(seq, seq[1:], strict=False):
                pairs[a][b] += 1
    counts = Counter(n for p in pairs.values() for n in p.values())
    ratio = dict(enumerate(discounts(np.array([counts[r] for r in range(1, 7)], dtype=float)), 1))
    total = sum(single.values())

    def chance(a, b):
        alone = (single[b] or 1) / (total + 1)
        if a not in pairs:
            return alone
        own = pairs[a]
        size = sum(own.values()) + (not any(n <= 5 for n in own.values()))
        if own[b]:
            return own[b] * ratio.get(own[b], 1) / size
        free = 1 - sum(n * ratio.get(n, 1) for n in own.values()) / size
        return free / (1 - sum(single[w] / (total + 1) for w in own if own[w])) * alone

    for a in list(pairs):
        assert math.isclose(sum(chance(a, b) for b in [*single, "never"]), 1)
    for row in katz_scores(frame(spark, texts), "doc_id % 10 = 0").collect():
        seq = sequence[row.doc_id]
        assert math.isclose(row.score, sum(math.log10(chance(a, b)) for a, b in zip(seq, seq[1:], strict=False)), rel_tol=1e-9)
        assert (row.n_tokens, row.train_tokens, row.held_out) == (len(seq) - 1, total, row.doc_id in held)
        assert row.n_known == sum(w in single for w in seq[1:])


def test_katz_backs_off_to_every_words_own_count(spark):
    common = " ".join(f"c{i}" for i in range(70_000))
    texts = [(i, common) for i in (1, 2, 3)] + [(4, "rare x"), (5, "rare y"), (6, "scarce x")]
    held = [(10, "unmet rare x"), (20, "unmet scarce x")]
    score = {r.doc_id: r.score for r in katz_scores(frame(spark, texts + held), "doc_id % 10 = 0").collect()}
    # "rare" was counted twice as often as "scarce", and "x" makes up half as much of what follows it.
    assert math.isclose(score[10], score[20], rel_tol=1e-9)


def test_katz_counts_of_a_frequent_context_lie_in_several_tasks(spark):
    texts = [(i, " ".join(f"the w{i * 1000 + j}" for j in range(1000))) for i in range(20)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small tables would be put together
    try:
        counts = fit_katz(frame(spark, texts), 2).counts(2)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    the = xxhash.xxh64_intdigest(b"the") - (1 << 63)
    files = counts.where(f"before_1 = {the}").selectExpr("input_file_name() AS file").groupBy("file").count().collect()
    assert sum(r["count"] for r in files) == 20_000 and len(files) > 1 and max(r["count"] for r in files) < 15_000


def test_katz_of_longer_runs_equals_brute_force(spark):
    rng = random.Random(12)
    own = WORDS[:12]
    texts = [(i, " ".join(rng.choices(own, weights=range(1, 13), k=rng.randint(0, 40)))) for i in range(200)] + [(200, "never met")]
    sequence = {i: ["<", "<", *t.split(), ">"] for i, t in texts}
    counts = {k: defaultdict(Counter) for k in (1, 2, 3)}
    for i, seq in sequence.items():
        for at in range(2, len(seq)) if i % 10 else ():
            for k in counts:
                counts[k][tuple(seq[at - k + 1 : at])][seq[at]] += 1
    total, ratio = sum(counts[1][()].values()), {}
    for k in (2, 3):
        of = Counter(n for c in counts[k].values() for n in c.values())
        ratio[k] = dict(enumerate(discounts(np.array([of[r] for r in range(1, 7)], dtype=float)), 1))

    def chance(context, word):
        k = len(context) + 1
        if k == 1:
            return (counts[1][()][word] or 1) / (total + 1)
        found = counts[k].get(context)
        if not found:
            return chance(context[1:], word)
        size = sum(found.values()) + (min(found.values()) > 5)
        if found[word]:
            return found[word] * ratio[k].get(found[word], 1) / size
        free = 1 - sum(n * ratio[k].get(n, 1) for n in found.values()) / size
        return free / (1 - sum(chance(context[1:], w) for w, n in found.items() if n)) * chance(context[1:], word)

    rows = katz_scores(frame(spark, texts), "doc_id % 10 = 0", order=3).collect()
    assert len(rows) == len(texts)
    for row in rows:
        seq = sequence[row.doc_id]
        want = sum(math.log10(chance(tuple(seq[at - 2 : at]), seq[at])) for at in range(2, len(seq)))
        assert math.isclose(row.score, want, rel_tol=1e-9)


def test_katz_scores_without_numbers_and_of_later_texts(spark, monkeypatch):
    rng = random.Random(13)
    texts = [(i, " ".join(rng.choices(WORDS, weights=range(1, len(WORDS) + 1), k=rng.randint(0, 60)))) for i in range(200)]
    docs = frame(spark, [*texts, (200, "never met words"), (None, WORDS[0])])
    for order in (1, 2, 3):
        monkeypatch.setattr(katz, "NUMBERED", 1 << 20)
        want = {r.doc_id: r for r in katz_scores(docs, "doc_id % 10 = 0", order).collect()}
        monkeypatch.setattr(katz, "NUMBERED", 5)
        got = {r.doc_id: r for r in katz_scores(docs, "doc_id % 10 = 0", order).collect()}
        model = fit_katz(docs.where("doc_id IS NULL OR doc_id % 10 > 0"), order)
        later = {r.doc_id: r for r in score_katz(docs.where("doc_id % 10 = 0"), model).collect()}
        assert len(want) == 202 and want.keys() == got.keys() and len(later) == 21
        for rows in (got, later):
            for i, row in rows.items():
                assert (row.n_tokens, row.n_known) == (want[i].n_tokens, want[i].n_known)
                assert math.isclose(row.score, want[i].score, rel_tol=1e-9)
                assert math.isclose(row.base_score, want[i].base_score, rel_tol=1e-9)


def test_katz_runs_take_few_bytes(spark):
    rng = np.random.default_rng(14)
    texts = [(i, " ".join(f"w{w}" for w in rng.zipf(1.3, 1000) % 50_000)) for i in range(200)]
    docs = katz.marked(frame(spark, texts), "false")
    model = katz.number_words(docs, 3)
    size = katz.text_messages(docs, 3, model.numbers).selectExpr("sum(length(data))").first()[0]
    assert size < 8 * 200_000  # three hashes would take 24 bytes a word


def test_quality_is_learned_without_bad_labels(spark):
    rng = random.Random(11)
    good = [words(rng, rng.randint(20, 200)).capitalize() + "." for _ in range(900)]
    bad = [" ".join(w + rng.choice(["$$$", "%%%"]) for w in words(rng, 80).split()) for _ in range(150)]
    mixed = good[300:700] + bad[:80]
    rng.shuffle(mixed)
    model = fit_quality([t.encode() for t in good[:300]], [t.encode() for t in mixed])
    docs = frame(spark, list(enumerate(good[700:] + bad[80:])) + [(999, None)])
    scores = {r.doc_id: r.quality for r in score_quality(docs, model).collect()}
    assert abs(model.prior - 400 / 480) < 0.1
    assert sum(scores[i] >= 0.7 for i in range(200)) >= 190 and sum(scores[i] < 0.7 for i in range(200, 270)) >= 66
