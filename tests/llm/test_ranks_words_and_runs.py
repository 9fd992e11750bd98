"""Ranked search, word encoding and periodic runs against plain versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from labortide.llm import periodic_runs, ranked_search, word_ids

SCHEMA = "doc_id long, text string, a string, runs string, unit string, score string, item string, units long"


def table(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    rows = [(i, t, "x", "x", "x", "x", "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("frequent", [0, 40, word_ids.FREQUENT])
def test_words_encode_and_decode_as_the_library_does(spark, vocabulary, frequent):
    from tokenizers import Tokenizer

    rng = random.Random(frequent)
    signs = "abzAZ09'\"-<|>.,! \t\n\x0b\x1c\x1f\x7f́̈éÉñß×÷—’“…\xa0 中か①²½İıŉǰΣςẞ😀‍️⃣ʼnﬁᄀ각क्ष"
    texts = [None, "", "  ", "Don't, it's 's'top", "<|endoftext|><|ENDOFTEXT|> a<|startoftext|>b <<|endoftext|>>", "word " * 30_000, "x" * 3000]
    texts += ["".join(rng.choices(signs, k=rng.randint(1, 40))) + rng.choice(["", "<|endoftext|>", "'s"]) for _ in range(800)]
    docs = table(spark, texts).union(table(spark, ["rare"]).withColumn("doc_id", F.lit(None).cast("long")))
    encoded = word_ids.with_decoded(word_ids.encode_words(docs, vocabulary, frequent), vocabulary)
    found = {r.doc_id: (r.piece_ids, r.decoded) for r in encoded.collect()}
    library = Tokenizer.from_file(vocabulary)
    for i, text in [*enumerate(texts), (None, "rare")]:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i] == (ids, library.decode(ids, skip_special_tokens=False))


def plain_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length, root = at - start + period, words[start : start + period]
            smaller = any(period % d == 0 and root == root[:d] * (period // d) for d in range(1, period))
            if length >= max(6, 4 * period) and at > start and not smaller:
                found.append((start, length, period))
            at += at == start
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("tile", [8, 64, periodic_runs.TILE_WORDS])
def test_runs_equal_a_look_at_every_period(spark, monkeypatch, tile):
    rng = random.Random(tile)
    texts = []
    for _ in range(200):
        words = rng.choices("abcdefgh"[: rng.randint(1, 8)], k=rng.randint(1, 300))
        for _ in range(rng.randint(0, 3)):
            start = rng.randrange(len(words))
            period = rng.randint(1, 1 + (len(words) - start) // 4)
            for i in range(start, min(len(words), start + rng.randint(3, 9) * period)):
                words[i] = words[start + (i - start) % period]
        texts.append(words)
    found = []
    pieces = {}
    monkeypatch.setattr(periodic_runs, "TILE_WORDS", tile)
    hashes = [periodic_runs.word_hashes([w.encode() for w in words]) for words in texts]
    for text, period, start, stop in sorted(periodic_runs.pieces_of_runs(hashes).tolist()):
        known = pieces.setdefault((text, period), [])
        if known and start <= known[-1][1]:
            known[-1][1] = max(known[-1][1], stop)
        else:
            known.append([start, stop])
    for i, words in enumerate(texts):
        runs = [(a, b - a + p, p) for (t, p), all_runs in pieces.items() if t == i for a, b in all_runs]
        found = sorted((r for r in runs if r[1] >= max(6, 4 * r[2])), key=lambda r: (r[0], r[2]))
        assert found == plain_runs(words)


def test_runs_are_collapsed_to_their_first_period(spark):
    long = [str(i % 30_000) for i in range(125_000)]  # over several tiles
    texts = [None, "", " \n", "a b " * 3, "a\tb\n" * 4 + "c", "no no no no no no no yes", "x " * 50_000, " ".join(long), "y" * 100_000]
    docs = table(spark, texts).union(table(spark, ["z " * 9] * 2).withColumn("doc_id", F.lit(None).cast("long")))
    rows = periodic_runs.collapse_runs(docs).collect()
    found = {r.doc_id: ([tuple(x) for x in r.runs], r.kept_text) for r in rows}
    assert len(rows) == len(texts) + 2
    assert found[None] == ([(0, 9, 1)], "z")
    assert found[0] == found[1] == found[2] == ([], "")
    assert found[3] == ([], "a b a b a b")
    assert found[4] == ([(0, 8, 2)], "a b c")
    assert found[5] == ([(0, 7, 1)], "no yes")
    assert found[6] == ([(0, 50_000, 1)], "x")
    assert found[7] == ([(0, 125_000, 30_000)], " ".join(long[:30_000]))
    assert found[8] == ([], texts[8])


def plain_ranks(texts, items, count):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    docs = [(i, Counter(terms(t)), len(terms(t))) for i, t in enumerate(texts) if terms(t)]
    total, held = sum(n for *_, n in docs), Counter(t for _, times, _ in docs for t in times)
    ranks = set()
    for item, text in items:
        weight = {t: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * held[t] + 1))) for t in set(terms(text))}
        scores = []
        for i, times, n in docs:
            norm = 8 * (10 + 90 * n * len(docs) // total)
            score = sum(w * (10**9 * times[t] // (1000 * times[t] + norm)) for t, w in weight.items() if times[t])
            scores.append((-score, i))
        ranks |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0])[:count], 1)}
    return ranks


@pytest.mark.parametrize(("leaf", "together"), [(2, 30), (ranked_search.LEAF_DOCS, ranked_search.TERMS_TOGETHER)])
def test_ranks_equal_the_scores_of_all_documents(spark, monkeypatch, leaf, together):
    monkeypatch.setattr(ranked_search, "TERMS_TOGETHER", together)
    rng = random.Random(leaf)
    words = ["".join(rng.choices("abcdé1", k=rng.randint(1, 3))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=int(rng.paretovariate(0.7)) % 400 + 1)) for _ in range(300)]
    texts += [None, "", "!?", texts[0], texts[0].upper(), texts[1] + ", " + texts[2], "a " * 20_000]
    items = [(f"q{i}", " ".join(rng.choices(words, k=rng.randint(1, 12)))) for i in range(12)] + [("none", None), ("rare", "unheard")]
    queries = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id string, text string, term long")
    found = ranked_search.rank_documents(table(spark, texts).repartition(3), queries, 7)
    assert {tuple(r) for r in found.collect()} == plain_ranks(texts, items, 7)


def test_small_trees_find_the_best_as_large_ones_do():
    np = ranked_search.np
    rng = np.random.default_rng(1)
    values = rng.integers(0, 50, (500, 20)) * (rng.random((500, 20)) < 0.2)
    values[:, 0] += 1
    row, term = np.nonzero(values)
    tree = ranked_search.BallTree(row, term, values[row, term], 20)
    weights = np.arange(20)
    scores, best = values @ weights, ranked_search.Best(5)
    for docs, found in tree.search(np.arange(20), weights.astype(float), weights, best.least):
        assert (scores[docs] == found).all()
        best.add(docs.tolist(), found)
    assert [r[2] for r in best.rows] == np.lexsort((np.arange(500), -scores))[:5].tolist()


def test_tables_without_rows(spark, vocabulary):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([("q", "word")], "item_id string, text string")
    assert word_ids.with_decoded(word_ids.encode_words(none, vocabulary), vocabulary).count() == 0
    assert periodic_runs.collapse_runs(none).count() == 0
    assert ranked_search.rank_documents(none, items).count() == 0
    assert ranked_search.rank_documents(table(spark, ["word"]), items.limit(0)).count() == 0
