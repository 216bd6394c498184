"""Removal of repeated strings and passages, against plain counting of all windows."""

import random
from collections import Counter

import numpy as np
import pytest

from playlog.llm import passages, suffixes
from tests.llm.rows import documents, odd_documents, prose


def expected(texts, window):
    """What remains of each sequence, from a count of every window."""
    seen = Counter(tuple(t[i : i + window]) for t in texts for i in range(len(t) - window + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - window + 1):
            if seen[tuple(t[i : i + window])] > 1:
                gone[i : i + window] = [True] * window
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append(([x for x, g in zip(t, gone, strict=True) if not g], sum(gone), runs))
    return out


def spliced(seed, count, passage_words):
    """Texts that share passages, whole and cut short, beside copies and a text that repeats itself."""
    chance = random.Random(seed)
    shared = [prose(1000 + seed * 10 + i, passage_words) for i in range(4)]
    texts = []
    for i in range(count):
        parts = [prose(seed * 100 + i, chance.randrange(5, 80))]
        for _ in range(chance.randrange(3)):
            words = chance.choice(shared).split()
            a = chance.randrange(len(words) // 2)
            parts += [" ".join(words[a : a + chance.randrange(5, len(words))]), prose(chance.random(), 9)]
        texts.append(" ".join(parts))
    return [*texts, texts[0], texts[1] + " tail", (prose(3, 60) + " ") * 3, "ab" * 400, ""]


def test_suffix_array_is_the_sorted_order():
    chance = np.random.default_rng(5)
    for n in (0, 1, 2, 7, 60, 300):
        for letters in (1, 2, 5, 200):
            symbols = np.append(chance.integers(1, letters + 1, n), 0)
            listed = symbols.tolist()
            assert suffixes.suffix_array(symbols).tolist() == sorted(range(n + 1), key=lambda i: listed[i:])


def longest_elsewhere(texts, which, at):
    """Length of the longest run from a place of one text that also starts at another place."""
    own, best = texts[which][at:], 0
    for i, other in enumerate(texts):
        for j in range(len(other)):
            if (i, j) != (which, at):
                n = 0
                while n < min(len(own), len(other) - j) and own[n] == other[j + n]:
                    n += 1
                best = max(best, n)
    return best


def test_factors_are_greedy():
    chance = random.Random(4)
    texts = [[chance.randrange(4) for _ in range(chance.randrange(1, 40))] for _ in range(8)]
    ends = np.cumsum([len(t) for t in texts])
    heads = ends - [len(t) for t in texts]
    index = passages.Index(np.array(sum(texts, []), dtype=np.uint64), ends, 35)
    found = {int(a): int(n) for a, _, n in zip(*passages.factors(index, heads), strict=True)}
    want = {}
    for which, text in enumerate(texts):
        at = 0
        while at < len(text):
            want[int(heads[which]) + at] = n = longest_elsewhere(texts, which, at)
            at += max(n, 1)
    assert found == want


@pytest.mark.parametrize(("window", "gram", "seed"), [(200, 32, 1), (40, 8, 2), (40, 8, 3)])
def test_repeated_strings_go(spark, window, gram, seed):
    texts = spliced(seed, 40, 90)
    rows = suffixes.remove_repeats(documents(spark, texts), window, gram).orderBy("doc_id").collect()
    want = expected([t.encode() for t in texts], window)
    assert [(list(r["kept"]), r["n_removed"], r["n_spans"]) for r in rows] == want
    assert sum(r["n_removed"] for r in rows) > 1000


@pytest.mark.parametrize(("window", "gram", "seed"), [(35, 8, 1), (12, 4, 2)])
def test_repeated_passages_go(spark, window, gram, seed):
    texts = spliced(seed, 40, 90)
    rows = passages.remove_repeats(documents(spark, texts), window, gram).orderBy("doc_id").collect()
    want = expected([t.encode().split() for t in texts], window)
    assert [(bytes(r["kept"]).split(), r["n_removed"]) for r in rows] == [w[:2] for w in want]
    assert sum(r["n_removed"] for r in rows) > 300


@pytest.mark.parametrize("chunk", [3, 20_000])
def test_a_very_common_anchor_is_compared_in_parts(spark, monkeypatch, chunk):
    """Many different texts around one common run of words: all land under one anchor."""
    from playlog.llm import repeats

    monkeypatch.setattr(repeats, "CHUNK_REGIONS", chunk)
    monkeypatch.setattr(repeats, "BLOCK_REGIONS", 5)
    common = prose(1, 10)
    texts = [f"{prose(50 + i % 17, 6)} {common} {prose(90 + i % 13, 6)}" for i in range(60)]
    rows = passages.remove_repeats(documents(spark, texts), 14, 5).orderBy("doc_id").collect()
    want = expected([t.encode().split() for t in texts], 14)
    assert [(bytes(r["kept"]).split(), r["n_removed"]) for r in rows] == [w[:2] for w in want]


@pytest.mark.parametrize(("operator", "size"), [(suffixes, "n_bytes"), (passages, "n_words")])
def test_odd_rows(spark, operator, size):
    docs = odd_documents(spark)
    rows = operator.remove_repeats(docs).collect()
    assert len(rows) == docs.count()
    by_id = {r["doc_id"]: r for r in rows}
    assert by_id[0][size] == by_id[1][size] == 0
    assert bytes(by_id[0]["kept"]) == b""
    assert bytes(by_id[10]["kept"]) == b""  # one word again and again
    assert bytes(by_id[7]["kept"]) == b""  # a copy of document 8
    assert operator.remove_repeats(docs.limit(0)).collect() == []
