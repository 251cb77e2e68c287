"""Spelling variants, hard negatives and quality rules against plain comparisons. All texts are made up."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from reelstats.llm import negatives, spelling
from reelstats.session import Materializer
from tests.llm.helpers import LOWER, ODD, table


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def misspelt_texts() -> list[str | None]:
    rng = random.Random(3)
    stems = ["".join(rng.choice("abcdé") for _ in range(rng.randint(6, 9))) for _ in range(30)] + ["aaaaaaa", "z" * 300]
    texts = []
    for _ in range(400):
        words = []
        for _ in range(rng.randint(1, 60)):
            word = rng.choice(stems[: rng.randint(1, len(stems))])
            if rng.random() < 0.3:
                at = rng.randrange(len(word))
                word = word[:at] + rng.choice(["", "a", "Bc", word[at] * 2]) + word[at + 1 :]
            words.append(word)
        texts.append(rng.choice([" ", ", ", "-", "7"]).join(words))
    return texts + ODD


def test_spelling_variants_equal_a_comparison_of_all_words(spark):
    texts = misspelt_texts()
    counts: Counter[str] = Counter()
    for doc, text in enumerate(texts):
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = word.translate(LOWER)
            check = zlib.crc32(f"{doc}:{word}".encode())
            if check % 199 == 0:
                word = word[: check % len(word)] + word[check % len(word) + 1 :]
            counts[word] += len(word) >= 6
    counts = Counter({w: n for w, n in counts.items() if n >= 5})
    near = {w: [x for x in counts if one_edit_apart(w, x)] for w in counts}
    forms = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    forms = {w: x if x and counts[x] >= 5 * counts[w] else None for w, x in forms.items()}
    assert sum(x is not None for x in forms.values()) > 50

    def root(word: str) -> str:
        return root(forms[word]) if forms[word] else word

    expected = {w: (forms[w], root(w), n, len(near[w]), counts.get(forms[w])) for w, n in counts.items()}
    found = spelling.spelling_variants(table(spark, texts)).collect()
    assert len(found) == len(expected) and {r[0]: tuple(r)[1:] for r in found} == expected
    assert spelling.spelling_variants(table(spark, texts).limit(0)).count() == 0


def test_near_words_are_the_same_in_several_rounds(spark):
    store = Materializer(spark, "test-spelling")
    words = store.save(spelling.vocabulary(table(spark, misspelt_texts())))
    once, often = (sorted(map(tuple, spelling.near_words(words, store, size).collect())) for size in (10**6, 400))
    assert once == often and len(once) > 100


def plain_negatives(rows: list[tuple]) -> list[tuple]:
    kept = {}
    for key, vector, label in rows:
        if label is not None and vector is not None and all(x is not None and np.isfinite(x) for x in vector):
            kept[key] = ((label + 1) % 10 if key % 7 == 0 else label, [int(np.floor(256 * float(x))) for x in vector])
    out = []
    for anchor, (label, vector) in kept.items():
        if anchor % 100 == 0:
            scores = sorted((-sum(a * b for a, b in zip(vector, v)), k) for k, (_, v) in kept.items() if k != anchor)
            for least, positive in [(s, k) for s, k in scores if kept[k][0] == label][:5]:
                fits = [(s, k) for s, k in scores if kept[k][0] != label and 30 * -least <= 100 * -s <= 90 * -least]
                out += [(anchor, positive, n, k, -least, -s) for n, (s, k) in enumerate(fits[:10], 1)]
    return sorted(out)


def test_hard_negatives_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(8, 12))
    rows = [(k, [float(x) for x in centres[k % 8] * rng.integers(0, 2) + rng.normal(size=12) * 0.3], int(rng.integers(0, 10))) for k in range(0, 1500)]
    rows += [(k + 1500, v, label) for k, v, label in rows[:200]]  # equal scores
    rows += [(1701, None, 1), (1800, [None] * 12, 1), (1900, [float("nan")] * 12, 2), (2000, [1.0] * 12, None), (2100, [0.5] * 3, 3), (2200, [], 3)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").selectExpr("*", "1 as id", "'x' as rank").repartition(3)
    expected = plain_negatives([tuple(r)[:3] for r in docs.collect()])
    assert sorted(map(tuple, negatives.hard_negatives(docs).collect())) == expected and len(expected) > 300
    monkeypatch.setattr(negatives, "TREE", 4)
    monkeypatch.setattr(negatives, "TREES_BYTES", 1000)
    assert sorted(map(tuple, negatives.hard_negatives(docs).collect())) == expected
    assert negatives.hard_negatives(docs.limit(0)).count() == 0


def test_bounds_spare_far_candidates():
    rng = np.random.default_rng(2)
    vectors = np.concatenate([rng.normal(size=(200, 6)) + 30 * np.eye(6)[k] for k in range(6)])
    tree = negatives.spanning_tree(np.arange(60), np.zeros(60), vectors[::20])
    assert sorted(tree.parents)[:2] == [0, 0] and all(tree.parents[1:] < np.arange(1, 60))
    every = tree.vectors @ vectors.T
    for k, rows, scores in negatives.scored(tree, vectors, np.full(60, 700.0), np.full(60, 900.0)):
        assert sorted(rows) == np.flatnonzero((every[k] >= 700) & (every[k] <= 900)).tolist() and scores == pytest.approx(every[k][rows])
