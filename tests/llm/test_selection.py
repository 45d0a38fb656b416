"""Similarity joins, importance sampling and whitening against plain versions of each."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from leasemart.llm import exact_spectrum, importance, prefix_join, whitening


def runs(text):
    words = re.findall("[^ \t-\r]+", (text or "").encode().lower().decode())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_join(rows):
    """(doc_id, number of runs, component) of every row, by comparing every pair."""
    sets = [runs(t) for _, t in rows]
    of = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if of[i] != of[j] and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            of = [of[i] if x == of[j] else x for x in of]
    least = [min((r[0] for r, x in zip(rows, of) if x == own and r[0] is not None), default=None) for own in of]
    return sorted(((i, len(s), c) for (i, _), s, c in zip(rows, sets, least)), key=str)


def joined(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    return sorted((tuple(r) for r in prefix_join.similar_texts(docs).collect()), key=str)


def test_join_of_odd_rows(spark, odd_rows, odd_docs, no_docs):
    assert joined(spark, odd_rows) == plain_join(odd_rows)
    assert prefix_join.similar_texts(odd_docs).count() == len(odd_rows)
    assert prefix_join.similar_texts(no_docs).count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_join_of_texts_around_the_limit(spark, seed):
    """Chains of edits, passages that many texts share, and texts with equal prefixes that differ elsewhere."""
    r = random.Random(seed)
    rows = []
    for family in range(12):
        base = [f"f{family}w{i}" for i in range(r.choice([3, 5, 9, 40, 150]))]
        for _ in range(14):
            text = list(base)
            for _ in range(r.randint(0, 3)):
                text[r.randrange(len(text))] = r.choice(["x", "y", f"z{r.random()}"])
            rows.append(" ".join(text[r.randint(0, len(text) // 9):]))
            base = text if r.random() < 0.4 else base
    passages = [" ".join(f"p{k}w{i}" for i in range(30)) for k in range(5)]
    for _ in range(90):
        rows.append(" ".join(r.sample(passages, r.randint(2, 5))) + " " + " ".join(f"o{r.random()}" for _ in range(r.randint(0, 25))))
    rows = list(enumerate(r.sample(rows, len(rows))))
    assert joined(spark, rows) == plain_join(rows)


def test_members_of_groups_are_linked_even_if_the_first_ones_are_not(spark):
    """Combinations of passages: all runs are common ones, so that many texts have the same prefix."""
    r = random.Random(9)
    passages = [" ".join(f"p{k}w{i}" for i in range(12)) for k in range(9)]
    rows = list(enumerate(" ".join(r.sample(passages, 8)) for _ in range(160)))
    assert joined(spark, rows) == plain_join(rows)


def test_near_copies_are_joined_by_few_comparisons(spark, monkeypatch):
    """Made-up copies of one text, most of them with a similarity around the limit to each other."""
    r = random.Random(3)
    base = [f"b{i}" for i in range(150)]
    rows = [(0, " ".join(base))]
    for i in range(1, 300):
        text = list(base)
        for _ in range(r.randint(1, 8)):
            k = r.randrange(len(text))
            text[k:k + r.randint(0, 1)] = r.choice([[], [f"x{r.random()}"]])
        rows.append((i, " ".join(text)))
    compared, linked = [], prefix_join._linked

    def counted(pairs, sets):
        compared.append(pairs.count())
        return linked(pairs, sets)

    monkeypatch.setattr(prefix_join, "_linked", counted)
    assert joined(spark, rows) == plain_join(rows)
    assert sum(compared) < 2 * len(rows)


def plain_features(text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in found]


def test_importance_sample_equals_a_plain_version(spark, odd_docs, odd_rows, no_docs):
    r = random.Random(8)
    vocabulary = ["Apple", "pear's", "ÄRGER", "naïve", "x1", "漢字", "tree-house", "of", "THE"]
    rows = [(i, " ".join(r.choices(vocabulary, k=r.choice([0, 1, 19, 20, 60])))) for i in range(120)] + [(500, None)]
    target = [("apple pear of the tree",), (None,)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    wanted = spark.createDataFrame(target, "text string")
    got = {x.doc_id: x for x in importance.importance_sample(docs, wanted).collect()}

    s, t = (Counter(f for text in texts for f in plain_features(text)[1])
            for texts in ([x for _, x in rows], [x for x, in target]))
    scores = {}
    for i, text in rows:
        n_words, found = plain_features(text)
        gains = [math.floor(1000 * math.log((t[f] + 1) * (s.total() + 10_000) / ((s[f] + 1) * (t.total() + 10_000))))
                 for f in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        assert (got[i].n_features, got[i].weight, got[i].score) == (len(found), weight, score)
        if n_words >= 20:
            scores[i] = score
    best = sorted(scores, key=lambda i: (-scores[i], i))[:len(scores) // 4]
    assert best and {i: x.rank for i, x in got.items() if x.rank} == {i: k + 1 for k, i in enumerate(best)}
    assert importance.importance_sample(odd_docs, wanted).count() == len(odd_rows)
    assert importance.importance_sample(no_docs, wanted).count() == 0
    assert importance.importance_sample(docs, wanted.limit(0)).count() == len(rows)


def test_spectrum_of_known_matrices():
    a = np.array([[2, 1, 0], [1, 2, 0], [0, 0, 3]], object)  # eigenvalues 3, 3 and 1
    assert exact_spectrum.characteristic_polynomial(a) == [-9, 15, -7, 1]
    roots, vectors = exact_spectrum.leading_components(a, 3)
    assert np.allclose([float(x) for x in roots], [3, 3, 1], rtol=1e-15)
    v = vectors.astype(float)
    assert np.allclose(v @ v.T, np.eye(3), atol=1e-14) and np.allclose(v @ a.astype(float), np.diag([3, 3, 1]) @ v, atol=1e-13)
    assert len(exact_spectrum.leading_components(np.outer([1, 2, 3], [1, 2, 3]).astype(object), 3)[0]) == 1


def test_whitened_vectors(spark):
    r = np.random.default_rng(3)
    vectors = (r.standard_normal((300, 5)) @ r.standard_normal((5, 5))).tolist()
    odd = [None, [1.0, None, 0.0, 0.0, 0.0], [math.nan] * 5, [math.inf] * 5, [1.0, 2.0], []]
    rows = list(enumerate(vectors + vectors[:40] + odd))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    got = {(g.vec_id, g.component): g for g in whitening.whiten(table).collect()}
    x = np.floor(64 * np.array(vectors + vectors[:40])).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    assert len(got) == 5 * len(x)
    for k in range(5):
        value, axis = values[-1 - k], axes[:, -1 - k]
        want = (x - total / n) @ axis / np.sqrt(value)
        found = np.array([got[i, k + 1].whitened for i in range(len(x))])
        assert min(abs(found - want).max(), abs(found + want).max()) < 1e-8
        assert got[0, k + 1].explained == pytest.approx(value / values.sum(), rel=1e-9)
    assert all(got[i, 1].deviation == int(((n * x[i] - total) ** 2).sum()) for i in range(len(x)))
    assert got[0, 1].n == n and got[0, 1].identity_error < 1e-12
    assert whitening.whiten(table.limit(0)).count() == 0
    assert whitening.whiten(table.filter("vec_id = 3").union(table.filter("vec_id = 3"))).count() == 0
