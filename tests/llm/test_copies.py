"""Exact and near copies against a comparison of all pairs."""

import hashlib
from collections import defaultdict
from itertools import combinations

import numpy as np

from leasemart.llm import exact_copies, near_copies
from leasemart.operators.graph import components


def lower(text):
    return (text or "").encode().lower()


def test_exact_copies_equal_grouping_by_text(odd_docs, odd_rows):
    groups = defaultdict(list)
    for i, t in odd_rows:
        groups[lower(t)].append(i)
    want = []
    for i, t in odd_rows:
        ids = [x for x in groups[lower(t)] if x is not None]
        keep = max(ids) if ids else None
        want.append((i, keep, len(groups[lower(t)]), i == keep, hashlib.sha256(lower(t)).hexdigest()))
    got = [tuple(r) for r in exact_copies.exact_copies(odd_docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_filters_of_partitions_merge_to_the_filter_of_all(spark):
    numbers = [(int(x),) for x in np.random.default_rng(1).integers(-2 ** 63, 2 ** 63 - 1, 200)]
    table = spark.createDataFrame(numbers + numbers[:50] + numbers[:9], "fingerprint long").repartition(5)
    got = exact_copies.repeated_fingerprints(exact_copies.partition_filters(table, 4), 4).collect()
    assert {(r[0], r[1]) for r in got} == {(x, 3 if k < 9 else 2) for k, (x,) in enumerate(numbers[:50])}


def all_pairs_components(rows):
    """Components by comparing every pair of texts."""
    runs = defaultdict(set)
    for i, t in rows:
        if i is not None:
            words = lower(t).split()
            runs[i] |= ({tuple(words[k:k + 5]) for k in range(len(words) - 4)} if len(words) >= 5
                        else {tuple(words)} if words else set())
    of = {i: i for i in runs}
    for a, b in combinations(sorted(runs), 2):
        if runs[a] and 100 * len(runs[a] & runs[b]) >= 75 * len(runs[a] | runs[b]):
            old, new = max(of[a], of[b]), min(of[a], of[b])
            of = {i: new if c == old else c for i, c in of.items()}
    return of, {i: len(r) for i, r in runs.items()}


def check_near(spark, rows):
    of, sizes = all_pairs_components(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = near_copies.near_copies(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id, r.kept) == (sizes[r.doc_id], of[r.doc_id], of[r.doc_id] == r.doc_id)


def test_near_copies_of_odd_rows(spark, odd_rows):
    check_near(spark, odd_rows)


def test_near_copies_of_chains_and_of_texts_with_a_common_passage(spark):
    r = np.random.default_rng(5)
    passage = [f"p{i}" for i in range(60)]
    rows, text = [], [f"c{i}" for i in range(120)]
    for i in range(40):  # each differs a little from the one before, so the ends are linked only through the others
        text = list(text)
        text[int(r.integers(0, 120))] = f"n{i}"
        rows.append((100 - i, " ".join(text)))
    for i in range(150):  # most of these are just below the limit
        own = [f"o{i}_{k}" for k in range(int(r.integers(8, 16)))]
        rows.append((200 + i, " ".join(passage + own)))
    check_near(spark, rows)


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(1, 60)]
    star = [(100, i) for i in range(101, 160)]
    got = {r.node: r.component for r in components(spark.createDataFrame(path + star, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 61)} | {i: 100 for i in range(100, 160)}


def test_no_documents(no_docs):
    assert exact_copies.exact_copies(no_docs).count() == 0
    assert near_copies.near_copies(no_docs).count() == 0
