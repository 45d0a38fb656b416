"""Personal data, licences, anchors and toxicity of single texts."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from leasemart.llm import anchors, licenses, personal_data, toxicity
from leasemart.llm.window_network import Trainer, WindowNetwork, cut, word_features

# Made up for the tests; none of these belongs to anyone.
PRIVATE = [
    "mail a.b+c@mail.example.org or x@y, a@b.cc%d@e.f.g. 1.2.3.4.5 and 300.1.1.1 0010.0.0.1",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112 or 41111111111111110000; +1 (212) 555-0100 and +12 34",
    'password=7602ad27cf5550de1c and token = "1beb58b8af68854f0e01b4ad40cdbb6ae7f578ae" call 415-555-0100',
    "@" * 50 + "a@" * 2000 + "1." * 3000, "9" * 20000, "é😀 1.1.1.1", "", None,
]
PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(?:\.[0-9]+){3}",
            "card": r"[0-9](?:[ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}


def valid(kind, hit):
    digits = [int(c) for c in hit if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in hit.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and sum(
            d if k % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for k, d in enumerate(reversed(digits))) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def test_checked_spans_equal_a_plain_search(spark):
    rows = list(enumerate(PRIVATE))
    got = {r.doc_id: r for r in personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        found = sorted((m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, p) in enumerate(PATTERNS.items())
                       for m in re.finditer(p, text or "") if valid(kind, m[0]))
        spans = [s for *_, s in found]
        assert got[i].base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(got[i].spans.split(",")) | {""}
        assert [got[i][f"n_{k}"] for k in PATTERNS] == [sum(s.startswith(k) for s in spans) for k in PATTERNS]


def test_classifier_adds_the_prior_once(spark):
    """Log odds from counts, against Bayes' rule worked out by hand."""
    rows = [("credential", 2, True, 30, 0.9), ("credential", 4, True, 10, 0.2), ("local_phone", 1, False, 60, 0.1)]
    votes = spark.createDataFrame(rows, "kind string, length int, parted boolean, n long, p double")
    prior, weights = personal_data.train_classifier(votes, F.col("p"))

    def odds(kept):
        return (sum(n * p for *_, n, p in kept) + 1) / (sum(n * (1 - p) for *_, n, p in kept) + 1)

    assert np.isclose(prior, np.log(odds(rows)))
    for k, f in enumerate(("kind", "length", "parted")):
        for value in {r[k] for r in rows}:
            want = np.log(odds([r for r in rows if r[k] == value]) / odds(rows))
            assert np.isclose(weights[f][str(value).lower() if f == "parted" else str(value)], want)


def test_key_phrases_equal_a_plain_search():
    """Starts on which rare words agree, against a comparison at every place, whatever words are rare."""
    random.seed(5)
    vocabulary = ["gnu", "general", "public", "license", "lesser", "cc", "by", "nc", "mit", "x"]
    for _ in range(200):
        index = licenses.TemplateIndex(licenses.NAMES + licenses.TEXTS, {w.encode(): random.randrange(9) for w in vocabulary})
        words = [w.encode() for w in random.choices(vocabulary, k=random.randrange(300))]
        for _ in range(random.randrange(5)):
            at = random.randrange(len(words) + 1)
            words[at:at] = random.choice(list(index.anchors))
        want = {k: [i for i in range(len(words)) if tuple(words[i:i + len(k)]) == k] for k in index.anchors}
        got = index.phrases(words)
        assert {k: v for k, v in got.items() if v} == {k: v for k, v in want.items() if v}


def test_licence_texts_need_all_their_key_phrases():
    index = licenses.TemplateIndex(licenses.TEXTS, {})
    by_label = {t.label: t for t in reversed(licenses.TEXTS)}
    clauses = licenses.words_of(by_label["bsd-3-clause"].text)
    assert (3, "bsd-3-clause", 1.0) in index.find([b"x"] * 3 + clauses)
    filled = b" ".join(clauses).replace(b"the copyright holder", b"the example works of a town and its friends").split()
    assert [(label, share > 0.8) for _, label, share in index.find(filled)] == [("bsd-3-clause", True)]
    assert index.find(clauses[:30]) == []  # ends before the second key phrase
    assert index.find(clauses[:30] + [b"x"] * 60 + clauses[30:]) == []  # too far apart
    for t in licenses.TEXTS:
        assert (0, t.label, 1.0) in index.find(licenses.words_of(t.text))


def test_licences_equal_a_plain_search(spark, odd_docs, no_docs):
    texts = ["Under the MIT-License, mit license. GNU General\nPublic  License", "cc by cc by", "by cc", "", None,
             "Redistribution and use in source and binary forms, with or without modification", "é MIT License"]
    got = {r.doc_id: r for r in licenses.scan_licenses(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").lower())
        places = [(k, t.label) for t in licenses.NAMES for k in range(len(words))
                  if words[k:k + len(t.text.split())] == t.text.split()]
        starts = [k for k, _ in places]
        assert tuple(got[i])[1:6] == (len(words), len(places), min(starts, default=None), max(starts, default=None),
                                      ",".join(sorted({name for _, name in places})))
    assert got[5].labels == "bsd" and 0 < got[5].score < 1
    assert licenses.scan_licenses(odd_docs).count() == odd_docs.count()
    assert licenses.scan_licenses(no_docs).count() == 0


def test_anchors_are_the_same_wherever_texts_agree():
    r = random.Random(3)
    common = "".join(r.choices("abcdefgh ", k=900))
    a, b = "x" * 37 + common, "".join(r.choices("abc", k=222)) + common + "tail"
    found = [dict(zip(*(v.tolist() for v in anchors.syncmers(t)))) for t in (a, b)]
    inside = {p - 37: h for p, h in found[0].items() if p >= 37}
    assert len(inside) > 60
    assert inside == {p - 222: h for p, h in found[1].items() if 222 <= p <= 222 + 900 - anchors.K}
    assert anchors.likeness(anchors.fingerprint(a), anchors.fingerprint(a)) == 1.0


def test_long_texts_show_a_short_passage_they_share():
    r = random.Random(6)

    def text(n):
        return " ".join("".join(r.choices("abcdefghijklmnop", k=5)) for _ in range(n))

    for _ in range(10):
        passage = text(50)
        a, b = (f"{text(n)} {passage} {text(20_000 - n)}" for n in (4_000, 15_000))
        prints = anchors.fingerprint(a), anchors.fingerprint(b)
        shifts = {prints[1][h] - prints[0][h] for h in prints[0].keys() & prints[1].keys()}
        assert b.index(passage) - a.index(passage) in shifts
        assert anchors.likeness(*prints) > 0
    assert anchors.likeness(anchors.fingerprint(text(20_000)), anchors.fingerprint(passage)) < 0.01


def test_fingerprints_and_edits_follow_the_order_of_ids(spark, no_docs):
    r = random.Random(4)
    rows = [(i * 7, "".join(r.choices("abcdefgh ", k=r.choice([0, 3, 40, 700])))) for i in range(60)] + [(1000, None)]
    docs = spark.createDataFrame(r.sample(rows, len(rows)), "doc_id long, text string").repartition(5)
    got = {x.doc_id: x for x in anchors.compare_fingerprints(docs).collect()}
    assert len(got) == len(rows)
    for k, (i, text) in enumerate(rows):
        after = rows[(k + 1) % len(rows)][1] or ""
        new = anchors.edited(text or "", after)[0]
        assert got[i].edited_sha256 == hashlib.sha256(new.encode()).hexdigest()
        assert got[i].fingerprint == anchors.as_text(anchors.fingerprint(text or ""))
        assert got[i].edited_fingerprint == anchors.as_text(anchors.fingerprint(new))
        assert got[i].near_next == anchors.likeness(anchors.fingerprint(text or ""), anchors.fingerprint(after))
    assert anchors.compare_fingerprints(no_docs).count() == 0


def test_fingerprints_of_rows_with_missing_and_shared_ids(spark):
    rows = [(None, f"no id {i} " * 9) for i in range(4)] + [(5, "five " * 20), (5, "other five " * 20), (6, None)]
    for part in (rows, rows[:4], rows[:1]):
        docs = spark.createDataFrame(part, "doc_id long, text string").repartition(3)
        got = anchors.compare_fingerprints(docs.selectExpr("*", "'a' AS place", "1 AS slice")).collect()
        assert sorted((r.doc_id or 0, r.n_chars) for r in got) == sorted((i or 0, len(t or "")) for i, t in part)


def test_word_features_do_not_depend_on_neighbours():
    words = [b"plain", b"a^b", b"^", b"^^x^", b"last"]
    features, starts = word_features(words)
    ends = [*starts[1:], len(features)]
    for word, a, b in zip(words, starts, ends):
        assert features[a:b].tolist() == word_features([word])[0].tolist()


def test_gradients_agree_with_small_changes_of_the_weights():
    net = WindowNetwork.new(3)
    words = [f"w{i}".encode() for i in range(40)]
    index, _ = cut([np.arange(40, dtype=np.int32), np.arange(7, dtype=np.int32)])
    labels = np.array([1, 0, 1][:len(index)], np.float32)

    def loss():
        z = Trainer(net, words).logits(index).astype(float)
        return np.mean(np.log1p(np.exp(z)) - labels * z)

    class Recorder(Trainer):
        def _move(self, weights, squares, grad, at):
            found.append((weights, grad, at))

    found = []
    Recorder(net, words).step(index, labels)
    for weights, grad, at in found:
        place = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        full = (at[place[0]], *place[1:]) if at is not ... else place
        before, step = weights[full], np.float32(0.01)
        weights[full] = before + step
        up = loss()
        weights[full] = before - step
        down = loss()
        weights[full] = before
        assert np.isclose((up - down) / (2 * step), grad[place], rtol=0.05, atol=2e-4)


def test_toxicity_of_held_out_texts(spark, odd_docs, no_docs):
    r = random.Random(2)
    plain = ["".join(r.choices("aeioulnrst", k=r.randint(2, 8))) for _ in range(400)]
    rows = []
    for i in range(500):  # made-up words; those that start with "grumbf" stand for insults
        text = r.choices(plain, k=r.randint(5, 200))
        toxic = i % 4 == 0
        if toxic:
            text[r.randrange(len(text))] = "grumbf" + r.choice(plain)
        rows.append((i, " ".join(text), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = toxicity.score_documents(table.select("doc_id", "text"), table.select("doc_id", "toxic")).filter("held_out").collect()
    toxic = {i: t for i, _, t in rows}
    assert len(got) > 100
    assert np.mean([g.predicted == toxic[g.doc_id] for g in got]) > 0.95
    clashing = table.selectExpr("doc_id", "text", "'a' AS toxic", "'b' AS labelled", "'c' AS weights")
    again = toxicity.score_documents(clashing, table.select("doc_id", "toxic")).filter("held_out").collect()
    assert {r.doc_id: r.score for r in again} == {r.doc_id: r.score for r in got}
    labels = table.select("doc_id", F.lit(0).alias("toxic"))
    assert {x.score for x in toxicity.score_documents(odd_docs, labels).collect()} == {0.0}
    assert toxicity.score_documents(no_docs, labels).count() == 0
