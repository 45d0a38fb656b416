"""The mix of sources, web archives, and the pipeline of all stages."""

import hashlib
import io
import os
from collections import Counter, defaultdict

import numpy as np

import corpus_pipeline
from leasemart.context import shared_folder
from leasemart.llm import mixture, warc


def shares(sizes, weights, total, most):
    """Targets by filling up sources one after the other."""
    left, open_, out = total, dict(enumerate(sizes)), {}
    while open_:
        unit = left / sum(weights[i % len(weights)] for i in open_)
        full = {i for i, s in open_.items() if weights[i % len(weights)] * unit > most * s}
        for i in full or set(open_):
            out[i] = most * sizes[i] if full else weights[i % len(weights)] * unit
            left -= out[i]
            del open_[i]
    return [out[i] for i in range(len(sizes))]


def test_sources_reach_their_targets(spark, no_docs):
    sizes = [300, 9, 120, 40, 500]
    rows = [(1000 * s + i, "w " * (1 + i % 7), "abcde"[s] if s < 4 else None) for s, n in enumerate(sizes) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    got = mixture.mix(docs).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixture.mix(docs.repartition(7)).collect()))
    words, taken, target = Counter(), Counter(), {}
    for r in got:
        assert r.taken in (0, r.size, 2 * r.size)
        words[r.doc_id // 1000] += r.size
        taken[r.doc_id // 1000] += r.taken
        target[r.doc_id // 1000] = r.target
    want = shares([words[s] for s in range(5)], mixture.WEIGHTS, 1.5 * sum(words.values()), 2)
    for s in range(5):
        assert abs(target[s] - want[s]) < 1e-6 * want[s]
        assert abs(taken[s] - want[s]) <= 7
    assert mixture.mix(no_docs).count() == 0


def test_long_documents_are_taken_more_often(spark):
    """The ranking against a plain version: whole copies first, then random odds over each document's own odds."""
    rows = [(i, "w " * (4, 70, 1100)[i % 3], "a" if i % 5 else "b") for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    got = mixture.mix(docs, weights=(1.0,), total_share=0.7).collect()
    for source in ("a", "b"):
        own = [r for r in got if rows[r.doc_id][2] == source]
        times = {n: [r.copies for r in own if r.size == n] for n in (4, 70, 1100)}
        share = {n: sum(c) / len(c) for n, c in times.items()}
        # classes of length start at 4, 64 and 1024 words, so each is wanted 2 ** (4 * LENGTH_POWER) times as often
        level = own[0].target / sum(n * len(c) * 2 ** (k * 4 * mixture.LENGTH_POWER) for k, (n, c) in enumerate(times.items()))
        want = [level * 2 ** (k * 4 * mixture.LENGTH_POWER) for k in range(3)]
        if max(want) < 2:
            assert np.allclose(list(share.values()), want, atol=0.13)
        assert share[4] < share[70] < share[1100]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 550


def test_mix_of_odd_documents(odd_docs, odd_rows):
    got = mixture.mix(odd_docs).collect()
    assert len(got) == len(odd_rows)
    assert {r.size for r in got if r.doc_id in (6, 7, 8)} == {0}


def test_pages_come_back_from_archives(spark):
    same = "<p>" + "x" * 200
    pages = [(5, "http://a.example/ b", same), (3, None, same), (9, "u", same), (4, "u", "short"), (2, "u", "short"),
             (7, "u", None), (8, "u", "é\r\n\r\nWARC/1.1\r\n" * 20), (None, "u", "no id")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    got = {r.page_id: r for r in warc.read_archives(
        warc.write_archives(table, f"{shared_folder(spark)}/test-archives-{os.getpid()}")).collect()}
    first = defaultdict(list)
    for i, _, html in pages:
        first[html].append(i)
    for i, _, html in pages:
        payload = (html or "").encode()
        refers = min(first[html]) if len(payload) >= 100 and i != min(first[html]) else None
        assert tuple(got[i]) == (i, len(payload), hashlib.sha256(payload).hexdigest(),
                                 "response" if refers is None else "revisit", refers)
    assert warc.read_archives(warc.write_archives(table.limit(0), shared_folder(spark) + "/none")).count() == 0


def test_pages_that_share_an_id_keep_their_own_payloads(spark):
    one, two = "<p>" + "x" * 200, "<p>" + "y" * 300
    rows = [(1, "u", one), (2, "u", one), (2, "u", two), (3, "u", two)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    got = warc.read_archives(warc.write_archives(table, f"{shared_folder(spark)}/shared-ids-{os.getpid()}")).collect()
    assert sorted((r.page_id, r.payload_bytes, r.refers_to or 0) for r in got) == [
        (1, 203, 0), (2, 203, 1), (2, 303, 0), (3, 303, 2)]


def test_archive_starts_with_its_dictionary():
    records = [warc.build_record(i, "u", f"<html>page {i} of many pages</html>".encode() * 9, None) for i in range(500)]
    out = io.BytesIO()
    assert warc.write_archive(out, iter(records)) == 500
    assert out.getvalue()[:4] == bytes.fromhex("5d2a4d18")
    out.seek(0)
    assert list(warc.read_archive(out)) == records


def test_stages_keep_clean_documents_and_their_columns(spark, odd_docs):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = odd_docs
    for name, stage in corpus_pipeline.STAGES[1:]:
        before, docs = docs.columns, stage(spark, docs, root)
        if name != "encoding":
            assert docs.columns == before
        if name == "near copies":
            # 1 equals 2 and 6 equals 7; 3 is near 2, 10 near 9, and 12 has the words of 11
            assert {r.doc_id for r in docs.collect()} == {2, 4, 5, 7, 8, 9, 11, 13, 14, 16, None}
    assert docs.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]


def test_texts_stay_when_ids_are_missing_or_repeat(spark):
    def text(k, n=40):  # made-up words, so that no two of these texts are alike
        return " ".join(f"t{k}w{i}" for i in range(n))

    rows = [(7, text(1)), (7, text(2)), (9, text(1)), (None, text(3)), (None, text(4)), (None, text(4)), (None, text(1)),
            (8, text(5)), (8, text(5)), (8, text(6)), (None, text(6) + " end"), (None, text(7)), (None, text(7) + " end")]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string").repartition(3)
    exact = corpus_pipeline.drop_exact_copies(spark, docs, "")
    want = Counter({(9, text(1)): 1, (7, text(2)): 1, (None, text(3)): 1, (None, text(4)): 1, (8, text(5)): 1,
                    (8, text(6)): 1, (None, text(6) + " end"): 1, (None, text(7)): 1, (None, text(7) + " end"): 1})
    assert Counter((r.doc_id, r.text) for r in exact.collect()) == want
    near = [(r.doc_id, r.text.removesuffix(" end")) for r in corpus_pipeline.drop_near_copies(spark, exact, "").collect()]
    assert Counter(near) == Counter([(9, text(1)), (7, text(2)), (None, text(3)), (None, text(4)), (8, text(5)),
                                     (8, text(6)), (None, text(7))])


def test_stages_leave_columns_of_any_name_alone(spark):
    extra = {x: x for x in ("doc", "row", "key", "copies", "digest", "of_doc", "toxic", "group", "copy")}
    docs = spark.createDataFrame([(i, f"text {i} " * 30, "s") for i in range(9)], "doc_id long, text string, source string")
    docs = docs.selectExpr("*", *(f"'{x}' AS `{x}`" for x in extra))
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, root)
        assert {tuple(r[x] for x in extra) for r in docs.collect()} == {tuple(extra.values())}, name


def test_documents_without_ids_are_drawn_one_by_one(spark):
    rows = [(None, f"a{i} b c", "abc"[i % 3]) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    times = Counter(r.text for r in corpus_pipeline.mix_sources(spark, docs, "").collect())
    taken = {x: Counter(times[t] for _, t, s in rows if s == x) for x in "abc"}
    assert taken["a"] == {2: 200}
    assert set(taken["b"]) == {0, 1} and set(taken["c"]) == {1, 2}
    assert abs(sum(times.values()) - 900) <= 2  # 1.5 words of the mix for each of the corpus


def test_pipeline_runs_on_a_whole_table(spark):
    got = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert got.count() > 50
