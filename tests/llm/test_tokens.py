"""Token ids and counts against the sentencepiece library and all splits of a word."""

import math

import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from leasemart.llm import piece_codec, piece_counts


def test_documents_round_trip_as_in_the_library(odd_docs, odd_rows, model_file):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    want = []
    for i, t in odd_rows:
        ids = library.encode(t or "", add_eos=True)
        want.append((i, len(ids), " ".join(map(str, ids)), library.decode(ids)))
    got = [tuple(r) for r in piece_codec.encode_documents(odd_docs, model_file).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.one_of(st.sampled_from(" ▁ \n\tthe.,é"), st.characters(exclude_categories=["Cs"])), max_size=20))
def test_any_text_encodes_as_in_the_library(text, model_file):
    codec = piece_codec.codec(model_file)
    ids = [i for w in codec.words(text) for i in codec.encode_word(w)]
    assert ids == codec.library.encode(text)


def best_split(word, scores):
    """The highest score of a word by trying every split."""
    if not word:
        return 0.0
    return max((scores[word[:k]] + best_split(word[k:], scores)
                for k in range(1, len(word) + 1) if word[:k] in scores), default=-math.inf)


@given(st.lists(st.text("abc", max_size=7), max_size=8, unique=True))
def test_counts_come_from_the_best_split(words):
    scores = {"a": -2.0, "b": -2.5, "c": -3.1, "ab": -2.2, "bc": -4.0, "abc": -5.5, "ca": -3.3, "aab": -2.9}
    got = piece_counts.count_words(words, scores)
    assert set(got) == set(words)
    for w, (n, score) in got.items():
        assert math.isclose(score, best_split(w, scores), abs_tol=1e-9)
        assert math.ceil(len(w) / 3) <= n <= len(w)


def test_counts_of_odd_documents(odd_docs, odd_rows, no_docs, model_file):
    got = {r.doc_id: r for r in piece_counts.count_tokens(odd_docs, model_file).collect()}
    for i, t in odd_rows:
        assert got[i].n_words == len((t or "").split())
        assert got[i].n_tokens >= got[i].n_words
    assert piece_counts.count_tokens(no_docs, model_file).count() == 0
    assert piece_codec.encode_documents(no_docs, model_file).count() == 0
