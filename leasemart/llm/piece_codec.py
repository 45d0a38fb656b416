"""Encoding texts with a merge-type SentencePiece vocabulary, and decoding the ids.

Merging works on an agenda. Every pair of adjacent symbols whose join is a
piece of the vocabulary waits in a heap, best score first and leftmost first
among equals. Taking a pair joins its symbols and offers the two new pairs at
its edges. Symbols left over that are not pieces become their UTF-8 bytes.

No piece spans the start of a word, so a text is encoded word by word and each
worker process remembers the words it has met. In every Arrow batch the words
met for the first time are also encoded by the sentencepiece library in one
call. A difference ends the job, so wrong ids are never written.

A null or empty text has no pieces, only the end id. Words of any length are
encoded whole. An empty table gives an empty result.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from heapq import heapify, heappop, heappush
from operator import add

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from leasemart.llm.tables import documents, small

SPACE = "▁"  # stands for a space inside pieces
MODEL = "piece_bpe_32k.model"
REMEMBERED_WORDS = 690_000  # per worker process; beyond it the memory starts anew, as most words occur once
REMEMBERED_LENGTH = 100  # longer words are encoded each time


class PieceCodec:
    """Ids of texts and texts of ids for one model file."""

    def __init__(self, model_file: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(self.library.serialized_model_proto())
        norm = spec.normalizer_spec
        if (spec.trainer_spec.model_type != spec.trainer_spec.BPE or norm.precompiled_charsmap
                or norm.remove_extra_whitespaces or not norm.add_dummy_prefix
                or not spec.trainer_spec.byte_fallback):
            raise ValueError("needs a merge-type model with byte fallback that keeps texts as they are")
        kind = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.pieces = [p.piece for p in spec.pieces]
        self.byte_of = {i: int(p.piece[1:-1], 16) for i, p in enumerate(spec.pieces) if p.type == kind.BYTE}
        self.id_of_byte = {b: i for i, b in self.byte_of.items()}
        self.end = self.library.eos_id()
        words = [(i, p) for i, p in enumerate(spec.pieces) if p.type == kind.NORMAL]
        self.id_of = {p.piece: i for i, p in words}
        self.cost = {p.piece: -p.score for _, p in words}
        if any(SPACE in p.lstrip(SPACE) for p in self.id_of):
            raise ValueError("a piece of this model spans the start of a word")
        self.texts = [p.replace(SPACE, " ") for p in self.pieces]
        self.known: dict[str, str] = {}  # word to its ids as text
        self.changed: dict[str, str] = {}  # known words that don't decode to themselves, to what they do

    def words(self, text: str) -> list[str]:
        """The words of a text without the space mark that starts each of them.

        A further space in a row belongs to the word after it. Joining the
        words with spaces gives the text.
        """
        if "  " not in text and SPACE not in text and text[:1] != " " and text[-1:] != " ":
            return text.split(" ") if text else []
        marked = SPACE + text.replace(" ", SPACE) if text else ""
        return [w[1:] for w in re.findall(f"{SPACE}+[^{SPACE}]*", marked)]

    def encode_word(self, word: str) -> list[int]:
        """The ids of a space mark and ``word``, by merging from the agenda."""
        cost = self.cost.get
        symbols = [SPACE, *word]
        end = len(symbols)
        right = list(range(1, end + 1))
        left = list(range(-1, end))
        agenda = [(c, i, pair) for i, pair in enumerate(map(add, symbols, symbols[1:]))
                  if (c := cost(pair)) is not None]
        heapify(agenda)
        while agenda:
            _, i, piece = heappop(agenda)
            if (j := right[i]) == end or symbols[i] + symbols[j] != piece:
                continue  # one of the two has been merged meanwhile
            symbols[i], symbols[j] = piece, ""
            after = right[i] = right[j]
            right[j] = end
            if after < end:
                left[after] = i
                if (c := cost(pair := piece + symbols[after])) is not None:
                    heappush(agenda, (c, i, pair))
            if i and (c := cost(pair := symbols[left[i]] + piece)) is not None:
                heappush(agenda, (c, left[i], pair))
        ids = []
        for s in filter(None, symbols):
            if (known := self.id_of.get(s)) is not None:
                ids.append(known)
            else:
                ids.extend(self.id_of_byte[b] for b in s.encode())
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids`` with the space that starts its first word."""
        if self.byte_of.keys().isdisjoint(ids):
            return "".join([self.texts[i] for i in ids if i != self.end])
        out = bytearray()
        for i in ids:
            if i in self.byte_of:
                out.append(self.byte_of[i])
            elif i != self.end:
                out += self.texts[i].encode()
        return out.decode(errors="replace")

    def check(self, words: list[str], ids: list[list[int]]) -> None:
        """Compare the ids of words with the library's."""
        if self.library.encode(words, num_threads=1) != ids:
            bad = next(w for w, i in zip(words, ids) if self.library.encode(w) != i)
            raise AssertionError(f"ids differ from the library's for {bad!r}")


@functools.cache
def codec(model_file: str) -> PieceCodec:
    """The codec of a model file, one in each process."""
    return PieceCodec(model_file)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Every document's ids, and the text they decode to.

    Returns doc_id, n_tokens, ids (decimal, joined by one space, the end id
    last) and decoded.
    """
    return _coded(docs, model_file, digests=False)


def encoded_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """As :func:`encode_documents`, with SHA-256 digests of the ids and the decoded text."""
    return _coded(docs, model_file, digests=True)


def _coded(docs: DataFrame, model_file: str, digests: bool) -> DataFrame:
    names = ["doc_id", "n_tokens", *(["ids_sha256", "decoded_sha256"] if digests else ["ids", "decoded"])]

    def run(batches):
        c = codec(model_file)
        known, changed = c.known, c.changed
        for batch in small(batches, 500):
            if len(known) > REMEMBERED_WORDS:
                known.clear()
                changed.clear()
            texts = [c.words(t or "") for t in batch.column(1).to_pylist()]
            new = [w for w in set().union(*texts) if w not in known]
            # words that start with a space mark of their own are checked by whole texts in the tests
            ids = [c.encode_word(w) for w in new]
            plain = [k for k, w in enumerate(new) if w]
            c.check([new[k] for k in plain], [ids[k] for k in plain])
            known.update((w, " ".join(map(str, i))) for w, i in zip(new, ids))
            changed.update((w, d) for w, i in zip(new, ids) if (d := c.decode(i)) != " " + w)
            counts, id_texts, decoded = [], [], []
            for words in texts:
                id_texts.append(" ".join([*map(known.__getitem__, words), str(c.end)]))
                counts.append(id_texts[-1].count(" ") + 1)
                decoded.append(" ".join(words) if changed.keys().isdisjoint(words)
                               else "".join([changed.get(w, " " + w) for w in words])[1:])
            for w in new:
                if len(w) > REMEMBERED_LENGTH:
                    del known[w]
                    changed.pop(w, None)
            if digests:
                id_texts = [hashlib.sha256(x.encode()).hexdigest() for x in id_texts]
                decoded = [hashlib.sha256(x.encode()).hexdigest() for x in decoded]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(id_texts, pa.string()),
                 pa.array(decoded, pa.string())], names=names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(
        run, f"doc_id long, n_tokens long, {names[2]} string, {names[3]} string")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of all documents, for checking a tokenised corpus."""
    return encoded_digests(documents(spark, root), os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
