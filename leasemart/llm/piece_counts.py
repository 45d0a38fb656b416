"""Token counts of texts under a unigram model, computed on a trie of their words.

A unigram model gives a word the split into pieces with the highest sum of
scores. The best sum for a prefix does not depend on what follows it, so words
with a common start share the work. The distinct words of a batch are put in
order, which visits their trie depth first. Going down one letter adds one
node with its forward score, and the node at the end of a word holds that
word's count. Only the path to the current word is in memory.

Scores are estimated from the order of the vocabulary, which runs from the
most to the least frequent piece: the log of one over the rank. A letter that
is no piece counts as its UTF-8 bytes.

A null or empty text has no words and no tokens. Words of any length are
counted whole. An empty table gives an empty result.
"""

from __future__ import annotations

import functools
import math
import os

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasemart.llm.piece_codec import MODEL, SPACE
from leasemart.llm.tables import documents, small

REMEMBERED_WORDS = 1_000_000  # per worker process; beyond it the memory starts anew


def ranked_scores(model_file: str) -> dict[str, float]:
    """Piece to score for the ordinary pieces of a model file."""
    sp = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [sp.id_to_piece(i) for i in range(sp.get_piece_size())
              if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
    return {p: -math.log(rank) for rank, p in enumerate(pieces, 2)}


def count_words(words: list[str], scores: dict[str, float]) -> dict[str, tuple[int, float]]:
    """Each word's number of tokens and the score of its best split.

    Among splits of equal score the one with the longest last piece counts.
    """
    longest = max(map(len, scores), default=1)
    byte_score = min(scores.values(), default=0.0) - 1.0
    out: dict[str, tuple[int, float]] = {}
    best, tokens = [0.0], [0]  # of each prefix on the path, the empty one first
    before = ""
    for word in sorted(words):
        depth = 0
        for a, b in zip(before, word):
            if a != b:
                break
            depth += 1
        del best[depth + 1:], tokens[depth + 1:]
        for end in range(depth + 1, len(word) + 1):
            top, count = -math.inf, 0
            for start in range(max(0, end - longest), end):
                s = scores.get(word[start:end])
                if s is not None and best[start] + s > top:
                    top, count = best[start] + s, tokens[start] + 1
            if word[end - 1] not in scores:
                size = len(word[end - 1].encode())
                if best[end - 1] + size * byte_score > top:
                    top, count = best[end - 1] + size * byte_score, tokens[end - 1] + size
            best.append(top)
            tokens.append(count)
        out[word] = (tokens[-1], best[-1])
        before = word
    return out


@functools.cache
def known_counts(model_file: str) -> dict[str, tuple[int, float]]:
    """The counts of words met so far, one memory in each process."""
    return {}


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Per document: doc_id, n_words, n_tokens and log_score, the sum over its words."""

    def run(batches):
        scores = ranked_scores(model_file)
        known = known_counts(model_file)
        for batch in small(batches, 2000):
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            texts = [(t or "").split() for t in batch.column(1).to_pylist()]
            new = [SPACE + w for w in set().union(*texts) if w not in known]
            known.update((w[1:], c) for w, c in count_words(new, scores).items())
            found = [[known[w] for w in words] for words in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(f) for f in found], pa.int64()),
                 pa.array([sum(c for c, _ in f) for f in found], pa.int64()),
                 pa.array([math.fsum(s for _, s in f) for f in found], pa.float64())],
                names=["doc_id", "n_words", "n_tokens", "log_score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(
        run, "doc_id long, n_words long, n_tokens long, log_score double")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and tokens of all documents, for planning a training run's length."""
    return count_tokens(documents(spark, root), os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
