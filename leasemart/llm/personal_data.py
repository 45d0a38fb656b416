"""Personal data in texts, by weak supervision.

Patterns propose spans. Addresses, card and phone numbers that pass their
checks (a digit sum, a range, a length) always count. Other proposals, such as
local phone numbers and credentials, are decided by labelers that vote: strict
shapes, lists of known prefixes, cue words before the span, and the variety of
its characters. No labeler is always right and no span is labelled by hand, so
expectation maximisation estimates from the votes on all spans how reliable
each labeler is. The resulting probabilities train a classifier on the spans'
own features, and it decides on the proposals.

All of this is DataFrame operations. Equal votes and features are counted
together, so the estimation works on a table whose size depends on the number
of labelers and not on the corpus; only its few parameters reach Spark's
driver. Texts are read once.

A null text counts as empty and has no spans. Places count code points, ends
are exclusive. Rows that repeat are judged alike. An empty table gives an empty
result.
"""

from __future__ import annotations

from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leasemart.context import written
from leasemart.llm.tables import documents


class Kind(NamedTuple):
    """How spans of a kind are proposed, and what speaks for one.

    ``sign`` is a pattern that every text with such a span contains. It is
    quick to look for and spares most texts the search with ``pattern``.
    ``known`` is a pattern of prefixes or endings from lists, ``shape`` a
    strict form, and ``cues`` are words that announce such a span.
    """

    name: str
    sign: str
    pattern: str
    shape: str
    known: str
    cues: str


# Patterns are written so that a search never starts twice in one run of letters: long runs take linear time.
CHECKED = [
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         r"^[A-Za-z0-9][^@]*@[^@]+\.[A-Za-z]{2,}$", r"\.(com|org|net|edu|gov|io|de|fr|es|uk)$", "mail|contact|write"),
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"^[1-9][0-9]*\.", r"^(10|127|172|192)\.", "ip|host|server|address"),
    Kind("card", "[0-9][0-9 -]{12}", r"[0-9](?:[ -]?[0-9])++",
         r"^([0-9]{4}[ -]?){3}[0-9]{2,7}$", r"^(4|5[1-5]|3[47]|6011)", "card|visa|account|karte|tarjeta|carte"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", r"^\+[0-9]{1,3}[ (-]", r"^\+(1|33|34|44|49)[ (-]", "tel|phone|call|fax|mobil"),
]
PROPOSED = [
    Kind("local_phone", "[0-9]{3}[ .-][0-9]{4}",
         r"(?<![0-9A-Za-z+.(-])(?<!\+[0-9]{1,3}[ -])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z-])",
         r"^(\([2-9][0-9]{2}\) |[2-9][0-9]{2}[.-])[2-9]", r"^\(?(212|310|415|512|617|713|800|888)", "tel|phone|call|fax|mobil"),
    Kind("credential", r"AKIA|[=:] ?\"?[0-9a-fA-F]{16}",
         r"AKIA[0-9A-Z]{16}|(?<=[=:] ?\"?)[0-9a-fA-F]{16,64}(?![0-9A-Za-z])",
         r"^(AKIA[0-9A-Z]{16}|[0-9a-f]{18}|[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64})$", r"^AKIA", "password|token|secret|key"),
]
LABELERS = ("shaped", "listed", "announced", "varied")
ROUNDS = 15
CONTEXT = 24  # letters before a span in which cue words count

_SPANS = "array<struct<start:int,end:int,hit:string,before:string>>"


def _matches(text: Column, pattern: str) -> Column:
    """All matches from the left without overlap, with their places and the letters before them."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))

    def take(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gap"])
        end = start + F.length(piece["hit"])
        span = F.struct(start.alias("start"), end.alias("end"), piece["hit"].alias("hit"),
                        F.right(piece["gap"], F.lit(CONTEXT)).alias("before"))
        return F.struct(F.coalesce(end, start).alias("at"),
                        F.when(piece["hit"].isNull(), done["spans"]).otherwise(F.concat(done["spans"], F.array(span)))
                        .cast(_SPANS).alias("spans")).cast(f"struct<at:int,spans:{_SPANS}>")

    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans")).cast(f"struct<at:int,spans:{_SPANS}>")
    return F.aggregate(pieces, start, take, lambda done: done["spans"])


def _passes(kind: str, hit: Column) -> Column:
    """Whether a match of a checked kind is what it looks like."""
    digits = F.regexp_replace(hit, "[^0-9]", "")
    if kind == "ip":
        parts = F.transform(F.split(hit, r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
        return F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _labelled(text: Column, order: int, kind: Kind, checked: bool) -> Column:
    """Spans of a kind with their labelers' votes and the features that a classifier sees."""
    def label(s: Column) -> Column:
        hit = s["hit"]
        varied = F.size(F.array_distinct(F.split(hit, ""))) >= 6
        return F.struct(
            s["start"], F.lit(order).alias("order"), s["end"], F.lit(kind.name).alias("kind"),
            (_passes(kind.name, hit) if checked else F.lit(False)).alias("certain"),
            hit.rlike(kind.shape).alias("shaped"), hit.rlike(kind.known).alias("listed"),
            F.lower(s["before"]).rlike(kind.cues).alias("announced"), varied.alias("varied"),
            F.least(F.floor(F.length(hit) / 8), F.lit(8)).cast("int").alias("length"),
            F.coalesce(F.right(s["before"], F.lit(1)).rlike(r"[\s\"=:(]"), F.lit(True)).alias("parted"))

    found = F.when(text.rlike(kind.sign), _matches(text, kind.pattern)).otherwise(F.array().cast(_SPANS))
    return F.transform(found, label)


def find_spans(docs: DataFrame) -> DataFrame:
    """doc_id and all proposed spans of each document, by start and kind."""
    text = F.coalesce("text", F.lit(""))
    kinds = [(k, True) for k in CHECKED] + [(k, False) for k in PROPOSED]
    spans = [_labelled(F.col("text"), i, k, checked) for i, (k, checked) in enumerate(kinds)]
    return docs.select(F.col("doc_id").cast("long"), text.alias("text")).select(
        "doc_id", F.array_sort(F.concat(*spans)).alias("found"))


def labeler_reliability(votes: DataFrame) -> tuple[float, dict[str, tuple[float, float]]]:
    """Share of true spans, and each labeler's rate of yes votes on true and on false ones.

    ``votes`` has a column for each labeler and n, the number of spans that got
    these votes. Labelers count as independent given the truth.
    """
    prior, rates = 0.5, {v: (0.7, 0.3) for v in LABELERS}
    for _ in range(ROUNDS):
        p = truth(prior, rates) * F.col("n")
        got = votes.agg(F.sum("n").alias("all"), F.sum(p).alias("true"),
                        *(F.sum(F.when(F.col(v), p)).alias(v) for v in LABELERS),
                        *(F.sum(F.when(F.col(v), F.col("n") - p)).alias(f"{v}_false") for v in LABELERS)).first()
        if not got["all"]:
            break
        prior = (got["true"] + 1) / (got["all"] + 2)
        rates = {v: (((got[v] or 0) + 1) / (got["true"] + 2),
                     ((got[f"{v}_false"] or 0) + 1) / (got["all"] - got["true"] + 2)) for v in LABELERS}
    return prior, rates


def truth(prior: float, rates: dict[str, tuple[float, float]]) -> Column:
    """Probability that a span with given votes is personal data."""
    odds = F.lit(prior / (1 - prior))
    for v, (yes, no) in rates.items():
        odds = odds * F.when(F.col(v), yes / no).otherwise((1 - yes) / (1 - no))
    return odds / (1 + odds)


def train_classifier(votes: DataFrame, probability: Column) -> tuple[float, dict[str, dict[str, float]]]:
    """Log odds of a true span before its features are seen, and what each value of each feature adds.

    A value adds the log of how much more often true spans have it than false
    ones. Spans count by their ``probability`` of being true.
    """
    yes, no = F.sum(probability * F.col("n")), F.sum((1 - probability) * F.col("n"))
    prior = votes.agg(F.log((F.coalesce(yes, F.lit(0)) + 1) / (F.coalesce(no, F.lit(0)) + 1)).alias("w")).first()["w"]
    weights = {}
    for f in ("kind", "length", "parted"):
        rows = votes.groupBy(F.col(f).cast("string").alias("value")).agg(F.log((yes + 1) / (no + 1)).alias("w")).collect()
        weights[f] = {r["value"]: r["w"] - prior for r in rows}
    return prior, weights


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every document.

    Returns doc_id; n_email, n_ip, n_card and n_phone, the spans that pass
    their checks; base_sha256, a digest of these; and spans, these and the
    accepted proposals, as kind:start:end joined by commas, by start and kind.
    """
    found = written(find_spans(docs), "spans")
    each = found.select(F.explode("found").alias("s")).select("s.*")
    votes = written(each.groupBy("kind", "length", "parted", *LABELERS).agg(F.count("*").alias("n")), "span-votes")
    prior, weights = train_classifier(votes, truth(*labeler_reliability(votes)))

    def accepted(s: Column) -> Column:
        score = [reduce(lambda rest, item: F.when(s[f].cast("string") == item[0], item[1]).otherwise(rest),
                        values.items(), F.lit(0.0)) for f, values in weights.items()]
        return s["certain"] | (s["kind"].isin([k.name for k in PROPOSED]) & (reduce(add, score, F.lit(prior)) > 0))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    certain = F.filter("found", lambda s: s["certain"])

    def count(kind: str) -> Column:
        return F.size(F.filter(certain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *(count(k.name) for k in CHECKED), F.sha2(listed(certain), 256).alias("base_sha256"),
                        listed(F.filter("found", accepted)).alias("spans"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents, for masking it before training."""
    return personal_data(documents(spark, root))
