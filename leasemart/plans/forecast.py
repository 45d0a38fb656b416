"""How likely open parties are to sign soon, learned from how earlier parties went.

The past is looked at on evenly spaced days. On each, every party that was open
then is described by what had happened to it so far: how old it was, and how
long ago its latest quote, application, lease document, tour and message were.
Whether it signed in the days that followed is known by now. A logistic model
of these descriptions then rates the parties that are open today.

Only times of events count, never states, results or reasons, since those may
have been changed later. Rows created after the run instant are not read.

Descriptions are coarse, so there are at most ``MOST_DESCRIPTIONS`` different
ones, however many parties there are. Spark counts the parties of each; the
model is fitted to these counts. It is thus learned from all parties, and comes
out the same whatever order rows are read in.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leasemart.context import DEFAULT_CONTEXT, RunContext, utc_session, written
from leasemart.plans import base
from leasemart.sources.tables import Tables

DAY = 86_400_000_000  # microseconds
HORIZON = 30  # days in which a party has to sign
STEP = 10  # days between two looks at the past
LOOKS = 36  # looks at the past, about a year

AGES = (3, 7, 14, 21, 30, 40, 50, 60)  # days that part the ages of parties
RECENT = (7, 21, 45)  # days that part how long ago an event was
EVENTS = ("quote", "application", "contract", "tour", "message")
SIZES = (len(base.NEW_LEASE_WORKFLOWS), len(AGES) + 1, *[len(RECENT) + 2] * len(EVENTS))
MOST_DESCRIPTIONS = int(np.prod(SIZES))
TRAITS = ("workflow", "age", *EVENTS)


def party_events(t: Tables, now: Column) -> DataFrame:
    """(party_id, kind, at) of everything known at ``now`` that tells how far a party is."""
    def of(rows: DataFrame, kind: str) -> DataFrame:
        return rows.filter(F.col("created_at") <= now).select(
            "party_id", F.lit(kind).alias("kind"), F.col("created_at").alias("at"))

    return reduce(DataFrame.unionAll, [
        of(t.raw("lease_quote"), "quote"),
        of(t.raw("quote_promotion"), "application"),
        of(t.raw("screening_request"), "application"),
        of(t.raw("lease_contract"), "contract"),
        of(t.raw("party_task").filter(F.col("name") == "APPOINTMENT"), "tour"),
        of(t.raw("communication_log").select("created_at", F.explode("parties").alias("party_id")), "message"),
    ])


def looks_ago(at: Column, now: Column) -> Column:
    """The earliest look at the past that still saw something of time ``at`` (0 is now)."""
    return F.floor((F.unix_micros(now) - F.unix_micros(at)) / F.lit(STEP * DAY)).cast("int")


def open_parties(t: Tables, now: Column) -> DataFrame:
    """One row per party and look at which it was open and had not signed.

    ``look`` counts back from 0, the run instant. ``signed`` says whether the
    party signed within the horizon after the look; it is null where that is
    not known yet.
    """
    signings = (t.lease_contract.filter((F.col("created_at") <= now) & (F.col("sign_date") <= now))
                .groupBy("party_id").agg(
                    F.min("sign_date").alias("signed_at"),
                    F.max(F.col("status") == "executed").alias("has_lease")))
    parties = (t.leasing_party.filter((F.col("created_at") <= now)
                                      & F.col("workflow_name").isin(*base.NEW_LEASE_WORKFLOWS))
               .select(F.col("id").alias("party_id"), "workflow_name", "created_at",
                       F.when(F.col("end_date") <= now, F.col("end_date")).alias("end_date"))
               .dropDuplicates(["party_id"]).join(signings, "party_id", "left"))
    over = F.least("end_date", "signed_at")
    first = F.greatest(F.when(over.isNull(), 0).otherwise(looks_ago(over, now) + 1), F.lit(-(-HORIZON // STEP)))
    last = F.least(looks_ago(F.col("created_at"), now), F.lit(LOOKS))
    past = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
    is_open = F.col("end_date").isNull() & ~F.coalesce("has_lease", F.lit(False))
    rows = parties.select(
        "party_id", "workflow_name", "created_at", "signed_at",
        F.explode(F.concat(F.when(is_open, F.array(F.lit(0))).otherwise(F.array().cast("array<int>")), past))
        .alias("look"))
    after = F.unix_micros("signed_at") - (F.unix_micros(now) - F.col("look") * F.lit(STEP * DAY))
    return rows.select(
        "party_id", "workflow_name", "created_at", "look",
        F.when(F.col("look") > 0, F.coalesce(after <= HORIZON * DAY, F.lit(False))).alias("signed"))


def described(t: Tables, now: Column) -> DataFrame:
    """``open_parties`` with one small number per trait.

    Events are first reduced to the latest one per party and look, so a party
    with very many messages has as few rows as any other from there on.
    """
    latest = party_events(t, now).groupBy(
        "party_id", F.least(looks_ago(F.col("at"), now), F.lit(LOOKS)).alias("look")).agg(
        *[F.max(F.when(F.col("kind") == k, F.col("at"))).alias(k) for k in EVENTS])
    so_far = Window.partitionBy("party_id").orderBy(F.desc("look"))
    rows = open_parties(t, now).withColumn("is_party", F.lit(True)).unionByName(latest, allowMissingColumns=True)
    rows = rows.select("party_id", "workflow_name", "created_at", "look", "signed", "is_party",
                       *[F.max(k).over(so_far).alias(k) for k in EVENTS]).filter("is_party")
    then = F.unix_micros(now) - F.col("look") * F.lit(STEP * DAY)

    def grade(at: str, limits: tuple[int, ...]) -> Column:
        days = (then - F.unix_micros(at)) / DAY
        return reduce(lambda a, b: a + b, [(days > d).cast("int") for d in limits])

    return rows.select(
        "party_id", "look", "signed",
        F.when(F.col("workflow_name") == base.NEW_LEASE_WORKFLOWS[0], 0).otherwise(1).alias("workflow"),
        grade("created_at", AGES).alias("age"),
        *[F.coalesce(grade(k, RECENT), F.lit(len(RECENT) + 1)).alias(k) for k in EVENTS])


def fit(counts: list[tuple]) -> tuple[float, list[np.ndarray]]:
    """A logistic model of (trait grades..., parties, parties that signed).

    Returns the intercept and, per trait, a weight for each grade. Weights are
    held near 0 by a penalty of one party's worth. Without any history the
    model says one half.
    """
    table = np.array(sorted(counts), dtype=float).reshape(-1, len(SIZES) + 2)
    grades, n, signed = table[:, :-2].astype(int), table[:, -2], table[:, -1]
    x = np.hstack([np.ones((len(table), 1)), *[np.eye(size)[grades[:, i]] for i, size in enumerate(SIZES)]])
    penalty = np.ones(x.shape[1])
    penalty[0] = 1e-3
    start = np.log((signed.sum() + 0.5) / (n.sum() - signed.sum() + 0.5))
    prior = np.zeros(x.shape[1])
    prior[0] = start
    w = prior.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (signed - n * p) - penalty * (w - prior)
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
        w += step * min(1.0, 2 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-9:
            break
    return float(w[0]), np.split(w[1:], np.cumsum(SIZES)[:-1])


def signing_forecast(spark: SparkSession, root: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Per open newLease or renewal party without a signed lease, the
    probability that it signs one within 30 days after the run instant."""
    utc_session(spark)
    rows = written(described(Tables(spark, root), ctx.as_of_col()), "party-looks")
    counts = (rows.filter(F.col("look") > 0).groupBy(*TRAITS)
              .agg(F.count(F.lit(1)), F.sum(F.col("signed").cast("int"))))
    intercept, weights = fit([tuple(r) for r in counts.collect()])
    score = reduce(lambda a, b: a + b, [
        F.get(F.array(*[F.lit(float(v)) for v in w]), F.col(trait)) for trait, w in zip(TRAITS, weights)],
        F.lit(intercept))
    return rows.filter(F.col("look") == 0).select("party_id", (1 / (1 + F.exp(-score))).alias("probability"))
