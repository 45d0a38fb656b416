"""Quotes, leases and their charges: quote terms, charge lines, compliance.

A quote's payload holds its offered terms and one-time charges; a lease's
payload holds the published lease with charges keyed by fee id. Both are
parsed once (``base.quotes`` and ``base.leases``) and exploded into line
rows with built-in generators, so the work per lease is linear in its
charges and every join below is an equi-join on an id.

Picking "the latest lease of a quote" or "the latest promotion of a term" is
an aggregate (``max_by`` over a struct), combined map-side, so a quote with
many leases or promotions never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leasemart.context import DEFAULT_CONTEXT, RunContext, utc_session, written
from leasemart.functions.timecols import local_date
from leasemart.operators.picks import extreme_with_ties, first_per_key, last_per_key
from leasemart.operators.temporal import asof_join
from leasemart.plans import base
from leasemart.plans.funnel import party_milestones_frame
from leasemart.sources.tables import Tables

MONEY = "decimal(12,2)"
DEPOSIT_NAMES = ("unitdeposit", "holddeposit")
ACCEPTED = "approved"
FAILING_DECISIONS = ("declined", "further_review", "pending")
CONDITIONAL_DECISIONS = ("approved_with_cond", "further_review")
LONGEST_AUDITED_TERM = 18  # months; the audit takes longer terms for misread


def _missing(c: Column, field: str) -> Column:
    return F.coalesce(c, F.lit(f"[{field} missing]"))


def latest_lease_status(t: Tables) -> DataFrame:
    """Per quote, the status of its lease with the latest created_at (then id)."""
    lc = t.lease_contract.select("quote_id", "created_at", "id", "status")
    return last_per_key(lc, "quote_id", ["created_at", "id"], carry=["status"]).select(
        "quote_id", F.col("status").alias("lease_status"))


def quote_terms(spark: SparkSession, root: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """One row per published quote, offered term and latest promotion of that
    term (ties kept; NULL when never promoted), with the latest lease status."""
    utc_session(spark)
    t = Tables(spark, root)
    q = base.quotes(t).filter(F.col("published_quote_data").isNotNull())
    terms = q.select(
        F.col("id").alias("quote_id"), "party_id", "inventory_id",
        F.explode("lease_terms").alias("term"),
    ).select(
        "quote_id", "party_id", "inventory_id",
        F.col("term.termLength").alias("term_length"),
        F.col("term.originalBaseRent").cast(MONEY).alias("original_rent"),
        F.col("term.overwrittenBaseRent").cast(MONEY).alias("overwritten_rent"),
    )
    promos = t.quote_promotion.select(
        "quote_id", "term_length", F.col("id").alias("promotion_id"), "promotion_status",
        "created_at")
    latest = extreme_with_ties(promos, ["quote_id", "term_length"], "created_at", use_max=True)
    df = (terms.join(latest.drop("created_at"), ["quote_id", "term_length"], "left")
          .join(latest_lease_status(t), "quote_id", "left"))
    promoted = F.col("promotion_id").isNotNull() & F.coalesce(
        F.col("promotion_status") != "canceled", F.lit(True))
    return df.select(
        "quote_id", "party_id", "inventory_id", F.col("term_length").cast("int"),
        "original_rent", "overwritten_rent", "promotion_id", "promotion_status",
        promoted.alias("is_promoted"), "lease_status",
    )


def open_holds(t: Tables) -> DataFrame:
    """unit_hold rows still open (no end date)."""
    return t.unit_hold.filter(F.col("end_date").isNull())


def promoted_terms(t: Tables) -> DataFrame:
    """Per quote, the term length of its latest promotion that was not canceled."""
    promos = t.quote_promotion.filter(F.col("promotion_status") != "canceled")
    return last_per_key(promos, "quote_id", ["created_at", "id"], carry=["term_length"]).select(
        "quote_id", F.col("term_length").alias("promoted_term"))


def promoted_rent(offered: Column) -> Column:
    """The rent of the promoted term among the ``offered`` ones."""
    return F.get(F.transform(
        F.filter(offered, lambda x: x["termLength"] == F.col("promoted_term")),
        lambda x: F.coalesce(x["overwrittenBaseRent"], x["originalBaseRent"])), 0).cast(MONEY)


def quote_facts_frame(t: Tables) -> DataFrame:
    q = base.quotes(t)
    hold = (open_holds(t).groupBy("party_id", "inventory_id")
            .agg(F.min("start_date").alias("hold_start")))
    offered = F.coalesce(F.col("lease_terms"), F.array())
    rent = F.transform(offered, lambda x: F.coalesce(x["overwrittenBaseRent"],
                                                     x["originalBaseRent"]))
    df = (q.withColumnRenamed("id", "quote_id")
          .join(hold, ["party_id", "inventory_id"], "left")
          .join(promoted_terms(t), "quote_id", "left")
          .join(latest_lease_status(t), "quote_id", "left"))
    return df.select(
        "quote_id", "party_id", "inventory_id",
        F.size(offered).cast("int").alias("n_terms"),
        F.array_min(rent).cast(MONEY).alias("min_rent"),
        "hold_start", F.col("promoted_term").cast("int"),
        promoted_rent(offered).alias("promoted_rent"), "lease_status",
    )


def quote_facts(spark: SparkSession, root: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """One row per quote: number of offered terms, lowest offered rent, the
    party's earliest open hold on the unit, the promoted term and its rent,
    and the latest lease status."""
    utc_session(spark)
    return quote_facts_frame(Tables(spark, root))


def open_hold_per_unit(spark: SparkSession, root: str,
                       ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Per unit: on hold now, the earliest open hold (smallest id on a tie)
    with its party and reason, and the number of holds ever."""
    utc_session(spark)
    t = Tables(spark, root)
    units = t.unit_inventory.select(F.col("id").alias("inventory_id"))
    earliest = first_per_key(open_holds(t), "inventory_id", ["start_date", "id"],
                             carry=["id", "party_id", "reason", "start_date"])
    counts = t.unit_hold.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("n_holds_ever"))
    df = units.join(earliest, "inventory_id", "left").join(counts, "inventory_id", "left")
    return df.select(
        "inventory_id", F.col("id").isNotNull().alias("on_hold"), F.col("id").alias("hold_id"),
        "party_id", "reason", F.col("start_date").alias("hold_start"),
        F.coalesce(F.col("n_holds_ever"), F.lit(0)).cast("bigint").alias("n_holds_ever"),
    )


def recurring_charges(spark: SparkSession, root: str,
                      ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """One row per lease and additional charge of the published lease; the
    charges are an array (keyed by 0-based index) or an object keyed by fee id."""
    utc_session(spark)
    lc = base.leases(Tables(spark, root))
    as_list = lc.select(F.col("id").alias("lease_id"),
                        F.posexplode("additional_charge_list").alias("pos", "c")).select(
        "lease_id", F.col("pos").cast("string").alias("charge_key"), "c")
    as_map = lc.select(F.col("id").alias("lease_id"),
                       F.explode("additional_charge_map").alias("charge_key", "c"))
    df = as_list.unionByName(as_map)
    return df.select(
        "lease_id", "charge_key",
        _missing(F.col("c.name"), "name").alias("name"),
        F.coalesce(F.col("c.amount"), F.lit(0)).cast(MONEY).alias("amount"),
        _missing(F.col("c.feeType"), "feeType").alias("fee_type"),
        _missing(F.col("c.displayName"), "displayName").alias("display_name"),
        _missing(F.col("c.quoteSectionName"), "quoteSectionName").alias("section"),
    )


def lease_one_time_charges(leases: DataFrame) -> DataFrame:
    """One row per lease and key of its published one-time charges."""
    return leases.select(F.col("id").alias("lease_id"), "quote_id", "party_id",
                     F.explode("one_time_charges").alias("fee_id", "c"))


def one_time_charges(spark: SparkSession, root: str,
                     ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """One row per lease and named one-time charge, deposits excluded."""
    utc_session(spark)
    df = lease_one_time_charges(base.leases(Tables(spark, root)))
    name = F.col("c.name")
    df = df.filter(name.isNotNull() & ~F.lower(name).isin(*DEPOSIT_NAMES))
    return df.select(
        "lease_id", "fee_id", name.alias("name"),
        F.coalesce(F.col("c.amount"), F.lit(0)).cast(MONEY).alias("amount"),
        F.coalesce(F.col("c.quantity"), F.lit(0)).cast("int").alias("quantity"),
        _missing(F.col("c.feeType"), "feeType").alias("fee_type"),
        _missing(F.col("c.displayName"), "displayName").alias("display_name"),
        _missing(F.col("c.firstFee"), "isFirstFee").alias("is_first_fee"),
    )


def concessions(spark: SparkSession, root: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """One row per lease and concession with amount, variable adjustment and
    the lease's recurrence count, each 0 when absent."""
    utc_session(spark)
    lc = base.leases(Tables(spark, root))
    df = lc.select(F.col("id").alias("lease_id"), "recurrence_count",
                   F.explode("concessions").alias("concession_id", "c"))
    return df.select(
        "lease_id", "concession_id",
        F.coalesce(F.col("c.amount"), F.lit(0)).cast(MONEY).alias("amount"),
        F.coalesce(F.col("c.amountVariableAdjustment"), F.lit(0)).cast(MONEY)
        .alias("variable_adjustment"),
        F.coalesce(F.col("recurrence_count"), F.lit(0)).cast("int").alias("recurrence_count"),
    )


def quote_charge_amounts(t: Tables) -> DataFrame:
    """Per quote and fee id, the summed amount of its quoted one-time charges."""
    q = base.quotes(t)
    return (q.select(F.col("id").alias("quote_id"),
                     F.explode("quote_one_time_charges").alias("c"))
            .groupBy("quote_id", F.col("c.id").alias("fee_id"))
            .agg(F.sum("c.amount").cast(MONEY).alias("quoted_amount")))


def lease_charge_lookup(spark: SparkSession, root: str,
                        ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Per lease one-time charge, the amount quoted for the same fee id on the
    lease's quote and the difference."""
    utc_session(spark)
    t = Tables(spark, root)
    df = lease_one_time_charges(base.leases(t)).join(quote_charge_amounts(t), ["quote_id", "fee_id"], "left")
    lease_amount = F.col("c.amount").cast(MONEY)
    return df.select(
        "lease_id", "fee_id", lease_amount.alias("lease_amount"), "quoted_amount",
        (lease_amount - F.col("quoted_amount")).cast(MONEY).alias("difference"),
    )


def complete_responses_by_quote(t: Tables) -> DataFrame:
    """Distinct complete screening responses with the quote of their request."""
    req = t.screening_request.select(F.col("id").alias("submission_request_id"), "quote_id")
    resp = t.where("screening_response", F.col("status") == "Complete").select(
        F.col("id").alias("response_id"), "submission_request_id", "application_decision",
        F.col("created_at").alias("response_at"))
    return resp.join(req, "submission_request_id").filter(F.col("quote_id").isNotNull())


def screening_decision_frame(leases: DataFrame, cand: DataFrame) -> DataFrame:
    """Per lease, the decision among ``cand`` when it was created, and now."""
    leases = leases.select(F.col("id").alias("lease_id"), "quote_id", "created_at")
    at = asof_join(leases, cand, key="quote_id", left_ts="created_at", right_ts="response_at",
                   left_id="lease_id", right_id="response_id",
                   right_cols=["application_decision"], prefix="c_")
    now = last_per_key(cand, "quote_id", ["response_at", "response_id"],
                       carry=["response_id", "application_decision"])
    df = at.join(now.select("quote_id", F.col("response_id").alias("response_now"),
                            F.col("application_decision").alias("decision_now")),
                 "quote_id", "left")
    return df.select(
        "lease_id", "quote_id", F.col("c_response_id").alias("response_at_creation"),
        F.col("c_application_decision").alias("decision_at_creation"),
        "response_now", "decision_now",
    )


def screening_decision_asof(spark: SparkSession, root: str,
                            ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Per lease, the latest complete screening response of its quote at or
    before the lease was created, and the latest one overall."""
    utc_session(spark)
    t = Tables(spark, root)
    return screening_decision_frame(t.lease_contract, complete_responses_by_quote(t))


def deposits(t: Tables, leases: DataFrame) -> DataFrame:
    """Per lease: unit deposit on the lease and the quoted amount of those fees."""
    ch = lease_one_time_charges(leases).filter(F.lower(F.col("c.name")) == "unitdeposit")
    quoted = quote_charge_amounts(t)
    df = ch.join(quoted, ["quote_id", "fee_id"], "left")
    return df.groupBy("lease_id").agg(
        F.sum(F.col("c.amount").cast(MONEY)).alias("lease_deposit"),
        F.sum("quoted_amount").alias("quote_deposit"),
    )


def guarantor_parties(t: Tables) -> DataFrame:
    return (t.party_member.filter((F.col("member_type") == "Guarantor")
                                  & F.col("end_date").isNull())
            .select("party_id").distinct().withColumn("has_guarantor", F.lit(True)))


def executed_leases(t: Tables, leases: DataFrame) -> DataFrame:
    """The executed ones of ``leases``, with deposits (0 when none) and the party's guarantor flag."""
    lc = leases.filter(F.col("status") == "executed")
    dep = deposits(t, lc)
    df = (lc.join(dep, lc["id"] == dep["lease_id"], "left").drop("lease_id")
          .join(guarantor_parties(t), "party_id", "left"))
    return (df.withColumn("lease_deposit", F.coalesce("lease_deposit", F.lit(0)).cast(MONEY))
            .withColumn("quote_deposit", F.coalesce("quote_deposit", F.lit(0)).cast(MONEY))
            .withColumn("has_guarantor", F.coalesce("has_guarantor", F.lit(False))))


def term_months(text: Column) -> Column:
    """Leading integer of a lease-term text, 0 when there is none."""
    return F.coalesce(F.regexp_extract(text, r"^(\d+)", 1).try_cast("int"), F.lit(0))


def audited_months() -> Column:
    """A lease's term in months, 0 if it has none or one that no lease can have."""
    months = term_months(F.col("lease_term_text"))
    return F.when(months <= LONGEST_AUDITED_TERM, months).otherwise(0)


def expected_end() -> Column:
    """The last day of a lease by its start and term; NULL without a term."""
    months = audited_months()
    return F.when(months > 0, F.date_sub(F.add_months(F.to_date("lease_start_at"), months), 1))


def lease_audit_frame(t: Tables, carry: tuple[str, ...] = ()) -> DataFrame:
    """The audit of every executed lease; ``carry`` names further lease columns to keep."""
    return audited(t, executed_leases(t, base.leases(t)),
                   screening_decision_frame(t.lease_contract, complete_responses_by_quote(t)), carry)


def audited(t: Tables, el: DataFrame, decisions: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The audit of the executed leases ``el`` by the screening ``decisions`` on them."""
    dec = decisions.select("lease_id", F.col("decision_at_creation").alias("decision"))
    party = t.leasing_party.select(F.col("id").alias("party_id"), "is_transfer_lease",
                                   "workflow_name")
    df = (el.withColumnRenamed("id", "lease_id").join(dec, "lease_id", "left")
          .join(party, "party_id", "left"))
    increased = F.col("lease_deposit") > F.lit(1.4).cast("decimal(2,1)") * F.col("quote_deposit")
    d = F.col("decision")
    exempt = (F.coalesce(F.col("is_transfer_lease"), F.lit(False))
              & F.coalesce(F.col("workflow_name") == "renewal", F.lit(False)))
    fails = (F.coalesce((d == "approved_with_cond") & ~F.col("has_guarantor") & ~increased,
                        F.lit(False))
             | F.coalesce(d.isin(*FAILING_DECISIONS), F.lit(False))
             | (d.isNull() & ~exempt))
    return df.select(
        "lease_id", "party_id", audited_months().alias("term_months"), expected_end().alias("expected_end"),
        "decision", "lease_deposit", "quote_deposit", increased.alias("increased_deposit"),
        "has_guarantor", fails.alias("fails"), *carry,
    )


def lease_audit(spark: SparkSession, root: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Per executed lease: term months, expected end date, screening decision
    at creation, increased-deposit flag and whether screening rules fail."""
    utc_session(spark)
    return lease_audit_frame(Tables(spark, root))


def lease_noncompliance(spark: SparkSession, root: str,
                        ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Per executed lease, every reason it breaks policy: a failed screening
    audit, a deposit below the quoted one, or a rent below the promoted term's
    base rent. Missing amounts count as 0."""
    utc_session(spark)
    t = Tables(spark, root)
    audit = lease_audit_frame(t, carry=("quote_id", "unit_rent"))
    quoted = base.quotes(t).select(F.col("id").alias("quote_id"), "lease_terms").join(
        promoted_terms(t), "quote_id")
    base_rent = F.get(F.filter("lease_terms", lambda x: x["termLength"] == F.col("promoted_term")),
                      0)["originalBaseRent"]
    quoted = quoted.select("quote_id", base_rent.cast(MONEY).alias("quoted_rent"))
    rent_below = (F.coalesce(F.col("unit_rent").cast(MONEY), F.lit(0))
                  < F.coalesce("quoted_rent", F.lit(0)))
    df = audit.join(quoted, "quote_id", "left").select(
        "lease_id", "party_id", F.col("fails").alias("screening_fails"),
        (F.col("lease_deposit") < F.col("quote_deposit")).alias("deposit_below_quote"),
        rent_below.alias("rent_below_quote"))
    return df.withColumn("any_noncompliance", F.col("screening_fails")
                         | F.col("deposit_below_quote") | F.col("rent_below_quote"))


QUICK_DAYS = 3  # a lease signed this soon after the tour keeps the three-day rule
ENOUGH_RENT_GAIN = 50  # so does one whose rent is this much above the quote


def three_day_compliance(spark: SparkSession, root: str,
                         ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Per executed lease of a newLease or renewal party, whether it was signed
    within three days of the tour or at a rent well above the quote's first
    term. The tour is the first completed one, else the one booked first."""
    utc_session(spark)
    t = Tables(spark, root)
    lc = base.leases(t).filter(F.col("status") == "executed").select(
        F.col("id").alias("lease_id"), "party_id", "quote_id", "sign_date", "unit_rent")
    first_term = base.quotes(t).select(
        F.col("id").alias("quote_id"),
        F.get("lease_terms", 0)["originalBaseRent"].cast(MONEY).alias("first_rent"))
    parties = party_milestones_frame(t, ctx).select("party_id", "zone", "first_tour_local")
    booked = first_per_key(base.tours(t), "party_id", ["created_at", "id"], carry=["tour_start"])
    df = (lc.join(parties, "party_id").join(first_term, "quote_id", "left")
          .join(booked.select("party_id", "tour_start"), "party_id", "left"))
    gain = (F.coalesce(F.col("unit_rent").cast(MONEY), F.lit(0).cast(MONEY))
            - F.coalesce("first_rent", F.lit(0).cast(MONEY)))
    tour_day = F.coalesce(F.to_date("first_tour_local"), local_date(F.col("tour_start"), F.col("zone")))
    df = df.select("lease_id", "party_id", gain.cast(MONEY).alias("rent_gain"),
                   tour_day.alias("tour_day"),
                   F.date_diff(local_date(F.col("sign_date"), F.col("zone")), tour_day)
                   .cast("int").alias("days_to_sign"))
    return df.withColumn("compliant", (F.col("rent_gain") >= ENOUGH_RENT_GAIN)
                         | F.coalesce(F.col("days_to_sign") <= QUICK_DAYS, F.lit(False)))


def lease_compliance_frame(t: Tables, el: DataFrame) -> DataFrame:
    """Whether the first screening of each of the executed leases ``el`` was met."""
    req = t.screening_request.filter(F.col("quote_id").isNotNull())
    first_req = first_per_key(req, "quote_id", ["created_at", "id"], carry=["id"]).select(
        "quote_id", F.col("id").alias("request_id"))
    resp = t.where("screening_response", F.col("status") == "Complete")
    first_resp = first_per_key(resp, "submission_request_id", ["created_at", "id"],
                               carry=["id", "application_decision", "recommendations"])
    first_resp = first_resp.select(
        F.col("submission_request_id").alias("request_id"), F.col("id").alias("response_id"),
        F.col("application_decision").alias("decision"),
        base.recommendation_texts(F.col("recommendations")).alias("advice"))
    df = (el.withColumnRenamed("id", "lease_id")
          .join(first_req, "quote_id", "left").join(first_resp, "request_id", "left"))
    advice = F.lower(F.array_join(F.coalesce(F.col("advice"), F.array()), "\n"))
    d = F.col("decision")
    conditional = (F.when(advice.contains("additional deposit"),
                          F.col("lease_deposit") > F.col("quote_deposit"))
                   .when(advice.contains("guarantor"), F.col("has_guarantor"))
                   .otherwise(F.lit(True)))
    passes = (F.when(F.col("response_id").isNull(), F.lit(False))
              .when(d == ACCEPTED, F.lit(True))
              .when(d == "declined", F.lit(False))
              .when(d == "Guarantor Required", F.col("has_guarantor"))
              .when(d.isin(*CONDITIONAL_DECISIONS), conditional)
              .otherwise(F.lit(True)))
    return df.select("lease_id", "request_id", "response_id", "decision", passes.alias("passes"))


def lease_compliance(spark: SparkSession, root: str,
                     ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Per executed lease, whether the first screening of its quote was met:
    approved, a guarantor present, or the advised extra deposit taken."""
    utc_session(spark)
    t = Tables(spark, root)
    return lease_compliance_frame(t, executed_leases(t, base.leases(t)))


def lease_facts(spark: SparkSession, root: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Lease fact table: one row per lease with its quote, unit, promoted term
    and rent, unit rent, deposits, start and computed end, screening decision
    at creation and now, and the compliance flags of executed leases.

    Parsed leases, the executed ones with their deposits and complete screening
    responses each feed several columns. They are written once and read from there.
    """
    utc_session(spark)
    t = Tables(spark, root)
    lc = written(base.leases(t).select(
        "id", "party_id", "quote_id", "status", "created_at", "sign_date", "unit_rent", "lease_term_text",
        "lease_start_at", "lease_end_at", "one_time_charges"), "leases")
    el = written(executed_leases(t, lc).drop("one_time_charges"), "executed-leases")
    responses = written(complete_responses_by_quote(t), "complete-responses")
    decisions = written(screening_decision_frame(lc, responses), "screening-decisions")
    audit = audited(t, el, decisions).select(
        "lease_id", "lease_deposit", "quote_deposit", "increased_deposit", "has_guarantor", "fails")
    quotes = base.quotes(t).withColumnRenamed("id", "quote_id").join(promoted_terms(t), "quote_id", "left").select(
        "quote_id", "inventory_id", F.col("promoted_term").cast("int"),
        promoted_rent(F.col("lease_terms")).alias("promoted_rent"))
    months = term_months(F.col("lease_term_text"))
    start = F.to_date("lease_start_at")
    computed_end = F.coalesce(
        F.to_date("lease_end_at"),
        F.when(months > 0, F.date_sub(F.add_months(start, months), 1)))
    df = (lc.select(F.col("id").alias("lease_id"), "party_id", "quote_id", "status",
                    "created_at", "sign_date", F.col("unit_rent").cast(MONEY).alias("unit_rent"),
                    months.alias("lease_term_months"), start.alias("lease_start"),
                    computed_end.alias("lease_end"))
          .join(quotes, "quote_id", "left").join(decisions.drop("quote_id"), "lease_id", "left")
          .join(audit, "lease_id", "left")
          .join(lease_compliance_frame(t, el).select("lease_id", "passes"), "lease_id", "left"))
    return df.select(
        "lease_id", "party_id", "quote_id", "inventory_id", "status", "created_at", "sign_date", "unit_rent",
        "lease_term_months", "lease_start", "lease_end", "promoted_term", "promoted_rent",
        "response_at_creation", "decision_at_creation", "response_now", "decision_now",
        "lease_deposit", "quote_deposit", "increased_deposit", "has_guarantor", "fails", "passes")
