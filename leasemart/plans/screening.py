"""Applicant screening: requests, vendor responses, applicants and criteria.

Requests carry their applicants as a JSON array and responses their criteria
as a JSON object keyed by criterion code; both are parsed once and exploded
with built-in generators. "First", "latest" and "earliest complete" picks
are aggregates over structs, so they combine map-side. Per-party sequences
(the previous request, runs of equal size) use one window sorted by time per
party; a party's requests are a handful, and the sort spills if one is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leasemart.context import DEFAULT_CONTEXT, RunContext, utc_session
from leasemart.functions import payloads as P
from leasemart.operators.picks import (
    earliest_without_earlier,
    extreme_with_ties,
    first_per_key,
    last_per_key,
)
from leasemart.sources.tables import Tables

LOOK_BACK_MONTHS = 14
APPLICANT_HISTORY_START = "2019-01-01"

# Vendor criterion codes by denial class.
FINANCIAL_CODES = ("116", "701", "702", "806", "849", "851", "852", "853", "901")
CRIMINAL_CODES = ("306", "321", "327", "329", "330", "331", "337", "501")
SPECIAL_CODES = ("100",)

# request_data_diff properties whose change makes a Modify request a revision
# of identity or address.
REVISION_PROPS = (
    "address", "addressLine", "applicantId", "applicants", "city", "dateOfBirth", "firstName",
    "lastName", "line1", "line2", "locality", "middleName", "otherApplicants", "personId",
    "postalCode", "socSecNumber", "state", "tenantId", "unparsedAddress", "zip5",
)


def requests(t: Tables) -> DataFrame:
    """screening_request with applicants and the change list parsed."""
    r = t.screening_request
    a = P.parse("applicant_data", P.APPLICANT_DATA)
    d = P.parse("request_data_diff", P.REQUEST_DIFF)
    return r.select("*", a["applicants"].alias("applicants"), d["diff"].alias("diff"))


def responses(t: Tables, where: Column | None = None) -> DataFrame:
    """Distinct screening responses (those satisfying ``where``, if given)
    with criteria parsed and the credit score.

    The score is the vendor's number; text (such as no credit file), absence
    or no raw response give 0. The raw response is parsed before repeated rows
    are dropped, so it is never shuffled.
    """
    if "responses" in t.shared:
        return t.shared["responses"] if where is None else t.shared["responses"].filter(where)
    s = t.raw("screening_response")
    s = s if where is None else s.filter(where)
    v = F.try_parse_json(F.col("raw_response"))
    score = F.try_variant_get(v, "$.ApplicantScreening.CreditScore", "variant")
    kind = F.schema_of_variant(score)
    numeric = (kind.startswith("BIGINT") | kind.startswith("INT") | kind.startswith("DECIMAL")
               | kind.startswith("DOUBLE") | kind.startswith("FLOAT")
               | kind.startswith("SMALLINT") | kind.startswith("TINYINT"))
    credit = F.when(numeric, F.try_variant_get(score, "$", "double"))
    return s.select(
        *(c for c in s.columns if c not in ("raw_response", "criteria_result")),
        P.parse("criteria_result", P.CRITERIA).alias("criteria"),
        F.coalesce(F.floor(credit).cast("int"), F.lit(0)).alias("credit_score"),
    ).dropDuplicates(["id"])


def recent(df: DataFrame, ctx: RunContext) -> DataFrame:
    """Rows created at or after the run time minus the look-back window."""
    since = ctx.as_of_col() - F.expr(f"INTERVAL {LOOK_BACK_MONTHS} MONTHS")
    return df.filter(F.col("created_at") >= since)


def _any_failed(criteria: Column, codes: tuple[str, ...]) -> Column:
    hits = F.map_filter(criteria, lambda k, v: k.isin(*codes) & (v["passFail"] == "F"))
    return F.coalesce(F.size(hits) > 0, F.lit(False))


def _count_type(applicants: Column, kind: str) -> Column:
    return F.coalesce(F.size(F.filter(applicants, lambda a: a["type"] == kind)), F.lit(0))


def first_request_per_quote(spark: SparkSession, root: str,
                            ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Requests with no earlier request for the same quote (ties kept), plus
    every request without a quote."""
    utc_session(spark)
    r = Tables(spark, root).screening_request
    df = earliest_without_earlier(r, "quote_id", "created_at")
    return df.select(F.col("id").alias("request_id"), "quote_id", "party_id", "created_at")


def screening_details(spark: SparkSession, root: str,
                      ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Request-by-response detail for the look-back window: every incomplete
    response and the earliest complete one per request, latency, applicant
    and guarantor counts, denial flags and the request's recency in its party."""
    utc_session(spark)
    t = Tables(spark, root)
    req = recent(requests(t), ctx)
    resp = responses(t).select("id", "submission_request_id", "status", "application_decision", "created_at", "criteria")
    complete = resp.filter(F.col("status") == "Complete")
    first_complete = first_per_key(complete, "submission_request_id", ["created_at", "id"])
    kept = resp.filter(F.col("status") != "Complete").unionByName(
        first_complete.select(*resp.columns))
    kept = kept.select(
        F.col("submission_request_id").alias("request_id"), F.col("id").alias("response_id"),
        "status", F.col("application_decision").alias("decision"),
        F.col("created_at").alias("response_at"), "criteria")
    rank = F.rank().over(Window.partitionBy("party_id").orderBy(F.col("created_at").desc()))
    req = req.select(F.col("id").alias("request_id"), "party_id", "created_at", "applicants",
                     rank.alias("recency_rank"))
    df = req.join(kept, "request_id", "left")
    latency = (F.unix_micros("response_at") - F.unix_micros("created_at")) / F.lit(60_000_000.0)
    return df.select(
        "request_id", "response_id", "party_id", "status", "decision",
        latency.alias("latency_minutes"),
        _count_type(F.col("applicants"), "Applicant").cast("int").alias("n_applicants"),
        _count_type(F.col("applicants"), "Guarantor").cast("int").alias("n_guarantors"),
        _any_failed(F.col("criteria"), FINANCIAL_CODES).alias("financial_denial"),
        _any_failed(F.col("criteria"), CRIMINAL_CODES).alias("criminal_denial"),
        F.col("recency_rank").cast("int"),
    )


def screening_latest(spark: SparkSession, root: str,
                     ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Per party, the last request of each run of requests with the same
    number of applicants in the look-back window, ranked newest first, with
    its latest response and whether the quote was promoted after it."""
    utc_session(spark)
    t = Tables(spark, root)
    req = recent(requests(t), ctx).select(
        F.col("id").alias("request_id"), "party_id", "quote_id", "created_at",
        F.size("applicants").alias("size"))
    order = Window.partitionBy("party_id").orderBy("created_at", "request_id")
    req = req.select("*", F.lead("size").over(order).alias("next_size"),
                     F.lead("request_id").over(order).isNotNull().alias("has_next"))
    survivors = req.filter(~F.col("has_next")
                           | ~F.col("next_size").eqNullSafe(F.col("size"))).drop(
        "next_size", "has_next")
    rank = F.row_number().over(Window.partitionBy("party_id").orderBy(
        F.col("created_at").desc(), F.col("request_id").desc()))
    survivors = survivors.withColumn("rank", rank)
    latest = last_per_key(t.screening_response, "submission_request_id", ["created_at", "id"],
                          carry=["id", "status", "application_decision", "created_at"])
    latest = latest.select(F.col("submission_request_id").alias("request_id"),
                           F.col("id").alias("response_id"), "status",
                           F.col("application_decision").alias("decision"),
                           F.col("created_at").alias("response_at"))
    last_promo = t.quote_promotion.groupBy("quote_id").agg(
        F.max("created_at").alias("last_promotion_at"))
    df = (survivors.join(latest, "request_id", "left").join(last_promo, "quote_id", "left"))
    return df.select(
        "party_id", "request_id", F.col("size").cast("int"), F.col("rank").cast("int"),
        "response_id", "status", "decision",
        F.coalesce(F.col("last_promotion_at") > F.col("response_at"), F.lit(False))
        .alias("promoted_after_result"),
    )


def screening_applicants(spark: SparkSession, root: str,
                         ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """One row per request and applicant, with the applicant's fields, a New
    flag and a revision flag for Modify requests changing identity or address."""
    utc_session(spark)
    r = requests(Tables(spark, root))
    revised = F.coalesce(F.exists(F.coalesce(F.col("diff"), F.array()),
                                  lambda d: d["prop"].isin(*REVISION_PROPS)), F.lit(False))
    df = r.select(
        F.col("id").alias("request_id"),
        (F.col("request_type") == "New").alias("is_new"),
        ((F.col("request_type") == "Modify") & revised).alias("is_revision"),
        F.posexplode("applicants").alias("position", "a"),
    )
    return df.select(
        "request_id", F.col("position").cast("int"), F.col("a.type").alias("type"),
        F.col("a.personId").alias("person_id"), F.col("a.applicantId").alias("applicant_id"),
        F.col("a.firstName").alias("first_name"), F.col("a.lastName").alias("last_name"),
        F.col("a.email").alias("email"), F.col("a.grossIncome").alias("gross_income"),
        "is_new", "is_revision",
    )


def applicant_types(spark: SparkSession, root: str,
                    ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Per party application, the applicants of its latest request from 2019
    on that got a complete response (ties kept): id, full name and type."""
    utc_session(spark)
    t = Tables(spark, root)
    answered = (t.where("screening_response", F.col("status") == "Complete")
                .select(F.col("submission_request_id").alias("id")).distinct())
    r = (requests(t).filter(F.col("created_at") >= F.lit(APPLICANT_HISTORY_START)
                            .cast("timestamp"))
         .join(answered, "id", "left_semi"))
    latest = extreme_with_ties(r, "party_application_id", "created_at", use_max=True)
    df = latest.select("party_application_id", F.col("id").alias("request_id"),
                       F.explode("applicants").alias("a"))
    return df.select(
        "party_application_id", "request_id", F.col("a.applicantId").alias("applicant_id"),
        F.col("a.personId").alias("person_id"),
        F.concat_ws(" ", F.trim("a.firstName"), F.trim("a.lastName")).alias("full_name"),
        F.col("a.type").alias("type"),
    )


def person_screening_history(spark: SparkSession, root: str,
                             ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Per response and reported applicant of its request: send and receive
    times, status, decision and credit score (0 without a numeric score)."""
    utc_session(spark)
    t = Tables(spark, root)
    r = requests(t).select(F.col("id").alias("request_id"), F.col("created_at").alias("sent_at"),
                           "applicants")
    s = responses(t).select(F.col("submission_request_id").alias("request_id"),
                            F.col("id").alias("response_id"),
                            F.col("created_at").alias("received_at"), "status",
                            F.col("application_decision").alias("decision"), "credit_score")
    df = s.join(r, "request_id").select("*", F.explode("applicants").alias("a"))
    return df.select(
        "request_id", "response_id", F.col("a.applicantId").alias("applicant_id"),
        F.col("a.personId").alias("person_id"), "sent_at", "received_at", "status", "decision",
        F.col("credit_score").cast("int"),
    )


def _no_spaces(c: Column) -> Column:
    return F.replace(c, F.lit(" "), F.lit(""))


def applicant_member_match(spark: SparkSession, root: str,
                           ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Links each screening applicant to the members of the request's party
    whose full name equals the applicant's name, spaces removed, case kept."""
    utc_session(spark)
    t = Tables(spark, root)
    r = requests(t).select(F.col("id").alias("request_id"), "party_id",
                           F.explode("applicants").alias("a"))
    r = r.select("request_id", "party_id", F.col("a.applicantId").alias("applicant_id"),
                 _no_spaces(F.concat_ws("", "a.firstName", "a.middleName", "a.lastName"))
                 .alias("name_key"))
    m = t.party_member.filter(F.col("full_name").isNotNull()).select(
        "party_id", F.col("id").alias("member_id"), "person_id",
        _no_spaces(F.col("full_name")).alias("name_key"))
    return r.join(m, ["party_id", "name_key"]).select(
        "request_id", "applicant_id", "member_id", "person_id")


def person_applications(spark: SparkSession, root: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Per current party member that a screening request names: type and income
    in the latest such request, and the credit score of the latest complete
    response (0 without a numeric score, NULL without a response).

    Members are matched by name within the party, as in applicant_member_match.
    Employers, disclosures and documents are not among the raw tables.
    """
    utc_session(spark)
    t = Tables(spark, root)
    a = F.col("a")
    named = requests(t).select("id", "party_id", "party_application_id", "created_at", F.explode("applicants").alias("a")).select(
        F.col("id").alias("request_id"), "party_id", "party_application_id", "created_at", a["type"].alias("applicant_type"),
        a["grossIncome"].cast("double").alias("gross_income"),
        _no_spaces(F.concat_ws("", a["firstName"], a["middleName"], a["lastName"])).alias("name_key"))
    members = t.party_member.filter("end_date IS NULL AND full_name IS NOT NULL").select(
        F.col("id").alias("member_id"), "person_id", "party_id", _no_spaces(F.col("full_name")).alias("name_key"))
    scores = responses(t, F.col("status") == "Complete").groupBy(F.col("submission_request_id").alias("request_id")).agg(
        F.max(F.struct("created_at", "id", "credit_score")).alias("scored"))
    rows = named.join(members, ["party_id", "name_key"]).join(scores, "request_id", "left")
    latest = F.struct("party_application_id", "applicant_type", "gross_income")
    return (rows.groupBy("member_id", "person_id", "party_id")
            .agg(F.max_by(latest, F.struct("created_at", "request_id")).alias("latest"), F.max("scored").alias("scored"))
            .select("member_id", "person_id", "party_id", "latest.*", "scored.credit_score",
                    F.col("scored.created_at").alias("scored_at")))


def screening_criteria_results(spark: SparkSession, root: str,
                               ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """One row per response and criterion code with pass/fail and denial class."""
    utc_session(spark)
    s = responses(Tables(spark, root))
    df = s.select(F.col("id").alias("response_id"), F.explode("criteria").alias("code", "v"))
    code = F.col("code")
    denial = (F.when(code.isin(*FINANCIAL_CODES), "financial")
              .when(code.isin(*CRIMINAL_CODES), "criminal")
              .when(code.isin(*SPECIAL_CODES), "special").otherwise("other"))
    return df.select("response_id", "code", F.col("v.passFail").alias("pass_fail"),
                     (F.col("v.passFail") == "F").alias("failed"), denial.alias("denial_class"))


def party_quote_change_flags(spark: SparkSession, root: str,
                             ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Per request, whether its quote or number of applicants changed from the
    party's previous request (a change to no quote does not count)."""
    utc_session(spark)
    r = requests(Tables(spark, root))
    w = Window.partitionBy("party_id").orderBy("created_at", "id")
    size = F.coalesce(F.size("applicants"), F.lit(0))
    df = r.select("id", "party_id", "quote_id", size.alias("size"),
                  F.lag("id").over(w).alias("prev_id"),
                  F.lag("quote_id").over(w).alias("prev_quote"),
                  F.lag(size).over(w).alias("prev_size"))
    has_prev = F.col("prev_id").isNotNull()
    q, pq = F.col("quote_id"), F.col("prev_quote")
    changed = has_prev & q.isNotNull() & (pq.isNull() | (pq != q))
    return df.select(
        F.col("id").alias("request_id"), "party_id", "quote_id",
        changed.cast("int").alias("quote_changed"),
        (has_prev & (F.col("prev_size") != F.col("size"))).cast("int").alias("size_changed"),
    )


# Upper bounds (in minutes, exclusive) and labels of the result-latency buckets.
LATENCY_BUCKETS = ((60, "under 1h"), (240, "1-4h"), (1440, "4-24h"), (4320, "1-3d"))
LATENCY_OVER = "3d and over"
FAILED_STATUSES = ("Error", "Blocked")


def _makeup(applicants: Column) -> Column:
    """Party make-up of a request, as '<applicants>A<guarantors>G'."""
    return F.concat(_count_type(applicants, "Applicant").cast("string"), F.lit("A"),
                    _count_type(applicants, "Guarantor").cast("string"), F.lit("G"))


def screening_turnaround_frame(t: Tables) -> DataFrame:
    r = requests(t).filter(F.col("quote_id").isNotNull()
                           & (F.trim(F.coalesce(F.col("transaction_number"), F.lit(""))) != ""))
    r = r.select(F.col("id").alias("request_id"), "party_application_id", "party_id",
                 "quote_id", "transaction_number", "created_at",
                 _makeup(F.col("applicants")).alias("makeup"))
    first = first_per_key(r, ["party_application_id", "makeup"], ["created_at", "request_id"])
    resp = t.screening_response
    first_resp = first_per_key(resp, "submission_request_id", ["created_at", "id"],
                               carry=["status", "created_at"]).select(
        F.col("submission_request_id").alias("request_id"),
        F.col("status").alias("first_response_status"))
    result = (resp.filter(F.col("status") == "Complete")
              .groupBy(F.col("submission_request_id").alias("request_id"))
              .agg(F.min("created_at").alias("first_result_at")))
    promo = first_per_key(t.quote_promotion, "quote_id", ["created_at", "id"],
                          carry=["created_at", "promotion_status", "term_length"]).select(
        "quote_id", F.col("created_at").alias("first_promotion_at"),
        F.col("promotion_status").alias("first_promotion_status"),
        F.col("term_length").alias("first_promotion_term"))
    df = (first.join(first_resp, "request_id", "left").join(result, "request_id", "left")
          .join(promo, "quote_id", "left"))
    minutes = (F.unix_micros("first_result_at") - F.unix_micros("created_at")) / F.lit(60_000_000.0)
    bucket = F.when(F.col("first_result_at").isNull(), "no result")
    for bound, label in LATENCY_BUCKETS:
        bucket = bucket.when(minutes < bound, label)
    bucket = bucket.otherwise(LATENCY_OVER)
    return df.select(
        "party_application_id", "makeup", "party_id", "request_id", "quote_id",
        "transaction_number", F.col("created_at").alias("requested_at"), "first_result_at",
        minutes.alias("latency_minutes"), bucket.alias("latency_bucket"),
        F.coalesce(F.col("first_response_status").isin(*FAILED_STATUSES), F.lit(False))
        .alias("failed_first_attempt"),
        "first_response_status", "first_promotion_at", "first_promotion_status",
        "first_promotion_term",
    )


def screening_turnaround(spark: SparkSession, root: str,
                         ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Per application and party make-up (applicants and guarantors), the first
    request with a quote and a transaction number: minutes to the first
    complete result and its bucket, whether the vendor's first answer failed,
    and the quote's first promotion."""
    utc_session(spark)
    return screening_turnaround_frame(Tables(spark, root))
