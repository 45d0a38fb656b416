"""People, tasks and tours: contact rows, marketing audiences, tour and task facts.

Audiences are filters over one contact row per person and current party;
the person's last inbound message is a plain max aggregate over the message
log, so a very active person never concentrates work in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leasemart.context import DEFAULT_CONTEXT, RunContext, utc_session
from leasemart.functions.timecols import boundary_diff, local_date, local_time
from leasemart.operators.graph import components
from leasemart.operators.picks import first_per_key, last_per_key
from leasemart.operators.temporal import spans_at
from leasemart.plans import base
from leasemart.sources.tables import Tables

# Close reasons of a lost party that marketing may still contact.
LOST_REASONS = ("FOUND_ANOTHER_PLACE", "NOT_INTERESTED", "NO_RESPONSE")
NO_INBOUND = dt.datetime(1900, 1, 1)
NO_TOUR_TYPE = "[No Tour Type Selected]"


def last_inbound_by_person(t: Tables, since: Column | None = None) -> DataFrame:
    """Latest inbound message time per person id (any party), from ``since`` on if given."""
    # repeated rows change no maximum, so they need not be dropped first
    c = t.raw("communication_log").filter(F.col("direction") == "in")
    c = c if since is None else c.filter(F.col("created_at") >= since)
    return (c.select("created_at", F.explode(F.array_distinct("persons")).alias("person_id"))
            .groupBy("person_id").agg(F.max("created_at").alias("last_inbound")))


def person_contacts_frame(t: Tables, since: Column | None = None) -> DataFrame:
    pm = t.party_member
    current = last_per_key(pm.filter(F.col("end_date").isNull()), ["person_id", "party_id"],
                           ["created_at", "id"])
    latest_any = last_per_key(pm, "person_id", ["created_at", "id"])
    no_current = latest_any.join(current.select("person_id").distinct(), "person_id", "left_anti")
    rows = current.unionByName(no_current.withColumn("party_id", F.lit(None).cast("string")))
    full = F.trim(F.regexp_replace(F.col("full_name"), " +", " "))
    inbound = last_inbound_by_person(t, since)
    rows = rows.join(inbound, "person_id", "left")
    return rows.select(
        "person_id", "party_id", full.alias("full_name"),
        F.coalesce(F.split_part(full, F.lit(" "), F.lit(1)), F.lit("")).alias("first_name"),
        F.coalesce(F.split_part(full, F.lit(" "), F.lit(2)), F.lit("")).alias("middle_name"),
        F.coalesce(F.split_part(full, F.lit(" "), F.lit(3)), F.lit("")).alias("last_name"),
        "email", "phone",
        F.coalesce(F.col("last_inbound"), F.lit(NO_INBOUND).cast("timestamp")).alias("last_inbound"),
    )


def person_contacts(spark: SparkSession, root: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """One contact row per person and current party (or one row with no party
    from the person's latest membership): cleaned name tokens, email, phone
    and last inbound message time (1900-01-01 when none)."""
    utc_session(spark)
    return person_contacts_frame(Tables(spark, root))


def _audience_base(t: Tables, since: Column | None = None) -> DataFrame:
    """Current contacts with an email and their party. With ``since``, messages
    before it are not read, and count as none."""
    pc = person_contacts_frame(t, since).filter(F.col("party_id").isNotNull())
    pc = pc.filter(F.col("email").isNotNull() & (F.trim(F.col("email")) != ""))
    p = base.parties(t).select(F.col("id").alias("party_id"), "end_date", "close_reason_id",
                               "assigned_property_id")
    return pc.join(p, "party_id")


def _lost() -> F.Column:
    return F.col("end_date").isNotNull() & F.coalesce(
        F.col("close_reason_id").isin(*LOST_REASONS), F.lit(False))


AUDIENCE_COLUMNS = ["person_id", "party_id", "email", "full_name", "last_inbound"]


def audience_new_comm(spark: SparkSession, root: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """People with an email in open or lost parties whose last inbound
    message fell within the two days up to the run time."""
    utc_session(spark)
    now = ctx.as_of_col()
    since = now - F.expr("INTERVAL 2 DAYS")
    a = _audience_base(Tables(spark, root), since)
    keep = (F.col("last_inbound").between(since, now)
            & (F.col("end_date").isNull() | _lost()))
    return a.filter(keep).select(*AUDIENCE_COLUMNS)


def audience_no_response(spark: SparkSession, root: str,
                         ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """People with an email in lost parties, last inbound at or before the run time."""
    utc_session(spark)
    a = _audience_base(Tables(spark, root))
    return a.filter((F.col("last_inbound") <= ctx.as_of_col()) & _lost()).select(*AUDIENCE_COLUMNS)


def audience_open_future_move_in(spark: SparkSession, root: str,
                                 ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """People with an email in open, unsigned parties whose last inbound
    message was 7 to 14 days before the run time."""
    utc_session(spark)
    t = Tables(spark, root)
    now = ctx.as_of_col()
    since = now - F.expr("INTERVAL 14 DAYS")
    a = _audience_base(t, since)
    signed = t.lease_contract.filter(F.col("status") == "executed").select("party_id").distinct()
    a = a.filter(F.col("end_date").isNull() & F.col("last_inbound").between(
        since, now - F.expr("INTERVAL 7 DAYS")))
    return a.join(signed, "party_id", "left_anti").select(*AUDIENCE_COLUMNS)


def tour_facts_frame(t: Tables, ctx: RunContext) -> DataFrame:
    tours = base.tours(t)
    p = base.lease_parties(t, ctx).select(F.col("id").alias("party_id"), "zone")
    df = tours.join(p, "party_id")
    units = F.array_join(F.array_sort(F.array_distinct(
        F.coalesce(F.col("inventories"), F.array().cast("array<string>")))), ", ")
    tour_type = F.coalesce(F.col("tour_type"), F.lit(NO_TOUR_TYPE))
    virtual = (F.coalesce(F.lower(F.col("note")).contains("virtual"), F.lit(False))
               | F.coalesce(F.lower(F.col("closing_note")).contains("virtual"), F.lit(False))
               | F.coalesce(F.col("tour_type") == "virtualTour", F.lit(False)))
    return df.select(
        F.col("id").alias("task_id"), "party_id", "state",
        local_time(F.col("tour_start"), F.col("zone")).alias("tour_start_local"),
        F.coalesce(F.col("appointment_result"), F.lit("Scheduled")).alias("result"),
        tour_type.alias("tour_type"),
        units.alias("units"),
        F.coalesce(F.col("rescheduled"), F.lit(False)).alias("is_rescheduled"),
        F.coalesce(F.col("metadata").contains("SELF_SERVICE"), F.lit(False)).alias("is_self_service"),
        virtual.alias("is_virtual"),
        "zone",
    )


def tour_facts(spark: SparkSession, root: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """One row per tour of a newLease or renewal party: local start, result
    ('Scheduled' when none), type, toured units, rescheduled, self-service and
    virtual flags."""
    utc_session(spark)
    return tour_facts_frame(Tables(spark, root), ctx).drop("zone")


def first_contacts(t: Tables) -> DataFrame:
    """Per party: the type of its earliest message, and the first agent contact.

    An agent is in contact through a contact event, any outbound message and a
    call that was neither missed nor left as a voicemail.
    """
    answered = (F.col("type") == "Call") & ~F.col("is_missed_raw") & ~F.col("is_voicemail_raw")
    by_agent = ((F.col("type") == "ContactEvent") | answered
                | ((F.col("direction") == "out") & F.col("type").isin("Call", "Email", "Sms", "Web")))
    # repeated rows change no minimum, so they need not be dropped first
    links = base.logged_messages(t).select(
        "id", "type", "created_at", by_agent.alias("by_agent"), F.explode("parties").alias("party_id"))
    return links.groupBy("party_id").agg(
        F.min_by("type", F.struct("created_at", "id")).alias("first_message_type"),
        F.min(F.when(F.col("by_agent"), F.col("created_at"))).alias("first_agent_contact"))


def tour_scores(spark: SparkSession, root: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Score of every tour of a newLease or renewal party.

    Gold if the party came by a contact event. A tour booked by the second day
    after the first agent contact is gold when it takes place within 14 days
    of it, else silver. Of the others, those of parties closed as unable to
    afford are Unqualified, contacted ones bronze and the rest prospect.
    """
    utc_session(spark)
    t = Tables(spark, root)
    tours = base.tours(t).select(F.col("id").alias("task_id"), "party_id",
                                 F.col("created_at").alias("booked_at"), "tour_start")
    p = base.lease_parties(t, ctx).select(F.col("id").alias("party_id"), "zone", "end_date",
                                          "close_reason_id")
    df = tours.join(p, "party_id").join(first_contacts(t), "party_id", "left")

    def day(c):
        return local_date(F.col(c), F.col("zone"))

    contact = day("first_agent_contact")
    score = (
        F.when(F.col("first_message_type") == "ContactEvent", "gold")
        .when(F.date_diff(day("booked_at"), contact) <= 2,
              F.when(F.date_diff(day("tour_start"), contact) < 14, "gold").otherwise("silver"))
        .when(F.col("end_date").isNotNull() & (F.col("close_reason_id") == "CANT_AFFORD"), "Unqualified")
        .when(contact.isNotNull(), "bronze")
        .otherwise("prospect"))
    return df.select("task_id", "party_id", score.alias("tour_score"))


def contact_identities(spark: SparkSession, root: str,
                       ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Which person records are one human: those linked, directly or through
    others, by an equal email (trimmed, any case) or phone (digits only).

    contact_id is the smallest person_id of the group. Persons are linked to
    the smallest one that holds the same email or phone, never to each other
    in pairs, so an address that many records share costs one link for each.
    """
    utc_session(spark)
    members = Tables(spark, root).party_member.filter(F.col("person_id").isNotNull())
    email = F.lower(F.trim("email"))
    phone = F.regexp_replace("phone", "[^0-9]", "")
    keys = F.array(F.when(email != "", F.concat(F.lit("email "), email)),
                   F.when(phone != "", F.concat(F.lit("phone "), phone)))
    held = members.select("person_id", F.explode(F.array_compact(keys)).alias("held")).distinct()
    least = held.groupBy("held").agg(F.min("person_id").alias("least"))
    links = held.join(least, "held").select(F.col("person_id").alias("a"), F.col("least").alias("b"))
    found = components(links).withColumnRenamed("node", "person_id")
    df = (members.select("person_id").distinct().join(found, "person_id", "left")
          .select("person_id", F.coalesce("component", "person_id").alias("contact_id")))
    sizes = df.groupBy("contact_id").agg(F.count(F.lit(1)).alias("group_size"))
    return df.join(sizes, "contact_id").select("person_id", "contact_id", "group_size")


def audience_tours(spark: SparkSession, root: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """One row per tour and person with an email, for open parties with a tour
    on a local day from three days before to two days after the run day."""
    utc_session(spark)
    t = Tables(spark, root)
    tf = tour_facts_frame(t, ctx)
    a = _audience_base(t).filter(F.col("end_date").isNull())
    df = tf.join(a.select("party_id", "person_id", "email"), "party_id")
    today = local_date(ctx.as_of_col(), F.col("zone"))
    d = F.to_date("tour_start_local")
    df = df.filter(d.between(F.date_sub(today, 3), F.date_add(today, 2)))
    return df.select("task_id", "person_id", "party_id", "email", "tour_start_local", "result")


def task_facts(spark: SparkSession, root: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """One row per task of a newLease or renewal party: sorted assignees,
    overdue flag and inclusive days open up to completion, cancellation or
    the run day (-1 for other states)."""
    utc_session(spark)
    t = Tables(spark, root)
    k = t.party_task
    p = base.lease_parties(t, ctx).select(F.col("id").alias("party_id"), "zone")
    df = k.join(p, "party_id")
    z = F.col("zone")
    end_day = (F.when(F.col("state") == "Completed", local_date(F.col("completion_date"), z))
               .when(F.col("state") == "Canceled", local_date(F.col("updated_at"), z))
               .when(F.col("state") == "Active", local_date(ctx.as_of_col(), z)))
    df = df.withColumn("end_day", end_day)
    overdue = F.when(F.col("due_date").isNotNull(),
                     F.col("end_day") > local_date(F.col("due_date"), z))
    days_open = F.when(F.col("state").isin("Active", "Canceled", "Completed"),
                       F.date_diff(F.col("end_day"), local_date(F.col("created_at"), z)) + 1
                       ).otherwise(-1)
    return df.select(
        F.col("id").alias("task_id"), "party_id", "name", "state",
        F.array_join(F.array_sort(F.array_distinct("user_ids")), ", ").alias("assignees"),
        overdue.alias("is_overdue"), days_open.cast("int").alias("days_open"),
    )


def earliest_tour_per_party(spark: SparkSession, root: str,
                            ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Exactly one first tour per party by start time (smallest id on a tie),
    the number of tours tied on that start, and the first toured unit."""
    utc_session(spark)
    tours = base.tours(Tables(spark, root)).filter(F.col("tour_start").isNotNull())
    first = first_per_key(tours, "party_id", ["tour_start", "id"],
                          carry=["id", "tour_start", "inventories"])
    ties = tours.groupBy("party_id", "tour_start").agg(F.count(F.lit(1)).alias("n_tied"))
    df = first.join(ties, ["party_id", "tour_start"])
    return df.select("party_id", F.col("id").alias("first_tour_id"),
                     F.col("tour_start").alias("first_start"), "n_tied",
                     F.get(F.col("inventories"), 0).alias("first_unit"))


def boundary_differences(spark: SparkSession, root: str,
                         ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Per completed task, minute, hour and day boundaries crossed (UTC)
    from creation to completion."""
    utc_session(spark)
    k = Tables(spark, root).where("party_task", F.col("completion_date").isNotNull())
    a, b = F.col("created_at"), F.col("completion_date")
    return k.select(F.col("id").alias("task_id"),
                    boundary_diff("minute", a, b).alias("minutes"),
                    boundary_diff("hour", a, b).alias("hours"),
                    boundary_diff("day", a, b).alias("days"))


def tour_open_holds(spark: SparkSession, root: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Every hold that was open on a toured unit when the tour began, so that agents don't show units that are taken.

    One row per tour, unit and hold; a unit may be held several times at once.
    own_hold tells whether the tour's own party holds it.
    """
    utc_session(spark)
    t = Tables(spark, root)
    tours = base.tours(t).select(F.col("id").alias("task_id"), "party_id", "tour_start",
                                 F.explode(F.array_distinct("inventories")).alias("inventory_id"))
    holds = t.unit_hold.select(F.col("id").alias("hold_id"), F.col("party_id").alias("hold_party_id"), "inventory_id",
                               "reason", "start_date", "end_date")
    found = spans_at(tours, holds, key="inventory_id", ts="tour_start", start="start_date", end="end_date")
    return found.select("task_id", "inventory_id", "hold_id", "tour_start", "hold_party_id", "reason",
                        (F.col("hold_party_id") == F.col("party_id")).alias("own_hold"))
