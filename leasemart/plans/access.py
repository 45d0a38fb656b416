"""Staff, teams and who may see which property.

A user's memberships are an array of structs that each hold arrays of roles, so
a row for each user, team, property and role comes from flattening twice. These
tables have a row for each member of staff, so Spark joins them by broadcast as
long as they stay under its size threshold.

Grants follow from the same memberships: a principal, known by e-mail address,
sees the properties of the teams in which it is active. ``limited_to`` applies
the grants to any report, and ``publish_limited`` to a view that each reader
sees through their own grants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasemart.context import DEFAULT_CONTEXT, RunContext, utc_session
from leasemart.functions.timecols import local_time
from leasemart.sources.sinks import publish_swap
from leasemart.sources.tables import Tables

MISSING, NO_ROLES = "[Missing]", "None"
LEASING_AGENT = "LA"
SHORT_NAME = 8  # characters of a user's name in narrow reports


def memberships(t: Tables) -> DataFrame:
    """One row per user, team and property that the team serves: user_id, email, team, property and membership.

    ``membership`` holds the roles and whether it is inactive. Memberships in
    unknown teams and teams' unknown properties give no row.
    """
    users = t.crm_user.select(F.col("id").alias("user_id"), "email", F.explode("memberships").alias("membership"))
    teams = t.team.select(F.struct("id", "name", "display_name", "module", "time_zone").alias("team"),
                          F.explode(F.array_distinct("property_ids")).alias("property_id"))
    sites = t.property_site.select(F.struct(
        "id", "name", "legal_name", "display_name", "timezone", "external_id").alias("property"))
    return (users.join(teams, F.col("membership.team_id") == F.col("team.id"))
            .join(sites, F.col("property_id") == F.col("property.id")).drop("property_id"))


def user_roles_frame(t: Tables, ctx: RunContext) -> DataFrame:
    roles = F.flatten(F.transform("memberships", lambda m: F.coalesce(m["main_roles"], F.array().cast("array<string>"))))
    profile = t.crm_user.select(
        F.col("id").alias("user_id"), "full_name", "preferred_name",
        *(F.coalesce(c, F.lit(MISSING)).alias(c) for c in ("display_email", "display_phone", "business_title")),
        F.coalesce(F.array_contains(roles, LEASING_AGENT), F.lit(False)).alias("is_leasing_agent"),
        local_time(F.col("created_at"), F.lit(ctx.tenant_zone)).alias("created_local"))
    functional = F.array_join("membership.functional_roles", ",")
    rows = memberships(t).select(
        "user_id", "email", F.col("membership.id").alias("membership_id"), "team", "property",
        F.coalesce("membership.inactive", F.lit(True)).alias("is_inactive"),
        F.when(functional != "", functional).otherwise(NO_ROLES).alias("functional_roles"),
        F.explode(F.array_distinct("membership.main_roles")).alias("main_role"))
    return rows.join(profile, "user_id").select(
        "user_id", "full_name", "preferred_name", "email", "display_email", "display_phone", "business_title",
        "membership_id", F.col("team.name").alias("team_name"), F.col("team.display_name").alias("team_display_name"),
        F.col("team.module").alias("team_module"), F.col("team.time_zone").alias("team_zone"), "is_inactive",
        "main_role", "functional_roles", F.col("property.id").alias("property_id"),
        F.col("property.name").alias("property_name"), F.col("property.legal_name").alias("property_legal_name"),
        F.col("property.display_name").alias("property_display_name"),
        F.col("property.timezone").alias("property_zone"), F.col("property.external_id").alias("property_external_id"),
        "is_leasing_agent", "created_local")


def user_roles(spark: SparkSession, root: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """One row per user, team, property and main role, inactive memberships included.

    It holds the user's profile, with a placeholder for what is missing, the
    functional roles of the membership, and whether the user is a leasing agent
    in any of their memberships.
    """
    utc_session(spark)
    return user_roles_frame(Tables(spark, root), ctx)


def team_dim(spark: SparkSession, root: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """The names of the teams that have members with a role and serve a property."""
    return user_roles(spark, root, ctx).select("team_name", "team_display_name").distinct()


def user_dim(spark: SparkSession, root: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """The names of the users who have a role in a team, whole and cut for narrow reports."""
    return user_roles(spark, root, ctx).select(
        "full_name", F.substring("full_name", 1, SHORT_NAME).alias("short_name")).distinct()


def team_property_campaigns(spark: SparkSession, root: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """The marketing programs given to each team: program, team, property and direction of the messages.

    The raw tables know programs by id only, so campaign names are left out.
    """
    utc_session(spark)
    t = Tables(spark, root)
    given = t.team.select(F.col("name").alias("team_name"), F.col("display_name").alias("team_display_name"),
                          F.explode("programs").alias("program"))
    sites = t.property_site.select(F.col("id").alias("property_id"), F.col("name").alias("property_name"))
    return given.join(sites, F.col("program.property_id") == F.col("property_id")).select(
        F.col("program.id").alias("program_id"), "team_name", "team_display_name", "property_id", "property_name",
        F.col("program.comm_direction").alias("direction")).distinct()


def grants(t: Tables, ctx: RunContext) -> DataFrame:
    """Who may see which property: principal, property (its name) and property_id.

    A principal is a user's e-mail address, or a property's own name for
    accounts that belong to a property. The admin account needs no grants.
    """
    active = memberships(t).filter(~F.coalesce("membership.inactive", F.lit(True)))
    if ctx.admin_email is not None:
        active = active.filter(F.col("email") != ctx.admin_email)
    own = t.property_site.select(F.col("name").alias("principal"), F.col("name").alias("property"),
                                 F.col("id").alias("property_id"))
    return active.select(F.col("email").alias("principal"), F.col("property.name").alias("property"),
                         F.col("property.id").alias("property_id")).union(own).distinct()


def user_property_access(spark: SparkSession, root: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Distinct pairs of principal and property name: what row-level security lets each one see."""
    utc_session(spark)
    return grants(Tables(spark, root), ctx).select("principal", "property").distinct()


def limited_to(report: DataFrame, principal: str, granted: DataFrame, on: str = "property_id") -> DataFrame:
    """The rows of ``report`` that ``principal`` may see, by its column ``on``.

    ``granted`` comes from :func:`grants`. Rows without a property, and all rows
    for a principal without grants, stay hidden.
    """
    seen = granted.filter(F.col("principal") == principal).select(F.col("property_id").alias("granted_property")).distinct()
    return report.join(seen, report[on] == F.col("granted_property"), "left_semi")


def publish_limited(report: DataFrame, name: str, granted: DataFrame, on: str = "property_id") -> DataFrame:
    """Publish ``report`` as the view ``name``, in which each reader sees what they are granted.

    The rows and the grants are published as ``name``__all and ``name``__grants,
    which readers need not be allowed to read. The view compares the grants'
    principals with the name of the account that reads it.
    """
    publish_swap(report, f"{name}__all")
    publish_swap(granted.select("principal", "property_id"), f"{name}__grants")
    report.sparkSession.sql(f"""
        CREATE OR REPLACE VIEW {name} AS SELECT r.* FROM {name}__all r LEFT SEMI JOIN {name}__grants g
        ON r.{on} = g.property_id AND g.principal = current_user()""")
    return report.sparkSession.table(name)
