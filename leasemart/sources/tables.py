"""Declared schemas of the raw CRM replica and a reader that applies them.

Reading with a declared schema keeps a job's input contract explicit and lets
Parquet prune to the columns a plan actually uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()
B = T.BooleanType()
I = T.IntegerType()
ARR = T.ArrayType(T.StringType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


QUEUE_STATS = _schema(
    ("entry_time", TS), ("exit_time", TS), ("caller_requested_action", S),
    ("call_back_time", TS), ("hang_up", B), ("transferred_to_voicemail", B),
)

MEMBERSHIP = _schema(
    ("id", S), ("team_id", S), ("main_roles", ARR), ("functional_roles", ARR), ("inactive", B),
)
TEAM_PROGRAM = _schema(("id", S), ("property_id", S), ("comm_direction", S))

SCHEMAS: dict[str, T.StructType] = {
    "property_site": _schema(
        ("id", S), ("name", S), ("display_name", S), ("legal_name", S), ("timezone", S),
        ("external_id", S), ("rms_external_id", S), ("city", S), ("state", S),
        ("postal_code", S), ("inactive", B), ("created_at", TS), ("start_date", TS),
        ("end_date", TS),
    ),
    "leasing_party": _schema(
        ("id", S), ("user_id", S), ("assigned_property_id", S), ("team_property_program_id", S),
        ("owner_team", S), ("state", S), ("workflow_name", S), ("workflow_state", S),
        ("party_group_id", S), ("seed_party_id", S), ("merged_with", S),
        ("is_transfer_lease", B), ("metadata", S), ("qualification_questions", S),
        ("created_at", TS), ("end_date", TS), ("archive_date", TS), ("updated_at", TS),
    ),
    "party_member": _schema(
        ("id", S), ("party_id", S), ("person_id", S), ("member_type", S), ("full_name", S),
        ("preferred_name", S), ("email", S), ("phone", S), ("created_at", TS), ("end_date", TS),
    ),
    "party_task": _schema(
        ("id", S), ("party_id", S), ("name", S), ("category", S), ("state", S),
        ("user_ids", ARR), ("metadata", S), ("due_date", TS), ("completion_date", TS),
        ("created_at", TS), ("updated_at", TS),
    ),
    "communication_log": _schema(
        ("id", S), ("parties", ARR), ("persons", ARR), ("teams", ARR), ("type", S),
        ("direction", S), ("category", S), ("user_id", S), ("party_owner", S),
        ("party_owner_team", S), ("team_property_program_id", S),
        ("transferred_from_comm_id", S), ("unread", B), ("message", S),
        ("queue_stats", QUEUE_STATS), ("created_at", TS), ("updated_at", TS),
    ),
    "unit_inventory": _schema(
        ("id", S), ("name", S), ("description", S), ("type", S), ("state", S),
        ("external_id", S), ("property_id", S), ("inventory_group_id", S), ("layout_name", S),
        ("num_bedrooms", I), ("num_bathrooms", T.DecimalType(4, 1)),
        ("surface_area", T.DecimalType(8, 1)), ("base_price_monthly", T.DecimalType(10, 2)),
        ("amenity_price", T.DecimalType(10, 2)), ("building_id", S), ("parent_inventory", S),
        ("floor", I), ("inactive", B), ("state_start_date", TS), ("availability_date", TS),
        ("created_at", TS), ("updated_at", TS),
    ),
    "unit_hold": _schema(
        ("id", S), ("inventory_id", S), ("party_id", S), ("reason", S), ("held_by", S),
        ("start_date", TS), ("end_date", TS), ("created_at", TS),
    ),
    "lease_quote": _schema(
        ("id", S), ("party_id", S), ("inventory_id", S), ("created_from_comm_id", S),
        ("modified_by", S), ("published_quote_data", S), ("publish_date", TS),
        ("expiration_date", TS), ("lease_start_date", TS), ("created_at", TS),
    ),
    "quote_promotion": _schema(
        ("id", S), ("party_id", S), ("quote_id", S), ("lease_term_id", S), ("term_length", I),
        ("promotion_status", S), ("approved_by", S), ("created_at", TS),
    ),
    "lease_contract": _schema(
        ("id", S), ("party_id", S), ("quote_id", S), ("status", S), ("baseline_data", S),
        ("sign_date", TS), ("created_at", TS), ("updated_at", TS),
    ),
    "screening_request": _schema(
        ("id", S), ("party_application_id", S), ("party_id", S), ("property_id", S),
        ("quote_id", S), ("request_type", S), ("transaction_number", S),
        ("applicant_data", S), ("request_data_diff", S), ("created_at", TS),
    ),
    "screening_response": _schema(
        ("id", S), ("submission_request_id", S), ("status", S), ("application_decision", S),
        ("external_id", S), ("criteria_result", S), ("recommendations", S),
        ("raw_response", S), ("created_at", TS),
    ),
    "crm_user": _schema(
        ("id", S), ("full_name", S), ("preferred_name", S), ("email", S), ("display_email", S),
        ("display_phone", S), ("business_title", S), ("created_at", TS),
        ("memberships", T.ArrayType(MEMBERSHIP)),
    ),
    "team": _schema(
        ("id", S), ("name", S), ("display_name", S), ("module", S), ("time_zone", S),
        ("property_ids", ARR), ("programs", T.ArrayType(TEAM_PROGRAM)),
    ),
    "party_owner_log": _schema(
        ("id", S), ("party_id", S), ("user_id", S), ("team_id", S), ("started_at", TS),
    ),
    "marketing_spend_upload": _schema(
        ("line_id", S), ("property", S), ("source", S), ("valid_source", S),
        ("reporting_month", S), ("budget", S), ("actual", S), ("budget_event", S), ("notes", S),
    ),
}

# Tables whose rows may repeat exactly (same id, same values).
REPEATING = ("party_task", "communication_log", "screening_response")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table from ``root/name.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_distinct(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table whose repeated rows are exact copies, keeping one per id.

    The copies share every column, so one row per id is the whole row; the
    deduplication is a hash shuffle on id with map-side pre-aggregation.
    """
    df = read_table(spark, root, name)
    if name in REPEATING:
        df = df.dropDuplicates(["id"])
    return df


class SharedRoot(str):
    """A root folder together with inputs that several jobs share.

    ``shared`` maps names to frames that were prepared once: tables without
    their repeated rows, under the tables' names, and parsed tables under names
    of their own. Jobs that get this root use them and prepare nothing again.
    """

    shared: dict[str, DataFrame]

    def __new__(cls, root: str, shared: dict[str, DataFrame]) -> SharedRoot:
        self = super().__new__(cls, root)
        self.shared = shared
        return self


class Tables:
    """Lazy accessor for the raw tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.shared = getattr(root, "shared", {})

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def where(self, name: str, cond) -> DataFrame:
        """Rows of table ``name`` that satisfy ``cond``, one per id.

        Repeated rows are exact copies, so all copies of an id pass or fail
        the filter together. Filtering before the de-duplication therefore
        gives the same rows, and the filter reaches the Parquet scan, so the
        de-duplicating shuffle moves only the rows that are kept.
        """
        if name in self.shared:
            return self.shared[name].filter(cond)
        df = self.raw(name).filter(cond)
        return df.dropDuplicates(["id"]) if name in REPEATING else df

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            if name in self.shared:
                return self.shared[name]
            return read_distinct(self.spark, self.root, name)
        raise AttributeError(name)
