"""Schemas of the JSON text columns and column functions that parse them once.

Each payload is parsed with ``from_json`` against a narrow declared schema, so
only the fields a report needs are materialized. Keys that are data (fee ids,
criterion codes, concession ids) are read as maps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()
B = T.BooleanType()
D = T.DoubleType()
MONEY = T.DecimalType(12, 2)


def _st(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PARTY_METADATA = _st(
    ("creationType", S), ("firstContactChannel", S), ("firstContactedDate", S),
    ("source", S), ("campaignId", S), ("closeReasonId", S), ("archiveReasonId", S),
)
QUALIFICATION = _st(
    ("moveInTime", S), ("cashAvailable", S), ("groupProfile", S),
    ("numBedrooms", T.ArrayType(S)),
)
TASK_METADATA = _st(
    ("startDate", S), ("endDate", S), ("appointmentResult", S),
    ("inventories", T.ArrayType(S)), ("createdBy", S), ("tourType", S), ("rescheduled", B),
    ("selectedPropertyId", S), ("appointmentCreatedFrom", S), ("note", S), ("closingNote", S),
)
MESSAGE = _st(
    ("from", S), ("isMissed", B), ("isVoiceMail", B), ("duration", S), ("dialStatus", S),
    ("text", S), ("subject", S), ("campaignData", _st(("source", S), ("campaignId", S))),
)
QUOTE_DATA = _st(
    ("leaseTerms", T.ArrayType(_st(
        ("termLength", T.IntegerType()), ("originalBaseRent", MONEY),
        ("overwrittenBaseRent", MONEY),
    ))),
    ("additionalAndOneTimeCharges", _st(
        ("oneTimeCharges", T.ArrayType(_st(("id", S), ("amount", MONEY)))),
    )),
)
CHARGE = _st(
    ("name", S), ("amount", MONEY), ("feeType", S), ("quantity", T.IntegerType()),
    ("firstFee", S), ("displayName", S), ("quoteSectionName", S),
)
CONCESSION = _st(("amount", MONEY), ("amountVariableAdjustment", MONEY))
BASELINE = _st(
    ("quote", _st(("leaseTerm", S), ("moveInDate", S), ("recurrenceCount", T.IntegerType()))),
    ("additionalConditions", _st(("additionalNotes", S))),
    ("publishedLease", _st(
        ("unitRent", MONEY), ("leaseStartDate", S), ("leaseEndDate", S),
        ("oneTimeCharges", T.MapType(S, CHARGE)),
        # an array of charges or an object keyed by fee id: kept as JSON text
        ("additionalCharges", S),
        ("concessions", T.MapType(S, CONCESSION)),
    )),
)
APPLICANT = _st(
    ("type", S), ("personId", S), ("applicantId", S), ("firstName", S), ("middleName", S),
    ("lastName", S), ("email", S), ("grossIncome", D),
)
APPLICANT_DATA = _st(("applicants", T.ArrayType(APPLICANT)))
REQUEST_DIFF = _st(("diff", T.ArrayType(_st(("prop", S), ("old", S), ("new", S)))))
CRITERIA = T.MapType(S, _st(("passFail", S)))
RECOMMENDATIONS = T.ArrayType(_st(("text", S)))


def parse(col: str | Column, schema: T.DataType) -> Column:
    """``from_json`` in permissive mode: malformed text gives NULL, not an error."""
    c = F.col(col) if isinstance(col, str) else col
    return F.from_json(c, schema, {"mode": "PERMISSIVE"})


def iso_instant(text: Column) -> Column:
    """ISO-8601 text (with zone suffix) to an instant; NULL when unparsable."""
    return F.try_to_timestamp(text)


def is_json_object(text: Column) -> Column:
    """True when the text parses as a JSON object (not an array, scalar or garbage)."""
    return F.coalesce(
        F.schema_of_variant(F.try_parse_json(text)).startswith("OBJECT"), F.lit(False)
    )


def mmss_seconds(text: Column) -> Column:
    """'mm:ss' to seconds; NULL when absent or not of that form."""
    minutes, seconds = (F.regexp_extract(text, r"^(\d{1,9}):(\d{1,9})$", i).try_cast("bigint") for i in (1, 2))
    return (minutes * 60 + seconds).try_cast("int")
