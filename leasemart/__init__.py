"""leasemart: leasing-CRM reporting tables built as Spark DataFrame jobs.

The package turns the raw tables of a residential-leasing CRM (parties,
members, tasks, messages, units, holds, quotes, leases, screening) into
reporting tables for the sales funnel, tours, calls and response times,
quotes and leases, applicant screening, occupancy history and pricing.

Layout:
  sources/    declared-schema reads, typed uploads and table sinks
  functions/  column functions: JSON payloads, time zones, durations, rules
  operators/  reusable relational operators (as-of, interval and array joins,
              window patterns, nested-data flattening, pointer jumping)
  plans/      the reporting tables, one module per business area
  streaming/  Structured Streaming jobs over the message log
"""

from leasemart.context import RunContext, utc_session

__all__ = ["RunContext", "utc_session"]
