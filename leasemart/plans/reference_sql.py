"""Reference SQL for DuckDB, used to test the Spark jobs.

Each ``<name>.sql`` beside the job modules states, in plain SQL over the raw
tables (registered as views under their names), what the job of that name
returns. Where a job rewrites a naive form (a minute grid, a self anti-join,
an OR join), the SQL keeps the naive form so that it checks the rewrite.

Templates: ``{{as_of}}``, ``{{tenant_zone}}`` and ``{{admin_email}}`` become
literals of the run context; ``{{other_name}}`` inlines another reference query as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

from leasemart.context import RunContext

_DIR = Path(__file__).parent

# Reference queries that return helper columns for reuse by other queries;
# the job itself returns only these.
_OUTPUT_COLUMNS = {
    "party_milestones": (
        "party_id, property_id, workflow_name, created_local, close_reason, reportable, "
        "first_tour_local, signed_local, days_to_close"
    ),
}

_DERIVED = {
    # funnel rows with the reportable flag, for the monthly roll-up
    "funnel_daily_reportable": ("funnel_daily", {"funnel_extra": ", d.reportable"}),
}


def _raw(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()


def _render(name: str, ctx: RunContext, extra: dict[str, str] | None = None,
            depth: int = 0) -> str:
    if depth > 10:
        raise ValueError("reference SQL includes nest too deeply")
    if name in _DERIVED:
        base, vars_ = _DERIVED[name]
        return _render(base, ctx, {**(extra or {}), **vars_}, depth + 1)
    text = _raw(name)
    values = {
        "as_of": f"TIMESTAMPTZ '{ctx.as_of_utc.isoformat(sep=' ')}+00'",
        "tenant_zone": "'" + ctx.tenant_zone.replace("'", "''") + "'",
        "admin_email": "'" + (ctx.admin_email or "").replace("'", "''") + "'",
        "funnel_extra": "",
    }
    values.update(extra or {})

    def sub(m: re.Match) -> str:
        key = m.group(1)
        if key in values:
            return values[key]
        inner = _render(key, ctx, None, depth + 1)
        return "\n".join(line for line in inner.splitlines() if not line.startswith("--"))

    return re.sub(r"\{\{(\w+)\}\}", sub, text)


def reference_sql(name: str, ctx: RunContext) -> str:
    """The DuckDB SQL stating what job ``name`` returns under ``ctx``."""
    body = _render(name, ctx)
    cols = _OUTPUT_COLUMNS.get(name)
    if cols:
        body = "\n".join(line for line in body.splitlines() if not line.startswith("--"))
        return f"SELECT {cols} FROM (\n{body}\n)"
    return body


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))
