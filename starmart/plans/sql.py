"""Reference SQL: DuckDB queries that state what jobs return, used to test the Spark jobs.

Each ``NAME.sql`` file beside a job's code holds one query over the raw tables (``arrivals``,
``codebook_lines``, ``demographics``, ``airports``, ``temperature_readings``) and over the results of
other reference queries, referred to by their names (``dim_port``, ``fact_arrivals_gated``...).
:func:`reference_sql` resolves those references into common table expressions, so each composed
query runs on the raw tables alone. A few references are generated: the column profile, the
stored-type check and the required-value check from the declared schemas, the refreshed fact and the
record history from the queries they extend.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

from starmart import schemas

_ROOT = Path(__file__).resolve().parent.parent
# Building blocks that are not jobs of their own.
_HELPERS = {"station_months"}


@lru_cache(maxsize=1)
def _bodies() -> dict[str, str]:
    bodies = {}
    for path in sorted(_ROOT.rglob("*.sql")):
        text = "\n".join(line for line in path.read_text().splitlines()
                         if not line.lstrip().startswith("--"))
        bodies[path.stem] = text.strip()
    bodies["profile_arrival_columns"] = _profile_sql()
    bodies["check_schema_types"] = _schema_types_sql()
    bodies["check_required_columns"] = _required_columns_sql()
    # The gated fact over the latest version of each record instead of over all records.
    latest = bodies["fact_arrivals_clean"].replace("FROM arrivals", "FROM merge_arrival_amendments")
    bodies["refresh_fact_daily"] = bodies["fact_arrivals_gated"].replace("fact_arrivals_clean f", f"({latest}) f")
    bodies["arrival_record_history"] = _history_sql(bodies["merge_arrival_amendments"])
    return bodies


def _references(body: str, names) -> list[str]:
    return [n for n in names if re.search(rf"\b{re.escape(n)}\b", body)]


def compose(name: str) -> str:
    """The reference query ``name`` with every referenced query inlined as a CTE."""
    bodies = _bodies()
    ordered: list[str] = []

    def visit(n: str) -> None:
        for dep in _references(bodies[n], [m for m in bodies if m != n]):
            if dep not in ordered:
                visit(dep)
                if dep not in ordered:
                    ordered.append(dep)

    visit(name)
    if not ordered:
        return bodies[name]
    ctes = ",\n".join(f"{d} AS (\n{bodies[d]}\n)" for d in ordered)
    return f"WITH {ctes}\nSELECT * FROM (\n{bodies[name]}\n)"


def reference_sql() -> dict[str, str]:
    """Job name to its composed reference query."""
    return {name: compose(name) for name in _bodies() if name not in _HELPERS}


def _profile_sql() -> str:
    parts = []
    for name, typ in schemas.type_names(schemas.ARRIVALS_DDL).items():
        col = f'"{name}"'
        missing = f"{col} IS NULL OR isnan({col})" if typ == "double" else f"{col} IS NULL"
        parts.append(
            f"SELECT '{name}' AS column_name, count(*) AS row_count, "
            f"count(*) FILTER (WHERE {missing}) AS null_count, "
            f"count(DISTINCT {col}) FILTER (WHERE NOT ({missing})) AS distinct_count FROM arrivals")
    return "\nUNION ALL\n".join(parts)


def _schema_types_sql() -> str:
    rows = []
    for table, ddl in schemas.WAREHOUSE_DDL.items():
        for col, typ in schemas.type_names(ddl).items():
            rows.append(f"('{table}', '{col}', '{typ}', '{typ}', true)")
    return ("SELECT * FROM (VALUES " + ",\n".join(rows) +
            ") AS t(table_name, column_name, expected_type, actual_type, passed)")


def _required_columns_sql() -> str:
    rows = []
    for table in schemas.REQUIRED_TABLES:
        for col in schemas.type_names(schemas.WAREHOUSE_DDL[table]):
            rows.append(f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) FILTER ({col} IS NULL) AS null_rows, "
                        f"count(*) FILTER ({col} IS NULL) = 0 AS passed FROM dim_{table}")
    return "\nUNION ALL\n".join(rows)


def _history_sql(latest: str) -> str:
    """Versions with their validity: the latest row of each id and filing date instead of each id."""
    filed = "CASE WHEN regexp_matches(dtadfile, '^[0-9]{8}$') THEN CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE) END"
    versions = latest.replace("PARTITION BY cicid", f"PARTITION BY cicid, {filed}")
    following = "OVER (PARTITION BY cicid ORDER BY valid_from NULLS FIRST)"
    return (f"SELECT *, lead(valid_from) {following} AS valid_to, lead(false, 1, true) {following} AS is_current "
            f"FROM (SELECT *, {filed} AS valid_from FROM ({versions}))")
