"""DuckDB checking SQL for the jobs: an independent statement of what each job returns.

Each ``plans/sql/NAME.sql`` file computes the relation NAME from the input tables (registered as views under
their table names) or from other such relations, which it lists on a ``-- uses:`` line. ``sql(name)`` chains
the file and everything it uses into one statement of common table expressions. A ``-- records:`` line names the table
of raw records that all of them read instead of ``raw_flights``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"
INPUT_TABLES = {"raw_flights", "api_pages", "extraction_runs", "quota_watermarks", "source_schedules", "tracked_flights"}
# Relations that are building blocks rather than jobs of their own.
HELPERS = {"stg_flights_wide", "fact_grain", "physical_wide", "operating_wide", "not_null_counts", "page_envelope",
           "page_records", "run_batch", "batch_winner", "current_watermark", "charged_run", "listing_snapshot",
           "dim_date"}


def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _listed(name: str, header: str) -> list[str]:
    for line in _text(name).splitlines():
        if line.startswith(f"-- {header}:"):
            return [u.strip() for u in line.split(":", 1)[1].split(",") if u.strip()]
    return []


def _order(name: str, seen: list[str]) -> None:
    for dep in _listed(name, "uses"):
        if dep not in INPUT_TABLES and dep not in seen:
            _order(dep, seen)
    if name not in seen:
        seen.append(name)


def _body(name: str) -> str:
    return "\n".join(line for line in _text(name).splitlines() if not line.startswith("--")).strip()


def sql(name: str) -> str:
    """One DuckDB statement computing ``name``."""
    for records in _listed(name, "records"):
        return re.sub(r"\braw_flights\b", records, _statement(name))
    return _statement(name)


def _statement(name: str) -> str:
    chain: list[str] = []
    _order(name, chain)
    ctes = [f"{dep} AS (\n{_body(dep)}\n)" for dep in chain[:-1]]
    body = _body(name)
    for opener in ("WITH RECURSIVE ", "WITH "):
        if body.upper().startswith(opener) and ctes:
            return opener + ",\n".join(ctes) + ",\n" + body[len(opener):]
    head = ("WITH " + ",\n".join(ctes) + "\n") if ctes else ""
    return head + body


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in HELPERS)


# Jobs whose output holds values fresh on every run (build stamps, new row ids, load times) or JSON text whose
# formatting differs between engines; their SQL states everything else and is compared column-wise in tests.
NOT_EXACT = {"dim_airport", "dim_airline", "dim_aircraft", "fact_flight", "quota_watermark_upsert", "raw_land",
             "extraction_run", "stream_ingest", "page_unnest"}


def all_sql() -> dict[str, str]:
    return {name: sql(name) for name in names()}


def exact_sql() -> dict[str, str]:
    """SQL whose result a job must reproduce exactly, row for row."""
    return {name: sql(name) for name in names() if name not in NOT_EXACT}
