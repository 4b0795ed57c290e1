"""Conforming raw extracts whose headers drift between releases.

Raw files name the same field in several ways. Headers are cleaned (upper
case, every run of non-alphanumerics one underscore, no outer underscores),
then each logical field takes the first accepted name that is present. An
accepted name also matches a header that differs from it only by underscores.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

# Accepted header names of each field, in order of preference.
P12A_CARRIER = ("CARRIER", "UNIQUECARRIER", "AIRLINEID")
P12A_GALLONS = ("STDOMGALLONS", "SDOMGALLONS", "SDOMT_GALLONS", "TDOMTGALLONS", "TSGALLONS", "TOTALGALLONS")
P12A_COST = ("STDOMCOST", "SDOMCOST", "SDOMT_COST", "TDOMTCOST", "TSCOST", "TOTALCOST")
P52_CARRIER = ("CARRIER", "UNIQUECARRIER", "AIRLINEID")
DB1B_CARRIER = ("REPORTING_CARRIER", "RPCARRIER", "CARRIER", "UNIQUECARRIER", "AIRLINE_ID")
DB1B_PASSENGERS = ("PASSENGERS", "PAX")
DB1B_MARKET_FARE = ("MARKET_FARE", "MKTFARE")
DB1B_AVERAGE_FARE = ("AVERAGE_FARE", "AVG_FARE", "FARE")

# Expense-extract pools: preferred column names, then name patterns searched
# only when no preferred name is present.
OPEX_PREFERRED = {
    "labor": ("PILOT_FLY_OPS", "OTH_FLT_FLY_OPS", "BENEFITS_FLY_OPS", "PILOTFLYOPS", "OTHFLTFLYOPS", "BENEFITSFLYOPS"),
    "maintenance": ("TOT_DIR_MAINT", "TOTDIRMAINT"),
    "station": ("TOT_AIR_OP_EXPENSES", "TOTAIROPEXPENSES"),
}
OPEX_PATTERNS = {
    "labor": (r"PILOT", r"OTH(ER)?_?FLT", r"FLIGHT_PERSONNEL", r"BENEFIT", r"PERSONNEL", r"WAGE", r"PAYROLL", r"SALAR"),
    "maintenance": (r"MAINT", r"REPAIR", r"OVERHAUL", r"AIRWORTH", r"MATERIALS"),
    "station": (r"TOTAIROPEXPENSES", r"STATION", r"GROUND", r"HANDLING", r"TRAFFIC"),
}
OPEX_POOLS = ("labor", "maintenance", "station")


def clean_header(name: str) -> str:
    """Upper-case a header and turn each run of non-alphanumerics into one underscore."""
    return re.sub(r"[^A-Z0-9]+", "_", name.upper()).strip("_")


def find_field(columns: Sequence[str], accepted: Sequence[str]) -> str | None:
    """Stored name of the first accepted name present, or None."""
    cleaned = {}
    for c in columns:
        cleaned.setdefault(clean_header(c), c)
    for name in accepted:
        if name in cleaned:
            return cleaned[name]
    squashed = {}
    for k, c in cleaned.items():
        squashed.setdefault(k.replace("_", ""), c)
    for name in accepted:
        key = name.replace("_", "")
        if key in squashed:
            return squashed[key]
    return None


def require_field(df: DataFrame, accepted: Sequence[str], what: str) -> str:
    found = find_field(df.columns, accepted)
    if found is None:
        raise KeyError(
            f"no column for {what}: none of {list(accepted)} is present; columns are {df.columns[:30]}"
        )
    return found


def opex_pool_columns(columns: Sequence[str]) -> dict[str, list[str]]:
    """Columns of the expense extract that feed each pool, as stored.

    Preferred names win; only a pool with none of them falls back to every
    column matching one of its patterns, so one column may feed two pools.
    Fails, naming the pool, when a pool has no column.
    """
    cleaned = [(clean_header(c), c) for c in columns]
    chosen: dict[str, list[str]] = {}
    for pool in OPEX_POOLS:
        by_clean = dict(reversed(cleaned))
        picked = [by_clean[name] for name in OPEX_PREFERRED[pool] if name in by_clean]
        if not picked:
            pats = [re.compile(p) for p in OPEX_PATTERNS[pool]]
            picked = [c for k, c in cleaned if any(p.search(k) for p in pats)]
        if not picked:
            raise KeyError(f"no expense column found for the {pool} pool; columns are {list(columns)[:30]}")
        chosen[pool] = picked
    return chosen
