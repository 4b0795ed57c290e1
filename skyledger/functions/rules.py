"""Allocation rules and fixed business constants.

The values here define how cost pools reach routes. They are plain data so
that a caller can pass different rules to the allocation operators without
touching code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Fuel burn per block hour for each configured fleet model name.
BURN_RATES: dict[str, float] = {
    "B737-700": 800.0,
    "B737-800": 880.0,
    "B737-8": 890.0,
}

# Yield (dollars per revenue passenger mile) used where no fare data prices a market.
FALLBACK_YIELD = 0.125

# Share of a quarter given to a month that has no traffic share of its own.
FALLBACK_MONTH_SHARE = 1.0 / 3.0

# Stage-length band edges (miles, right-closed) and their labels, in order.
STAGE_EDGES = (-1.0, 250.0, 500.0, 750.0, 1000.0, 1500.0, 2000.0, 3000.0, 5000.0)
STAGE_LABELS = (
    "<250",
    "250-500",
    "500-750",
    "750-1000",
    "1000-1500",
    "1500-2000",
    "2000-3000",
    "3000-5000",
)

# Coverage confidence bands: upper bound (inclusive) and label.
CONFIDENCE_BANDS = ((0.25, "low"), (0.6, "medium"))
CONFIDENCE_TOP = "high"
CONFIDENCE_LABELS = ("low", "medium", "high")

# Expense-extract values at or above this maximum are taken to be dollars;
# below it the extract is in thousands of dollars.
THOUSANDS_THRESHOLD = 1e9

DRIVERS = ("fuel_driver", "block_hours", "departures", "pax")

# Pool name -> column of the monthly financials table that holds it.
POOL_COLUMNS: dict[str, str] = {
    "fuel": "fuel_expense",
    "labor": "labor_expense",
    "maintenance": "maint_expense",
    "station": "station_other",
}

# Pool name -> cost column of the route economics table.
COST_COLUMNS: dict[str, str] = {
    "fuel": "fuel_cost",
    "labor": "labor_cost",
    "maintenance": "maint_cost",
    "station": "station_cost",
}


def default_burn_rate(rates: dict[str, float]) -> float:
    """Rate for a fleet that has none configured: the lowest configured rate, else 1.0."""
    return min(rates.values()) if rates else 1.0


@dataclass(frozen=True)
class AllocationRules:
    """How each monthly pool is split over route and fleet rows.

    ``weights`` maps a pool to ``{driver: weight}``. Each pool's cost on a row is
    ``pool * sum(weight * driver / monthly driver total)``. Weights are used as
    given; they are not normalised.
    """

    burn_rates: dict[str, float] = field(default_factory=lambda: dict(BURN_RATES))
    weights: dict[str, dict[str, float]] = field(
        default_factory=lambda: {
            "fuel": {"fuel_driver": 1.0},
            "labor": {"block_hours": 0.7, "departures": 0.3},
            "maintenance": {"block_hours": 1.0, "departures": 0.0},
            "station": {"departures": 0.5, "pax": 0.5},
        }
    )
    fallback_yield: float = FALLBACK_YIELD

    def as_rows(self) -> list[tuple[str, str, float]]:
        """The rules as (pool, driver, weight) rows."""
        return [(p, d, float(w)) for p, ws in self.weights.items() for d, w in ws.items()]


DEFAULT_RULES = AllocationRules()
