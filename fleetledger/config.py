"""Run settings shared by every job.

All business constants live here in one frozen object so a job can be re-run
for other markets, years or an earlier cut-off date without touching code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class Scope:
    """Which orders an analysis looks at."""

    markets: tuple[str, ...] = ("MARKET_01", "MARKET_02", "MARKET_03")
    categories: tuple[str, ...] = ("TRANSPORT_ORDER", "BOOKING_ORDER")
    first_year: int = 2023
    last_year: int = 2026
    cancelled_status: str = "CANCELLED"
    excluded_types: tuple[str, ...] = ("EXCLUDED_TYPE",)


# Currency of a charge or an amount change and its euro factor.
EURO_FACTORS: tuple[tuple[str, str], ...] = (
    ("EUR", "1"),
    ("PLN", "0.22"),
    ("CHF", "0.95"),
    ("GBP", "1.15"),
)

# Benchmark sources in rule order: key, label, category, priority, is_fallback.
BENCHMARK_SOURCES: tuple[tuple[int, str, str, int, bool], ...] = (
    (1, "Earlier Assigned", "Previous assignment", 1, False),
    (2, "Lowest Bid", "Spot market", 2, False),
    (3, "Spot Rate", "Historical average", 3, True),
    (4, "Non-Spot Rate", "Historical average", 4, True),
    (5, "Rank 1 Carrier", "Contracted carrier ranking", 5, True),
    (6, "No Comparison", "Data quality / missing benchmark", 99, True),
)


@dataclass(frozen=True)
class Settings:
    """Every tunable of the freight cost jobs, with production defaults."""

    scope: Scope = field(default_factory=Scope)
    # Orders shipping on or after this day have no market price yet.
    as_of: dt.date = dt.date(2026, 7, 1)
    delivery_mode: str = "FTL"
    # Order-log marker that introduces a tender type, and the types of each class.
    tender_marker: str = "TENDERING TYPE : "
    spot_types: tuple[str, ...] = ("SPOT_BID", "SPOT_FORWARD")
    contract_types: tuple[str, ...] = ("CONTRACT_PRIMARY", "CONTRACT_BACKUP")
    # Raw charge and audit amounts times this give money in the document currency.
    amount_scale: int = 10000
    euro_factors: tuple[tuple[str, str], ...] = EURO_FACTORS
    # LIKE patterns on transport_mode and carrier_code that mark a fleet-run order.
    fleet_mode_patterns: tuple[str, ...] = ("DF_%", "DEDICATED_%")
    fleet_code_patterns: tuple[str, ...] = ("INTERNAL_%",)
    # Carrier ids that are always the fleet, and ids shared with outside work.
    fleet_carriers: tuple[str, ...] = ("DF_CARRIER_01", "DF_CARRIER_02", "DF_CARRIER_03")
    shared_carriers: tuple[str, ...] = ("DF_CARRIER_04", "DF_CARRIER_05")
    # Tender request desks that send an order straight to the fleet.
    direct_fleet_ids: tuple[str, ...] = ("INTERNAL_FLEET_01", "INTERNAL_FLEET_02")
    # Lower-cased fragments of a truck resource name that belongs to the fleet.
    resource_patterns: tuple[str, ...] = (
        "internal_fleet_pattern_01",
        "internal_fleet_pattern_02",
        "internal_fleet_pattern_03",
    )
    # A resource event this close to a carrier change belongs to that change.
    boundary_seconds: int = 60
    # A shared carrier counts as the fleet with a resource event this close.
    evidence_seconds: int = 300
    # The fleet may win at most this many rounds after the last outside award.
    max_tender_gap: int = 1
    # Earlier costs below this are treated as noise.
    min_cost: int = 100
    # Width of the time slots that split one order's history into independent tasks.
    history_bucket_seconds: int = 3600

    @property
    def award_fleet_ids(self) -> tuple[str, ...]:
        return self.fleet_carriers + self.shared_carriers

    def with_as_of(self, as_of: dt.date) -> "Settings":
        return replace(self, as_of=as_of)


DEFAULT = Settings()
