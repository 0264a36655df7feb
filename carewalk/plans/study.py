"""Transition study configuration: plan years, source labels and shared join keys."""

from __future__ import annotations

from dataclasses import dataclass

PLAN_KEY = ["cid_curr", "pid_curr"]
SUCCESSOR_KEY = ["cid_next", "pid_next"]
COUNTY_KEY = ["state", "county"]

# These labels must match the published plan files exactly.
TERMINATED = "Terminated/Non-renewed Contract"
DRUG_PLAN = "Medicare Prescription Drug Plan"
STATEWIDE_THROUGH_2024 = "(All Counties)"
STATEWIDE_FROM_2025 = "All Counties"
STATEWIDE_MARKERS = [STATEWIDE_THROUGH_2024, STATEWIDE_FROM_2025]

UNKNOWN_STATE = "Unknown"


def statewide_marker(year: int) -> str:
    """Return the placeholder county name for state-wide plans in the given year's landscape file."""
    return STATEWIDE_THROUGH_2024 if year <= 2024 else STATEWIDE_FROM_2025


@dataclass(frozen=True)
class Study:
    """Configuration for comparing two plan years. State-wide markers default to those used in each year's files."""

    year: int = 2024
    next_year: int = 2025
    statewide: str | None = None
    next_statewide: str | None = None
    terminated: str = TERMINATED

    def __post_init__(self) -> None:
        for field_name, year in (
            ("statewide", self.year),
            ("next_statewide", self.next_year),
        ):
            if getattr(self, field_name) is None:
                object.__setattr__(self, field_name, statewide_marker(year))
