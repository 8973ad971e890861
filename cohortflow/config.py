"""Parameters of the cohort-flow model.

Every year, grade range and code mapping used by the operators lives in one
frozen object, so the same operators serve any base year or horizon and a
backtest is just another configuration.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field, replace
from functools import reduce
from types import MappingProxyType
from typing import Mapping

# Primary-register cycle codes and the grade each one stands for.
CYCLE_CODE_GRADES: Mapping[int, int] = MappingProxyType(
    {21: 1, 22: 2, 29: 2, 31: 3, 32: 4, 39: 4, 41: 5, 42: 6, 49: 6}
)

# Folded residence texts that map a student without a commune to a country bucket.
COUNTRY_BUCKETS: Mapping[str, int] = MappingProxyType(
    {"luxembourg": 0, "france": 1, "allemagne": 2, "belgique": 3}
)

# Display labels of the residence buckets; they override the commune master data.
BUCKET_LABELS: Mapping[int, str] = MappingProxyType(
    {
        0: "unknown in Luxembourg",
        1: "France",
        2: "Allemagne",
        3: "Belgique",
        4: "completely unknown",
    }
)


@dataclass(frozen=True)
class FlowConfig:
    """Years, grades and codes of one forecast run.

    The panel covers ``first_panel_year`` to ``base_year``; history covers
    ``first_history_year`` to ``base_year``; the forecast runs ``horizon``
    years past the base year.
    """

    first_history_year: int = 2018
    first_panel_year: int = 2020
    base_year: int = 2023
    horizon: int = 6
    entry_grade: int = 1
    final_grade: int = 13
    secondary_grades: tuple[int, int] = (7, 13)
    report_grades: tuple[int, int] = (7, 13)
    cycle_code_grades: Mapping[int, int] = field(default_factory=lambda: CYCLE_CODE_GRADES)
    country_buckets: Mapping[str, int] = field(default_factory=lambda: COUNTRY_BUCKETS)
    unknown_bucket: int = 4
    bucket_labels: Mapping[int, str] = field(default_factory=lambda: BUCKET_LABELS)

    def __post_init__(self) -> None:
        if not self.first_history_year <= self.base_year:
            raise ValueError("first_history_year must not be after base_year")
        if not self.first_panel_year < self.base_year:
            raise ValueError("the panel needs at least two years")
        if self.horizon < 1:
            raise ValueError("horizon must be at least 1")

    @property
    def panel_years(self) -> list[int]:
        return list(range(self.first_panel_year, self.base_year + 1))

    @property
    def history_years(self) -> list[int]:
        return list(range(self.first_history_year, self.base_year + 1))

    @property
    def forecast_years(self) -> list[int]:
        return [self.base_year + h for h in range(1, self.horizon + 1)]

    @property
    def scale(self) -> int:
        """Common denominator of every mean flow.

        A flow can occur in at most ``base_year - first_panel_year`` years, so
        every mean has a denominator in 1..n and ``lcm(1..n)`` turns each mean
        into an exact integer.
        """
        n = self.base_year - self.first_panel_year
        return reduce(lambda a, b: a * b // math.gcd(a, b), range(1, n + 1), 1)

    def with_base_year(self, base_year: int, panel_years: int | None = None) -> "FlowConfig":
        """Shift the run to another base year, keeping the panel length."""
        length = panel_years if panel_years is not None else self.base_year - self.first_panel_year
        shift = base_year - self.base_year
        return replace(
            self,
            base_year=base_year,
            first_panel_year=base_year - length,
            first_history_year=self.first_history_year + shift,
        )


DEFAULT_CONFIG = FlowConfig()
