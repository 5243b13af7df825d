"""Rule settings: amount limits, odd hours, merchant marker, velocity window,
weights and level cut-offs, kept together in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from types import MappingProxyType
from typing import Mapping

# Default per-type amount limits; an amount strictly above the limit fires.
DEFAULT_AMOUNT_LIMITS = MappingProxyType(
    {"WITHDRAWAL": 2000.0, "TRANSFER": 3000.0, "PAYMENT": 5000.0}
)

# Names of the four rules in report order.
RULE_NAMES = ("Large Amount", "Odd Hours", "Suspicious Merchant", "Rapid Transactions")

# Risk levels from most to least severe.
LEVELS = ("HIGH", "MEDIUM", "LOW")

# Detection outcomes, counting only HIGH as a detection.
OUTCOMES = ("True Positive", "False Negative", "False Positive", "True Negative")


@dataclass(frozen=True)
class RuleSet:
    """A complete, immutable description of the scoring rules.

    amount_limits: per transaction type, amount strictly above fires; types
        without a limit never fire.
    odd_hours: half-open wall-clock hour range ``[start, end)``.
    merchant_marker / merchant_match: the cleaned merchant code must start
        with ("prefix") or contain ("contains") the marker.
    rapid_min_count / rapid_window_seconds: the velocity rule fires when the
        account has at least this many rows in the closed trailing window.
    weights: points for large, odd, suspicious, rapid.
    high_cutoff / medium_cutoff: inclusive score cut-offs of the levels.
    """

    amount_limits: Mapping[str, float] = field(default_factory=lambda: DEFAULT_AMOUNT_LIMITS)
    odd_hours: tuple[int, int] = (0, 4)
    merchant_marker: str = "SUSPICIOUS"
    merchant_match: str = "prefix"
    rapid_min_count: int = 3
    rapid_window_seconds: int = 3600
    weight_large: int = 30
    weight_odd: int = 25
    weight_suspicious: int = 40
    weight_rapid: int = 20
    high_cutoff: int = 50
    medium_cutoff: int = 30

    def __post_init__(self):
        if self.merchant_match not in ("prefix", "contains"):
            raise ValueError("merchant_match must be 'prefix' or 'contains'")
        if self.rapid_window_seconds <= 0:
            raise ValueError("rapid_window_seconds must be positive")
        if self.medium_cutoff > self.high_cutoff:
            raise ValueError("medium_cutoff must not exceed high_cutoff")
        start, end = self.odd_hours
        if not 0 <= start <= end <= 24:
            raise ValueError("odd_hours must be a range [start, end) within 0..24")
        if self.rapid_min_count < 1:
            raise ValueError("rapid_min_count must be at least 1")
        object.__setattr__(self, "amount_limits", MappingProxyType(dict(self.amount_limits)))

    @property
    def window_micros(self) -> int:
        return int(self.rapid_window_seconds) * 1_000_000

    def with_changes(self, **changes) -> "RuleSet":
        return replace(self, **changes)


DEFAULT_RULES = RuleSet()
