"""Rule thresholds and weights, kept in one place so a rule change is one edit."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class RuleConfig:
    """Parameters of the four fraud rules, the weighted score and the verdict.

    The defaults are the production rules: a listed high-risk country other than
    the home country (40), an amount above 3000 (30), six or more payments in ten
    minutes (20) and a purchase above 500 that is at least the fourth at one
    merchant that day (10). A score of 40 or more is flagged.
    """

    # High-risk transaction countries, compared case-sensitively.
    risky_countries: tuple[str, ...] = ("NG", "RU", "BR", "KP")
    high_amount_above: float = 3000.0
    velocity_seconds: int = 600
    velocity_above: int = 5
    merchant_preceding: int = 5
    merchant_above: int = 3
    merchant_amount_above: float = 500.0
    # When set, only purchases above this amount count as repeats at a merchant.
    merchant_counts_above: float | None = None
    weight_geo: int = 40
    weight_high_amount: int = 30
    weight_velocity: int = 20
    weight_merchant: int = 10
    flag_at_least: int = 40


DEFAULT_RULES = RuleConfig()
