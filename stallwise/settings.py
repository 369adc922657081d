"""Business rules for the three reports, with the marketplace's default values."""

from __future__ import annotations

import math
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal

# The eleven deal metrics, in report order, and their weights in the deal score.
DEAL_WEIGHTS = {
    "orders": 0.25,
    "items_sold": 0.15,
    "nmv": 0.25,
    "gmv": 0.05,
    "cart": 0.05,
    "coupon": 0.05,
    "page_views": 0.05,
    "cr": 0.05,
    "aiv": 0.02,
    "aov": 0.03,
    "g2n": 0.05,
}
DEAL_METRICS = tuple(DEAL_WEIGHTS)

# Top-level categories that are not eligible for deals.
EXCLUDED_DEAL_CATEGORIES = (
    "Groceries",
    "Digital Goods",
    "Stationery & Craft",
    "Motors",
)

# The sku_status of an approved campaign entry.
APPROVED_STATUS = 2

# A snapshot captures the order lines as of this hour the next morning.
SNAPSHOT_HOUR = 6


def _validate_name_list(setting: str, names: Sequence[str]) -> None:
    """Reject a bare string, which would otherwise be treated as a sequence of characters."""
    if isinstance(names, str):
        raise ValueError(f"{setting} must be a list of names, not {names!r}")


@dataclass(frozen=True)
class AlertRule:
    """Criteria for flagging order lines sold at a suspiciously deep discount."""

    threshold: Decimal = Decimal("0.4")
    excluded_categories: Sequence[str] = ("Packaging Material",)
    referral_prefix: str = "REF"

    def __post_init__(self) -> None:
        _validate_name_list("excluded_categories", self.excluded_categories)
        object.__setattr__(self, "threshold", Decimal(str(self.threshold)))
        if self.threshold <= 0:
            raise ValueError(f"threshold must be positive, not {self.threshold}")


@dataclass(frozen=True)
class TargetRule:
    """Criteria for selecting the sales used to compute category targets."""

    window_days: int = 120
    test_marker: str = "Test"

    def __post_init__(self) -> None:
        # Month columns omit the year, so the window must not include the same month twice.
        if not 1 <= self.window_days <= 334:
            raise ValueError(
                f"window_days must lie between 1 and 334, not {self.window_days}"
            )


@dataclass(frozen=True)
class DealRule:
    """Criteria for selecting and scoring deal candidate SKUs."""

    sales_days: int = 60
    traffic_days: int = 7
    master_campaign_id: int = 10215
    dropped_categories: Sequence[str] = EXCLUDED_DEAL_CATEGORIES
    weights: Mapping[str, float] = field(default_factory=lambda: dict(DEAL_WEIGHTS))

    def __post_init__(self) -> None:
        _validate_name_list("dropped_categories", self.dropped_categories)
        missing = [
            metric for metric in DEAL_METRICS if self.weights.get(metric) is None
        ]
        if missing:
            raise ValueError(f"weights are missing for: {', '.join(missing)}")
        unknown = sorted(set(self.weights) - set(DEAL_METRICS))
        if unknown:
            raise ValueError(f"weights name unknown metrics: {', '.join(unknown)}")
        weights = {metric: float(self.weights[metric]) for metric in DEAL_METRICS}
        weight_sum = math.fsum(weights.values())
        if not math.isclose(weight_sum, 1, abs_tol=1e-9):
            raise ValueError(f"weights must sum to 1, not {weight_sum}")
        object.__setattr__(self, "weights", weights)


# Maps each section of a rules file to its rule class.
RULE_SECTIONS = {"alert": AlertRule, "targets": TargetRule, "deals": DealRule}


def parse_rules(text: str) -> dict[type, object]:
    """Parse a TOML string into the three rules, keyed by rule class."""
    sections = tomllib.loads(text)
    unknown = sorted(set(sections) - set(RULE_SECTIONS))
    if unknown:
        raise ValueError(f"unknown sections in the rules: {', '.join(unknown)}")
    try:
        return {
            cls: cls(**sections.get(name, {})) for name, cls in RULE_SECTIONS.items()
        }
    except TypeError as exc:
        raise ValueError(f"invalid rules: {exc}") from exc
