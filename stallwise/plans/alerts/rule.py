"""Conditions that an order line must meet to trigger an alert."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, col, lit

from stallwise.functions.measures import is_ratio_below
from stallwise.plans.conditions import is_retail
from stallwise.settings import AlertRule


def price_gap() -> Column:
    return col("unit_price") - col("paid_price")


def is_deep_discount(rule: AlertRule) -> Column:
    return is_ratio_below("paid_price", "unit_price", rule.threshold)


def is_referral(rule: AlertRule) -> Column:
    return col("voucher_code").startswith(rule.referral_prefix)


def scope_conditions(rule: AlertRule) -> dict[str, Column]:
    """Return the non-price conditions by name. Each is null when its input column is null."""
    is_excluded = array_contains(
        lit(list(rule.excluded_categories)).cast("array<string>"), col("cat3")
    )
    return {
        "not_packaging": ~is_excluded,
        "not_referral": ~is_referral(rule),
        "retail": is_retail(),
    }


def is_in_scope(rule: AlertRule) -> Column:
    """Combine the scope conditions: false if any is false, else null if any is null, else true."""
    return reduce(and_, scope_conditions(rule).values())


def is_alerting(rule: AlertRule) -> Column:
    """Return the alert predicate. Only true alerts, so a null voucher or category never does."""
    return is_in_scope(rule) & is_deep_discount(rule)
