"""Human-readable labels for codes in the store data. Matching is exact and case-sensitive."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    element_at,
    lit,
    split,
    when,
)

# State holiday labels by code; any other code is a non-holiday.
HOLIDAY_NAMES = {"a": "Public Holiday", "b": "Easter Holiday", "c": "Christmas"}
NO_HOLIDAY = "Non Holiday"

# Assortment labels by code.
ASSORTMENT_NAMES = {"a": "basic", "b": "extra", "c": "extended"}

# Month abbreviations as they appear in a store's promotion interval.
PROMO_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sept",
    "Oct",
    "Nov",
    "Dec",
)


def _decode(code: Column, mapping: Mapping[str, str], default: Column) -> Column:
    return coalesce(
        *(when(code == key, label) for key, label in mapping.items()), default
    )


def holiday_name(code: Column) -> Column:
    """Map a state holiday code to its label; unknown and null codes become ``Non Holiday``."""
    return _decode(code, HOLIDAY_NAMES, lit(NO_HOLIDAY))


def assortment_name(code: Column) -> Column:
    """Map an assortment code to its label; unknown and null codes pass through unchanged."""
    return _decode(code, ASSORTMENT_NAMES, code)


def is_promo_month(promo_interval: Column, month: Column) -> Column:
    """Whether a list such as ``Jan,Apr,Jul,Oct`` names the month with the given number."""
    month_name = element_at(array(*map(lit, PROMO_MONTHS)), month)
    return array_contains(split(promo_interval, ","), month_name)
