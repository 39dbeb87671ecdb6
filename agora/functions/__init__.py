"""Scalar column expressions: measures, exact rounding, text folding, geodesy."""

from agora.functions.measures import (
    BASKET_STATUSES,
    DELIVERED,
    RECENT_STATUSES,
    REVENUE_STATUSES,
    delivery_micros,
    duration_days,
    duration_micros,
    gross,
    month_of,
    ratio_half_up,
)

__all__ = [
    "BASKET_STATUSES",
    "DELIVERED",
    "RECENT_STATUSES",
    "REVENUE_STATUSES",
    "delivery_micros",
    "duration_days",
    "duration_micros",
    "gross",
    "month_of",
    "ratio_half_up",
]
