"""Reusable DataFrame operators that work on any input."""

from agora.operators.histogram import histogram
from agora.operators.lookup import lookup_with_fallback
from agora.operators.profiles import null_profile, numeric_profile
from agora.operators.ranking import fold_to_top_n, row_number_within, top_k, top_ranks_with_other
from agora.operators.shares import share_of_total
from agora.operators.skew import salted_join

__all__ = [
    "fold_to_top_n",
    "histogram",
    "lookup_with_fallback",
    "null_profile",
    "numeric_profile",
    "row_number_within",
    "salted_join",
    "share_of_total",
    "top_k",
    "top_ranks_with_other",
]
