"""Reusable DataFrame operators."""

from tillroll.operators.basics import (bounded_broadcast, measured_bytes, one_row_per_key,
                                       top_n, top_n_per_group)
from tillroll.operators.lists import number_range, sorted_joined, text_prefix
from tillroll.operators.running import max_of_smaller_ids

__all__ = ["bounded_broadcast", "measured_bytes", "one_row_per_key", "top_n", "top_n_per_group",
           "sorted_joined", "text_prefix", "number_range", "max_of_smaller_ids"]
