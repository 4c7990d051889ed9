"""Reusable DataFrame -> DataFrame building blocks."""

from rankwise.operators.current import current_sales, latest_per_key
from rankwise.operators.groups import attach_group_stats
from rankwise.operators.metrics import count_where, metrics_table
from rankwise.operators.ordered import (asc, desc, ntile_of, ordered_columns,
                                        plain_ordered_columns)
from rankwise.operators.topk import top_k_with_ties

__all__ = [
    "asc", "attach_group_stats", "count_where", "current_sales", "desc",
    "latest_per_key", "metrics_table", "ntile_of", "ordered_columns",
    "plain_ordered_columns", "top_k_with_ties",
]
