"""Reusable DataFrame operators shared by the plans."""

from platewatch.operators.ranking import count_and_rank, rank_by_count
from platewatch.operators.days import inspection_days, real_inspection_rows

__all__ = ["count_and_rank", "rank_by_count", "inspection_days", "real_inspection_rows"]
