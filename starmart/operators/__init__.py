"""Reusable DataFrame operators."""

from starmart.operators.joins import anti_join, bounded_broadcast, keys_of, semi_join, with_match_flag
from starmart.operators.merge import KeyedTable, latest_per_key
from starmart.operators.ranking import dense_share, rank_within

__all__ = [
    "anti_join", "bounded_broadcast", "keys_of", "semi_join", "with_match_flag",
    "KeyedTable", "latest_per_key", "dense_share", "rank_within",
]
