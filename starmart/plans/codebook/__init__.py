"""Code book jobs: lookup dimensions and field notes parsed from SAS format text, on Spark."""

from starmart.plans.codebook.parse import (
    CodeBook, block_entries, dim_country, dim_mode, dim_port, dim_state, dim_visa,
    field_dictionary, tag_lines,
)

__all__ = [
    "CodeBook", "block_entries", "dim_country", "dim_mode", "dim_port", "dim_state", "dim_visa",
    "field_dictionary", "tag_lines",
]
