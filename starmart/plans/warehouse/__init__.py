"""Warehouse jobs: dimensions from the raw inputs, the arrival fact, its referential gate, the build."""

from starmart.plans.warehouse.model import (
    Warehouse, clean_fact, dim_airport, dim_demographics, dim_temperature, gate_fact,
    validity_flags,
)

__all__ = [
    "Warehouse", "clean_fact", "dim_airport", "dim_demographics", "dim_temperature", "gate_fact",
    "validity_flags",
]
