"""The fact joined with all its dimensions, for study without joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import bounded_broadcast


def _per_key(dim: DataFrame, keys: dict[str, str], values: Sequence[Column]) -> DataFrame:
    """``dim`` reduced to one row per key; ``keys`` maps its key columns to those of the fact."""
    keyed = dim.select("*", *[F.col(c).alias(f"_{fact}") for c, fact in keys.items()])
    return keyed.groupBy(*[f"_{fact}" for fact in keys.values()]).agg(*values)


def denormalized(fact: DataFrame, dims: dict[str, DataFrame], bound: int) -> DataFrame:
    """Each fact row once, with what the eight dimensions say about it.

    Every dimension is first reduced to one row per key: names by the smallest, airfields by their number,
    population by its sum. So the joins neither drop nor repeat fact rows, and as keys are codes of the code
    book, at most ``bound`` of them (twelve times that for ports and months), the joins need no shuffle.
    """
    def name(column: str, alias: str | None = None) -> Column:
        return F.min(column).alias(alias or column)

    parts = [
        (dims["port"], {"port_code": "code_port"}, [name("port_city")]),
        (dims["state"], {"state_code": "code_state"}, [name("state_name")]),
        (dims["country"], {"country_code": "code_country_origin"}, [name("country_name", "residence_country")]),
        (dims["country"], {"country_code": "code_country_city"}, [name("country_name", "citizenship_country")]),
        (dims["visa"], {"visa_id": "code_visa"}, [name("visa_type")]),
        (dims["mode"], {"mode_id": "code_mode"}, [name("mode_name")]),
        (dims["temperature"], {"port_code": "code_port", "month": "arrival_month"}, [name("avg_temperature")]),
        (dims["airport"], {"iata_code": "code_port"}, [F.count(F.lit(1)).alias("airfields")]),
        (dims["demographic"], {"state_code": "code_state"},
         [F.sum("total_population").alias("state_population"), F.sum("foreign_born").alias("state_foreign_born")]),
    ]
    wide = fact
    for dim, keys, values in parts:
        side = bounded_broadcast(_per_key(dim, keys, values), bound * (12 if len(keys) > 1 else 1))
        same = [F.col(fact_key) == F.col(f"_{fact_key}") for fact_key in keys.values()]
        wide = wide.join(side, same, "left").drop(*[f"_{fact_key}" for fact_key in keys.values()])
    return wide.withColumn("airfields", F.coalesce("airfields", F.lit(0)))
