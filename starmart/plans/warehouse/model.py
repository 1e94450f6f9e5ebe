"""The star schema: eight dimensions and the arrival fact, built as one lazy Spark plan.

Joins against dimensions are semi joins against key sets whose size is bounded by the code book:
country, port, mode, state and visa keys come straight from it; airport IATA codes and demographic
state codes are filtered to port and state codes first; temperature keys are (port, month) pairs,
at most twelve per port. These key sets are broadcast, so the arrival records, the only input that
grows without limit, are filtered map-side with no shuffle, and a port or state that holds a large
share of all rows costs nothing extra.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_parts, parse_date_strict, sas_date
from starmart.functions.numeric import round_half_even, to_int
from starmart.operators.joins import bounded_broadcast, semi_join, with_match_flag
from starmart.plans.codebook import CodeBook
from starmart.sources.tables import RawInputs

# Race categories of the demographic file and the columns they are pivoted into.
RACE_COLUMNS = {
    "American Indian and Alaska Native": "american_indian_and_alaska_native",
    "Asian": "asian",
    "Black or African-American": "black_or_african_american",
    "Hispanic or Latino": "hispanic_or_latino",
    "White": "white",
}

DEMOGRAPHIC_CITY_COLUMNS = [
    "city", "state", "median_age", "male_population", "female_population", "total_population",
    "number_of_veterans", "foreign_born", "average_household_size", "state_code"]

POPULATION_COLUMNS = ["male_population", "female_population", "total_population",
                      "number_of_veterans", "foreign_born"]


def dim_demographics(demographics: DataFrame, states: DataFrame, bound: int | None = None) -> DataFrame:
    """One row per city with the five race counts pivoted into columns.

    Rows are kept when their state code is a code of ``states`` (exact text). Cities are grouped by
    the ten city columns compared as text (NULL is a value); each race column sums the counts of
    that race, 0 when absent. A race outside the five categories stops the job. Numeric text is
    typed afterwards; text that is not a number becomes NULL.
    """
    kept = semi_join(demographics, states, ["state_code"], ["state_code"], bound, rows_bounded=True)
    # The race is read through this check, so an unknown category stops the job before pivoting.
    race = F.when(F.col("race").isin(*RACE_COLUMNS), F.col("race")).otherwise(F.raise_error(
        F.concat(F.lit("unknown race category: "), F.coalesce(F.col("race"), F.lit("NULL")))))
    amount = F.col("count").try_cast("bigint")
    checked = kept.withColumn("race", race)
    aggs = [F.coalesce(F.sum(F.when(F.col("race") == F.lit(name), amount)), F.lit(0))
            .try_cast("int").alias(col) for name, col in RACE_COLUMNS.items()]
    pivoted = checked.groupBy(*DEMOGRAPHIC_CITY_COLUMNS).agg(*aggs)
    return pivoted.select(
        "city", "state", "state_code",
        F.col("median_age").try_cast("double").alias("median_age"),
        *[F.col(c).try_cast("bigint").alias(c) for c in POPULATION_COLUMNS[:3]],
        *[F.col(c).try_cast("bigint").alias(c) for c in POPULATION_COLUMNS[3:]],
        F.col("average_household_size").try_cast("double").alias("average_household_size"),
        *RACE_COLUMNS.values())


def dim_airport(airports: DataFrame, ports: DataFrame, bound: int | None = None) -> DataFrame:
    """Airfields whose IATA code is a port code (exact text); all columns unchanged."""
    return semi_join(airports, ports, ["iata_code"], ["port_code"], bound, rows_bounded=True)


def valid_temperatures(readings: DataFrame) -> DataFrame:
    """Readings with a temperature (not NULL, not NaN) and a date, typed as ``date``.

    Date text in another layout than ``yyyy-MM-dd`` or ``yyyy/MM/dd`` stops the job.
    """
    t = F.col("average_temperature")
    return (readings.where(t.isNotNull() & ~F.isnan(t) & F.col("dt").isNotNull())
            .withColumn("date", parse_date_strict("dt", what="temperature date")))


def dim_temperature(readings: DataFrame, ports: DataFrame, bound: int | None = None) -> DataFrame:
    """Mean temperature per port and calendar month, over all years and same-named cities.

    Readings are grouped by upper-cased city and month (a partial aggregate, so the shuffle carries
    one row per city and month per task), then matched to every port whose city equals the
    upper-cased name. The port side is bounded by the code book and broadcast.
    """
    monthly = (valid_temperatures(readings)
               .groupBy(F.upper("city").alias("city_key"), F.month("date").alias("month"))
               .agg(F.avg("average_temperature").alias("mean")))
    port_side = bounded_broadcast(ports.select("port_code", "port_city"), bound)
    joined = monthly.join(port_side, monthly["city_key"] == port_side["port_city"], "inner")
    return joined.select("port_code", F.col("month").cast("int").alias("month"),
                         round_half_even("mean", 2).alias("avg_temperature"))


def typed_arrivals(arrivals: DataFrame) -> DataFrame:
    """Raw arrival records renamed, typed and decoded into the 30 fact columns.

    Codes and counts become int by truncation toward zero; the record id becomes bigint; SAS day
    counts become dates with their calendar parts. ``dtadfile`` and the raw day counts are dropped.
    """
    arrival = sas_date("arrdate")
    return arrivals.select(
        to_int("cicid", "bigint").alias("cicid"),
        F.col("i94port").alias("code_port"),
        F.col("i94addr").alias("code_state"),
        "visapost", "occup", "entdepa", "entdepd", "entdepu", "matflag", "dtaddto", "gender",
        "insnum", "airline", "admnum", "fltno", "visatype",
        to_int("i94visa").alias("code_visa"),
        to_int("i94mode").alias("code_mode"),
        to_int("i94res").alias("code_country_origin"),
        to_int("i94cit").alias("code_country_city"),
        to_int("i94yr").alias("year"),
        to_int("i94mon").alias("month"),
        to_int("biryear").alias("birth_year"),
        to_int("i94bir").alias("age"),
        to_int("count").alias("counter_summary"),
        arrival.alias("arrival_date"),
        sas_date("depdate").alias("departure_date"),
        *date_parts(arrival, "arrival"),
    )


def clean_fact(arrivals: DataFrame, codebook: CodeBook) -> DataFrame:
    """The arrival fact: typed records whose countries, port, mode and visa are known codes.

    The state of stay is not checked here; the gate does that against the state and demographic
    dimensions. Repeated records all stay.
    """
    fact = typed_arrivals(arrivals)
    b = codebook.bound
    fact = semi_join(fact, codebook.port, ["code_port"], ["port_code"], b, rows_bounded=True)
    fact = semi_join(fact, codebook.country, ["code_country_city"], ["country_code"], b, rows_bounded=True)
    fact = semi_join(fact, codebook.country, ["code_country_origin"], ["country_code"], b, rows_bounded=True)
    fact = semi_join(fact, codebook.mode, ["code_mode"], ["mode_id"], b, rows_bounded=True)
    return semi_join(fact, codebook.visa, ["code_visa"], ["visa_id"], b, rows_bounded=True)


# The checks of the cleaning step, in the order a rejected record reports the first one it fails.
CLEANING_CHECKS = (
    ("citizenship", "code_country_city", "country", "country_code"),
    ("residence", "code_country_origin", "country", "country_code"),
    ("port", "code_port", "port", "port_code"),
    ("mode", "code_mode", "mode", "mode_id"),
    ("visa", "code_visa", "visa", "visa_id"),
)


def validity_flags(arrivals: DataFrame, codebook: CodeBook) -> DataFrame:
    """Raw arrival records with ``reject_reason``: the first failed cleaning check, NULL if none.

    Uses the same typed keys and code sets as :func:`clean_fact`, so records with a NULL reason are
    exactly the clean ones.
    """
    raw_cols = arrivals.columns
    keyed = arrivals.select(
        "*",
        to_int("i94cit").alias("_code_country_city"),
        to_int("i94res").alias("_code_country_origin"),
        F.col("i94port").alias("_code_port"),
        to_int("i94mode").alias("_code_mode"),
        to_int("i94visa").alias("_code_visa"))
    dims = {"country": codebook.country, "port": codebook.port, "mode": codebook.mode,
            "visa": codebook.visa}
    reason = None
    for name, col, dim, key in CLEANING_CHECKS:
        keyed = with_match_flag(keyed, dims[dim], [f"_{col}"], [key], f"_ok_{name}",
                                codebook.bound)
    for name, *_ in reversed(CLEANING_CHECKS):
        fail = ~F.col(f"_ok_{name}")
        reason = F.when(fail, F.lit(name)) if reason is None else F.when(fail, F.lit(name)).otherwise(reason)
    return keyed.select(*raw_cols, reason.alias("reject_reason"))


# Foreign keys of the fact: (fact columns, dimension, dimension columns, relation label).
FOREIGN_KEYS = (
    (("code_state",), "demographic", ("state_code",), "code_state->demographic.state_code"),
    (("code_port",), "airport", ("iata_code",), "code_port->airport.iata_code"),
    (("code_port",), "port", ("port_code",), "code_port->port.port_code"),
    (("code_port", "arrival_month"), "temperature", ("port_code", "month"),
     "code_port,arrival_month->temperature.port_code,month"),
    (("code_country_origin",), "country", ("country_code",), "code_country_origin->country.country_code"),
    (("code_visa",), "visa", ("visa_id",), "code_visa->visa.visa_id"),
    (("code_mode",), "mode", ("mode_id",), "code_mode->mode.mode_id"),
    (("code_state",), "state", ("state_code",), "code_state->state.state_code"),
)


# Dimensions with at most one row per code book line (or, for temperature, per port and month), so
# their rows, not only their distinct keys, are within the code book bound. Demographic rows are per
# city and airport rows per airfield: both grow with the data, so their keys are made distinct.
ROW_BOUNDED_DIMENSIONS = frozenset({"country", "port", "mode", "state", "visa", "temperature"})


def gate_fact(fact: DataFrame, dims: dict[str, DataFrame], bound: int | None,
              already_checked: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows that match all eight dimensions, each kept once; NULL keys never match.

    ``bound`` bounds the code book dimensions; temperature keys get twelve times it. Relations whose
    dimension is named in ``already_checked`` are skipped: :func:`clean_fact` has enforced the port,
    country, mode and visa keys against the very same code sets, so repeating them filters nothing.
    """
    for fact_cols, dim, dim_cols, _ in FOREIGN_KEYS:
        if dim in already_checked:
            continue
        b = None if bound is None else bound * (12 if dim == "temperature" else 1)
        fact = semi_join(fact, dims[dim], list(fact_cols), list(dim_cols), b,
                         rows_bounded=dim in ROW_BOUNDED_DIMENSIONS)
    return fact


@dataclass
class Warehouse:
    """All warehouse tables over one set of raw inputs, as lazy DataFrames."""

    inputs: RawInputs

    @cached_property
    def codebook(self) -> CodeBook:
        return CodeBook(self.inputs.codebook_lines)

    @property
    def bound(self) -> int:
        return self.codebook.bound

    @cached_property
    def demographic(self) -> DataFrame:
        return dim_demographics(self.inputs.demographics, self.codebook.state, self.bound)

    @cached_property
    def airport(self) -> DataFrame:
        return dim_airport(self.inputs.airports, self.codebook.port, self.bound)

    @cached_property
    def temperature(self) -> DataFrame:
        return dim_temperature(self.inputs.temperature_readings, self.codebook.port, self.bound)

    def dimensions(self) -> dict[str, DataFrame]:
        """The eight dimensions by warehouse table name."""
        cb = self.codebook
        return {"country": cb.country, "port": cb.port, "mode": cb.mode, "state": cb.state,
                "visa": cb.visa, "demographic": self.demographic, "airport": self.airport,
                "temperature": self.temperature}

    @cached_property
    def fact_clean(self) -> DataFrame:
        return clean_fact(self.inputs.arrivals, self.codebook)

    def gate_keys(self) -> dict[str, DataFrame]:
        """The dimensions as the gate needs them. Demographic state codes are the state codes of
        demographic rows that pass the state filter, which is what the demographic dimension's
        keys are; taking them directly spares the gate the city-level pivot."""
        dims = self.dimensions()
        dims["demographic"] = semi_join(self.inputs.demographics.select("state_code"),
                                        self.codebook.state, ["state_code"], ["state_code"], self.bound,
                                        rows_bounded=True)
        return dims

    @cached_property
    def fact(self) -> DataFrame:
        """The gated fact: clean rows that match every dimension."""
        return gate_fact(self.fact_clean, self.gate_keys(), self.bound,
                         already_checked=("port", "country", "mode", "visa"))


def stage_counts(wh: "Warehouse") -> DataFrame:
    """One row: ``raw``, ``clean`` and ``gated`` row counts of the arrival build, from one scan.

    Each record gets a match flag per code set (left joins against broadcast key sets), and the
    three counts are conditional counts over the flags, so the arrival records are read once
    instead of once per stage.
    """
    typed = typed_arrivals(wh.inputs.arrivals).select(
        "code_port", "code_state", "code_visa", "code_mode", "code_country_origin",
        "code_country_city", "arrival_month")
    keys = wh.gate_keys()
    b = wh.bound
    checks = [
        ("port", ["code_port"], keys["port"], ["port_code"], b),
        ("cit", ["code_country_city"], keys["country"], ["country_code"], b),
        ("res", ["code_country_origin"], keys["country"], ["country_code"], b),
        ("mode", ["code_mode"], keys["mode"], ["mode_id"], b),
        ("visa", ["code_visa"], keys["visa"], ["visa_id"], b),
        ("demo", ["code_state"], keys["demographic"], ["state_code"], b),
        ("airport", ["code_port"], keys["airport"], ["iata_code"], b),
        ("temp", ["code_port", "arrival_month"], keys["temperature"], ["port_code", "month"], b * 12),
        ("state", ["code_state"], keys["state"], ["state_code"], b),
    ]
    flagged = typed
    for name, left, dim, right, bound in checks:
        flagged = with_match_flag(flagged, dim, left, right, f"_ok_{name}", bound)
    clean = F.col("_ok_port") & F.col("_ok_cit") & F.col("_ok_res") & F.col("_ok_mode") & F.col("_ok_visa")
    gated = clean & F.col("_ok_demo") & F.col("_ok_airport") & F.col("_ok_temp") & F.col("_ok_state")
    return flagged.agg(F.count(F.lit(1)).alias("raw"), F.count_if(clean).alias("clean"),
                       F.count_if(gated).alias("gated"))


def gate_losses_by_key(fact: DataFrame, dims: dict[str, DataFrame], bound: int) -> DataFrame:
    """Keys of clean fact rows that a dimension lacks: ``relation``, ``key_value``, ``arrival_month`` (of
    temperature keys), ``lost``, the rows with that key, and ``regained``, those that fail no other relation.

    Rows are counted by their combination of keys first; only those counts meet the dimensions.
    """
    keys = dict.fromkeys(c for cols, *_ in FOREIGN_KEYS for c in cols)
    flagged = fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    for i, (cols, dim, dim_cols, _) in enumerate(FOREIGN_KEYS):
        flagged = with_match_flag(flagged, dims[dim], list(cols), list(dim_cols), f"_ok{i}", bound * (12 if dim == "temperature" else 1))
    failures = sum((~F.col(f"_ok{i}")).cast("int") for i in range(len(FOREIGN_KEYS)))
    cells = [F.when(~F.col(f"_ok{i}"), F.struct(
        F.lit(label).alias("relation"), F.col(cols[0]).cast("string").alias("key_value"),
        (F.col(cols[1]) if len(cols) > 1 else F.lit(None).cast("int")).alias("arrival_month")))
        for i, (cols, _, _, label) in enumerate(FOREIGN_KEYS)]
    lost = flagged.select("n", failures.alias("failures"), F.explode(F.array_compact(F.array(*cells))).alias("k"))
    return lost.groupBy("k.relation", "k.key_value", "k.arrival_month").agg(
        F.sum("n").alias("lost"), F.sum(F.when(F.col("failures") == 1, F.col("n")).otherwise(0)).alias("regained"))
