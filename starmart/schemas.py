"""Declared schemas of the raw inputs and of the warehouse tables.

Raw schemas follow the layout the jobs receive: the arrival records keep SAS's untyped shape (every
number a double, everything else a string) and the CSV-borne inputs are all text. Warehouse schemas
are the typed tables the build writes; the type check compares stored tables against them.
"""

from __future__ import annotations

from pyspark.sql import types as T


ARRIVALS_DDL = (
    "cicid double, i94yr double, i94mon double, i94cit double, i94res double, i94port string, "
    "arrdate double, i94mode double, i94addr string, depdate double, i94bir double, "
    "i94visa double, count double, dtadfile string, visapost string, occup string, "
    "entdepa string, entdepd string, entdepu string, matflag string, biryear double, "
    "dtaddto string, gender string, insnum string, airline string, admnum double, "
    "fltno string, visatype string")

CODEBOOK_DDL = "line_no int, line string"

DEMOGRAPHICS_DDL = (
    "city string, state string, median_age string, male_population string, "
    "female_population string, total_population string, number_of_veterans string, "
    "foreign_born string, average_household_size string, state_code string, race string, "
    "count string")

AIRPORTS_DDL = (
    "ident string, type string, name string, elevation_ft string, continent string, "
    "iso_country string, iso_region string, municipality string, gps_code string, "
    "iata_code string, local_code string, coordinates string")

TEMPERATURE_DDL = (
    "dt string, average_temperature double, average_temperature_uncertainty double, "
    "city string, country string, latitude string, longitude string")

RAW_DDL = {
    "arrivals": ARRIVALS_DDL,
    "codebook_lines": CODEBOOK_DDL,
    "demographics": DEMOGRAPHICS_DDL,
    "airports": AIRPORTS_DDL,
    "temperature_readings": TEMPERATURE_DDL,
}

# Header names of the semicolon-separated demographic file, in file order, and the names they take.
DEMOGRAPHICS_HEADER = {
    "City": "city",
    "State": "state",
    "Median Age": "median_age",
    "Male Population": "male_population",
    "Female Population": "female_population",
    "Total Population": "total_population",
    "Number of Veterans": "number_of_veterans",
    "Foreign-born": "foreign_born",
    "Average Household Size": "average_household_size",
    "State Code": "state_code",
    "Race": "race",
    "Count": "count",
}

FACT_DDL = (
    "cicid bigint, code_port string, code_state string, visapost string, occup string, "
    "entdepa string, entdepd string, entdepu string, matflag string, dtaddto string, "
    "gender string, insnum string, airline string, admnum double, fltno string, "
    "visatype string, code_visa int, code_mode int, code_country_origin int, "
    "code_country_city int, year int, month int, birth_year int, age int, "
    "counter_summary int, arrival_date date, departure_date date, arrival_year int, "
    "arrival_month int, arrival_day int")

FACT_PARTITION_COLUMNS = ("arrival_year", "arrival_month", "arrival_day")

DIM_DDL = {
    "country": "country_code int, country_name string",
    "port": "port_code string, port_city string",
    "mode": "mode_id int, mode_name string",
    "state": "state_code string, state_name string",
    "visa": "visa_id int, visa_type string",
    "demographic": (
        "city string, state string, state_code string, median_age double, "
        "male_population bigint, female_population bigint, total_population bigint, "
        "number_of_veterans bigint, foreign_born bigint, average_household_size double, "
        "american_indian_and_alaska_native int, asian int, black_or_african_american int, "
        "hispanic_or_latino int, white int"),
    "airport": AIRPORTS_DDL,
    "temperature": "port_code string, month int, avg_temperature double",
}

# Dimensions whose columns must all have a value.
REQUIRED_TABLES = ("country", "port", "mode", "state", "visa", "temperature")

# Every warehouse table, in build order; the fact is called "immigration" in the warehouse.
WAREHOUSE_DDL = {**DIM_DDL, "immigration": FACT_DDL}


def schema_of(ddl: str) -> T.StructType:
    """StructType of ``"name type, ..."`` DDL text (needs an active session)."""
    return T.StructType.fromDDL(ddl)


def column_names(ddl: str) -> list[str]:
    """Column names of DDL text, in order, without needing a session."""
    return [part.strip().split(" ", 1)[0] for part in ddl.split(",")]


def type_names(ddl: str) -> dict[str, str]:
    """Column name to Spark SQL type name, as written in the DDL text."""
    return {name: typ for name, typ in
            (part.strip().split(" ", 1) for part in ddl.split(","))}
