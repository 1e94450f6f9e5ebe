"""Named jobs over a folder of input tables.

Every function takes a session and the folder holding the raw inputs as ``{name}.parquet``
(``arrivals``, ``codebook_lines``, ``demographics``, ``airports``, ``temperature_readings``) and
returns a DataFrame. Jobs that store tables (the warehouse build and its checks, staging, keyed
merges, streaming sinks) write under a fresh folder inside the session's shared checkpoint folder
(see :mod:`starmart.session`), so runs never overwrite each other.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.joins import anti_join
from starmart.operators.sampling import sample_stored_rows
from starmart.operators.checks import check_tables
from starmart.plans.analytics import reports as R
from starmart.plans.climate import nearby, series as C
from starmart.plans.codebook import CodeBook, block_entries, field_dictionary as parse_fields
from starmart.plans.models import learn as M
from starmart.plans.records import arrivals as A
from starmart.plans.warehouse import build as B
from starmart.plans.warehouse.model import Warehouse, gate_losses_by_key as losses_by_key
from starmart.plans.warehouse.refresh import RefreshedFact, refresh_in_periods
from starmart.plans.warehouse.wide import denormalized
from starmart.schemas import RAW_DDL
from starmart.session import new_run_dir, table_path
from starmart.sources import ingest as I
from starmart.sources.sinks import write_table
from starmart.sources.tables import read_input, read_inputs
from starmart import streaming as S


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(read_inputs(spark, root))


def _codebook(spark: SparkSession, root: str) -> CodeBook:
    return CodeBook(read_input(spark, root, "codebook_lines"))


# --- code book dimensions ------------------------------------------------------------------------

def dim_country(spark: SparkSession, root: str) -> DataFrame:
    """Valid country codes and names from the code book's country block."""
    return _codebook(spark, root).country


def dim_port(spark: SparkSession, root: str) -> DataFrame:
    """Valid port codes and their cities from the code book's port block."""
    return _codebook(spark, root).port


def dim_mode(spark: SparkSession, root: str) -> DataFrame:
    """Travel modes from the code book's mode block."""
    return _codebook(spark, root).mode


def dim_state(spark: SparkSession, root: str) -> DataFrame:
    """State codes and names from the code book's state block, with the catch-all code 99."""
    return _codebook(spark, root).state


def dim_visa(spark: SparkSession, root: str) -> DataFrame:
    """Visa groups listed inside the code book's I94VISA comment."""
    return _codebook(spark, root).visa


def field_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Field descriptions from the code book's one-line comments."""
    return parse_fields(read_input(spark, root, "codebook_lines"))


def codebook_block_entries(spark: SparkSession, root: str) -> DataFrame:
    """Every entry of every value block of the code book as block, line, code and label."""
    return block_entries(read_input(spark, root, "codebook_lines"))


def namesake_port_cities(spark: SparkSession, root: str) -> DataFrame:
    """Port cities served by more than one port code, with the codes in ascending order."""
    ports = _codebook(spark, root).port
    grouped = ports.groupBy("port_city").agg(
        F.count(F.lit(1)).alias("ports"), F.sort_array(F.collect_list("port_code")).alias("port_codes"))
    return grouped.where(F.col("ports") >= 2)


def unmatched_port_cities(spark: SparkSession, root: str) -> DataFrame:
    """Ports whose city has no temperature reading; the temperature gate drops them."""
    cb = _codebook(spark, root)
    readings = read_input(spark, root, "temperature_readings")
    t = F.col("average_temperature")
    cities = readings.where(t.isNotNull() & ~F.isnan(t)).select(F.upper("city").alias("city_key"))
    return anti_join(cb.port.select("port_code", "port_city"), cities, ["port_city"], ["city_key"])


# --- warehouse dimensions and fact ---------------------------------------------------------------

def dim_demographics(spark: SparkSession, root: str) -> DataFrame:
    """City demographics with race counts pivoted into five columns, known states only."""
    return _wh(spark, root).demographic


def dim_airport(spark: SparkSession, root: str) -> DataFrame:
    """Airfields whose IATA code is a valid port code."""
    return _wh(spark, root).airport


def dim_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature per port and calendar month over all years and same-named cities."""
    return _wh(spark, root).temperature


def fact_arrivals_clean(spark: SparkSession, root: str) -> DataFrame:
    """Arrival fact: typed, decoded records with valid country, port, mode and visa codes."""
    return _wh(spark, root).fact_clean


def fact_arrivals_gated(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows matching all eight dimensions, written partitioned by arrival day and read back."""
    wh = _wh(spark, root)
    out = new_run_dir(spark, "fact_arrivals_gated")
    B.write_fact(wh.fact, B.table_dir(out, B.FACT_NAME))
    return B.read_table(spark, out, B.FACT_NAME)


def airports_per_port(spark: SparkSession, root: str) -> DataFrame:
    """Airfields per valid port code and airfield type."""
    return (_wh(spark, root).airport.groupBy("iata_code", "type")
            .agg(F.count(F.lit(1)).alias("airfields")))


def state_demographic_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The demographic dimension rolled up from cities to states."""
    d = _wh(spark, root).demographic
    races = ["american_indian_and_alaska_native", "asian", "black_or_african_american",
             "hispanic_or_latino", "white"]
    return d.groupBy("state_code").agg(
        F.count(F.lit(1)).alias("cities"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("total_population", "foreign_born",
                                                     "number_of_veterans")],
        *[F.sum(c).cast("bigint").alias(c) for c in races])


# --- warehouse build and checks ------------------------------------------------------------------

def build_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Build, write and check the nine warehouse tables; report stored row counts."""
    return B.build_warehouse(read_inputs(spark, root), new_run_dir(spark, "warehouse"))


def _built(spark: SparkSession, root: str) -> str:
    out = new_run_dir(spark, "warehouse")
    B.build_warehouse(read_inputs(spark, root), out, fail_on_check=False)
    return out


def check_not_empty(spark: SparkSession, root: str) -> DataFrame:
    """Row-count check of the nine stored tables."""
    return B.check_not_empty(spark, _built(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct fact keys missing from each referenced stored dimension."""
    return B.check_foreign_keys(spark, _built(spark, root))


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Duplicated and NULL keys of each stored dimension."""
    return B.check_unique_keys(spark, _built(spark, root))


def check_required_columns(spark: SparkSession, root: str) -> DataFrame:
    """Missing values in the stored lookup and temperature dimensions."""
    return B.check_required_columns(spark, _built(spark, root))


def check_staged_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the inputs, and port and state codes of arrivals that no airport or city has."""
    return check_tables(spark, {name: table_path(root, name) for name in RAW_DDL},
                        ["arrivals.i94port->airports.iata_code", "arrivals.i94addr->demographics.state_code"])


def check_schema_types(spark: SparkSession, root: str) -> DataFrame:
    """Stored column types compared with the declared warehouse schemas."""
    return B.check_schema_types(spark, _built(spark, root))


def source_count_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Rows at each stage of the arrival build and rows lost between stages."""
    inputs = read_inputs(spark, root)
    out = new_run_dir(spark, "warehouse")
    B.build_warehouse(inputs, out, fail_on_check=False)
    return B.source_count_reconciliation(Warehouse(inputs), out)


def incremental_monthly_load(spark: SparkSession, root: str) -> DataFrame:
    """Load every reporting month into a day-partitioned fact, one month per run."""
    return B.incremental_load(read_inputs(spark, root), new_run_dir(spark, "incremental"))


def gate_losses_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Keys missing from the dimensions, with the arrivals they cost and would win back."""
    wh = _wh(spark, root)
    return losses_by_key(wh.fact_clean, wh.gate_keys(), wh.bound)


def denormalize_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """The gated fact joined with all eight dimensions, stored as one wide table."""
    wh, out = _wh(spark, root), new_run_dir(spark, "wide_arrivals")
    dims = B.write_dimensions(wh, out)
    write_table(denormalized(B.stored_fact(wh, dims), dims, wh.bound), f"{out}/wide")
    return spark.read.parquet(f"{out}/wide")


def refresh_fact_daily(spark: SparkSession, root: str) -> DataFrame:
    """The fact with the latest version of each record, refreshed in three runs as records were filed."""
    inputs, out = read_inputs(spark, root), new_run_dir(spark, "refreshed")
    wh = Warehouse(inputs)
    fact = RefreshedFact(spark, B.table_dir(out, B.FACT_NAME), B.write_dimensions(wh, out), wh.codebook)
    return refresh_in_periods(fact, inputs.arrivals, 3)


# --- fact reports ---------------------------------------------------------------------------------

def arrivals_by_country_month(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per origin country and arrival month."""
    wh = _wh(spark, root)
    return R.arrivals_by_country_month(wh.fact, wh.codebook.country)


def arrivals_by_port_day(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per port of entry and arrival day."""
    wh = _wh(spark, root)
    return R.arrivals_by_port_day(wh.fact, wh.codebook.port)


def daily_state_port_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per destination state, port of entry and arrival day."""
    wh = _wh(spark, root)
    return R.daily_state_port_matrix(wh.fact, wh.codebook.state, wh.codebook.port)


def arrivals_by_state_month(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per destination state and arrival month."""
    wh = _wh(spark, root)
    return R.arrivals_by_state_month(wh.fact, wh.codebook.state)


def top_ports_per_month(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest ports of entry in each arrival month, ties kept."""
    return R.top_ports_per_month(_wh(spark, root).fact)


def visa_mix_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Share of each visa group among arrivals from each origin country."""
    wh = _wh(spark, root)
    return R.visa_mix_by_country(wh.fact, wh.codebook.visa)


def mode_share_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Share of each travel mode among arrivals per arrival month."""
    wh = _wh(spark, root)
    return R.mode_share_by_month(wh.fact, wh.codebook.mode)


def stay_length_by_visatype(spark: SparkSession, root: str) -> DataFrame:
    """Stays, open and invalid records and stay-length statistics per class of admission."""
    return R.stay_length_by_visatype(_wh(spark, root).fact)


def overstay_by_visatype(spark: SparkSession, root: str) -> DataFrame:
    """Departures later than the admitted-until date, per class of admission."""
    return R.overstay_by_visatype(_wh(spark, root).fact)


def age_band_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals by ten-year age band and gender."""
    return R.age_band_by_gender(_wh(spark, root).fact)


def gender_split_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Gender split of arrivals per country of residence."""
    return R.gender_split_by_country(_wh(spark, root).fact)


def top_airlines_per_port(spark: SparkSession, root: str) -> DataFrame:
    """The three leading carriers at each port of entry, with their share."""
    return R.top_airlines_per_port(_wh(spark, root).fact)


def weekday_profile_by_port(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per port and ISO day of the week."""
    return R.weekday_profile_by_port(_wh(spark, root).fact)


def arrivals_per_capita_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per 100,000 residents of each destination state's surveyed cities."""
    wh = _wh(spark, root)
    return R.arrivals_per_capita_by_state(wh.fact, wh.demographic)


def state_population_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation across states between arrivals and surveyed city population."""
    wh = _wh(spark, root)
    return R.state_population_correlation(R.arrivals_per_capita_by_state(wh.fact, wh.demographic))


def port_temperature_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of arrivals with the port's monthly mean temperature, per month and overall."""
    wh = _wh(spark, root)
    return R.port_temperature_correlation(wh.fact, wh.temperature)


def arrivals_by_temperature_band(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals by the port's mean temperature in the arrival month, in five-degree bands."""
    wh = _wh(spark, root)
    return R.arrivals_by_temperature_band(wh.fact, wh.temperature)


def arrivals_rollup_country_visa(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals by origin country and visa group with subtotals and a grand total."""
    return R.arrivals_rollup_country_visa(_wh(spark, root).fact)


def arrivals_cube_mode_visa_gender(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals over every combination of travel mode, visa group and gender."""
    return R.arrivals_cube_mode_visa_gender(_wh(spark, root).fact)


def month_over_month_by_port(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month change in arrivals per port."""
    return R.month_over_month_by_port(_wh(spark, root).fact)


def running_total_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily arrivals with the running total."""
    return R.running_total_by_day(_wh(spark, root).fact)


def port_rank_within_state(spark: SparkSession, root: str) -> DataFrame:
    """Rank of each port by arrivals headed to each destination state."""
    return R.port_rank_within_state(_wh(spark, root).fact)


def open_stays_by_port(spark: SparkSession, root: str) -> DataFrame:
    """Records without a recorded departure, per port of entry."""
    return R.open_stays_by_port(_wh(spark, root).fact)


def repeat_travellers(spark: SparkSession, root: str) -> DataFrame:
    """Admission numbers held by several record ids, with their visit span."""
    return R.repeat_travellers(_wh(spark, root).fact)


def foreign_born_share_vs_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per state: arrivals next to the foreign-born share of surveyed city population."""
    wh = _wh(spark, root)
    return R.foreign_born_share_vs_arrivals(wh.fact, wh.demographic)


def visa_pivot_by_port(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per port with one column per visa group."""
    return R.visa_pivot_by_port(_wh(spark, root).fact)


def approx_distinct_travellers_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct travellers (admission numbers) per country of residence."""
    return R.approx_distinct_travellers_by_country(_wh(spark, root).fact)


def approx_stay_quantiles_by_visatype(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile stay length per class of admission."""
    return R.approx_stay_quantiles_by_visatype(_wh(spark, root).fact)


def frequent_flights(spark: SparkSession, root: str) -> DataFrame:
    """Flights carrying at least 0.1% of arrivals."""
    return R.frequent_flights(_wh(spark, root).fact)


def sample_arrivals_by_month(spark: SparkSession, root: str) -> DataFrame:
    """One-percent random sample of warehouse arrivals, each month in proportion.

    The records are sampled before they are cleaned and gated: each fact row stems from one record, so
    this is a sample of the fact at a hundredth of the work.
    """
    inputs = read_inputs(spark, root)
    return Warehouse(replace(inputs, arrivals=sample_stored_rows(inputs.arrivals, 0.01, seed=2016))).fact


# --- raw arrival records --------------------------------------------------------------------------

def decode_sas_dates(spark: SparkSession, root: str) -> DataFrame:
    """Arrival and departure dates decoded from SAS day counts."""
    return A.decode_sas_dates(read_input(spark, root, "arrivals"))


def late_arrival_records(spark: SparkSession, root: str) -> DataFrame:
    """Records whose arrival date lies outside their file's reporting month."""
    return A.late_arrival_records(read_input(spark, root, "arrivals"))


def preview_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """The first twenty raw records in a repeatable order."""
    return A.preview_arrivals(read_input(spark, root, "arrivals"))


def dedupe_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """One copy of each distinct raw record."""
    return A.dedupe_arrivals(read_input(spark, root, "arrivals"))


def merge_arrival_amendments(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of each record id, merged into a keyed staging table."""
    return A.merge_arrival_amendments(read_input(spark, root, "arrivals"),
                                      new_run_dir(spark, "arrival_versions"))


def arrival_record_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each arrival record with the dates from and to which it was on file."""
    return A.arrival_record_history(read_input(spark, root, "arrivals"))


def implied_departures(spark: SparkSession, root: str) -> DataFrame:
    """Open records whose traveller arrived again later, and so has left."""
    return A.implied_departures(read_input(spark, root, "arrivals"))


def inconsistent_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Records whose fields contradict each other, with the rules they break."""
    return A.inconsistent_arrivals(read_input(spark, root, "arrivals"))


def quarantine_rejected_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Records the cleaning step rejects, with the first failed check, written to quarantine."""
    return A.quarantine_rejected_arrivals(read_input(spark, root, "arrivals"), _codebook(spark, root),
                                          new_run_dir(spark, "quarantine"))


def profile_arrival_columns(spark: SparkSession, root: str) -> DataFrame:
    """Rows, NULLs and distinct values per raw arrival column."""
    return A.profile_columns(read_input(spark, root, "arrivals"))


def orphan_codes_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw codes missing from their code book dimension, with their row counts."""
    return A.orphan_codes_report(read_input(spark, root, "arrivals"), _codebook(spark, root))


def ingest_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Raw arrival records read with their declared schema and staged unchanged."""
    return I.ingest_arrivals(spark, table_path(root, "arrivals"),
                             new_run_dir(spark, "staged_arrivals"))


# --- temperature series ---------------------------------------------------------------------------

def temperature_climatology_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Mean monthly temperature per country and calendar month."""
    return C.climatology_by_country(read_input(spark, root, "temperature_readings"))


def temperature_anomaly_by_station_year(spark: SparkSession, root: str) -> DataFrame:
    """Yearly mean per station and its departure from the station's 1961-1990 mean."""
    return C.anomaly_by_station_year(read_input(spark, root, "temperature_readings"))


def temperature_trend_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares warming trend of yearly mean temperature per country, per decade."""
    return C.trend_by_country(read_input(spark, root, "temperature_readings"))


def impute_missing_temperatures(spark: SparkSession, root: str) -> DataFrame:
    """Each station's monthly series with gaps filled by linear interpolation."""
    return C.impute_missing_months(read_input(spark, root, "temperature_readings"))


def port_temperatures_by_distance(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean temperatures of each port with a located airfield, from the nearest station."""
    return nearby.port_temperatures_by_distance(dim_airport(spark, root), read_input(spark, root, "temperature_readings"))


# --- streaming ------------------------------------------------------------------------------------

def _stream_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    run = new_run_dir(spark, name)
    return f"{run}/table", f"{run}/checkpoint"


def stream_arrivals_to_fact(spark: SparkSession, root: str) -> DataFrame:
    """Clean arriving record files and append them to the day-partitioned fact."""
    sink, ckpt = _stream_paths(spark, "stream_fact")
    return S.stream_arrivals_to_fact(spark, S.exact_file_glob(table_path(root, "arrivals")),
                                     _codebook(spark, root), sink, ckpt)


def stream_port_day_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running arrival counts per port and arrival day over a stream of records."""
    sink, ckpt = _stream_paths(spark, "stream_counts")
    return S.stream_port_day_counts(spark, S.exact_file_glob(table_path(root, "arrivals")),
                                    _codebook(spark, root), sink, ckpt)


def stream_upsert_latest_records(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of each record id, kept by a streaming upsert."""
    sink, ckpt = _stream_paths(spark, "stream_upsert")
    return S.stream_upsert_latest_records(spark, S.exact_file_glob(table_path(root, "arrivals")),
                                          sink, ckpt)


def stream_dedupe_records(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct record passed once by a streaming dedupe."""
    sink, ckpt = _stream_paths(spark, "stream_dedupe")
    return S.stream_dedupe_records(spark, S.exact_file_glob(table_path(root, "arrivals")), sink, ckpt)



# --- models ---------------------------------------------------------------------------------------

def classify_visa_group(spark: SparkSession, root: str) -> DataFrame:
    """Held-out predictions of a classifier of the visa group of clean arrivals."""
    return M.classify_visa_group(_wh(spark, root).fact_clean)


def cluster_port_climates(spark: SparkSession, root: str) -> DataFrame:
    """Ports grouped into climate types by k-means over twelve monthly mean temperatures."""
    return M.cluster_port_climates(read_input(spark, root, "temperature_readings"),
                                   _codebook(spark, root).port)


def forecast_port_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Next month's arrivals per port from the warehouse fact's monthly history."""
    return M.forecast_port_arrivals(_wh(spark, root).fact)


def predict_departure_recorded(spark: SparkSession, root: str) -> DataFrame:
    """Open arrival records scored by the likelihood that a departure will be recorded."""
    return M.predict_departure_recorded(read_input(spark, root, "arrivals"))


# --- further reports ------------------------------------------------------------------------------

def visitors_present_by_state_day(spark: SparkSession, root: str) -> DataFrame:
    """Visitors staying in each state on each calendar day."""
    return R.visitors_present_by_state_day(refresh_fact_daily(spark, root), _codebook(spark, root).state)


def arrivals_by_visapost(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per issuing office and visa group, with the number of ports used."""
    return R.arrivals_by_visapost(_wh(spark, root).fact)


def stay_length_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Stays and open records per country of residence."""
    return R.stay_length_by_country(_wh(spark, root).fact)


def late_records_by_port(spark: SparkSession, root: str) -> DataFrame:
    """Clean records that arrived before their reporting month, per port and lateness band."""
    return R.late_records_by_port(_wh(spark, root).fact_clean)
