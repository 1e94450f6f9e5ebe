"""Reports over the gated arrival fact and its dimensions.

Every report aggregates the fact first (Spark's partial aggregation combines rows inside each task,
so a port or state holding a large share of all rows is reduced before the shuffle) and only then
joins names, ranks or shares onto the small aggregated result. Those joins meet aggregated rows on
both sides, so they are left to Spark's planner, which broadcasts a side only when its measured or
estimated size is under the broadcast threshold. Window functions only ever run over aggregated
rows.

The reports take DataFrames, so they run as well over the stored warehouse (see
``starmart.plans.warehouse.build.read_table``), where filters on arrival dates prune day folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import iso_weekday
from starmart.functions.numeric import pearson
from starmart.operators.ranking import dense_share, rank_within


def _lookup(df: DataFrame, dim: DataFrame, left: str, right: str, cols: list[str]) -> DataFrame:
    """Left join of names from a dimension (keys made unique first, so rows never multiply)."""
    names = dim.select(F.col(right).alias("_key"), *cols).dropDuplicates(["_key"])
    return df.join(names, df[left] == names["_key"], "left").drop("_key")


def arrivals_by_country_month(fact: DataFrame, countries: DataFrame) -> DataFrame:
    """Arrivals per origin country and arrival month, with the country's name."""
    counts = (fact.groupBy(F.col("code_country_origin").alias("country_code"),
                           "arrival_year", "arrival_month")
              .agg(F.count(F.lit(1)).alias("arrivals")))
    out = _lookup(counts, countries, "country_code", "country_code", ["country_name"])
    return out.select("country_code", "country_name", "arrival_year", "arrival_month", "arrivals")


def arrivals_by_port_day(fact: DataFrame, ports: DataFrame) -> DataFrame:
    """Arrivals per port of entry and arrival day, with the port's city."""
    counts = fact.groupBy("code_port", "arrival_date").agg(F.count(F.lit(1)).alias("arrivals"))
    out = _lookup(counts, ports, "code_port", "port_code", ["port_city"])
    return out.select("code_port", "port_city", "arrival_date", "arrivals")


def arrivals_by_state_month(fact: DataFrame, states: DataFrame) -> DataFrame:
    """Arrivals per destination state and arrival month, with the state's name."""
    counts = (fact.groupBy("code_state", "arrival_year", "arrival_month")
              .agg(F.count(F.lit(1)).alias("arrivals")))
    out = _lookup(counts, states, "code_state", "state_code", ["state_name"])
    return out.select("code_state", "state_name", "arrival_year", "arrival_month", "arrivals")


def daily_state_port_matrix(fact: DataFrame, states: DataFrame, ports: DataFrame) -> DataFrame:
    """Arrivals per destination state, port of entry and arrival day, with the names of both."""
    counts = fact.groupBy("code_state", "code_port", "arrival_date").agg(F.count(F.lit(1)).alias("arrivals"))
    out = _lookup(counts, states, "code_state", "state_code", ["state_name"])
    out = _lookup(out, ports, "code_port", "port_code", ["port_city"])
    return out.select("code_state", "state_name", "code_port", "port_city", "arrival_date", "arrivals")


def top_ports_per_month(fact: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` busiest ports in each arrival month; ties share a rank and all are kept."""
    counts = (fact.groupBy("arrival_year", "arrival_month", "code_port")
              .agg(F.count(F.lit(1)).alias("arrivals")))
    ranked = rank_within(counts, ["arrival_year", "arrival_month"], "arrivals")
    return ranked.where(F.col("rank") <= top).select(
        "arrival_year", "arrival_month", "code_port", "arrivals", "rank")


def visa_mix_by_country(fact: DataFrame, visas: DataFrame) -> DataFrame:
    """Share of each visa group among the arrivals of each origin country."""
    counts = (fact.groupBy("code_country_origin", "code_visa")
              .agg(F.count(F.lit(1)).alias("arrivals")))
    shared = dense_share(counts, ["code_country_origin"], "arrivals")
    out = _lookup(shared, visas, "code_visa", "visa_id", ["visa_type"])
    return out.select("code_country_origin", "code_visa", "visa_type", "arrivals", "share")


def mode_share_by_month(fact: DataFrame, modes: DataFrame) -> DataFrame:
    """Share of each travel mode among the arrivals of each arrival month."""
    counts = (fact.groupBy("arrival_year", "arrival_month", "code_mode")
              .agg(F.count(F.lit(1)).alias("arrivals")))
    shared = dense_share(counts, ["arrival_year", "arrival_month"], "arrivals")
    out = _lookup(shared, modes, "code_mode", "mode_id", ["mode_name"])
    return out.select("arrival_year", "arrival_month", "code_mode", "mode_name", "arrivals", "share")


def stay_length_by_visatype(fact: DataFrame) -> DataFrame:
    """Per class of admission: records, open records, invalid records and stay-length statistics."""
    arr, dep = F.col("arrival_date"), F.col("departure_date")
    length = F.when(dep >= arr, F.datediff(dep, arr))
    return fact.groupBy("visatype").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(dep.isNull()).alias("open_records"),
        F.count_if(dep < arr).alias("invalid_records"),
        F.count_if(dep >= arr).alias("stays"),
        F.avg(length).alias("avg_days"),
        F.min(length).cast("int").alias("min_days"),
        F.max(length).cast("int").alias("max_days"))


def overstay_by_visatype(fact: DataFrame) -> DataFrame:
    """Per class of admission: admitted records (valid ``MMddyyyy`` admitted-until date) and the
    share of them that departed after that date."""
    text = F.col("dtaddto")
    until = F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "MMddyyyy"))
    admitted = until.isNotNull()
    over = admitted & F.col("departure_date").isNotNull() & (F.col("departure_date") > until)
    counts = fact.groupBy("visatype").agg(
        F.count_if(admitted).alias("admitted"), F.count_if(over).alias("overstays"))
    return (counts.where(F.col("admitted") > 0)
            .withColumn("overstay_rate", F.col("overstays") / F.col("admitted")))


def age_band_by_gender(fact: DataFrame) -> DataFrame:
    """Arrivals by ten-year age band (ages 0 to 129) and gender as stored."""
    age = F.col("age")
    band = F.when((age >= 0) & (age <= 129), (F.floor(age / 10) * 10).cast("int"))
    return fact.groupBy(band.alias("age_band"), "gender").agg(F.count(F.lit(1)).alias("arrivals"))


def gender_split_by_country(fact: DataFrame) -> DataFrame:
    """Per country of residence: arrivals by gender and the female share of those with F or M."""
    g = F.col("gender")
    counts = fact.groupBy("code_country_origin").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count_if(g == "F").alias("female"),
        F.count_if(g == "M").alias("male"),
        F.count_if(g.isNotNull() & (g != "F") & (g != "M")).alias("other"),
        F.count_if(g.isNull()).alias("unknown"))
    return counts.withColumn(
        "female_share", F.try_divide(F.col("female"), (F.col("female") + F.col("male")).cast("double")))


def top_airlines_per_port(fact: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` carriers at each port by arrivals, ties sharing a rank, with their share."""
    counts = (fact.where(F.col("airline").isNotNull())
              .groupBy("code_port", "airline").agg(F.count(F.lit(1)).alias("arrivals")))
    ranked = dense_share(rank_within(counts, ["code_port"], "arrivals"), ["code_port"], "arrivals")
    return ranked.where(F.col("rank") <= top).select("code_port", "airline", "arrivals", "rank", "share")


def weekday_profile_by_port(fact: DataFrame) -> DataFrame:
    """Arrivals per port and ISO day of the week (1 Monday to 7 Sunday)."""
    return (fact.groupBy("code_port", iso_weekday("arrival_date").alias("weekday"))
            .agg(F.count(F.lit(1)).alias("arrivals")))


def state_population(demographic: DataFrame) -> DataFrame:
    """Surveyed population per state code: the sum of city totals, NULL when none is known."""
    return demographic.groupBy("state_code").agg(F.sum("total_population").alias("population"))


def arrivals_per_capita_by_state(fact: DataFrame, demographic: DataFrame) -> DataFrame:
    """Arrivals per 100,000 residents of each destination state's surveyed cities."""
    counts = fact.groupBy("code_state").agg(F.count(F.lit(1)).alias("arrivals"))
    pop = state_population(demographic)
    joined = counts.join(pop, counts["code_state"] == pop["state_code"], "left")
    per = F.when(F.col("population") != 0, F.col("arrivals") * F.lit(100000.0) / F.col("population"))
    return joined.select("code_state", "arrivals", F.col("population").cast("bigint").alias("population"),
                         per.alias("per_100k"))


def state_population_correlation(per_capita: DataFrame) -> DataFrame:
    """Correlation across states between arrivals and surveyed population."""
    known = per_capita.where(F.col("population").isNotNull())
    return known.agg(F.count(F.lit(1)).alias("states"),
                     pearson("arrivals", "population").alias("correlation"))


def _port_month_pairs(fact: DataFrame, temperature: DataFrame) -> DataFrame:
    counts = (fact.groupBy("code_port", "arrival_month").agg(F.count(F.lit(1)).alias("arrivals")))
    temps = temperature.select(F.col("port_code"), F.col("month"), "avg_temperature")
    return counts.join(temps, (counts["code_port"] == temps["port_code"])
                       & (counts["arrival_month"] == temps["month"]), "inner")


def port_temperature_correlation(fact: DataFrame, temperature: DataFrame) -> DataFrame:
    """Correlation of arrivals with the port's mean temperature, per arrival month and overall
    (the row with a NULL month)."""
    pairs = _port_month_pairs(fact, temperature)
    return pairs.rollup("arrival_month").agg(
        F.count(F.lit(1)).alias("pairs"),
        pearson("arrivals", "avg_temperature").alias("correlation"))


def arrivals_by_temperature_band(fact: DataFrame, temperature: DataFrame) -> DataFrame:
    """Arrivals by the port's mean temperature in the arrival month, in five-degree bands."""
    counts = (fact.groupBy("code_port", "arrival_month").agg(F.count(F.lit(1)).alias("arrivals")))
    temps = temperature.select("port_code", "month", "avg_temperature")
    joined = counts.join(temps, (counts["code_port"] == temps["port_code"])
                         & (counts["arrival_month"] == temps["month"]), "inner")
    band = (F.floor(F.col("avg_temperature") / 5) * 5).cast("int")
    return joined.groupBy(band.alias("band")).agg(
        F.sum("arrivals").cast("bigint").alias("arrivals"),
        F.countDistinct("code_port").alias("ports"))


def arrivals_rollup_country_visa(fact: DataFrame) -> DataFrame:
    """Arrivals by origin country and visa group, with country subtotals and a grand total.

    ``grouping_level`` counts the rolled-up columns: 0 detail, 1 country subtotal, 2 grand total.
    """
    return fact.rollup("code_country_origin", "code_visa").agg(
        (F.grouping("code_country_origin") + F.grouping("code_visa")).cast("int").alias("grouping_level"),
        F.count(F.lit(1)).alias("arrivals"))


def arrivals_cube_mode_visa_gender(fact: DataFrame) -> DataFrame:
    """Arrivals over every subset of (mode, visa group, gender); ``grouping_id`` has bit 4 for
    mode, 2 for visa and 1 for gender when that column is summed over."""
    return fact.cube("code_mode", "code_visa", "gender").agg(
        F.grouping_id("code_mode", "code_visa", "gender").cast("int").alias("grouping_id"),
        F.count(F.lit(1)).alias("arrivals"))


def month_over_month_by_port(fact: DataFrame) -> DataFrame:
    """Arrivals per port and month with the port's arrivals in the calendar month just before."""
    counts = (fact.groupBy("code_port", "arrival_year", "arrival_month")
              .agg(F.count(F.lit(1)).alias("arrivals")))
    index = F.col("arrival_year") * 12 + F.col("arrival_month")
    w = Window.partitionBy("code_port").orderBy(index)
    prev_index = F.lag(index).over(w)
    prev_count = F.lag("arrivals").over(w)
    previous = F.when(prev_index == index - 1, prev_count).otherwise(F.lit(0)).cast("bigint")
    out = counts.withColumn("previous", previous)
    return out.withColumn("change", F.col("arrivals") - F.col("previous"))


def running_total_by_day(fact: DataFrame) -> DataFrame:
    """Daily arrivals and the running total over all days up to each one.

    The running sum is taken within each year (one window partition per year of days), and each
    year is offset by the total of all earlier years, computed over one row per year. No window
    ever orders more than a year of daily rows.
    """
    daily = (fact.groupBy("arrival_date").agg(F.count(F.lit(1)).alias("arrivals"))
             .withColumn("_year", F.year("arrival_date")))
    within = F.sum("arrivals").over(Window.partitionBy("_year").orderBy("arrival_date")
                                    .rowsBetween(Window.unboundedPreceding, 0))
    yearly = daily.groupBy("_year").agg(F.sum("arrivals").alias("_total"))
    before = F.sum("_total").over(Window.orderBy(F.col("_year").asc_nulls_first())
                                  .rowsBetween(Window.unboundedPreceding, -1))
    offsets = yearly.select("_year", F.coalesce(before, F.lit(0)).alias("_offset"))
    joined = daily.withColumn("_within", within).join(offsets, daily["_year"].eqNullSafe(offsets["_year"]))
    return joined.select("arrival_date", "arrivals",
                         (F.col("_within") + F.col("_offset")).cast("bigint").alias("cumulative"))


def port_rank_within_state(fact: DataFrame) -> DataFrame:
    """Rank of each port of entry by arrivals headed to each destination state."""
    counts = fact.groupBy("code_state", "code_port").agg(F.count(F.lit(1)).alias("arrivals"))
    return rank_within(counts, ["code_state"], "arrivals")


def open_stays_by_port(fact: DataFrame) -> DataFrame:
    """Per port: records, records without a departure date, and their share."""
    counts = fact.groupBy("code_port").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("departure_date").isNull()).alias("open_records"))
    return counts.withColumn("open_share", F.col("open_records") / F.col("records"))


def repeat_travellers(fact: DataFrame) -> DataFrame:
    """Admission numbers held by at least two distinct record ids, with their visit span."""
    per = (fact.where(F.col("admnum").isNotNull())
           .groupBy("admnum").agg(
               F.countDistinct("cicid").alias("visits"),
               F.min("arrival_date").alias("first_arrival"),
               F.max("arrival_date").alias("last_arrival")))
    return per.where(F.col("visits") >= 2)


def foreign_born_share_vs_arrivals(fact: DataFrame, demographic: DataFrame) -> DataFrame:
    """Per state: arrivals next to the foreign-born share of its surveyed cities' population."""
    counts = fact.groupBy("code_state").agg(F.count(F.lit(1)).alias("arrivals"))
    both = demographic.where(F.col("foreign_born").isNotNull() & F.col("total_population").isNotNull())
    shares = both.groupBy("state_code").agg(
        F.try_divide(F.sum("foreign_born").cast("double"),
                     F.sum("total_population").cast("double")).alias("foreign_born_share"))
    joined = counts.join(shares, counts["code_state"] == shares["state_code"], "left")
    return joined.select("code_state", "arrivals", "foreign_born_share")


def visa_pivot_by_port(fact: DataFrame, visa_ids: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Arrivals per port with one column per visa group and the total."""
    v = F.col("code_visa")
    return fact.groupBy("code_port").agg(
        *[F.count_if(v == i).alias(f"visa_{i}") for i in visa_ids],
        F.count(F.lit(1)).alias("total"))


def approx_distinct_travellers_by_country(fact: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct admission numbers per country of residence.

    The HyperLogLog sketch keeps small groups as exact lists, so they have no error.
    """
    return fact.groupBy("code_country_origin").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("admnum").cast("bigint"), lg_config_k))
        .cast("double").alias("travellers_estimate"))


def approx_stay_quantiles_by_visatype(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile stay length per class of admission.

    ``percentile_approx`` keeps a mergeable sketch per group; its rank error is at most
    ``stays / accuracy``.
    """
    arr, dep = F.col("arrival_date"), F.col("departure_date")
    stays = fact.where(dep >= arr).select("visatype", F.datediff(dep, arr).alias("days"))
    q = F.percentile_approx("days", [0.5, 0.9, 0.99], accuracy)
    agg = stays.groupBy("visatype").agg(F.count(F.lit(1)).alias("stays"), q.alias("q"))
    return agg.select("visatype", "stays",
                      F.col("q")[0].cast("int").alias("p50_days"),
                      F.col("q")[1].cast("int").alias("p90_days"),
                      F.col("q")[2].cast("int").alias("p99_days"))


def frequent_flights(fact: DataFrame, threshold: float = 0.001) -> DataFrame:
    """Flights (airline, flight number) carrying at least ``threshold`` of the arrivals that name
    both. Counted exactly with a partial aggregate, so the reported share is the exact one."""
    flights = fact.where(F.col("airline").isNotNull() & F.col("fltno").isNotNull())
    counts = flights.groupBy("airline", "fltno").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return (counts.select("airline", "fltno", (F.col("n") / total).alias("share_estimate"))
            .where(F.col("share_estimate") >= threshold))


def arrivals_by_visapost(fact: DataFrame) -> DataFrame:
    """Arrivals per issuing office (NULL its own group) and visa group, with the ports they used."""
    return fact.groupBy("visapost", "code_visa").agg(
        F.count(F.lit(1)).alias("arrivals"), F.countDistinct("code_port").alias("ports"))


def stay_length_by_country(fact: DataFrame) -> DataFrame:
    """Per country of residence: records, open records, stays (departure on or after arrival) and
    mean and longest stay in days."""
    arr, dep = F.col("arrival_date"), F.col("departure_date")
    length = F.when(dep >= arr, F.datediff(dep, arr))
    return fact.groupBy("code_country_origin").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(dep.isNull()).alias("open_records"),
        F.count_if(dep >= arr).alias("stays"),
        F.avg(length).alias("avg_days"),
        F.max(length).cast("int").alias("max_days"))


# Lateness bands of records that arrived before their reporting month, in days: (label, low, high).
LATENESS_BANDS = (("1-30", 1, 30), ("31-60", 31, 60), ("61-90", 61, 90), ("over 90", 91, None))


def late_records_by_port(fact_clean: DataFrame) -> DataFrame:
    """Clean records that arrived before their file's reporting month, per port and lateness band:
    the records a reload of past months would have to revisit."""
    period = F.try_to_date(F.format_string("%04d-%02d-01", F.col("year"), F.col("month")), "yyyy-MM-dd")
    days = F.datediff(period, F.col("arrival_date"))
    band = None
    for label, low, high in reversed(LATENESS_BANDS):
        cond = days >= low if high is None else days.between(low, high)
        band = F.when(cond, F.lit(label)) if band is None else F.when(cond, F.lit(label)).otherwise(band)
    late = fact_clean.where(F.col("arrival_date").isNotNull() & period.isNotNull() & (days > 0))
    return late.groupBy("code_port", band.alias("lateness")).agg(
        F.count(F.lit(1)).alias("records"), F.max(days).cast("int").alias("max_days_before"))


DAYS_AT_ONCE = 10_000


def visitors_present_by_state_day(fact: DataFrame, states: DataFrame) -> DataFrame:
    """Stays that cover each calendar day, per destination state, with the state's name.

    A stay lasts from arrival to departure, both days included; records without a departure, or with
    one before the arrival, are no stays. A stay adds one on its first day and takes one away on the
    day after its last. These changes are summed per state and day before anything is put in order,
    and their running sum is the number of visitors until the next change. So a stay of fifty years
    costs as much as one of a day.
    """
    stays = fact.where(F.col("departure_date") >= F.col("arrival_date"))
    change = F.array(F.struct(F.col("arrival_date").alias("day"), F.lit(1).alias("change")),
                     F.struct(F.date_add("departure_date", 1).alias("day"), F.lit(-1).alias("change")))
    changes = (stays.select("code_state", F.explode(change).alias("c"))
               .groupBy("code_state", F.col("c.day").alias("day")).agg(F.sum("c.change").alias("change")))
    in_order = Window.partitionBy("code_state").orderBy("day")
    spans = changes.select("code_state", "day", F.sum("change").over(in_order).alias("visitors"),
                           F.date_sub(F.lead("day").over(in_order), 1).alias("last")).where("visitors > 0")
    # Long spans are cut first, so that no array of days gets long.
    part = F.explode(F.expr(f"sequence(day, last, interval {DAYS_AT_ONCE} days)"))
    parts = spans.select("code_state", "visitors", "last", part.alias("first"))
    until = F.least("last", F.date_add("first", DAYS_AT_ONCE - 1))
    days = parts.select("code_state", "visitors", F.explode(F.sequence("first", until)).alias("day"))
    return _lookup(days, states, "code_state", "state_code", ["state_name"]).select("code_state", "state_name", "day", "visitors")
