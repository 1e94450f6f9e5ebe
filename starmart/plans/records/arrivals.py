"""Jobs over raw arrival records, before or beside the warehouse build."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.dates import date_parts, sas_date
from starmart.functions.numeric import to_int, whole_number_text
from starmart.operators.joins import anti_join
from starmart.operators.merge import KeyedTable, greatest_per_key, latest_per_key
from starmart.operators.shared import split_by_repeats
from starmart.plans.codebook import CodeBook
from starmart.plans.warehouse.model import validity_flags


def decode_sas_dates(arrivals: DataFrame) -> DataFrame:
    """Record id with arrival and departure dates decoded from SAS day counts and date parts."""
    arrival = sas_date("arrdate")
    return arrivals.select(to_int("cicid", "bigint").alias("cicid"), arrival.alias("arrival_date"),
                           sas_date("depdate").alias("departure_date"), *date_parts(arrival, "arrival"))


def late_arrival_records(arrivals: DataFrame) -> DataFrame:
    """Records whose arrival date lies outside the reporting month of their file.

    ``days_before_period`` counts days from the arrival to the first day of the reporting month,
    negative for arrivals after the month.
    """
    year, month = to_int("i94yr"), to_int("i94mon")
    period = F.try_to_date(F.format_string("%04d-%02d-01", year, month), "yyyy-MM-dd")
    arrival = sas_date("arrdate")
    decoded = arrivals.where(F.col("arrdate").isNotNull()).select(
        to_int("cicid", "bigint").alias("cicid"), year.alias("year"), month.alias("month"),
        arrival.alias("arrival_date"), period.alias("_period"))
    outside = (F.col("arrival_date") < F.col("_period")) | (
        F.col("arrival_date") > F.last_day(F.col("_period")))
    return decoded.where(F.col("arrival_date").isNotNull() & outside).select(
        "cicid", "year", "month", "arrival_date",
        F.datediff(F.col("_period"), F.col("arrival_date")).cast("int").alias("days_before_period"))


def preview_arrivals(arrivals: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` records by record id, then file date text, then departure (NULLs first).

    ``orderBy`` + ``limit`` plans as a top-k: each task keeps its best ``n`` rows, so no full sort.
    """
    return arrivals.orderBy(F.col("cicid").asc_nulls_first(), F.col("dtadfile").asc_nulls_first(),
                            F.col("depdate").asc_nulls_first()).limit(n)


def dedupe_arrivals(arrivals: DataFrame) -> DataFrame:
    """One copy of each distinct record over all columns (NULL equals NULL, NaN equals NaN).

    Records that no other one equals are passed on as they are. ``distinct`` over the rest has a map-side
    partial step, so copies are collapsed inside each task before they are shuffled, however many one
    record has.
    """
    alone, shared = split_by_repeats(arrivals, arrivals.columns)
    # ``distinct`` returns -0.0 as 0.0, so the other records do too.
    doubles = [f.name for f in arrivals.schema.fields if f.dataType.simpleString() == "double"]
    alone = alone.withColumns({c: F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)) for c in doubles})
    return alone.unionByName(shared.distinct())


def amendment_order(cols_prefix: str = "") -> list[Column]:
    """Ordering of record versions: later file date (``yyyyMMdd``; NULL or unreadable earliest),
    then later departure (NULL lowest)."""
    dtadfile = F.col(f"{cols_prefix}dtadfile")
    depdate = F.col(f"{cols_prefix}depdate")
    filed = F.when(dtadfile.rlike(r"^[0-9]{8}$"), F.try_to_date(dtadfile, "yyyyMMdd"))
    departed = F.when(~F.isnan(depdate), depdate)
    return [filed, departed]


def latest_versions(arrivals: DataFrame) -> DataFrame:
    """The latest version of each record id (see :func:`amendment_order`)."""
    return latest_per_key(arrivals, "cicid", amendment_order())


def merge_arrival_amendments(arrivals: DataFrame, table_path: str, pieces: int = 1) -> DataFrame:
    """Merge records into the keyed staging table at ``table_path`` and return the stored table.

    The input can be merged in ``pieces`` (split by a hash of the record id and file date, so
    versions of one record may land in different pieces); the keyed table keeps the newest version
    whatever the order, so the result equals one merge of everything.
    """
    table = KeyedTable(arrivals.sparkSession, table_path, "cicid", amendment_order())
    result = None
    for i in range(pieces):
        piece = arrivals if pieces == 1 else arrivals.where(
            F.pmod(F.xxhash64("cicid", "dtadfile"), F.lit(pieces)) == i)
        result = table.merge(piece)
    return result


def arrival_record_history(arrivals: DataFrame) -> DataFrame:
    """Every version of each record with ``valid_from``, ``valid_to`` and ``is_current``.

    Rows of one id filed on the same date are one version, for which the row that a merge would keep
    stands. A version is valid from its filing date (NULL, the earliest, if it has none) to that of the
    next. Records filed once are current and need no order. For the others, the rows of a version are
    reduced before versions are put in order, so no id's window is longer than its filing dates.
    """
    once, amended = split_by_repeats(arrivals.withColumn("valid_from", amendment_order()[0]), ["cicid"])
    versions = greatest_per_key(amended, ["cicid", "valid_from"], amendment_order())
    following = Window.partitionBy("cicid").orderBy(F.col("valid_from").asc_nulls_first())
    history = versions.select("*", F.lead("valid_from").over(following).alias("valid_to"),
                              F.lead(F.lit(False), 1, True).over(following).alias("is_current"))
    return history.unionByName(once.withColumns({"valid_to": F.lit(None).cast("date"), "is_current": F.lit(True)}))


def implied_departures(arrivals: DataFrame) -> DataFrame:
    """Open records (latest versions without a departure) with ``departed_by``, the next day on which the
    same admission number arrives again: the traveller must have left before.

    Each number's distinct arrival days are put in order, not its records, so a number that many records
    carry has a window no longer than the calendar. Only days with a later one are joined to the open records.
    """
    records = latest_versions(arrivals).withColumn("arrival_date", sas_date("arrdate"))
    days = records.where("admnum is not null and arrival_date is not null").select("admnum", "arrival_date").distinct()
    days = days.withColumn("departed_by", F.lead("arrival_date").over(Window.partitionBy("admnum").orderBy("arrival_date")))
    still_open = records.where(F.col("depdate").isNull() | F.isnan("depdate"))
    return (still_open.join(days.where("departed_by is not null"), ["admnum", "arrival_date"], "left")
            .select(to_int("cicid", "bigint").alias("cicid"), "admnum", "arrival_date", "departed_by"))


def inconsistent_arrivals(arrivals: DataFrame) -> DataFrame:
    """Records whose fields contradict each other: ``cicid``, ``dtadfile`` and ``failed_rules``.

    ``departure``: it lies before the arrival. ``age``: it fits neither birthday in the reporting year.
    ``match``: a matched departure is flagged but missing. ``filed``, ``admitted``: the date of filing, or the one
    until which the traveller may stay, lies before the arrival. Missing and unreadable values break no rule
    but ``match``.
    """
    arrived = sas_date("arrdate")
    until = F.when(F.col("dtaddto").rlike("^[0-9]{8}$"), F.try_to_date("dtaddto", "MMddyyyy"))
    birthday = F.col("i94yr") - F.col("biryear") - F.col("i94bir")
    rules = {
        "departure": (F.col("depdate") < F.col("arrdate")) & ~F.isnan("arrdate"),
        "age": ~birthday.isin(0.0, 1.0) & ~F.isnan(birthday),
        "match": (F.col("matflag") == "M") & (F.col("depdate").isNull() | F.isnan("depdate")),
        "filed": amendment_order()[0] < arrived,
        "admitted": until < arrived,
    }
    failed = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()]))
    return (arrivals.select(to_int("cicid", "bigint").alias("cicid"), "dtadfile", failed.alias("failed_rules"))
            .where(F.size("failed_rules") > 0))


def quarantine_rejected_arrivals(arrivals: DataFrame, codebook: CodeBook,
                                 path: str | None = None) -> DataFrame:
    """Records the cleaning step drops, each with the first failed check as ``reject_reason``.

    With ``path`` the rejects are written there as a table and read back.
    """
    flagged = validity_flags(arrivals, codebook)
    rejects = flagged.where(F.col("reject_reason").isNotNull())
    if path is None:
        return rejects
    rejects.write.mode("overwrite").parquet(path)
    return arrivals.sparkSession.read.parquet(path)


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs (NaN counts as NULL for doubles) and distinct non-NULL values.

    The table is unpivoted into one (column, value) row per cell and aggregated per (column, value)
    first; this partial aggregate collapses repeated values map-side, so each column's profile comes
    from one small grouped row per distinct value rather than from every cell.
    """
    cells = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        is_double = isinstance(f.dataType, (T.DoubleType, T.FloatType))
        missing = c.isNull() | F.isnan(c) if is_double else c.isNull()
        num = F.when(~missing, c.cast("double")) if is_double else F.lit(None).cast("double")
        txt = F.lit(None).cast("string") if is_double else c.cast("string")
        cells.append(F.struct(F.lit(f.name).alias("column_name"), missing.alias("missing"),
                              num.alias("num"), txt.alias("txt")))
    exploded = df.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*")
    per_value = exploded.groupBy("column_name", "missing", "num", "txt").agg(
        F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("missing"), F.col("n"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.count_if(~F.col("missing")).cast("bigint").alias("distinct_count"))


# Raw code columns checked against the code book: (raw column, numeric?, dimension, key column).
CODE_COLUMNS = (
    ("i94cit", True, "country", "country_code"),
    ("i94res", True, "country", "country_code"),
    ("i94port", False, "port", "port_code"),
    ("i94mode", True, "mode", "mode_id"),
    ("i94visa", True, "visa", "visa_id"),
    ("i94addr", False, "state", "state_code"),
)


def orphan_codes_report(arrivals: DataFrame, codebook: CodeBook) -> DataFrame:
    """Raw code values missing from their code book dimension, with the rows that carry each.

    Numbers compare by value and are reported as whole-number text; text compares exactly; NULL
    is reported as a value of its own. Values are counted per (column, value) first, so only the
    distinct values meet the (broadcast) code sets.
    """
    dims = {"country": codebook.country, "port": codebook.port, "mode": codebook.mode,
            "visa": codebook.visa, "state": codebook.state}
    cells = [F.struct(F.lit(col).alias("column_name"),
                      (whole_number_text(col) if numeric else F.col(col)).alias("code"))
             for col, numeric, _, _ in CODE_COLUMNS]
    counted = (arrivals.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*")
               .groupBy("column_name", "code").agg(F.count(F.lit(1)).alias("rows")))
    known = None
    for col, numeric, dim, key in CODE_COLUMNS:
        k = dims[dim].select(F.lit(col).alias("column_name"),
                             (whole_number_text(F.col(key).cast("double")) if numeric
                              else F.col(key)).alias("code"))
        known = k if known is None else known.unionByName(k)
    return anti_join(counted, known, ["column_name", "code"], bound=codebook.bound * len(CODE_COLUMNS),
                     rows_bounded=True)
