"""Writing, checking and incrementally loading the stored warehouse.

Layout under a warehouse folder: one Parquet folder per table, named ``country``, ``port``, ``mode``,
``state``, ``visa``, ``demographic``, ``airport``, ``temperature`` and ``immigration`` (the fact,
partitioned by arrival year, month and day).
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starmart import schemas
from starmart.operators.checks import null_counts, required
from starmart.operators.joins import anti_join
from starmart.plans.codebook import CodeBook
from starmart.plans.warehouse.model import (
    FOREIGN_KEYS, Warehouse, clean_fact, gate_fact, stage_counts,
)
from starmart.sources.sinks import read_stored, write_partitioned, write_table
from starmart.sources.tables import RawInputs

DIMENSION_NAMES = ("country", "port", "mode", "state", "visa", "demographic", "airport", "temperature")
FACT_NAME = "immigration"
TABLE_NAMES = (*DIMENSION_NAMES, FACT_NAME)

# Key columns of each stored dimension, as the uniqueness check reports them.
DIMENSION_KEYS = {
    "country": ("country_code",), "port": ("port_code",), "mode": ("mode_id",),
    "state": ("state_code",), "visa": ("visa_id",), "temperature": ("port_code", "month"),
    "airport": ("iata_code",), "demographic": ("state_code",),
}


class QualityCheckFailed(RuntimeError):
    """A stored warehouse table failed a check."""


def table_dir(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def read_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """A stored warehouse table read back with its declared schema, columns in declared order."""
    ddl = schemas.WAREHOUSE_DDL[name]
    return read_stored(spark, table_dir(warehouse, name), ddl).select(*schemas.column_names(ddl))


def write_dimensions(wh: Warehouse, warehouse: str, parallel: int = 4) -> dict[str, DataFrame]:
    """Write the eight dimensions (replacing old copies) and return them read back.

    The dimensions are small and independent, so their write jobs are submitted from ``parallel``
    threads at once and share the cluster instead of running one after another. An error in any
    write is raised here; a NULL in a required column is one, and its table is not written.
    """
    spark = wh.inputs.arrivals.sparkSession
    dims = {name: required(dim) if name in schemas.REQUIRED_TABLES else dim for name, dim in wh.dimensions().items()}
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [pool.submit(write_table, dim, table_dir(warehouse, name)) for name, dim in dims.items()]
        for future in futures:
            future.result()
    return {name: read_table(spark, warehouse, name) for name in dims}


def stored_fact(wh: Warehouse, stored_dims: dict[str, DataFrame]) -> DataFrame:
    """The clean fact gated against stored dimensions, so they are not rebuilt for the gate."""
    return gate_fact(wh.fact_clean, stored_dims, wh.bound,
                     already_checked=("port", "country", "mode", "visa"))


def write_fact(fact: DataFrame, warehouse: str) -> None:
    """Replace the whole stored fact, partitioned by arrival year, month and day."""
    write_partitioned(fact, table_dir(warehouse, FACT_NAME), schemas.FACT_PARTITION_COLUMNS)


def build_warehouse(inputs: RawInputs, warehouse: str, fail_on_check: bool = True) -> DataFrame:
    """Build and write all nine tables, check them, and report stored row counts.

    Dimensions are written first and the fact is gated on the stored copies. Every write replaces
    its table, so rerunning after a stop at any point rebuilds the same warehouse. Errors propagate;
    with ``fail_on_check`` a failed check (an empty table, an orphan foreign key) raises too.
    """
    spark = inputs.arrivals.sparkSession
    wh = Warehouse(inputs)
    dims = write_dimensions(wh, warehouse)
    write_fact(stored_fact(wh, dims), warehouse)
    if fail_on_check:
        failed = [r["table_name"] for r in check_not_empty(spark, warehouse)
                  .where(~F.col("passed")).select("table_name").collect()]
        failed += [r["relation"] for r in check_foreign_keys(spark, warehouse)
                   .where(~F.col("passed")).select("relation").collect()]
        if failed:
            raise QualityCheckFailed(f"warehouse checks failed: {', '.join(failed)}")
    return stored_row_counts(spark, warehouse)


def _union_all(frames: Iterable[DataFrame]) -> DataFrame:
    out = None
    for f in frames:
        out = f if out is None else out.unionByName(f)
    return out


def _try_read(spark: SparkSession, warehouse: str, name: str) -> DataFrame | None:
    try:
        return read_table(spark, warehouse, name)
    except AnalysisException:
        return None


def _read_or_empty(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """A stored table, or an empty one with its declared schema when it is missing."""
    df = _try_read(spark, warehouse, name)
    if df is None:
        df = spark.createDataFrame([], schemas.schema_of(schemas.WAREHOUSE_DDL[name]))
    return df


def stored_row_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """``table_name``, ``row_count`` of the nine stored tables; a missing table counts 0 rows."""
    rows = []
    for name in TABLE_NAMES:
        df = _try_read(spark, warehouse, name)
        if df is None:
            rows.append(spark.range(1).select(F.lit(name).alias("table_name"),
                                              F.lit(0).cast("bigint").alias("row_count")))
        else:
            rows.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                        .select(F.lit(name).alias("table_name"), "row_count"))
    return _union_all(rows)


def check_not_empty(spark: SparkSession, warehouse: str) -> DataFrame:
    """Row-count check of every stored table: passed when it has a row; missing counts as empty."""
    return stored_row_counts(spark, warehouse).withColumn("passed", F.col("row_count") > 0)


def check_foreign_keys(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per foreign key of the fact: distinct fact key values with no equal dimension key.

    A NULL key counts as one value and never matches; a missing dimension matches nothing and a
    missing fact has no keys. The fact is read once: its distinct key combinations, far fewer than
    rows, are unpivoted into one (relation, key) row per foreign key, keys as text (codes and months
    convert exactly), made distinct again, and anti-joined in one pass against the dimensions' keys
    tagged the same way.
    """
    def key_row(label: str, cols) -> Column:
        parts = [F.col(c).cast("string") for c in cols] + [F.lit("")] * (2 - len(cols))
        return F.struct(F.lit(label).alias("relation"), parts[0].alias("k1"), parts[1].alias("k2"))

    fact = _read_or_empty(spark, warehouse, FACT_NAME)
    key_columns = dict.fromkeys(c for cols, *_ in FOREIGN_KEYS for c in cols)
    fact_keys = (fact.select(*key_columns).distinct().select(F.explode(F.array(*[key_row(label, fc) for fc, _, _, label in FOREIGN_KEYS]))
                             .alias("r")).select("r.*").distinct())
    dim_keys = _union_all(
        _read_or_empty(spark, warehouse, dim).select(key_row(label, dc).alias("r")).select("r.*")
        for _, dim, dc, label in FOREIGN_KEYS)
    orphans = (anti_join(fact_keys, dim_keys, ["relation", "k1", "k2"])
               .groupBy("relation").agg(F.count(F.lit(1)).alias("orphan_keys")))
    relations = spark.createDataFrame([(label,) for *_, label in FOREIGN_KEYS], "relation string")
    out = relations.join(orphans, "relation", "left").select(
        "relation", F.coalesce("orphan_keys", F.lit(0)).cast("bigint").alias("orphan_keys"))
    return out.withColumn("passed", F.col("orphan_keys") == 0)


def check_required_columns(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rows with NULL in each column of the stored lookup and temperature dimensions."""
    return _union_all(null_counts(read_table(spark, warehouse, name), name) for name in schemas.REQUIRED_TABLES)


def check_unique_keys(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per stored dimension: key values held by more than one row, and rows with a NULL key."""
    rows = []
    for name, keys in DIMENSION_KEYS.items():
        df = read_table(spark, warehouse, name)
        any_null = F.lit(False)
        for k in keys:
            any_null = any_null | F.col(k).isNull()
        per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).withColumn("_null", any_null)
        summary = per_key.agg(
            F.count_if(~F.col("_null") & (F.col("n") > 1)).alias("duplicate_keys"),
            F.coalesce(F.sum(F.when(F.col("_null"), F.col("n"))), F.lit(0)).cast("bigint")
            .alias("null_keys"))
        rows.append(summary.select(
            F.lit(name).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
            "duplicate_keys", "null_keys"))
    out = _union_all(rows)
    return out.withColumn("passed", (F.col("duplicate_keys") == 0) & (F.col("null_keys") == 0))


def check_schema_types(spark: SparkSession, warehouse: str) -> DataFrame:
    """Stored column types against declared ones, one row per expected or stored column.

    Only file metadata is read. Type names are Spark SQL names (``int``, ``bigint``, ``string``...).
    """
    rows = []
    for name in TABLE_NAMES:
        expected = schemas.type_names(schemas.WAREHOUSE_DDL[name])
        try:
            stored = {f.name: f.dataType.simpleString()
                      for f in spark.read.parquet(table_dir(warehouse, name)).schema.fields}
        except AnalysisException:
            stored = {}
        for col in list(expected) + [c for c in stored if c not in expected]:
            e, a = expected.get(col), stored.get(col)
            rows.append((name, col, e, a, e is not None and e == a))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, expected_type string, actual_type string, "
              "passed boolean")


def source_count_reconciliation(wh: Warehouse, warehouse: str) -> DataFrame:
    """Rows at each stage of the arrival build (raw, clean, gated, stored) and rows lost between.

    ``passed`` requires no negative loss, and no loss at all between the gated rows and the stored
    fact read back.
    """
    spark = wh.inputs.arrivals.sparkSession
    built = stage_counts(wh).select(F.explode(F.array(*[
        F.struct(F.lit(stage).alias("stage"), F.lit(i).alias("_pos"), F.col(stage).alias("row_count"))
        for i, stage in enumerate(("raw", "clean", "gated"))])).alias("s")).select("s.*")
    stored = (read_table(spark, warehouse, FACT_NAME).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit("stored").alias("stage"), F.lit(3).alias("_pos"), "row_count"))
    counts = built.unionByName(stored)
    prev = F.lag("row_count").over(Window.orderBy("_pos"))
    dropped = F.coalesce(prev - F.col("row_count"), F.lit(0)).cast("bigint")
    out = counts.withColumn("dropped", dropped)
    passed = F.when(F.col("stage") == "stored", F.col("dropped") == 0).otherwise(F.col("dropped") >= 0)
    return out.select("stage", "row_count", "dropped", passed.alias("passed"))


# --- incremental loads -------------------------------------------------------------------------

def month_dir(fact_path: str, year: int, month: int) -> str:
    """The folder of one reporting month; arrival days are folders below it."""
    return f"{fact_path}/year={year}/month={month}"


def stage_by_month(arrivals: DataFrame, path: str) -> DataFrame:
    """Arrivals stored by reporting month, so that loading a month reads only its own files."""
    write_partitioned(arrivals, path, ("i94yr", "i94mon"))
    return arrivals.sparkSession.read.schema(arrivals.schema).parquet(path)


def load_month(inputs: RawInputs, codebook: CodeBook, stored_dims: dict[str, DataFrame],
               fact_path: str, year: int, month: int) -> None:
    """Add or reload reporting month (``year``, ``month``) in the day-partitioned fact at
    ``fact_path``.

    Each reporting month has a folder of its own with a folder per arrival day below, and the write
    replaces the whole month: days that the new load lacks go too. Other months stay, even where
    they share arrival days through late records. A stopped run leaves other months untouched and is
    repaired by rerunning the month.
    """
    month_rows = inputs.arrivals.where((F.col("i94yr") == float(year)) & (F.col("i94mon") == float(month)))
    fact = gate_fact(clean_fact(month_rows, codebook), stored_dims, codebook.bound,
                     already_checked=("port", "country", "mode", "visa"))
    write_partitioned(fact.drop("year", "month"), month_dir(fact_path, year, month), schemas.FACT_PARTITION_COLUMNS)


def read_loaded_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The incrementally loaded fact read back with the 30 fact columns."""
    return read_stored(spark, fact_path, schemas.FACT_DDL).select(*schemas.column_names(schemas.FACT_DDL))


def reporting_months(arrivals: DataFrame) -> list[tuple[int, int]]:
    """The (year, month) reporting periods present in ``arrivals`` (a handful of rows)."""
    months = (arrivals.select(F.col("i94yr").try_cast("int").alias("y"),
                              F.col("i94mon").try_cast("int").alias("m"))
              .where(F.col("y").isNotNull() & F.col("m").isNotNull()).distinct().orderBy("y", "m"))
    return [(r["y"], r["m"]) for r in months.collect()]


def incremental_load(inputs: RawInputs, warehouse: str,
                     months: list[tuple[int, int]] | None = None) -> DataFrame:
    """Write the dimensions, then load each reporting month into the fact; return it read back."""
    spark = inputs.arrivals.sparkSession
    wh = Warehouse(inputs)
    dims = write_dimensions(wh, warehouse)
    fact_path = table_dir(warehouse, FACT_NAME)
    arrivals = inputs.arrivals
    if months is not None:
        wanted = [F.struct(F.lit(float(y)).alias("y"), F.lit(float(m)).alias("m")) for y, m in months]
        arrivals = arrivals.where(F.struct(F.col("i94yr").alias("y"), F.col("i94mon").alias("m")).isin(*wanted))
    if months is None or len(months) > 1:  # each month then reads its own files only
        arrivals = stage_by_month(arrivals, f"{warehouse}/staged_arrivals")
    staged = replace(inputs, arrivals=arrivals)
    for year, month in (months if months is not None else reporting_months(staged.arrivals)):
        load_month(staged, wh.codebook, dims, fact_path, year, month)
    return read_loaded_fact(spark, fact_path)


def stored_tables(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    """The nine stored tables by name, read back with their declared schemas, for running reports
    over the stored warehouse instead of rebuilding it."""
    return {name: read_table(spark, warehouse, name) for name in TABLE_NAMES}


def register_views(spark: SparkSession, warehouse: str, prefix: str = "") -> list[str]:
    """Register the nine stored tables as temporary views (``{prefix}country`` ... ``{prefix}immigration``)
    so the warehouse can be queried with ``spark.sql``; returns the view names."""
    names = []
    for name, df in stored_tables(spark, warehouse).items():
        df.createOrReplaceTempView(f"{prefix}{name}")
        names.append(f"{prefix}{name}")
    return names
