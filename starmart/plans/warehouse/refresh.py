"""A stored fact that takes newly filed and amended arrival records, day by day.

The fact holds each record id at most once, in its latest version, and only if that version passes the
cleaning and gating rules. Under the table's folder lie:

* ``days/run=ID/arrival_year=.../arrival_month=.../arrival_day=...``: fact rows. A run writes whole arrival
  days, and only those that gain, lose or change a row; all other days keep their files. Rows that stay in a
  rewritten day are copied as they lie, and only the others are shuffled, so the day gets another file. After
  ``PARTS`` such runs all its rows are gathered again;
* ``versions/run=ID``: the raw version that a run took of each record id, so that later runs can tell newer
  versions from older ones, also for ids that the fact doesn't hold;
* ``log``: one small file per run. Appending it is what commits the run: it names the days the run replaced and
  how far the filing dates have been taken. Whatever a stopped run wrote is not in the log and is never read.

A run reads the ids of earlier versions, then only those runs that hold one of its own ids, and the days it
changes. So its cost follows what was filed, but for one column of the versions. One run at a time may write.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.dates import sas_date
from starmart.operators.shared import split_by_keys, split_by_repeats
from starmart.plans.codebook import CodeBook
from starmart.plans.records.arrivals import amendment_order
from starmart.plans.warehouse.model import clean_fact, gate_fact
from starmart.sources.sinks import append_by_folder, write_partitioned

# Runs that may each add a file to an arrival day before its rows are gathered.
PARTS = 8
LOG_DDL = "number bigint, run string, filed date, day date, has_rows boolean, parts int"
RAW_COLUMNS = schemas.column_names(schemas.ARRIVALS_DDL)
VERSIONS_DDL = f"{schemas.ARRIVALS_DDL}, run string"


def filing_date() -> Column:
    """The date a record was filed; NULL, the earliest, if it has none that can be read."""
    return amendment_order()[0]


@dataclass
class RefreshedFact:
    """The stored fact at ``path``, gated by the eight warehouse dimensions ``dims`` and their code book."""

    spark: SparkSession
    path: str
    dims: dict[str, DataFrame]
    codebook: CodeBook

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_DDL).parquet(f"{self.path}/log")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return None  # no run was committed yet

    def filed_until(self) -> dt.date | None:
        """The latest filing date among the records taken so far."""
        log = self._log()
        return None if log is None else log.agg(F.max("filed")).first()[0]

    def _days(self) -> dict[dt.date, Row]:
        """Per arrival day with rows, the ``run`` whose files hold it and of how many ``parts`` these are."""
        log = self._log()
        if log is None:
            return {}
        last = log.where("day is not null").groupBy("day").agg(
            F.max_by(F.struct("run", "has_rows", F.coalesce("parts", F.lit(1)).alias("parts")), "number").alias("x"))
        return {r.day: r for r in last.where("x.has_rows").select("day", "x.run", "x.parts").collect()}

    def current_days(self) -> dict[dt.date, str]:
        """The run whose files hold each arrival day; one entry per day with rows."""
        return {day: r.run for day, r in self._days().items()}

    def read(self, days: set[dt.date] | None = None) -> DataFrame:
        """The fact as of the last committed run: all of it, or some arrival days."""
        folders = [f"{self.path}/days/run={run}/arrival_year={d.year}/arrival_month={d.month}/arrival_day={d.day}"
                   for d, run in sorted(self.current_days().items()) if days is None or d in days]
        if not folders:
            return self.spark.createDataFrame([], schemas.schema_of(schemas.FACT_DDL))
        reader = self.spark.read.schema(schemas.schema_of(schemas.FACT_DDL)).option("basePath", f"{self.path}/days")
        return reader.parquet(*folders).select(*schemas.column_names(schemas.FACT_DDL))

    def _earlier_versions(self, ids: DataFrame) -> DataFrame:
        """The versions that earlier runs took of ``ids``, read from the runs that hold any.

        A few versions of other ids may come with them, as only ids are compared exactly, not whole versions.
        """
        log = self._log()
        if log is None:
            return self.spark.createDataFrame([], schemas.schema_of(VERSIONS_DDL))
        committed = [r.run for r in log.select("run").distinct().collect()]
        versions = (self.spark.read.schema(schemas.schema_of(VERSIONS_DDL)).parquet(f"{self.path}/versions")
                    .where(F.col("run").isin(committed)))
        known = versions.select("cicid", "run").join(ids, "cicid", "left_semi")
        holding = [r.run for r in known.select("run").distinct().collect()]
        return split_by_keys(versions.where(F.col("run").isin(holding)), known, "cicid")[1]

    def _take(self, records: DataFrame, run: str) -> DataFrame:
        """Store the latest version of each record id that no earlier run took, and return them.

        ``old_day`` is the arrival date of the version it replaces.
        """
        rows = records.withColumn("run", F.lit(None).cast("string")).unionByName(
            self._earlier_versions(records.select("cicid").distinct()))
        stored = F.col("run").isNotNull()
        alone, shared = split_by_repeats(rows, ["cicid"])
        first = alone.where(~stored).select(*RAW_COLUMNS, F.lit(None).cast("date").alias("old_day"))
        version = F.struct(*amendment_order(), F.struct(*RAW_COLUMNS).alias("row"), stored.alias("stored"))
        latest = shared.groupBy("cicid").agg(F.max(version).alias("new"), F.max(F.when(stored, version)).alias("old"))
        new = latest.where("not new.stored").select("new.row.*", sas_date(F.col("old.row.arrdate")).alias("old_day"))
        first.unionByName(new).write.parquet(f"{self.path}/versions/run={run}")
        return self.spark.read.parquet(f"{self.path}/versions/run={run}")

    def refresh(self, records: DataFrame) -> int:
        """Take raw arrival ``records`` in any order and return the number of arrival days rewritten.

        A record older than the version already taken changes nothing, nor does a repeated one. Records
        without an id are left out.
        """
        run = uuid.uuid4().hex
        records = records.where("cicid is not null")
        taken = self._take(records, run)
        if taken.isEmpty():
            self._commit(run, records, {})
            return 0
        added, fresh, again = (gate_fact(clean_fact(rows.drop("old_day"), self.codebook), self.dims, self.codebook.bound)
                               for rows in (taken, taken.where("old_day is null"), taken.where("old_day is not null")))
        replaced = taken.where("old_day is not null").select(F.col("cicid").cast("bigint").alias("cicid"), "old_day")
        old_days = {r[0] for r in replaced.select("old_day").distinct().collect()}
        removed = split_by_keys(self.read(old_days), replaced, "cicid")[1].join(replaced, "cicid", "left_semi").select(*added.columns)

        # A new version whose fact row equals the old one, as when only its filing date changed, needs no rewrite.
        changes = (fresh.select("arrival_date").union(again.exceptAll(removed).select("arrival_date"))
                   .union(removed.exceptAll(again).select("arrival_date")))
        changed = {r[0] for r in changes.distinct().collect()}
        parts = {}
        if changed:
            stored = {day: r.parts for day, r in self._days().items() if day in changed}
            parts = {day: stored.get(day, 0) % PARTS + 1 for day in changed}
            gathered = F.col("arrival_date").isin([day for day in changed if parts[day] == 1])
            kept, maybe = split_by_keys(self.read(changed), replaced, "cicid")
            moved = kept.where(gathered).unionByName(maybe.join(replaced, "cicid", "left_anti"))
            rows = moved.select(*added.columns).unionByName(added.where(F.col("arrival_date").isin(changed)))
            write_partitioned(rows, f"{self.path}/days/run={run}", schemas.FACT_PARTITION_COLUMNS)
            if stored:
                append_by_folder(kept.where(~gathered).select(*added.columns), f"{self.path}/days/run={run}",
                                 schemas.FACT_PARTITION_COLUMNS)
        self._commit(run, records, parts)
        return len(changed)

    def _commit(self, run: str, records: DataFrame, changed: dict[dt.date, int]) -> None:
        """Log the run with its ``changed`` days and the number of parts each now has."""
        log = self._log()
        number = 1 if log is None else (log.agg(F.max("number")).first()[0] or 0) + 1
        filled = set()
        if changed:
            written = self.spark.read.parquet(f"{self.path}/days/run={run}").select(*schemas.FACT_PARTITION_COLUMNS).distinct()
            filled = {dt.date(*r) for r in written.collect()}
        filed = records.agg(F.max(filing_date())).first()[0]
        rows = [(number, run, filed, None, None, None),
                *((number, run, filed, day, day in filled, changed[day]) for day in sorted(changed))]
        self.spark.createDataFrame(rows, LOG_DDL).coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def refresh_from(self, arrivals: DataFrame) -> int:
        """Take what ``arrivals`` has that was filed since the last run, its last filing date included.

        Records without a filing date count as the earliest, so the first run takes them.
        """
        since = self.filed_until()
        return self.refresh(arrivals if since is None else arrivals.where(filing_date() >= F.lit(since)))


def filing_periods(arrivals: DataFrame, count: int) -> list[dt.date]:
    """Filing dates that cut ``arrivals`` into ``count`` periods of about as many filing dates each."""
    dates = sorted(r[0] for r in arrivals.select(filing_date()).distinct().collect() if r[0])
    return sorted({dates[len(dates) * (i + 1) // count - 1] for i in range(count)}) if len(dates) >= count else dates


def refresh_in_periods(fact: RefreshedFact, arrivals: DataFrame, count: int) -> DataFrame:
    """Take ``arrivals`` as they would have been filed, in ``count`` runs, and return the fact."""
    ends = filing_periods(arrivals, count)
    for end in ends[:-1]:
        fact.refresh_from(arrivals.where(F.coalesce(filing_date() <= F.lit(end), F.lit(True))))
    fact.refresh_from(arrivals)
    return fact.read()
