"""Keep-the-latest merges keyed by a record id.

``latest_per_key`` picks, per key, the row that is greatest by an ordering. Rows that are the only one
with their key are taken as they are, without a shuffle (see :mod:`starmart.operators.shared`). For
the others it aggregates ``max(struct(order..., row...))``, which Spark computes with a partial
(map-side) aggregate, so a key with very many versions is reduced inside each task before the shuffle
instead of being sorted in one window partition. Remaining ties are broken by the row's own values, so the result does not
depend on input order, and merging the same rows again changes nothing.

``KeyedTable`` is a stored table with one row per key, updated by such merges. Rows live in buckets
(a hash of the key), and a merge rewrites only the buckets its incoming rows fall into: it reads
their current files, keeps the latest version per key, writes the result as new bucket folders and
then appends one row per rewritten bucket to a small commit log. Commits are numbered from the log, so
clocks don't matter, and carry the bucket count, so a table can't be opened with another. Readers take
each bucket's newest committed folder. A merge stopped at any point leaves every bucket at its previous folder, and
rerunning it gives the same table; untouched buckets are never read or rewritten, so the cost of a
merge follows the size of its input, not of the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.shared import split_by_repeats


def greatest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """As :func:`latest_per_key`, for rows most of which share their key with others."""
    cols = df.columns
    keys = [key] if isinstance(key, str) else list(key)
    order_fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    packed = F.struct(*order_fields, F.struct(*[F.col(c) for c in cols]).alias("_row"))
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select([F.col("_best._row").getField(c).alias(c) for c in cols])


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``key`` (a column or several): the row whose ``order`` values are greatest
    (NULL lowest)."""
    alone, shared = split_by_repeats(df, [key] if isinstance(key, str) else list(key))
    return alone.unionByName(greatest_per_key(shared, key, order))


BUCKET = "kt_bucket"


class KeyedTable:
    """A stored table with one row per key, updated by keep-the-latest merges bucket by bucket.

    ``buckets`` sets the granularity of rewrites: a merge rewrites every bucket one of its rows
    hashes into, so tables that take small, frequent merges want many buckets (table size divided
    by a target file size is a good start), while small tables want few.
    """

    def __init__(self, spark: SparkSession, path: str, key: str | Sequence[str], order: Sequence[Column],
                 buckets: int = 64):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = [key] if isinstance(key, str) else list(key)
        self.order = list(order)
        self.buckets = buckets
        self._number = 0
        self._written: dict[int, list[str]] = {}

    @property
    def _log(self) -> str:
        return f"{self.path}/_commits"

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)).cast("int")

    def _folders(self) -> dict[int, str]:
        """Newest committed folder of each bucket (one small row per bucket)."""
        try:
            log = self.spark.read.parquet(self._log)
        except Exception as exc:  # a table never merged into has no log yet
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return {}
            raise
        latest = log.groupBy("bucket").agg(
            F.max_by("folder", "number").alias("folder"), F.max("number").alias("number"),
            F.max("buckets").alias("buckets")).collect()
        if any(r["buckets"] != self.buckets for r in latest):
            raise ValueError(f"{self.path} has {latest[0]['buckets']} buckets, not {self.buckets}")
        self._number = max((r["number"] for r in latest), default=0)
        return {r["bucket"]: r["folder"] for r in latest}

    def read(self, schema=None) -> DataFrame | None:
        """The table as of the last committed merge, or None when nothing was merged yet."""
        folders = self._folders()
        if not folders:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*sorted(folders.values()))

    def _drop_superseded(self, written: dict[int, str]) -> None:
        """Delete folders that this object wrote and replaced, but for the last, which readers may use."""
        for bucket, folder in written.items():
            *old, _, _ = ["", "", *self._written.get(bucket, []), folder]
            for path in filter(None, old):
                name = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
                name.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(name, True)
            self._written[bucket] = [*self._written.get(bucket, []), folder][-2:]

    def merge(self, incoming: DataFrame) -> DataFrame:
        """Merge ``incoming`` rows: per key, keep the greatest of the stored and incoming versions."""
        tagged = incoming.withColumn(BUCKET, self._bucket())
        touched = [r[0] for r in tagged.select(BUCKET).distinct().collect()]
        if not touched:
            return self.read(incoming.schema)
        current = self._folders()
        paths = [current[b] for b in touched if b in current]
        rows = tagged
        if paths:
            stored = self.spark.read.schema(incoming.schema).parquet(*paths)
            rows = stored.withColumn(BUCKET, self._bucket()).unionByName(tagged)
        merged = latest_per_key(rows, self.keys, self.order)
        version = uuid.uuid4().hex
        target = f"{self.path}/v-{version}"
        # Rebalance rather than repartition: adaptive execution splits a large bucket over
        # several tasks and files instead of sending all of it to one task.
        (merged.hint("rebalance", BUCKET).write.mode("errorifexists").partitionBy(BUCKET)
         .parquet(target))
        commits = self.spark.createDataFrame(
            [(b, f"{target}/{BUCKET}={b}", self._number + 1, self.buckets) for b in touched],
            "bucket int, folder string, number long, buckets int")
        commits.coalesce(1).write.mode("append").parquet(self._log)
        self._drop_superseded({b: f"{target}/{BUCKET}={b}" for b in touched})
        return self.read(incoming.schema)
