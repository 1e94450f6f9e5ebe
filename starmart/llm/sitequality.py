"""Document quality from the text and from the site it came from.

A classifier reads each text and gives log-odds for a good document. Sites add what single texts can't show:
the mean quality of a host's documents, and of each path on it. A site with few documents says little, so
its mean is shrunk: a path's towards its host's, a host's towards that of the whole corpus. How strongly
follows from the data, as the spread between sites beyond what chance gives (empirical Bayes). Everything
about sites is a sum per group, which Spark combines inside each task before it shuffles.

The classifier learns from a bounded sample of labelled documents. Telling words of either half are weighed
against the shape of the text on the other half, so that words known by chance don't count for more than
they are worth. Texts are then read with the telling words of the whole sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import settled
from starmart.llm.words import as_bytes

SAMPLE = 20_000  # labelled documents that the classifier learns from, at most
VOCABULARY = 5_000  # telling words
LEAST = 5  # sample documents that a telling word needs

_SYMBOLS = b"#*$%&|<>"
_MARKS = b"!?=_~^{}[]\\/"
_CAPITALS = bytes(range(65, 91))
_FEATURES = 9


def features(text: bytes | None, weights: dict[bytes, float]) -> list[float]:
    """The evidence of the three most telling words, and the shape of the text."""
    text = text or b""
    words = text.lower().split()
    distinct = set(words)
    n = max(1, len(words))
    telling = sorted(w for w in map(weights.get, distinct) if w)
    variety = len(distinct) / n
    left = [len(text) - len(text.translate(None, marks)) for marks in (_SYMBOLS, _MARKS, _CAPITALS)]
    return [1.0, sum(telling[-3:]), min(3, left[0] / n), min(3, left[1] / n), left[2] / max(1, len(text)), variety,
            max(0, 0.3 - variety), np.log(n) / 5, float(n < 5)]


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Coefficients of a logistic regression with a ridge penalty, by Newton's method."""
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(x.shape[1])
        step = np.linalg.solve(curve, x.T @ (y - p) - penalty * beta)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return beta


def telling_words(labelled: DataFrame, limit: int = VOCABULARY) -> dict[bytes, float]:
    """Log-odds of the words of ``text`` that speak most for a document that is not ``good``."""
    size = {r.good: r.n for r in labelled.groupBy("good").agg(F.count("*").alias("n")).collect()}
    words = labelled.select("good", F.explode(F.array_distinct(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"))).alias("word"))
    found = words.groupBy("word").agg(F.count_if("good").alias("g"), F.count_if(~F.col("good")).alias("b")).where(F.col("b") >= LEAST)
    odds = F.log((F.col("b") + 0.5) / (size.get(False, 0) + 1)) - F.log((F.col("g") + 0.5) / (size.get(True, 0) + 1))
    best = found.where("word <> ''").select("word", odds.alias("odds"), (odds * F.sqrt("b")).alias("worth")).where("odds > 1")
    return {r.word.encode(): r.odds for r in best.orderBy(F.desc("worth"), "word").limit(limit).collect()}


def _shrunk(groups: DataFrame, parent: str, name: str) -> DataFrame:
    """Add each group's mean as ``name``, drawn to ``parent`` as if by so many documents as chance suggests.

    With a variance s between groups and v within them, that number is v / s.
    """
    mean = F.col("total") / F.col("n")
    found = groups.agg(F.sum("n"), F.count("*"), F.sum(F.col("squares") - F.col("total") * mean), F.sum(F.col("n") * (mean - F.col(parent)) ** 2)).first()
    rows, sites, inside, outside = (x or 0 for x in found)
    within = inside / max(1, rows - sites)
    between = max((outside - sites * within) / max(1, rows), 1e-6)
    weight = max(1.0, within / between)
    return groups.withColumn(name, (F.col("total") + weight * F.col(parent)) / (F.col("n") + weight))


def classify_quality(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang", id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``quality``, the probability that a document is good, for each row of ``docs``, and what it rests on.

    ``labels`` has ``doc_id``, ``quality`` (1 is good) and ``toxic`` (1 is not). The classifier learns from
    at most ``SAMPLE`` labelled documents; all other figures cover all rows. Returns ``doc_id``, ``host``,
    ``path``, ``evidence`` (log-odds from the text), ``host_quality``, ``path_quality``, ``quality`` and
    ``kept`` (a quality of at least one half). Null hosts and paths are sites of their own; null texts count
    as empty. Without labels of both kinds texts give no evidence and all documents are kept.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.col(host).cast("string").alias("host"), F.col(path).cast("string").alias("path"))
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) != 1)
    named = labels.select("doc_id", good.alias("good")).where("doc_id is not null and good is not null").dropDuplicates(["doc_id"])
    chosen = named.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    sample = settled(rows.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2))

    def measured(part: DataFrame, weights: dict[bytes, float]) -> list:
        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [features(t, weights) for t in as_bytes(batch["text"])]
                yield pa.RecordBatch.from_arrays([batch["good"], pa.array(found, pa.list_(pa.float64()))], ["good", "x"])

        return part.select("good", "text").mapInArrow(measure, "good boolean, x array<double>").collect()

    learnt = [r for k in (0, 1) for r in measured(sample.where(half == k), telling_words(sample.where(half != k)))]
    y = np.array([r.good for r in learnt], float)
    beta = fit_logistic(np.array([r.x for r in learnt]), y) if 0 < y.sum() < len(y) else np.zeros(_FEATURES)
    weights = telling_words(sample)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = [float(np.dot(features(t, weights), beta)) for t in as_bytes(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["host"], batch["path"], pa.array(odds, pa.float64())],
                                             ["doc_id", "host", "path", "evidence"])

    scored = settled(rows.mapInArrow(score, "doc_id long, host string, path string, evidence double"))
    return combine_with_sites(scored)


def combine_with_sites(scored: DataFrame) -> DataFrame:
    """Add the qualities of hosts and paths to rows of ``doc_id``, ``host``, ``path`` and ``evidence``."""
    p = 1 / (1 + F.exp(-F.col("evidence")))
    paths = settled(scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum(p).alias("total"), F.sum(p * p).alias("squares")))
    found = paths.agg(F.sum("total"), F.sum("n")).first()
    everything = (found[0] or 0.0) / max(1, found[1] or 0)
    hosts = paths.groupBy("host").agg(*(F.sum(c).alias(c) for c in ("n", "total", "squares"))).withColumn("all_quality", F.lit(everything))
    hosts = _shrunk(hosts, "all_quality", "host_quality").select(F.col("host").alias("of"), "host_quality")
    sites = settled(_shrunk(paths.join(hosts, F.expr("host <=> of")), "host_quality", "path_quality"))
    sites = sites.select(F.col("host").alias("of_host"), F.col("path").alias("of_path"), "host_quality", "path_quality")

    joined = scored.join(sites, F.expr("host <=> of_host and path <=> of_path"))
    prior = min(max(everything, 1e-9), 1 - 1e-9)
    site = F.least(F.greatest("path_quality", F.lit(1e-9)), F.lit(1 - 1e-9))
    quality = 1 / (1 + F.exp(-(F.col("evidence") + F.log(site / (1 - site)) - float(np.log(prior / (1 - prior))))))
    return (joined.withColumn("quality", quality)
            .select("doc_id", "host", "path", "evidence", "host_quality", "path_quality", "quality", (F.col("quality") >= 0.5).alias("kept")))


def good_documents(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang", id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the documents that :func:`classify_quality` does not keep.

    An id goes if one of its rows does. Rows without an id stay, as the verdict can't name them.
    """
    rejected = classify_quality(docs, labels, host, path, id_col).where("not kept").select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(rejected, id_col, "left_anti").select(*docs.columns)
