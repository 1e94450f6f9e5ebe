"""The quality classifier on made-up texts: held-out accuracy, sites and odd rows."""

import random

import numpy as np
import pytest

from starmart.llm.sitequality import classify_quality, combine_with_sites, fit_logistic, good_documents

SCHEMA = "doc_id long, text string, source string, lang string, quality int, host string"


def corpus(seed=1, n=900):
    """Made-up prose; a tenth has one of a few rude words, a tenth is cluttered with symbols."""
    r = random.Random(seed)
    words = ["".join(r.choices("abcdefgh", k=r.randint(2, 7))) for _ in range(3000)]
    rows, bad = [], {}
    for i in range(n):
        text, kind = r.choices(words, k=r.randint(30, 200)), r.randrange(10)
        if kind == 0:
            text[r.randrange(len(text))] = r.choice(["blockhead", "nitwit"])
        rows.append((i, (" " if kind != 1 else "%%% ").join(text), f"host{i % 7}", "en", 1, "x"))
        bad[i] = kind < 2
    return rows, bad


def labels(spark, bad, ids):
    return spark.createDataFrame([(i, 1, int(bad[i])) for i in ids], "doc_id long, quality int, toxic int")


def test_held_out_accuracy_and_odd_rows(spark):
    rows, bad = corpus()
    odd = [(None, rows[0][1], None, None, None, None), (5000, None, None, None, None, None), (5001, "", "new", "xx", 1, "x"), rows[1]]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    known = labels(spark, bad, range(0, 900, 2))
    got = classify_quality(docs, known).collect()
    assert len(got) == len(rows) + len(odd)
    held_out = [x for x in got if x.doc_id is not None and x.doc_id < 900 and x.doc_id % 2]
    assert np.mean([x.kept != bad[x.doc_id] for x in held_out]) > 0.97
    kept = good_documents(docs, known)
    assert kept.columns == docs.columns
    assert {x.doc_id for x in kept.collect()} == {x.doc_id for x in got if x.kept} | {None}


def test_without_labels_all_stay(spark):
    docs = spark.createDataFrame(corpus(2, 30)[0], SCHEMA)
    none = labels(spark, {}, [])
    assert all(x.kept for x in classify_quality(docs, none).collect())
    assert classify_quality(docs.limit(0), none).count() == 0


def test_sites_shrink_towards_their_parents(spark):
    r = random.Random(3)
    rows = [(i, h, f"p{i % 2}", r.gauss(m, 1)) for h, m, n in (("good", 3, 400), ("bad", -3, 400), ("few", -3, 2)) for i in range(n)]
    rows.append((9, None, None, 3.0))
    got = {(x.host, x.path): x for x in combine_with_sites(spark.createDataFrame(rows, "doc_id long, host string, path string, evidence double")).collect()}
    assert got["bad", "p0"].path_quality < got["few", "p0"].path_quality < 0.5 < got["good", "p1"].path_quality
    assert got[None, None].host_quality > 0.5


def test_logistic_finds_the_coefficients():
    r = np.random.default_rng(4)
    x = np.column_stack([np.ones(20_000), r.normal(size=(20_000, 2))])
    y = (r.random(20_000) < 1 / (1 + np.exp(-x @ [0.5, -1, 2]))).astype(float)
    assert fit_logistic(x, y) == pytest.approx([0.5, -1, 2], abs=0.1)
