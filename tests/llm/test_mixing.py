"""Source mixing against direct versions of its targets and its sample."""

import random
from collections import defaultdict

import pytest

from starmart.llm.mixing import mix_sources, repeat_by_mix

SCHEMA = "doc_id long, text string, source string, size int, target string"


def direct_targets(sizes, weights=(3, 1, 2), total=1.5, most=2.0):
    """Share by weight, cut what exceeds the bound, share the excess again, until nothing is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), total * sum(sizes.values())
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if share * weight[s] > most * sizes[s]}
        if not full:
            return target | {s: share * weight[s] for s in open_}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        open_ -= full
    return target


def rows_of(seed, counts):
    r = random.Random(seed)
    rows = [(s, "word " * r.randint(0, 30)) for s, n in counts.items() for _ in range(n)]
    r.shuffle(rows)
    return [(i, t, s, 1, "x") for i, (s, t) in enumerate(rows)]


@pytest.mark.parametrize("counts", [{"b": 900, "a": 20, "Z": 50, "é": 40, None: 30, "": 60}, {"a": 50}, {"a": 1, "b": 1, "c": 400}])
def test_sources_come_near_their_targets(spark, counts):
    rows = rows_of(1, counts) + [(10_000, None, "a", None, None), (10_001, "", "only empty", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {x.doc_id: x for x in mix_sources(docs).collect()}
    again = {x.doc_id: x for x in mix_sources(docs.repartition(7)).collect()}
    assert got == again and len(got) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for i, text, source, *_ in rows:
        assert got[i].size == len((text or "").split())
        sizes[source] += got[i].size
        taken[source] += got[i].taken
    target = direct_targets(sizes)
    for i, _, source, *_ in rows:
        x = got[i]
        assert (x.source_size, x.target) == (sizes[source], pytest.approx(target[source]))
        assert x.taken <= 2 * x.size and (x.size == 0 or x.taken % x.size == 0)
        assert x.taken >= x.size * (target[source] // max(1, sizes[source]) - 1e-9)
    assert all(abs(taken[s] - target[s]) <= 15 for s in sizes)


def test_better_documents_are_taken_more_often(spark):
    from pyspark.sql import functions as F

    docs = spark.range(4000).selectExpr("id as doc_id", "'a b c' as text", "'s' as source", "if(id % 2 = 0, 1.0, 0.2) as q")
    mixed = mix_sources(docs, (1,), total=0.3, quality=F.col("q")).where("taken > 0").collect()
    assert len(mixed) == 1200 and sum(x.doc_id % 2 == 0 for x in mixed) > 800


def test_rows_repeat_as_taken(spark):
    docs = spark.createDataFrame(rows_of(2, {"a": 30, "b": 60, None: 5}), SCHEMA)
    mixed = mix_sources(docs)
    out = repeat_by_mix(docs, mixed)
    assert out.columns == docs.columns
    assert out.count() == sum(x.taken // x.size for x in mixed.collect() if x.size)


def test_rows_without_an_id_repeat_too(spark):
    rows = [(None if i % 3 else i // 6, f"w{i} " * (i % 7), s, n, x) for i, _, s, n, x in rows_of(3, {"a": 40, "b": 90, None: 9})]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed, out = mix_sources(docs), repeat_by_mix(docs, mix_sources(docs)).collect()
    taken = sorted((str(x.doc_id), x.size) for x in mixed.collect() if x.size for _ in range(x.taken // x.size))
    assert sorted((str(x.doc_id), len(x.text.split())) for x in out) == taken
    assert any(x.doc_id is None for x in out)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b", None, 1, "x"), (None, "a b", None, 1, "x"), (1, "a", None, 1, "x"), (1, "a", None, 1, "x")], SCHEMA)
    assert mix_sources(docs).count() == 4
    assert mix_sources(docs.limit(0)).count() == 0
    assert repeat_by_mix(docs.limit(0), mix_sources(docs.limit(0))).count() == 0


def test_no_source_is_gathered(spark):
    docs = spark.range(3000).selectExpr("id doc_id", "'one two three' text", "if(id % 3 = 0, 'a', string(id % 7)) source")
    plan = mix_sources(docs)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
