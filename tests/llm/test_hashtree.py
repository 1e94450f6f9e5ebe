"""The hash tree against a direct computation with plain lists."""

import hashlib

import pytest

from starmart.llm import hashtree
from pyspark.sql import functions as F


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def direct_leaf(values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The root of a list of digests and, for each of them, the siblings along its path."""
    paths, place = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for k, at in enumerate(place):
            run = at - at % 16
            paths[k] += "".join(nodes[run:at] + nodes[at + 1:run + 16])
            place[k] = at // 16
        nodes = [digest("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def direct(rows):
    """doc_id, leaf, subroot, root and siblings of (doc_id, source, text) rows."""
    groups = {}
    for doc_id, source, text in rows:
        groups.setdefault(source, []).append((doc_id is not None, doc_id or 0, direct_leaf((doc_id, source, text)), doc_id))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: climb([x[2] for x in sorted(groups[name], key=lambda x: x[:3])]) for name in names}
    root, upper = climb([trees[name][0] for name in names])
    return sorted((str(x[3]), x[2], trees[name][0], root, digest(path + above)) for name, above in zip(names, upper)
                  for x, path in zip(sorted(groups[name], key=lambda x: x[:3]), trees[name][1]))


def proofs(spark, rows):
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, source string, text string, of string, at int")
    return hashtree.manifest(table, ["doc_id", "source", "text"])


@pytest.mark.parametrize("sizes", [[1], [16], [17], [3, 1, 256], [257, 5], [1] * 20, [4100, 16, 2]])
def test_equals_direct_computation(spark, monkeypatch, sizes):
    monkeypatch.setattr(hashtree, "RANGE_ROWS", 100)
    rows = [(i * 7 - 20, f"s{g}", f"text {i}") for g, size in enumerate(sizes) for i in range(size)]
    got = proofs(spark, rows).select("doc_id", "leaf", "subroot", "root", F.sha2(hashtree.siblings(F.col("path")), 256)).collect()
    assert sorted((str(r[0]), *r[1:]) for r in got) == direct(rows)


def test_odd_rows_have_a_place(spark):
    rows = [(None, None, None), (None, "é", "x"), (3, "z", ""), (3, "z", "other"), (3, "z", "other"), (4, None, "long " * 9000), (-1, "", "🙂")]
    got = proofs(spark, rows).withColumn("again", hashtree.folded(F.col("leaf"), F.col("path")))
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, digest("".join(p.before + p.after for p in r.path))) for r in got.collect()) == direct(rows)
    assert got.where("again <> root").count() == 0
    assert proofs(spark, rows[:1]).count() == 1
    empty = spark.createDataFrame([], "doc_id long, source string, text string")
    assert hashtree.manifest(empty, ["doc_id", "source", "text"]).count() == 0


def test_a_changed_value_leads_to_another_root(spark):
    # Texts that were changed on purpose for this test.
    rows = [(i, "abc"[i % 3], f"Text {i}", f"Text {i}" if i % 4 else f"text {i}") for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string, held string")
    made = hashtree.manifest(table, ["doc_id", "source", "text"], received={"text": "held"})
    same = made.select("doc_id", (hashtree.folded(F.col("received_leaf"), F.col("path")) == F.col("root")).alias("same"))
    assert {r.doc_id for r in same.where("not same").collect()} == {i for i in range(60) if i % 4 == 0}
