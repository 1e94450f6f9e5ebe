"""Removal of repeated passages against a direct version."""

import random

import pytest

from starmart.llm.passages import drop_repeated_passages
from starmart.llm.words import Words

SCHEMA = "doc_id long, text string, block string, doc string"


def expected(rows, size):
    """Each passage's smallest document, then the words that other documents lose."""
    first, out = {}, []
    parsed = [(2**63 - 1 if i is None else i, (t or "").encode().split()) for i, t, *_ in rows]
    for i, w in parsed:
        for k in range(len(w) - size + 1):
            key = tuple(w[k:k + size])
            first[key] = min(i, first.get(key, i))
    for i, w in parsed:
        gone = {k + j for k in range(len(w) - size + 1) if first[tuple(w[k:k + size])] < i for j in range(size)}
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone).decode()
        out.append((None if i == 2**63 - 1 else i, len(w), len(gone), kept))
    return sorted(out, key=str)


def made_up(seed, n):
    """Texts that share phrases, with repeats inside a text, odd separators and copies."""
    r = random.Random(seed)
    phrases = [[r.choice("aé bb c dd e f g".split()) for _ in range(r.randint(1, 12))] for _ in range(12)]
    rows = []
    for i in r.sample(range(1000), n):
        words = [w for _ in range(r.randint(0, 9)) for w in r.choice(phrases)]
        rows.append((i, r.choice([" ", "\n", " \t"]).join(words) + r.choice(["", " ", "\x0b"]), "x", "y"))
    return rows


@pytest.mark.parametrize("size", [3, 13])
def test_equals_a_direct_version(spark, size):
    rows = made_up(size, 120)
    rows += [rows[3], (None, rows[5][1], None, None), (None, rows[5][1], None, None), (2000, None, None, None),
             (2001, "", None, None), (2002, " \n ", None, None), (-5, rows[7][1], None, None),
             (2003, "z z " * 30_000, None, None), (2004, "z z " * 40, None, None)]
    got = drop_repeated_passages(spark.createDataFrame(rows, SCHEMA), size).collect()
    assert sorted((tuple(r) for r in got), key=str) == expected(rows, size)


def test_shards_and_blocks_give_the_same(spark, monkeypatch):
    from starmart.llm import passages

    rows = made_up(9, 150)
    monkeypatch.setattr(passages, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(passages, "BUCKET_BYTES", 3000)
    got = drop_repeated_passages(spark.createDataFrame(rows, SCHEMA), 5).collect()
    assert sorted((tuple(r) for r in got), key=str) == expected(rows, 5)


def test_different_passages_with_one_name_stay(spark):
    """These made-up pairs of words differ, but the last 48 bits of their hashes don't."""
    a, b = "w3472 w6331", "w670 w4820"
    value = [int(w.windows(w.hashes(), 2)[1][0]) for w in (Words([a.encode()]), Words([b.encode()]))]
    assert value[0] != value[1] and (value[0] ^ value[1]) % (1 << 48) == 0
    rows = [(i, t, None, None) for i, t in enumerate([a, b, f"x {b} y", f"{a} {b}", f"{b} z"])]
    for some in (rows[:2], rows):
        got = drop_repeated_passages(spark.createDataFrame(some, SCHEMA), 2).collect()
        assert sorted((tuple(r) for r in got), key=str) == expected(some, 2)


def test_empty_table(spark):
    assert drop_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
