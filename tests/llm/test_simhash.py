"""SimHash near-duplicates against direct versions."""

import random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from starmart.llm import simhash
from starmart.llm.components import connected, local_components
from starmart.llm.packed import pack


def direct_print(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    runs = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxh64_intdigest(r, seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def direct_groups(values, close):
    """Index of the first member of each one's component."""
    group = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if close(values[i], values[j]):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    return group


def test_words_two_bits_apart_share_a_codeword():
    r = np.random.default_rng(1)
    x = r.integers(0, 1 << 23, 20_000)
    y = x ^ (1 << r.integers(0, 23, 20_000)) ^ (1 << r.integers(0, 23, 20_000))
    (a, n), (b, m) = simhash.near_codewords(x), simhash.near_codewords(y)
    assert all(set(p[:i]) & set(q[:j]) for p, i, q, j in zip(a.tolist(), n, b.tolist(), m))
    assert set(n) == {1, 6}


def test_prints_four_bits_apart_always_meet():
    r = random.Random(2)
    x = [r.getrandbits(64) for _ in range(3000)]
    y = [v ^ sum(1 << b for b in r.sample(range(64), r.randint(0, 4))) for v in x]
    keys = [[set() for _ in x] for _ in range(2)]
    for side, values in enumerate((x, y)):
        for key, owner in zip(*(k.tolist() for k in simhash.meeting_keys(np.array(values, np.uint64)))):
            keys[side][owner].add(key)
    assert all(a & b for a, b in zip(*keys))


def test_local_components():
    r = np.random.default_rng(3)
    a, b = r.integers(0, 300, 200), r.integers(0, 300, 200)
    node, root = local_components(a, b)
    pairs = set(zip(a.tolist(), b.tolist()))
    nodes = sorted({*a.tolist(), *b.tolist()})
    expected = direct_groups(nodes, lambda x, y: (x, y) in pairs or (y, x) in pairs)
    assert dict(zip(node.tolist(), root.tolist())) == {n: nodes[g] for n, g in zip(nodes, expected)}


def test_connected_over_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(129, 99), (7, 7), (7, 8)]
    got = {r.node: r.component for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 99 for i in range(99, 130)}


@pytest.mark.parametrize("all_pairs", [48, 3])
def test_links_of_a_bucket(monkeypatch, all_pairs):
    monkeypatch.setattr(simhash, "_ALL_PAIRS", all_pairs)
    r = np.random.default_rng(7)
    value = np.unique(r.integers(0, 1 << 9, 60)).astype(np.uint64) << np.uint64(30)
    value |= r.integers(0, 1 << 5, len(value)).astype(np.uint64)
    key = r.integers(0, 4, len(value))
    found = simhash._links(pa.Table.from_batches([pack(key * 0, key=key, print=value)]))
    pairs = {(k, int(v)): i for i, (k, v) in enumerate(zip(key.tolist(), value))}
    same = direct_groups(list(pairs), lambda x, y: x[0] == y[0] and (x[1] ^ y[1]).bit_count() <= 4)
    root = dict(zip(found["a"].to_pylist(), found["b"].to_pylist()))
    assert len(root) == len(set(range(len(same)))) - len(set(same))
    assert {tuple(sorted(v for (_, v), g in zip(pairs, same) if g == c)) for c in set(same)} == {
        tuple(sorted(v for _, v in pairs if root.get(v, v) == c)) for c in {root.get(v, v) for _, v in pairs}}


def test_equals_a_direct_version(spark):
    r = random.Random(4)
    words = [f"w{i}" for i in range(400)] + ["É", "B"]
    rows = []
    for base in range(12):
        text = r.choices(words, k=r.choice([3, 5, 60, 300]))
        for _ in range(r.choice([1, 1, 4, 20])):
            copy = list(text)
            if r.random() < 0.6 and len(copy) > 20:
                copy[r.randrange(len(copy))] = "changed"
            rows.append(" ".join(copy).upper() if r.random() < 0.3 else "  ".join(copy))
    rows += [None, "", " \t", "one", "One"]
    r.shuffle(rows)
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(rows)], "doc_id long, text string, component string")
    prints = [direct_print(t) for t in rows]
    groups = direct_groups(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    got = {x.doc_id: (x.fingerprint % (1 << 64), x.component_id) for x in simhash.near_duplicates(docs).collect()}
    assert got == {i: (p, g) for i, (p, g) in enumerate(zip(prints, groups))}
    kept = simhash.one_of_each_group(docs)
    assert sorted(x.doc_id for x in kept.collect()) == sorted(set(groups)) and kept.columns == docs.columns


def test_odd_rows(spark):
    text = "a b c d e f"
    docs = spark.createDataFrame([(None, text), (5, text), (5, text), (7, text), (None, "x y")], "doc_id long, text string")
    got = [(x.doc_id, x.component_id) for x in simhash.near_duplicates(docs).collect()]
    assert sorted(got, key=str) == sorted([(None, 5), (5, 5), (5, 5), (7, 5), (None, None)], key=str)
    assert sorted((x.doc_id for x in simhash.one_of_each_group(docs).collect()), key=str) == [5, None, None]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_different_texts_under_one_id_are_judged_separately(spark):
    a, b, c = "a b c d e f", "one two three four five", "red green blue grey black"
    docs = spark.createDataFrame([(1, a), (1, b), (1, b), (2, a), (2, c)], "doc_id long, text string")
    assert sorted(map(tuple, simhash.one_of_each_group(docs).collect())) == [(1, a), (1, b), (2, c)]
