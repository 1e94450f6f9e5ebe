"""Byte-pair encoding, decoding and token counts against the tiktoken library."""

import os
import random

import pytest
import tiktoken

from starmart.llm import bytepairs
from starmart.llm.lengths import context_limits, length_histogram, quantile, total_within

TEXTS = ["a\u2003b\u2003 c\u3000\u1680\u2028d\u202f", "Hello, World's  end.\n\n  It'll do\t\tnow \n", "  ", "\n", "", None, "é́ÀÉ 日本語テキスト   x\x1cy\x85z", "x" * 30_000,
         "".join(random.Random(1).choices("etaoinshrdlu", k=900)), "12345 6,7.8 <|endoftext|> 👩‍👩‍👧\U0001f600 \r\n a'", "a b " * 9000]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(path):
    made = tiktoken.Encoding("test", pat_str=bytepairs.PATTERN, mergeable_ranks=bytepairs.read_ranks(path), special_tokens={})
    return lambda text: made.encode_ordinary(text or "")


def test_round_trip_equals_the_library(spark, path, library):
    r = random.Random(2)
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "repeated", None), (None, "repeated", None)]
    rows += [(100 + i, "".join(r.choices("ab \n\tÉß.,'sdt1", k=r.randint(0, 300))), "x") for i in range(300)]
    got = bytepairs.encode_and_decode(spark.createDataFrame(rows, "doc_id long, text string, ids string"), path).collect()

    def key(x):
        return x[0] is None, x[0] or 0, x[1]

    assert sorted(((x.doc_id, x.ids, bytes(x.decoded)) for x in got), key=key) == sorted(
        ((i, library(t), (t or "").encode()) for i, t, _ in rows), key=key)


def test_forgetting_changes_nothing(path, library, monkeypatch):
    monkeypatch.setattr(bytepairs, "MOST_CHUNKS", 3)
    encoder = bytepairs.BytePairs(path)
    for text in TEXTS * 2:
        assert encoder.encode([text])[0].tolist() == library(text)


def test_lengths_for_every_limit(spark, path, library):
    r = random.Random(3)
    texts = TEXTS + ["a b" * r.randint(0, 40) for _ in range(200)]
    size = [len(library(t)) for t in texts]
    limits = context_limits(length_histogram(spark.createDataFrame([(t, 1) for t in texts], "text string, n_tokens int"), path)).cache()
    rows = {x.n_tokens: x for x in limits.collect()}
    assert set(rows) == set(size)
    for n, x in rows.items():
        longer = [s for s in size if s >= n]
        assert (x.documents, x.documents_from, x.tokens_from) == (size.count(n), len(longer), sum(longer))
        assert x.truncated_total == sum(min(s, n) for s in size)
        assert x.quantile == pytest.approx(sum(s <= n for s in size) / len(size))
    for limit in (0, 1, 7, 50, 5000, 10**6):
        assert total_within(limits, limit) == sum(min(s, limit) for s in size)
    assert quantile(limits, 0.5) == sorted(size)[(len(size) + 1) // 2 - 1]


def test_empty_table(spark, path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert bytepairs.encode_and_decode(none, path).count() == 0
    limits = context_limits(length_histogram(none, path))
    assert limits.count() == 0 and total_within(limits, 5) == 0 and quantile(limits, 0.5) is None


def test_texts_are_encoded_once(spark, path):
    docs = spark.createDataFrame([("some words",), ("more words here",)], "text string")
    plan = context_limits(length_histogram(docs, path))._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" not in plan  # the histogram was stored
