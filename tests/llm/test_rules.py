"""Quality counts against direct versions, and the vote model on made-up votes."""

import random
from collections import Counter

import numpy as np

from starmart.llm.rules import COUNTS, fit_votes, judge_quality, text_counts
from tests.llm.test_passages import made_up


def direct(text):
    text = text or ""
    words = [w.decode() for w in text.encode().split()]
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    again = {i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if x.encode().split()]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again))


def test_counts_equal_a_direct_version():
    texts = [t for _, t, *_ in made_up(3, 200)] + [None, "", "\n\n", "a\na\n a\na \n\n", "# é|é <é>", "b " * 5000, "x\x1cy z"]
    got = text_counts([None if t is None else t.encode() for t in texts])
    assert list(zip(*(got[c].tolist() for c in COUNTS[:5]))) == [direct(t) for t in texts]


def test_votes_of_a_noisy_rule_are_outweighed():
    r = np.random.default_rng(5)
    good = r.random(20_000) < 0.8
    votes = np.zeros((len(good), 5), int)
    for rule, (hit, false) in enumerate([(0.7, 0.01), (0.6, 0.02), (0.5, 0.01), (0.5, 0.3)]):
        votes[r.random(len(good)) < np.where(good, false, hit), rule] = -1
    votes[r.random(len(good)) < np.where(good, 0.9, 0.02), 4] = 1
    quality = fit_votes(votes, np.ones(len(good)))
    noisy = (votes[:, 3] < 0) & (votes[:, :3] == 0).all(1) & (votes[:, 4] > 0)
    exact = (votes[:, 0] < 0) & (votes[:, 1:] == 0).all(1)
    assert quality[noisy].mean() > 0.5 > quality[exact].mean()
    assert ((quality > 0.5) == good).mean() > 0.93


def prose(r, n):
    return " ".join("".join(r.choices("abcdefghij", k=r.randint(2, 8))) for _ in range(n)) + "."


def test_keeps_prose_and_drops_junk(spark):
    """Made-up prose, symbol clutter, shouting and repetition."""
    r = random.Random(6)
    rows = [(i, prose(r, 80), "a", 1) for i in range(300)]
    rows += [(1000 + i, prose(r, 60).replace(" ", "%%% "), "a", 1) for i in range(30)]
    rows += [(2000 + i, prose(r, 20).upper().replace(" ", "!! ") * 4, "a", 1) for i in range(30)]
    rows += [(3000, None, None, None), (3001, "", "a", 1), (None, prose(r, 80), "a", 1), (5, prose(r, 80), "b", 2)]
    got = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, kept string, n_words int")).collect()
    assert len(got) == len(rows)
    assert all(x.kept == (x.doc_id is None or x.doc_id < 1000) for x in got)
    assert all(x.base_failed == (x.n_words < 10 or x.n_repeat_words * 5 > x.n_words) for x in got)


def test_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sample_documents_keep_agreeing_with_their_labels(spark):
    """Good documents stay although an unreliable rule objects to them, and the verdict is right about labels."""
    import os

    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    got = judge_quality(spark.read.parquet(f"{folder}/documents.parquet")).alias("got")
    labels = spark.read.parquet(f"{folder}/labels.parquet").selectExpr("doc_id", "quality as good")
    objected = "n_words < 50"
    found = got.join(labels, "doc_id").selectExpr(
        "avg(int(kept = (good = 1))) as agree", f"count_if(kept and {objected}) as outvoted",
        f"count_if(kept and {objected} and good = 0) as wrongly").first()
    assert found.agree >= 0.979 and found.outvoted > 50 and found.wrongly == 0


def test_further_counts():
    got = text_counts([b"Go go go now.\nit is 42 42", None, "né né!\n\n \n?".encode()])
    assert [got[c].tolist() for c in ("n_doubled", "n_ended", "n_digits", "n_lines")] == [[2, 0, 0], [1, 0, 2], [4, 0, 0], [2, 0, 2]]
