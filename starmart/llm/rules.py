"""Quality rules combined by weak supervision.

No single rule decides about a document. Each rule votes for or against it or abstains, from counts over
its whole text. Some rules are strict and seldom wrong; others, such as those on short texts or digits,
also object to many good documents, and the model learns to overrule them. Expectation-maximisation estimates from all documents how often each rule's votes are
right, without labels, and gives each document the probability that it is good. Documents with equal
votes are equal to the model, so it is fitted on counts of vote patterns: at most three to the power of
the number of rules, whatever the corpus holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import settled
from starmart.llm.words import Words, as_bytes, covered, slices

REPEAT = 5  # words in a window that counts as repeated
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_lines", "n_marks",
          "n_ended", "n_doubled", "n_digits")

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_MARKS = np.isin(np.arange(256), list(b"!?=_~^{}[]\\/"))
_UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_DIGITS = (np.arange(256) >= 48) & (np.arange(256) <= 57)
_FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80

#: Name, when the rule votes against a document, when for it; otherwise it abstains.
RULES = (
    ("length", "n_words < 10", "false"),
    ("word_length", "word_chars < 2 * n_words or word_chars > 12 * n_words", "false"),
    ("repeats", "5 * n_repeat_words > n_words", "false"),
    ("symbols", "10 * n_symbols > n_words", "false"),
    ("marks", "4 * n_marks > n_words", "false"),
    ("lines", "n_dup_lines >= 3 and 2 * n_dup_lines > n_lines", "false"),
    ("capitals", "3 * n_upper > word_chars", "false"),
    ("doubled", "5 * n_doubled > n_words", "false"),
    ("endings", "10 * n_ended < 7 * n_lines", "n_lines > 0 and n_ended = n_lines"),
    ("short_text", "n_words < 50", "n_words >= 100"),
    ("short_lines", "n_words < 12 * n_lines", "n_lines > 0 and n_words >= 20 * n_lines"),
    ("digits", "10 * n_digits > n_words", "n_digits = 0"),
    ("prose", "false", "n_words >= 10 and 10 * (n_symbols + n_marks) <= n_words and 5 * n_repeat_words <= n_words"),
)
TWO_SIDED = np.array(["false" not in rule for rule in RULES])


def _line_counts(text: bytes) -> tuple[int, int, int]:
    """Lines that equal an earlier one, all lines, and those that end like a sentence; only lines with a word count."""
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return len(lines) - len(set(lines)), len(lines), sum(x.rstrip().endswith((b".", b"!", b"?", b'"')) for x in lines)


def text_counts(texts: list[bytes | None]) -> dict[str, np.ndarray]:
    """The counts named in ``COUNTS`` for each text; a null text counts as empty."""
    words = Words(texts)
    per_byte = lambda table: np.add.reduceat(table[words.data], words.text_start[:-1], dtype=np.int64)
    hashes = words.hashes()
    doubled = np.append(False, (hashes[1:] == hashes[:-1]) & (words.text[1:] == words.text[:-1]))[:len(words)]
    first, value = words.windows(hashes, REPEAT)
    value = value ^ (words.text[first].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(value)
    same = value[order][1:] == value[order][:-1]
    again = first[order[np.append(same, False) | np.append(False, same)]] if len(value) else first
    lines = np.array([_line_counts(t or b"") for t in texts], np.int64).reshape(-1, 3)
    gap = ~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
    return {"n_words": words.per_text(), "word_chars": per_byte(_FIRST_BYTE & gap), "n_symbols": per_byte(_SYMBOLS),
            "n_dup_lines": lines[:, 0], "n_repeat_words": words.per_text(covered(again, REPEAT, len(words))),
            "n_upper": per_byte(_UPPER), "n_lines": lines[:, 1], "n_marks": per_byte(_MARKS),
            "n_ended": lines[:, 2], "n_doubled": words.per_text(doubled), "n_digits": per_byte(_DIGITS)}


def fit_votes(votes: np.ndarray, weight: np.ndarray, both: np.ndarray | bool = False, rounds: int = 200) -> np.ndarray:
    """Probability that a document is good for each row of ``votes`` (-1, 0 or 1 per rule).

    ``weight`` counts the documents of each row. Starts from the belief that rules which only
    ever vote one way are mostly right, those for a document more so than those against it, then alternates between how often each vote falls on good and on
    bad documents and the posterior that follows. ``both`` marks rules that can vote both ways: their abstention
    says nothing. Other rules only ever vote one way, so their silence counts as the other answer.
    """
    both = np.broadcast_to(both, votes.shape[1])
    good = np.where((votes[:, ~both] > 0).any(1), 0.99, np.where((votes[:, ~both] < 0).any(1), 0.05, 0.9))
    for _ in range(rounds):
        score = np.zeros(len(votes))
        for mass, sign in ((weight * good, 1), (weight * (1 - good), -1)):
            score += sign * np.log(mass.sum() + 1)
            telling = (votes != 0) | ~both
            for vote in (-1, 0, 1):
                cast = (votes == vote) & telling
                rate = ((cast * mass[:, None]).sum(0) + 0.5) / ((telling * mass[:, None]).sum(0) + 1)
                score += sign * (cast * np.log(rate)).sum(1)
        new = 1 / (1 + np.exp(-np.clip(score, -500, 500)))
        done, good = np.abs(new - good).max(initial=0) < 1e-9, new
        if done:
            break
    return good


def _vote(against: str, for_it: str) -> Column:
    return F.when(F.expr(against), -1).when(F.expr(for_it), 1).otherwise(0)


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts, ``quality`` (the probability that a document is good) and ``kept`` for each row of ``docs``.

    ``base_failed`` marks texts of under ten words, or with over a fifth of their words in runs of five
    that the text repeats; they are not kept. Others are kept from a probability of one half. Null and
    empty texts have counts of zero and fail. Ids are passed on as they are; other columns are not read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = text_counts(as_bytes(part["text"]))
                yield pa.RecordBatch.from_arrays([part["doc_id"], *(pa.array(found[c]) for c in COUNTS)], ["doc_id", *COUNTS])

    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    counted = docs.mapInArrow(count, ", ".join(f"{c} long" for c in ("doc_id", *COUNTS)))
    names = [f"vote_{name}" for name, _, _ in RULES]
    voted = settled(counted.select("*", *(_vote(a, b).alias(n) for n, (_, a, b) in zip(names, RULES))))
    patterns = voted.groupBy(*names).count().collect()  # at most 3 ** len(RULES)
    quality = fit_votes(np.array([p[:-1] for p in patterns]).reshape(-1, len(names)), np.array([p[-1] for p in patterns], float), TWO_SIDED)
    judged = docs.sparkSession.createDataFrame(
        [(*p[:-1], float(q)) for p, q in zip(patterns, quality)], ", ".join(f"{n} int" for n in names) + ", quality double")
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    return (voted.join(F.broadcast(judged), names)
            .select("doc_id", *COUNTS[:5], failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality"))
