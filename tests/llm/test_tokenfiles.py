"""Token files: exact round trips and equality with the tokenizers library."""

import os
import random
import zlib

import numpy as np
import pytest

from starmart.llm import tokenfiles
from starmart.llm.words import Words
from starmart.llm.wordtokens import WordTokens

TEXTS = ["Hello, World. hello,world it's 'tis 12345 don't!", "É́ ñandú ΑΣ ΑΣ. 日本語 text\x1cmore\x85x y", "a" * 3000,
         "<|endoftext|> <|startoftext|>x", "", None, " \n\t ", "ÀÉÎß× ÿœ ª5 's foo' it's %%%a a%%%,, Straße!! _x_ x_ ÑANDÚ... <|endoftext|>", "THE the The. the, ... ,., x.", "́ é \U0001f600"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(path):
    from tokenizers import Tokenizer

    made = Tokenizer.from_file(path)
    made.encode_special_tokens = True
    return lambda text: made.encode(text or "", add_special_tokens=False).ids


def test_words_give_the_ids_of_whole_texts(path, library, monkeypatch):
    monkeypatch.setattr("starmart.llm.wordtokens.MOST_WORDS", 20)
    encoder = WordTokens(path)
    for batch in (TEXTS, TEXTS[::-1], TEXTS[2:5]):
        ids, size = encoder.encode([None if t is None else t.encode() for t in batch])
        assert [x.tolist() for x in np.split(ids, np.cumsum(size)[:-1])] == [library(t) for t in batch]


def test_words_of_opposite_letters_differ(path, library):
    # A sequence of two letters and its inverse, whose differences cancel out in every sum of powers.
    word = "".join("ab"[bin(k).count("1") % 2] for k in range(1024))
    inverse = word.translate(str.maketrans("ab", "ba"))
    first, second = Words([word.encode(), inverse.encode()]).hashes().tolist()
    assert first != second
    ids, size = WordTokens(path).encode([word.encode(), inverse.encode()])
    assert [x.tolist() for x in np.split(ids, np.cumsum(size)[:-1])] == [library(word), library(inverse)]


@pytest.mark.parametrize("count", [0, 1, 3, 4, 1001])
def test_rank_coding_round_trip(count):
    r = np.random.default_rng(count)
    ranks = (r.integers(0, 1 << 32, count) >> r.integers(0, 32, count)).astype(np.uint32)
    control, data = tokenfiles.encode_ranks(ranks)
    assert len(control) == -(-count // 4)
    assert (tokenfiles.decode_ranks(control, data, count) == ranks).all()


def test_files_hold_all_documents_in_order(spark, path, library, scratch):
    r = random.Random(1)
    rows = [(i, r.choice(TEXTS), "x", 1) for i in r.sample(range(-50, 400), 200)] + [(None, "a b", None, None)]
    rows += [rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, part int").repartition(5)
    tokenfiles.write_token_files(docs, f"{scratch}/out", path, 2)
    got = [tuple(x) for x in tokenfiles.read_token_files(spark, f"{scratch}/out").orderBy("start").collect()]
    start, expected = 0, []
    for i, text, *_ in sorted(rows, key=lambda x: (x[0] is not None, x[0])):
        ids = [*library(text), 2]
        expected.append((i, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert [(*x[:3], bytes(x[4])) for x in got] == expected
    assert [x[3] for x in got] == [zlib.crc32(x[3]) for x in expected]
    assert {x.ids for x in tokenfiles.read_token_files(spark, f"{scratch}/out", with_ids=False).collect()} == {None}


def test_empty_table(spark, path, scratch):
    tokenfiles.write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/none", path, 2)
    assert tokenfiles.read_token_files(spark, f"{scratch}/none").count() == 0
