"""Token ids of whole texts from a tokenizer that drops white space.

Such a tokenizer treats each word on its own, and most words of a corpus are repeats. So texts are split
at white space, each distinct word is encoded once by the tokenizers library, and the ids of the texts
are looked up: the same ids as from encoding the whole text, at a fraction of the time.
"""

from __future__ import annotations

import gc
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np

from starmart.llm.words import Words

MOST_WORDS = 3_000_000  # distinct words remembered at a time, by their hashes
MOST_STEMS = 200_000

_LETTERS = [chr(c) for c in range(256) if chr(c).isalpha() and chr(c) not in "ªµº"]
#: Letters and the marks after them, or any other word; words lie on lines of their own.
_PLAIN = re.compile(f"(?:([{''.join(_LETTERS)}]+)([!-/:-@\\[-`{{-~]*)|(.+))\n")


class WordTokens:
    """Encodes texts with the tokenizer file at ``path``; strings of special tokens are ordinary text."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        split = self._tokenizer.pre_tokenizer
        self._spelling = str.maketrans({c: split.pre_tokenize_str(c.lower())[0][0] for c in _LETTERS})
        self._forget()

    def _forget(self) -> None:
        self._hash, self._number = np.empty(0, np.uint64), np.empty(0, np.int64)  # in order of hashes
        self._stems: dict[str, list[int]] = {}
        self._marks: dict[str, list[int]] = {"": []}
        self._ids = np.empty(0, np.uint32)
        self._first = np.zeros(1, np.int64)

    def _encode_words(self, words: list[bytes]) -> list[list[int]]:
        """Ids of each word.

        Most words are Western letters and perhaps marks after them. Those need no normalising, and letters
        and marks are encoded apart, so the model alone can take the letters, once for all their marks.
        """
        if len(self._stems) > MOST_STEMS:
            self._stems.clear()
        parts = _PLAIN.findall(b"\n".join([*words, b""]).decode())
        stems = "\n".join([stem for stem, _, _ in parts]).translate(self._spelling).split("\n")
        known, marked = self._stems, self._marks
        for stem in {s for s in stems if s not in known}:
            known[stem] = [t.id for t in self._model.tokenize(stem)] if stem else []
        for marks in {m for _, m, _ in parts if m not in marked}:
            marked[marks] = self._tokenizer.encode(marks, add_special_tokens=False).ids
        found = [known[stem] + marked[marks] if marks else known[stem] for stem, (_, marks, _) in zip(stems, parts)]
        rest = [k for k, (_, _, other) in enumerate(parts) if other]
        for k, e in zip(rest, self._tokenizer.encode_batch_fast([parts[k][2] for k in rest], add_special_tokens=False)):
            found[k] = e.ids
        return found

    def encode(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts on end, and the number of ids of each; a null text has none."""
        if len(self._hash) > MOST_WORDS:
            self._forget()
        words = Words(texts)
        value, one, back = np.unique(words.hashes(), return_index=True, return_inverse=True)
        at = np.searchsorted(self._hash, value)
        fresh = np.append(self._hash, 0)[at] != value
        fresh |= at == len(self._hash)
        if fresh.any():
            one = one[fresh]
            found = self._encode_words([words.raw[a:b] for a, b in zip(words.start[one].tolist(), words.end[one].tolist())])
            self._hash = np.insert(self._hash, at[fresh], value[fresh])
            self._number = np.insert(self._number, at[fresh], len(self._first) - 1 + np.arange(len(one)))
            ends = self._first[-1] + np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
            self._first = np.concatenate([self._first, ends])
            self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(found), np.uint32)])
        number = self._number[np.searchsorted(self._hash, value)][back]
        each = np.diff(self._first)[number]
        done = np.concatenate([[0], np.cumsum(each)])
        place = np.repeat(self._first[number] - done[:-1], each)
        place += np.arange(len(place))
        return self._ids[place], np.diff(done[np.searchsorted(words.start, words.text_start)])


@lru_cache(1)
def word_tokens(path: str) -> WordTokens:
    """The encoder of a worker process; what it has learnt serves the next task too.

    Its many small lists hold no cycles, and looking for some would take a fifth of the time.
    """
    gc.disable()
    return WordTokens(path)
