"""Encode texts with a tokenizer file, each distinct word once."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from marquee.llm.arrow import split_words, spread

WORD_FILE = "word_bpe_49k.json"
MOST_WORDS = 600_000
BREAK = "\x01"


def tokenizer_path(folder: str | None = None) -> str:
    """The word tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_FILE)


class WordEncoder:
    """Encodes texts for tokenizers whose pieces never depend on what stands beyond white space.

    The ids of a text are then those of its words in a row, so words are
    encoded once and remembered.  Sentence marks after a letter or digit are
    set apart first, as the tokenizer does by itself, so that fewer words
    differ.  At ``MOST_WORDS`` the memory starts afresh.
    The tokenizer looks for its added tokens before it lowers letters, so texts
    that hold the string of one, in any case, are given to it whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = "|".join(map(re.escape, added)) or r"[^\s\S]"
        (self.stop,) = self._ids(BREAK)
        self._forget()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _forget(self) -> None:
        self.at: dict[str, int] = {}
        self.ids, self.starts, self.lengths = np.zeros(0, np.uint16), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, words: list[str]) -> None:
        """Encode many words at once; a control character between them marks each word's end."""
        odd = [word for word in words if BREAK in word]
        words = [word for word in words if BREAK not in word]
        new = [np.asarray(self._ids(word), np.uint16) for word in odd]
        lengths = [[len(ids)] for ids in new]
        for i in range(0, len(words), 2000):
            ids = np.asarray(self._ids(f" {BREAK} ".join(words[i : i + 2000]) + f" {BREAK}"), np.uint16)
            ends = np.flatnonzero(ids == self.stop)
            new.append(np.delete(ids, ends))
            lengths.append(np.diff(ends, prepend=-1) - 1)
        self.at.update(zip(odd + words, range(len(self.at), len(self.at) + len(odd) + len(words))))
        self.ids = np.concatenate([self.ids, *new])
        self.lengths = np.concatenate([self.lengths, *lengths]).astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, each text closed by ``end_id``, and where each text begins and ends."""
        whole = pc.fill_null(pc.match_substring_regex(texts, self.added, ignore_case=True), False)
        direct = self.tokenizer.encode_batch_fast(texts.filter(whole).to_pylist(), add_special_tokens=False)
        if direct:
            texts = pc.if_else(whole, "", texts)
        words, bounds = split_words(pc.replace_substring_regex(texts, r"([a-zA-Z0-9])([.,!|%&$#*])", r"\1 \2"))
        coded = pc.ascii_lower(words).dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.at) + len(distinct) > MOST_WORDS:
            self._forget()
        self._learn([word for word in distinct if word not in self.at])
        known = np.fromiter(map(self.at.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        lengths = self.lengths[known]
        flat = self.ids[spread(self.starts[known], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])[bounds]
        if direct:
            sizes = np.zeros(len(texts), np.int64)
            sizes[whole.to_numpy(zero_copy_only=False)] = [len(own.ids) for own in direct]
            flat = np.insert(flat, np.repeat(ends[:-1], sizes), np.concatenate([np.asarray(own.ids, np.uint16) for own in direct]))
            ends = ends + np.append(0, np.cumsum(sizes))
        return np.insert(flat, ends[1:], end_id), ends + np.arange(len(ends))


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    return WordEncoder(path)
