"""Token ids of whole texts from a public tokenizer file, encoding each distinct word once per worker."""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa

from ledgerlens.llm import batches
from ledgerlens.llm.batches import Text

#: Words whose ids a worker keeps; beyond this number it starts anew.
MOST_WORDS = 1_000_000
#: A lone control character that separates words; white space around it keeps it a token of its own.
MARK = "\x1e"
#: Words encoded in one call.
AT_ONCE = 256


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space and never joins what stands on its two sides.

    For such a tokenizer the ids of a text are those of its white-space separated
    words, one after another, so each distinct word needs encoding only once.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        mark = self.tokenizer.encode(f"a {MARK} a", add_special_tokens=False).ids
        alone = self.tokenizer.encode("a", add_special_tokens=False).ids
        if len(mark) != 3 or [mark[0]] != alone or [mark[2]] != alone:
            raise ValueError(f"{path}: words cannot be encoded one by one with this tokenizer")
        self.mark = mark[1]
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids = np.zeros(1 << 20, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def learn(self, words: list[bytes]) -> None:
        """Adds the ids of new words."""
        parts, lengths = [], []
        plain = [w.decode() for w in words]
        for start in range(0, len(plain), AT_ONCE):
            group = plain[start:start + AT_ONCE]
            joined = f" {MARK} ".join(group) + f" {MARK}"
            ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)  # spares the offsets
            stops = np.flatnonzero(ids == self.mark)
            if len(stops) != len(group):  # a word holds the mark itself
                own = [self.tokenizer.encode(w, add_special_tokens=False).ids for w in group]
                parts.append(np.array([i for x in own for i in x], np.uint32))
                lengths.append(np.array([len(x) for x in own], np.int64))
            else:
                parts.append(ids[ids != self.mark])
                lengths.append(np.diff(stops, prepend=-1) - 1)
        fresh = np.concatenate(parts)
        used = int(self.ends[-1])
        if used + len(fresh) > len(self.ids):
            self.ids = np.concatenate([self.ids[:used], np.zeros(max(used, 2 * len(fresh)), np.uint32)])
        self.ids[used:used + len(fresh)] = fresh
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.ends = np.concatenate([self.ends, used + np.cumsum(np.concatenate(lengths))])

    def encode(self, text: Text) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and where each text's ids start (with the total at the end)."""
        found = batches.words(text)
        vocabulary = found.vocabulary.to_pylist()
        if len(self.known) + len(vocabulary) > MOST_WORDS:
            self.forget()
        if new := [w for w in vocabulary if w not in self.known]:
            self.learn(new)
        place = np.fromiter(map(self.known.__getitem__, vocabulary), np.int64, len(vocabulary))[found.codes]
        starts, lengths = self.ends[place], self.ends[place + 1] - self.ends[place]
        bounds = np.zeros(len(place) + 1, np.int64)
        np.cumsum(lengths, out=bounds[1:])
        return self.ids[batches.ragged(starts, lengths)], bounds[found.bounds]


@functools.lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    return WordEncoder(path)


def encode_column(column: pa.Array, path: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts of a column, each followed by ``end_id``, and where each text's ids start."""
    ids, starts = word_encoder(path).encode(batches.utf8(column))
    return np.insert(ids, starts[1:], end_id), starts + np.arange(len(starts))
