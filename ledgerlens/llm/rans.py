"""Range asymmetric numeral system (rANS) over interleaved lanes, with a static frequency table.

Token i of a block belongs to lane ``i % lanes``; all lanes advance together, so
coding is a sequence of vector operations.  States are 64-bit and move 32 bits at a
time to one shared word stream.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Frequencies add up to ``1 << SCALE``.
SCALE = 20
#: Lanes of a large block; small blocks have one lane for each 128 tokens.
LANES = 2048
#: Steps between checkpoints; decoding can start at any of them.
CHECK_STEPS = 64

LOWEST, WORD = np.uint64(1 << 31), np.uint64(32)


class Table(NamedTuple):
    """Frequency and first slot of each symbol, and the symbol of each slot."""

    frequency: np.ndarray
    first: np.ndarray
    symbol: np.ndarray


class Block(NamedTuple):
    """Coded tokens: number of tokens and lanes, word stream, and the states and stream positions at checkpoints."""

    n: int
    lanes: int
    words: np.ndarray
    states: np.ndarray
    positions: np.ndarray


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to sum to ``1 << SCALE``, at least 1 for every symbol that occurs."""
    total = int(counts.sum())
    if not total:
        return np.zeros(len(counts), np.int64)
    scaled = np.where(counts > 0, np.maximum(1, (counts.astype(float) / total * (1 << SCALE)).astype(np.int64)), 0)
    # Rounding down leaves slots, which the largest takes; too many rare symbols take some from the frequent ones.
    missing = (1 << SCALE) - int(scaled.sum())
    if missing >= 0:
        scaled[scaled.argmax()] += missing
        return scaled
    order = np.argsort(-scaled, kind="stable")
    spare = scaled[order] - np.minimum(scaled[order], 1)
    taken = np.minimum(spare, np.ceil(-missing * spare / spare.sum()).astype(np.int64))
    scaled[order] -= np.minimum(taken, np.maximum(0, -missing - (np.cumsum(taken) - taken)))
    return scaled


def table(frequency: np.ndarray) -> Table:
    first = np.cumsum(frequency) - frequency
    return Table(frequency.astype(np.uint64), first.astype(np.uint64), np.repeat(np.arange(len(frequency), dtype=np.uint32), frequency))


def encode(tokens: np.ndarray, coding: Table) -> Block:
    """Codes a block from its last step to its first, as the decoder reads it forwards."""
    n = len(tokens)
    lanes = max(1, min(LANES, n // 128))
    steps = -(-n // lanes)
    x = np.full(lanes, LOWEST)
    frequency, first = coding.frequency[tokens], coding.first[tokens]
    limit = frequency << np.uint64(63 - SCALE)
    written, states, marks = [], [], []
    total = 0
    for step in range(steps - 1, -1, -1):
        part = slice(step * lanes, min(n, (step + 1) * lanes))
        f, own = frequency[part], x[:part.stop - part.start]
        full = own >= limit[part]
        words = own[full].astype(np.uint32)
        own[full] >>= WORD
        whole = own // f
        own[:] = (whole << np.uint64(SCALE)) + (own - whole * f) + first[part]
        written.append(words)
        total += len(words)
        if step % CHECK_STEPS == 0:
            states.append(x.copy())
            marks.append(total)
    words = np.concatenate(written[::-1]) if written else np.zeros(0, np.uint32)
    return Block(n, lanes, words, np.array(states[::-1], np.uint64).reshape(-1, lanes), total - np.array(marks[::-1], np.int64))


def decode(block: Block, coding: Table, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Tokens from checkpoint ``start`` up to checkpoint ``stop`` (default: all)."""
    stride = CHECK_STEPS * block.lanes
    last = block.n if stop is None else min(block.n, stop * stride)
    found = np.empty(max(0, last - start * stride), np.uint32)
    if not len(found):
        return found
    x, at = block.states[start].copy(), int(block.positions[start])
    mask = np.uint64((1 << SCALE) - 1)
    for begin in range(0, len(found), block.lanes):
        part = found[begin:begin + block.lanes]
        own = x[:len(part)]
        slot = own & mask
        part[:] = coding.symbol[slot]
        own[:] = coding.frequency[part] * (own >> np.uint64(SCALE)) + slot - coding.first[part]
        low = np.flatnonzero(own < LOWEST)
        own[low] = own[low] << WORD | block.words[at:at + len(low)]
        at += len(low)
    return found
