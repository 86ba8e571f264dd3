"""Quality filter: fixed length and repetition rules, then a trained classifier.

The classifier is a logistic regression on hashed word unigrams, word bigrams and
character trigrams.  It is trained on a bounded sample of labelled documents
(:data:`TRAINING_ROWS`), calibrated on labelled documents that the fit did not
see, and applied to Arrow batches against a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import batches
from ledgerlens.llm.batches import Text, Words
from ledgerlens.llm.training import calibration, class_odds, labelled_sample, sigmoid

#: Most labelled documents the classifier is fitted and calibrated on, half of each class.
TRAINING_ROWS = 4000
#: Hash buckets of each of the three feature families.
BUCKETS = 1 << 16
#: Documents with a lower probability of being good are rejected.
KEEP_FROM = 0.5
#: Fewest words, and highest percentage of words in repeated three-word windows, of a good document.
LEAST_WORDS, MOST_REPEATED = 50, 50

SYMBOLS = batches.byte_set(b"#*$%&|<>")
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


class Model(NamedTuple):
    """Weights of the hashed features, and the calibration of their weighted mean."""

    weights: np.ndarray
    slope: float
    offset: float


def repeated_words(split: Words) -> np.ndarray:
    """Marks words that lie in a three-word window found at least twice in their text."""
    codes, size = split.codes, max(1, len(split.vocabulary))
    marks = np.zeros(len(codes), bool)
    if len(codes) < 3:
        return marks
    pair = codes[:-1] * size + codes[1:]
    if size**3 >= 1 << 63:
        pair = np.unique(pair, return_inverse=True)[1]
    window = pair[:-1] * size + codes[2:]
    owner = np.repeat(np.arange(len(split.bounds) - 1), np.diff(split.bounds))
    inside = np.flatnonzero(owner[:-2] == owner[2:])
    order = inside[np.argsort(window[inside], kind="stable")]
    same = (window[order[1:]] == window[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    found = np.concatenate([order[1:][same], order[:-1][same]])
    for step in range(3):
        marks[found + step] = True
    return marks


def duplicate_lines(text: Text, split: Words) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line of the text."""
    breaks = text.data == 10
    starts = np.union1d(np.flatnonzero(breaks) + 1, text.offsets[:-1])
    starts = starts[starts < len(text.data)]
    owner = np.searchsorted(text.offsets, starts, "right") - 1
    newlines = np.append(np.flatnonzero(breaks), len(text.data))
    stops = np.minimum(newlines[np.searchsorted(newlines, starts)], text.offsets[owner + 1])
    codes = batches.pieces(text.data, ~breaks, stops - starts).dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    full = np.searchsorted(split.begins, stops) > np.searchsorted(split.begins, starts)
    owner, codes = owner[full], codes[full]
    width = int(codes.max()) + 1 if len(codes) else 1
    n = len(text.offsets) - 1
    return np.bincount(owner, minlength=n) - np.bincount(np.unique(owner * width + codes) // width, minlength=n)


def measures(text: Text, split: Words) -> dict[str, np.ndarray]:
    """The counts that the fixed rules use, per text."""
    return {
        "n_words": np.diff(split.bounds),
        "word_chars": text.totals(~batches.SPACE[text.data] & ((text.data & 0xC0) != 0x80)),
        "n_symbols": text.totals(SYMBOLS[text.data]),
        "n_dup_lines": duplicate_lines(text, split),
        "n_repeat_words": batches.totals(repeated_words(split), split.bounds),
    }


def grams(text: Text, split: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashed features as (bucket of each occurrence, first occurrence of each text), one pair per family."""
    word = batches.hashes(split.vocabulary)[split.codes]
    pairs = batches.mix(word[:-1] + np.uint64(3) * word[1:]) if len(word) else word
    d = text.data.astype(np.uint32)
    triples = (d[:-2] | d[1:-1] << np.uint32(8) | d[2:] << np.uint32(16)) * np.uint32(2654435761) >> np.uint32(16) if len(d) > 2 else d[:0]
    mask = np.uint64(BUCKETS - 1)
    found = []
    for family, (buckets, bounds, size) in enumerate([(word & mask, split.bounds, 1), (pairs & mask, split.bounds, 2), (triples, text.offsets, 3)]):
        # The last size - 1 starts of a text reach into the next one; its range ends before them.
        stops = np.maximum(bounds[:-1], bounds[1:] - (size - 1))
        found.append((buckets.astype(np.int32) + np.int32(family * BUCKETS), bounds[:-1], stops))
    return found


def weighted_means(families: list, weights: np.ndarray) -> np.ndarray:
    """Per text, the mean weight of its features in each family, summed over families."""
    total = 0.0
    for buckets, starts, stops in families:
        running = np.zeros(len(buckets) + 1)
        np.cumsum(weights[buckets], out=running[1:])
        last = len(buckets)
        total = total + (running[np.minimum(stops, last)] - running[np.minimum(starts, last)]) / np.maximum(stops - starts, 1)
    return total


def sparse_rows(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Feature frequencies of each labelled text, as packed buckets and values."""
    for batch in batches.slices(batch_iter):
        text = batches.utf8(batch.column("text"))
        families = grams(text, batches.words(text))
        buckets, values = [], []
        for i in range(batch.num_rows):
            own = [np.unique(b[s[i]:e[i]], return_counts=True) for b, s, e in families]
            buckets.append(np.concatenate([k for k, _ in own]).astype(np.int32).tobytes())
            values.append(np.concatenate([n / max(1, n.sum()) for _, n in own]).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("target"), pa.array(buckets, pa.binary()), pa.array(values, pa.binary())], ["doc_id", "target", "buckets", "vals"])


def fit(rows: list[tuple[np.ndarray, np.ndarray]], target: np.ndarray, steps: int = 150, rate: float = 1.0, decay: float = 1e-6) -> np.ndarray:
    """Logistic regression weights by adaptive gradient steps over sparse rows; the last weight is the intercept."""
    owner = np.repeat(np.arange(len(rows)), [len(b) for b, _ in rows])
    buckets, values = np.concatenate([b for b, _ in rows]), np.concatenate([v for _, v in rows])
    used, place = np.unique(buckets, return_inverse=True)
    weights, first, second = np.zeros(len(used)), np.zeros(len(used)), np.zeros(len(used))
    for step in range(1, steps + 1):
        error = sigmoid(np.bincount(owner, weights[place] * values, len(rows))) - target
        slope = np.bincount(place, error[owner] * values, len(used)) / len(rows) + decay * weights
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-7)
    full = np.zeros(3 * BUCKETS, np.float32)
    full[used] = weights
    return full


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model | None:
    """Fits the classifier on labelled documents; ``None`` if either class is missing.

    Three quarters of the sample fit the weights, the rest calibrates the probabilities.
    """
    sample = labelled_sample(labels, "quality", rows)
    found = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
             .mapInArrow(sparse_rows, "doc_id bigint, target int, buckets binary, vals binary").collect())
    found = sorted({r["doc_id"]: r for r in found}.values(), key=lambda r: r["doc_id"])
    target = np.array([r["target"] for r in found])
    if len(set(target)) < 2:
        return None
    features = [(np.frombuffer(r["buckets"], np.int32), np.frombuffer(r["vals"], np.float32)) for r in found]
    held = batches.mix(np.array([r["doc_id"] for r in found]).astype(np.uint64)) % np.uint64(4) == 0
    if len(set(target[held])) < 2 or len(set(target[~held])) < 2:
        held[:] = False
    weights = fit([f for f, h in zip(features, held) if not h], target[~held])
    check = held if held.any() else ~held
    scores = np.array([weights[b] @ v for (b, v), c in zip(features, check) if c])
    return Model(weights, *calibration(scores, target[check], class_odds(labels, "quality")))


def assess(docs: DataFrame, model: Model | None, threshold: float = KEEP_FROM) -> DataFrame:
    """``docs`` with the rule counts, ``base_failed``, ``quality`` (probability) and ``kept``.

    Null and empty texts have no words and fail the fixed rules.  Without a model
    (no labels, or labels of one class) the fixed rules alone decide.  Columns of
    ``docs`` with the names of the results are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 3 x BUCKETS weights, whatever the corpus

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        model = shared.value
        text = batches.utf8(batch.column("text"))
        split = batches.words(text)
        counts = measures(text, split)
        failed = (counts["n_words"] < LEAST_WORDS) | (100 * counts["n_repeat_words"] > MOST_REPEATED * counts["n_words"])
        quality = np.ones(batch.num_rows) if model is None else sigmoid(model.slope * weighted_means(grams(text, split), model.weights) + model.offset)
        return [*(pa.array(counts[m], pa.int64()) for m in MEASURES), pa.array(failed), pa.array(quality), pa.array(~failed & (quality >= threshold))]

    return batches.add_columns(docs, {**{m: "bigint" for m in MEASURES}, "base_failed": "boolean", "quality": "double", "kept": "boolean"}, compute)
