"""Toxic passages by maximum-scoring segments, and a calibrated score per document.

Every word gets the log odds of toxic against clean documents under a Dirichlet
prior that follows the word's frequency in the whole corpus, shrunk by its standard
error.  A linear scan finds all maximal-scoring runs of words.  The scores of such
runs in clean text follow an extreme-value law; a document's evidence is the sum of
its passages' significance under that law, calibrated to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import batches
from ledgerlens.llm.batches import Text, Words
from ledgerlens.llm.counting import bucket_totals
from ledgerlens.llm.training import calibration, class_odds, labelled_sample, sigmoid

#: Most labelled documents the model is fitted and calibrated on, half of each class.
TRAINING_ROWS = 20_000
#: Most words the model weighs, and how often one must occur in toxic training documents.
VOCABULARY, LEAST_COUNT = 100_000, 3
#: Fewest toxic documents that a separate calibration sample needs.
LEAST_HELD = 50
#: Weight of the prior, in words, its least share for one word, and standard errors by which log odds shrink.
PRIOR_WORDS, LEAST_PRIOR, SHRINK = 20_000.0, 0.5, 2.0
#: Words with lower shrunken log odds count as neutral: those follow topic or language, not toxicity.
LEAST_ODDS = 1.5
#: Score that each word costs, so that a passage ends when toxic words cease.
DRIFT = 0.05
#: Passages expected more often than this in clean text of the same length are not reported.
MOST_EXPECTED = 0.05

#: Every ASCII character that is neither a letter nor a digit separates words.
SEPARATORS = batches.byte_set(bytes(c for c in range(128) if not chr(c).isalnum()))


class Model(NamedTuple):
    """Hashes of the weighted words, sorted, and their weights; decay and scale of the extreme-value law; calibration of the evidence."""

    known: np.ndarray
    weights: np.ndarray
    decay: float
    scale: float
    slope: float
    offset: float


def split(text: Text) -> Words:
    return batches.words(text, SEPARATORS, lower=True)


def class_counts(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word (by hash) occurs in toxic and in clean rows of each slice."""
    for batch in batches.slices(batch_iter):
        found = split(batches.utf8(batch.column("text")))
        target = np.repeat(batch.column("target").to_numpy(zero_copy_only=False), np.diff(found.bounds))
        sides = [np.bincount(found.codes[target == k], minlength=len(found.vocabulary)) for k in (1, 0)]
        yield pa.RecordBatch.from_arrays([pa.array(batches.hashes(found.vocabulary).view(np.int64)), *(pa.array(x, pa.int64()) for x in sides)], ["word", "toxic", "clean"])


def places(found: Words, known: np.ndarray) -> np.ndarray:
    """For each word of the texts, its place among the sorted known hashes, or their number."""
    if not len(found.codes) or not len(known):
        return np.full(len(found.codes), len(known))
    hashed = batches.hashes(found.vocabulary).view(np.int64)
    place = np.minimum(np.searchsorted(known, hashed), len(known) - 1)
    return np.where(known[place] == hashed, place, len(known))[found.codes]


def log_odds(toxic: np.ndarray, clean: np.ndarray, corpus: np.ndarray, words: tuple[int, int, int]) -> np.ndarray:
    """Shrunken log odds of each word, less the drift; ``words`` are all words of the three sides."""
    prior = np.maximum(PRIOR_WORDS * corpus / max(1, words[2]), LEAST_PRIOR)
    sides = [np.log((counts + prior) / np.maximum(total + PRIOR_WORDS - counts - prior, 1)) for counts, total in ((toxic, words[0]), (clean, words[1]))]
    gap = sides[0] - sides[1]
    error = np.sqrt(1 / (toxic + prior) + 1 / (clean + prior))
    lower = gap - SHRINK * error
    return np.where(lower >= LEAST_ODDS, lower, 0.0) - DRIFT


def word_scores(found: Words, known: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Each word's weight; words the model does not know only cost the drift."""
    return np.append(weights, -DRIFT)[places(found, known)]


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments of a sequence as (start, stop, score), in one linear scan.

    A stack holds disjoint candidates with the running totals before and after them.
    Each positive score opens a candidate, which swallows earlier ones as long as
    joining them scores more than either part alone.
    """
    running = np.concatenate([[0.0], np.cumsum(scores)])
    stack: list[tuple[int, int, float, float]] = []
    for k in np.flatnonzero(scores > 0).tolist():
        start, before, after = k, running[k], running[k + 1]
        parked = len(stack)
        while parked:
            while parked and stack[parked - 1][2] >= before:
                parked -= 1
            if not parked or stack[parked - 1][3] >= after:
                break
            start, _, before, _ = stack[parked - 1]
            parked -= 1
            del stack[parked:]
        stack.append((start, k + 1, before, after))
    return [(start, stop, float(after - before)) for start, stop, before, after in stack]


def decay_rate(scores: np.ndarray, frequency: np.ndarray) -> float:
    """The positive root of E[exp(rate * score)] = 1 for a word drawn from clean text."""
    low, high = 0.0, 1.0
    mean = lambda rate: float(frequency @ np.exp(np.minimum(rate * scores, 600)))
    while mean(high) < 1 and high < 1e3:
        low, high = high, 2 * high
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if mean(middle) < 1 else (low, middle)
    return high


def best_scores(known: np.ndarray, weights: np.ndarray):
    """Map function: each labelled text's length and passage scores, for calibration."""
    def run(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches.slices(batch_iter):
            found = split(batches.utf8(batch.column("text")))
            scores = word_scores(found, known, weights)
            parts = [[s for _, _, s in segments(scores[a:b])] for a, b in zip(found.bounds[:-1], found.bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("target"), batch.column("held"), pa.array(np.diff(found.bounds), pa.int64()), pa.array(parts, pa.list_(pa.float64()))], ["doc_id", "target", "held", "n_words", "scores"])
    return run


def significance(scores: np.ndarray, n_words: int, decay: float, scale: float) -> np.ndarray:
    """Minus the log of how many passages of such a score clean text of this length would have."""
    return decay * scores - np.log(max(scale * n_words, 1e-300))


def evidence(scores: np.ndarray, n_words: int, decay: float, scale: float) -> float:
    """Summed significance of the significant passages, or that of the best one (at most 0) if none is."""
    if not len(scores):
        return -10.0
    found = np.clip(significance(scores, n_words, decay, scale), -10, 50)
    return float(np.minimum(found[found > 0].sum(), 200)) if (found > 0).any() else float(found.max())


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model | None:
    """Fits the model on ``labels``; ``None`` if either class is missing.

    Word frequencies for the prior come from all documents.  Three quarters of the
    labelled sample give the word counts; the rest fits the extreme-value law and the
    calibration, or the whole sample does where fewer than :data:`LEAST_HELD` toxic
    documents would be left for it.
    """
    sample = labelled_sample(labels, "toxic", rows).withColumn("held", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0)
    marked = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    counts = (marked.where(~F.col("held")).select("text", "target").mapInArrow(class_counts, "word bigint, toxic bigint, clean bigint")
              .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    words = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not words[0] or not words[1]:
        return None
    table = counts.where(F.col("toxic") >= LEAST_COUNT).orderBy(F.desc("toxic"), "word").limit(VOCABULARY).toPandas().sort_values("word")
    known = table["word"].to_numpy(np.int64)
    corpus = bucket_totals(docs.select("text"), len(known) + 1, by_slice(lambda part: places(split(batches.utf8(part.column("text"))), known)))
    clean = table["clean"].to_numpy()
    weights = log_odds(table["toxic"].to_numpy(), clean, corpus[:-1], (words[0], words[1], int(corpus.sum())))
    # Frequencies in clean text; a word that clean documents lack still gets half a count.
    frequency = np.append(clean + 0.5, max(1, words[1] - clean.sum()))
    decay = decay_rate(np.append(weights, -DRIFT), frequency / frequency.sum())
    found = marked.select("doc_id", "target", "held", "text").mapInArrow(best_scores(known, weights), "doc_id bigint, target int, held boolean, n_words bigint, scores array<double>").collect()
    fresh = [r for r in found if r["held"]]
    found = fresh if sum(r["target"] for r in fresh) >= LEAST_HELD else found
    plain = [r for r in found if r["target"] == 0 and r["n_words"]]
    spread = sum(r["n_words"] * np.exp(-decay * max(r["scores"], default=0.0)) for r in plain)
    scale = len(plain) / spread if spread else 1.0
    target = np.array([r["target"] for r in found])
    proof = np.array([evidence(np.array(r["scores"]), r["n_words"], decay, scale) for r in found])
    return Model(known, weights, decay, scale, *calibration(proof, target, class_odds(labels, "toxic")))


def by_slice(find):
    """Applies a bucket finder to bounded slices of a batch."""
    return lambda batch: np.concatenate([np.zeros(0, np.int64), *(find(part) for part in batches.slices(iter([batch])))])


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """``docs`` with ``toxicity`` (probability) and ``toxic_passages`` (text, first word, words, significance).

    Null and empty texts have no passage and get the lowest score; without a model
    (no labels, or labels of one class) every score is 0.  Columns of ``docs`` with
    the names of the results are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most VOCABULARY words, whatever the corpus
    passage = pa.list_(pa.struct([("passage", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("significance", pa.float64())]))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        model = shared.value
        proof, passages = np.zeros(batch.num_rows), [[] for _ in range(batch.num_rows)]
        if model is None:
            return [pa.array(proof), pa.array(passages, passage)]
        text = batches.utf8(batch.column("text"))
        found = split(text)
        scores = word_scores(found, model.known, model.weights)
        for i, (a, b) in enumerate(zip(found.bounds[:-1], found.bounds[1:])):
            parts = segments(scores[a:b])
            values = np.array([s for _, _, s in parts])
            proof[i] = evidence(values, b - a, model.decay, model.scale)
            sure = significance(values, b - a, model.decay, model.scale) if parts else values
            passages[i] = [{"passage": text.data[found.begins[a + u]:found.ends[a + v - 1]].tobytes().decode("utf-8", "replace"), "first_word": u, "n_words": v - u, "significance": float(z)}
                           for (u, v, _), z in zip(parts, sure) if z > -np.log(MOST_EXPECTED)]
        return [pa.array(sigmoid(model.slope * proof + model.offset)), pa.array(passages, passage)]

    return batches.add_columns(docs, {"toxicity": "double", "toxic_passages": "array<struct<passage: string, first_word: bigint, n_words: bigint, significance: double>>"}, compute)


def held_out(doc_id: Column) -> Column:
    """Marks the fifth of the documents whose labels are kept for evaluation (null ids are not)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))
