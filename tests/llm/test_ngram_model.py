import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerlens.llm import ngram_model
from text_rows import SCHEMA, docs, nothing, prose

START, END = "<start>", "<end>"


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), END]


class PlainModel:
    """The same model with dictionaries, straight from the formulas."""

    def __init__(self, texts, order):
        self.order, lists = order, [tokens(t) for t in texts]
        self.words = Counter(w for x in lists for w in x)
        grams = Counter(tuple([START] * (order - 1) + x)[i:i + order] for x in lists for i in range(len(x)))
        self.levels = []
        for n in range(order, 0, -1):
            contexts = defaultdict(list)
            for gram, count in grams.items():
                contexts[gram[:-1]].append(count)
            sizes = Counter(grams.values())
            self.levels.insert(0, (grams, contexts, ngram_model.discounts([sizes[k] for k in (1, 2, 3, 4)])))
            grams = Counter(g[1:] for g in grams)

    def probability(self, gram):
        found = 1 / (len(self.words) + 1)
        for n, (grams, contexts, lost) in enumerate(self.levels, 1):
            part = gram[-n:]
            if counts := contexts.get(part[:-1]):
                left = sum(lost[min(c, 3)] for c in counts)
                c = grams[part]
                found = (c - lost[min(c, 3)] + left * found) / sum(counts)
        return found

    def score(self, text):
        x = [START] * (self.order - 1) + tokens(text)
        return sum(math.log10(self.probability(tuple(x[i:i + self.order]))) for i in range(len(x) - self.order + 1))


@pytest.mark.parametrize("frequent", [250_000, 3])
@pytest.mark.parametrize("order", [1, 3])
def test_scores_equal_the_plain_model(docs, order, frequent, monkeypatch):
    """Also with many parts, and with most contexts spread over them."""
    monkeypatch.setattr(ngram_model, "FREQUENT", frequent)
    monkeypatch.setattr(ngram_model, "PART_BYTES", 10_000)
    training = docs.where("doc_id % 3 > 0")
    model, plain = ngram_model.train(training, order), PlainModel([r.text for r in training.collect()], order)
    assert (model.tokens, model.types) == (sum(plain.words.values()), len(plain.words))
    for row in ngram_model.score(docs, model).collect():
        x = tokens(row.text)
        assert (row.n_tokens, row.n_known) == (len(x), sum(w in plain.words for w in x))
        assert row.base_score == pytest.approx(sum(math.log10((plain.words[w] + 1) / (model.tokens + model.types + 1)) for w in x))
        assert row.score == pytest.approx(plain.score(row.text))


def test_probabilities_after_a_context_add_up_to_one(docs):
    model = ngram_model.train(docs, 2)
    every = np.arange(model.types + 1)
    for before in (0, 5, model.types, model.types + 1):
        assert ngram_model.probabilities(model, np.vstack([np.full(len(every), before), every])).sum() == pytest.approx(1)


def test_held_out_text_of_a_kind_is_likelier_than_other_text(spark):
    """Made-up sentences of a fixed pattern: the model learns which word follows which."""
    line = lambda k: " ".join(f"the {a} sees a {b}." for a, b in zip("cat dog cow".split() * 3, ("ball", "tree", f"x{k}") * 3))
    model = ngram_model.train(spark.createDataFrame([(k, line(k), "web") for k in range(50)], SCHEMA))
    same, other = ngram_model.score(spark.createDataFrame([(1, line(99), "web"), (2, " ".join(reversed(line(99).split())), "web")], SCHEMA), model).orderBy("doc_id").collect()
    assert same.score > same.base_score and same.score > other.score + 10


def test_nothing_to_learn_from(docs, nothing):
    model = ngram_model.train(nothing)
    assert {r.score for r in ngram_model.score(docs, model).collect()} == {0.0}
    assert ngram_model.score(nothing, model).collect() == []
