import itertools
import random

import numpy as np
import pytest

from ledgerlens.llm import quality, toxicity
from text_rows import docs, nothing, prose


@pytest.fixture(scope="module")
def labelled(spark):
    """3000 made-up documents: a sixth has a run of invented insults, another third is chopped into symbols."""
    pick, rows = random.Random(5), []
    for k in range(3000):
        words = prose(k, 80).split()
        if k % 6 == 0:
            words[20:26] = pick.choices(["zorgwit", "blarfug", "snokhead", "grumptoad"], k=6)
        if k % 3 == 1:
            words = [w + "%%$" for w in words]
        rows.append((k, " ".join(words), int(k % 3 != 1), int(k % 6 == 0)))
    return spark.createDataFrame(rows, "doc_id bigint, text string, quality int, toxic int")


def test_toxicity_on_held_out_rows(labelled, docs, nothing):
    held = toxicity.held_out(labelled.doc_id)
    model = toxicity.train(labelled.select("doc_id", "text"), labelled.where(~held).select("doc_id", "toxic"))
    rows = toxicity.score(labelled.where(held), model).collect()
    assert np.mean([(r.toxicity >= 0.5) == r.toxic for r in rows]) > 0.95
    assert all("zorgwit" in str(r.toxic_passages) or "blarfug" in str(r.toxic_passages) or "snokhead" in str(r.toxic_passages) for r in rows if r.toxic)
    assert all(0 <= r.toxicity < 0.5 for r in toxicity.score(docs, model).collect())
    assert toxicity.score(nothing, model).collect() == []
    assert toxicity.train(docs, labelled.where("toxic = 0").select("doc_id", "toxic")) is None
    assert {r.toxicity for r in toxicity.score(docs, None).collect()} == {0.0}


def test_segments_are_the_best_run_and_then_the_best_on_both_sides():
    def best(scores, start, stop):
        options = [(sum(scores[a:b]), -(b - a), a, b) for a, b in itertools.combinations(range(start, stop + 1), 2)]
        top = max(options, default=(0,))
        return best(scores, start, top[2]) + [(top[2], top[3])] + best(scores, top[3], stop) if top[0] > 0 else []

    pick = random.Random(2)
    for _ in range(200):
        scores = [pick.choice([-5, -3, -2, 1, 2, 4]) + pick.random() / 8 for _ in range(12)]
        assert [(a, b) for a, b, _ in toxicity.segments(np.array(scores))] == best(scores, 0, 12)


def test_quality_rules_and_classifier(labelled, docs, nothing):
    model = quality.train(labelled.select("doc_id", "text"), labelled.select("doc_id", "quality"))
    rows = quality.assess(labelled, model).selectExpr("kept", "doc_id % 3 <> 1 as good").collect()
    assert np.mean([r.kept == r.good for r in rows]) > 0.97
    assert quality.assess(nothing, model).collect() == []
    for row in quality.assess(docs.selectExpr("*", "'x' as kept"), None).collect():
        words = [w for w in (row.text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        repeated = {k + s for k, w in enumerate(windows) if windows.count(w) > 1 for s in range(3)} if len(words) < 1000 else set()
        lines = [x for x in (row.text or "").split("\n") if x.strip(" \t")]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))
        assert row.kept == (not row.base_failed) == (len(words) >= 50 and 2 * len(repeated) <= len(words))
