import hashlib
from collections import Counter

import numpy as np

from ledgerlens.llm import fingerprints, sharding
from ledgerlens.sources.workspace import fresh_folder
from text_rows import docs, nothing


def test_curve_visits_every_cell_by_single_steps():
    cells = np.stack(np.meshgrid(*[np.arange(16)] * 3, indexing="ij"), -1).reshape(-1, 3)
    index = sharding.hilbert_index(cells, 4)
    assert sorted(index) == list(range(4096))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_shards_hold_every_row_and_equal_counts(spark, docs, nothing):
    path = fresh_folder(spark, "shards")
    sharding.write_shards(docs, path, 5, ["source", "doc_id"])
    rows = sharding.read_shards(docs, path).collect()
    assert Counter((r.doc_id, r.text, r.source) for r in rows) == Counter((r.doc_id, r.text, r.source) for r in docs.collect())
    counts = Counter(r.shard for r in rows)
    assert len(counts) == 5 and max(counts.values()) - min(counts.values()) <= 1
    assert {(r.shard, r.slot) for r in rows} == {(k, s) for k, n in counts.items() for s in range(n)}
    path = fresh_folder(spark, "shards")
    sharding.write_shards(nothing, path, 5, ["source", "doc_id"])
    assert sharding.read_shards(nothing, path).collect() == []


def test_fingerprints_estimate_similarity(docs, nothing):
    rows = docs.where("doc_id is not null and doc_id <> 30")
    texts = [(r.doc_id, r.text or "") for r in sorted(rows.collect(), key=lambda r: -r.doc_id)]
    expected = {}
    for (doc_id, text), (_, following) in zip(texts, texts[1:] + texts[:1]):
        part = len(text) // 3
        expected[doc_id] = hashlib.sha256((text[:len(text) - part] + following[:part]).encode()).hexdigest()
    found = {r.doc_id: r for r in fingerprints.compare_with_edits(rows).collect()}
    assert {k: r.edited_sha256 for k, r in found.items()} == expected
    assert found[40].fingerprint == found[39].fingerprint and found[40].near_next == 1 and found[35].fingerprint == ""
    assert abs(found[34].near_edited - 0.5) < 0.15  # two thirds of the shingles are shared
    assert found[32].near_next > 0.9 and found[34].near_next < 0.1
    assert fingerprints.compare_with_edits(nothing).collect() == []
