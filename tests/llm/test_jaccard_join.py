import re
from collections import Counter

import pytest

from ledgerlens.llm import jaccard_join
from text_rows import docs, nothing


def by_definition(rows, size, percent):
    """Compares all pairs; components by repeated relabelling."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set())
    label = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if one and 100 * len(one & other) >= percent * len(one | other):
                label = [label[j] if x == label[i] else x for x in label]
    least = {}
    for (doc_id, _), k in zip(rows, label):
        if doc_id is not None:
            least[k] = min(doc_id, least.get(k, doc_id))
    return Counter((doc_id, len(s), least.get(k)) for (doc_id, _), s, k in zip(rows, sets, label))


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80), (2, 30)])
def test_groups_equal_all_pairs(docs, size, percent):
    found = jaccard_join.similar_groups(docs, size, percent).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == by_definition([(r.doc_id, r.text) for r in docs.collect()], size, percent)


def test_one_of_each_group_stays(docs, nothing):
    kept = jaccard_join.one_of_each(docs.selectExpr("*", "1 as text_hash")).collect()
    ids = Counter(r.doc_id for r in kept)
    assert not {31, 32, 40} & set(ids) and {33, 34, 35, 36, 37, 38, 39, 41, 42} <= set(ids)
    assert ids[30] == 2 and ids[None] == 1
    assert jaccard_join.one_of_each(nothing).collect() == []
