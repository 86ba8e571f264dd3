from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import repeats
from text_rows import docs, nothing, prose


def by_definition(rows, length):
    """Removes every byte under a window that was seen before, text by text in id order."""
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] or "")):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for k in range(len(data) - length + 1):
            window = data[k:k + length]
            gone[k:k + length] |= window in seen
            seen.add(window)
        gone = gone[:-1]
        runs = int((gone & ~np.append(False, gone[:-1])).sum()) if len(data) else 0
        out.append((doc_id, len(data), int(gone.sum()), runs, bytes(np.frombuffer(data, np.uint8)[~gone])))
    return Counter(out)


@pytest.mark.parametrize("length", [32, 100])
def test_removes_what_the_definition_says(docs, length):
    rows = [(r.doc_id, r.text) for r in docs.collect() if not (r.doc_id == 30 and len(r.text) < 400)]
    found = repeats.remove_repeats(docs.where("not (doc_id <=> 30 and length(text) < 400)"), length)
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()) == by_definition(rows, length)


def test_small_blocks_and_sorts_change_nothing(docs, monkeypatch):
    rows = docs.where("doc_id <> 30").select("doc_id", "text")
    monkeypatch.setattr(repeats, "MOST_SENT", 0)
    found = repeats.remove_repeats(rows)
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()) == by_definition([tuple(r) for r in rows.collect()], 100)


def test_windows_compared_one_by_one_change_nothing(docs, monkeypatch):
    rows = docs.where("doc_id <> 30").select("doc_id", "text")
    monkeypatch.setattr(repeats, "SORT_BYTES", 0)
    found = repeats.remove_repeats(rows)
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()) == by_definition([tuple(r) for r in rows.collect()], 100)


def test_copies_of_a_passage_do_not_gather(spark):
    passage = prose(5, 30)
    rows = [(k, f"{prose(2 * k + 100, 25)} {passage} {prose(2 * k + 101, 25)}") for k in range(4000)]
    copies = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    blocks = repeats.to_blocks(copies).select(repeats.TEXTS)
    together = Counter()
    for row in repeats.shared_runs(blocks, repeats.repeated_anchors(blocks, 100, 2), 100, 2).collect():
        for anchor, size in zip(np.frombuffer(row.anchor, np.uint64).tolist(), np.frombuffer(row["size"], np.int64).tolist()):
            together[anchor] += size
    assert max(together.values()) <= repeats.SORT_BYTES
    found = repeats.remove_repeats(copies)
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()) == by_definition(rows, 100)


def test_empty_table_and_clashing_columns(docs, nothing):
    assert repeats.remove_repeats(nothing).collect() == []
    found = repeats.remove_repeats(docs.selectExpr("*", "'x' as kept", "1 as n_bytes"))
    assert found.columns == ["doc_id", "source", "n_bytes", "n_removed", "n_spans", "kept"]
    assert repeats.kept_text(found).where("text is null").count() == 0


def test_long_prefixes_of_repetitive_strings():
    strings = [b"ab" * 60, b"ab" * 55 + b"c" * 20, b"a" * 110, b"a" * 130]
    data, bounds = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8), np.append(0, np.cumsum([len(s) + 1 for s in strings]))
    order, deep = repeats.long_prefixes(data, bounds, 100)
    assert sorted(order) == list(range(len(data)))
    ends = np.repeat(bounds[1:] - 1, np.diff(bounds))
    suffix = [data[k:ends[k]].tobytes() for k in order]
    assert suffix == sorted(suffix)
    assert deep[1:].tolist() == [len(a) >= 100 and len(b) >= 100 and a[:100] == b[:100] for a, b in zip(suffix, suffix[1:])]


def test_a_reader_holds_few_blocks_at_once(spark, monkeypatch):
    """30 made-up texts of 1 MB in one task; texts that must move are not sorted."""
    text = F.expr("array_join(transform(sequence(1, 16384), x -> sha2(concat(id, '-', x), 256)), '')")
    blocks = repeats.to_blocks(spark.range(30).coalesce(1).select(F.col("id").alias("doc_id"), text.alias("text")))
    files = [pq.ParquetFile(path.removeprefix("file:")).metadata for path in blocks.inputFiles()]
    assert max(m.row_group(k).total_byte_size for m in files for k in range(m.num_row_groups)) < 24 << 20
    monkeypatch.setattr(repeats, "MOST_SENT", 0)
    joined = repeats.with_found(blocks, blocks.select("block", F.col("ids").alias("marks")), "marks", "left")
    assert "SortMergeJoin" not in joined._jdf.queryExecution().executedPlan().toString()
