import hashlib

from pyspark.sql import functions as F

from ledgerlens.llm import manifest
from text_rows import docs, nothing


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_root(digests, fanout):
    while len(digests) > 1:
        digests = [sha("".join(digests[k:k + fanout])) for k in range(0, len(digests), fanout)]
    return digests[0]


def build(rows, fanout=3):
    leaf = manifest.row_digest(F.col("doc_id"), F.col("text"))
    return manifest.build(rows, "source", "doc_id", leaf, {"doc_id": F.col("doc_id")}, fanout)


def test_root_equals_the_plain_tree(docs):
    groups = {}
    for row in docs.collect():
        groups.setdefault(row.source, []).append(((row.doc_id is not None, row.doc_id or 0), sha(field(row.doc_id) + field(row.text))))
    roots = {}
    for fanout in (2, 3):
        subroots = [plain_root([digest for _, digest in sorted(groups[g])], fanout) for g in sorted(groups, key=lambda g: (g is not None, g))]
        roots[fanout] = plain_root(subroots, fanout)
        assert build(docs, fanout).root == roots[fanout]
    assert roots[2] != roots[3]


def test_every_proof_leads_to_the_root_and_a_changed_row_does_not(docs):
    root, proofs = build(docs.withColumns({c: F.lit(1) for c in ("group", "label", "position", "size", "digest", "item", "slot0", "row")}))
    checked = manifest.verify(proofs, root)
    assert checked.where("verified").count() == docs.count()
    assert checked.select("item.doc_id").exceptAll(docs.select("doc_id")).isEmpty()
    assert manifest.verify(proofs.withColumn("leaf", F.sha2(F.col("leaf"), 256)), root).where("verified").isEmpty()


def test_one_row_and_none(docs, nothing):
    one = build(docs.where("doc_id = 38"))
    assert [(r.leaf, r.subroot, r.path) for r in one.proofs.collect()] == [(one.root, one.root, [])]
    assert build(nothing).root is None and build(nothing).proofs.isEmpty()
