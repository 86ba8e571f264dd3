import hashlib
from collections import Counter

import numpy as np

from ledgerlens.llm import alignment
from text_rows import SCHEMA, docs, nothing, odd_rows, tokenizers


def plain_tokens(folder):
    """Both tokenizers as (id, bytes) lists of a text with a space before it, through their own libraries."""
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    letters = alignment.byte_letters()
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")

    def encode(text):
        a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i in second.encode(text) for p in [second.id_to_piece(i)]]
        same = all(b"".join(p for _, p in x) == (" " + text).encode() for x in (a, b))
        return (a, b) if text and same else ([], [])
    return encode


def spans(tokens):
    ends = np.cumsum([len(p) for _, p in tokens]).tolist()
    return [(i, end - len(p), end) for (i, p), end in zip(tokens, ends)]


def expected(rows, encode):
    found, corpus, shared = [], Counter(), Counter()
    for row in rows:
        a, b = map(spans, encode(row[1] or ""))
        links = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
        ends = sorted({x[2] for x in a} & {y[2] for y in b})
        groups = [([x[0] for x in a if start < x[2] <= end], [y[0] for y in b if start < y[2] <= end]) for start, end in zip([0, *ends], ends)]
        corpus.update(links)
        shared.update((x, y) for g in groups for x in g[0] for y in g[1])
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        found.append((row[0], len(a), len(b), links, len(groups), hashlib.sha256(text.encode()).hexdigest() if a else ""))
    best = {}
    for (_, y), n in corpus.items():
        best[y] = max(best.get(y, 0), n)
    return Counter((i, na, nb, g, len(links), sum(corpus[p] == best[p[1]] for p in links), sum(corpus[p] for p in links), digest)
                   for i, na, nb, links, g, digest in found), corpus, shared


#: Made-up texts with odd white space, special tokens, a literal piece mark, long runs and letters without tokens.
ODD = ["<|endoftext|> </s> <unk> <0x41>", "a▁b", "  two  spaces ", "\n\n\ttabs\r\n", "a" * 700, "=" * 301, "😀🏽‍♀️ ﷽ ﬁ", "é é", "\x00\x01", "12345678901", "x"]


def test_links_equal_those_of_all_token_pairs(spark, tokenizers, monkeypatch):
    monkeypatch.setattr(alignment, "AT_ONCE", 1000)
    rows = [r for r in odd_rows() if r[0] != 34] + [(100 + k, t, None) for k, t in enumerate(ODD)]
    found = alignment.align(spark.createDataFrame(rows, SCHEMA).repartition(3), f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model")
    texts, corpus, shared = expected(rows, plain_tokens(tokenizers))
    counts = alignment.link_counts(found)
    assert {(r.a_id, r.b_id): (r.links, r.shared) for r in counts.collect()} == {p: (corpus[p], shared[p]) for p in corpus | shared}
    assert Counter((r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in alignment.score_links(found, counts).collect()) == texts


def test_nothing_to_align(nothing, tokenizers):
    found = alignment.align(nothing, f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model")
    assert alignment.score_links(found, alignment.link_counts(found)).collect() == []
