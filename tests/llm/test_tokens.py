import zlib
from collections import Counter

import numpy as np
import pytest

from ledgerlens.llm import byte_bpe, packing, rans, token_files
from ledgerlens.sources.workspace import fresh_folder
from text_rows import docs, nothing, tokenizers


def expected_ids(rows, folder, end):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    return [(r.doc_id, tokenizer.encode(r.text or "", add_special_tokens=False).ids + [end]) for r in rows]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_file_round_trip(spark, docs, nothing, tokenizers):
    path = fresh_folder(spark, "tokens")
    token_files.write_tokens(docs, path, f"{tokenizers}/word_bpe_49k.json", 2)
    found = sorted(token_files.read_tokens(spark, path).collect(), key=lambda r: r.start)
    assert Counter((r.doc_id, zlib.crc32(r.ids)) for r in found) == Counter((i, checksum(x)) for i, x in expected_ids(docs.collect(), tokenizers, 2))
    assert [r.start for r in found] == np.cumsum([0] + [r.n_tokens for r in found])[:-1].tolist()
    path = fresh_folder(spark, "tokens")
    token_files.write_tokens(nothing, path, f"{tokenizers}/word_bpe_49k.json", 2)
    assert token_files.read_tokens(spark, path).collect() == []


def test_token_file_encodes_each_text_once(spark, docs, tokenizers, monkeypatch):
    encoded, encode = spark.sparkContext.accumulator(0), token_files.encode_column

    def counted(column, *settings):
        encoded.add(len(column))
        return encode(column, *settings)

    monkeypatch.setattr(token_files, "encode_column", counted)
    token_files.write_tokens(docs, fresh_folder(spark, "tokens"), f"{tokenizers}/word_bpe_49k.json", 2)
    assert encoded.value == docs.count()


@pytest.mark.parametrize("n", [0, 1, 127, 128, 5000, 300_000])
def test_coding_round_trip_from_any_checkpoint(n):
    tokens = (np.random.default_rng(n).pareto(1, n) * 3).astype(np.int64) % 5000
    coding = rans.table(rans.frequencies(np.bincount(tokens, minlength=5000)))
    block = rans.encode(tokens, coding)
    assert (rans.decode(block, coding) == tokens).all()
    stride = rans.CHECK_STEPS * block.lanes
    assert (rans.decode(block, coding, 1, 2) == tokens[stride:2 * stride]).all() if n > stride else True


def test_packing_holds_every_piece_once(docs, nothing, tokenizers):
    pieces = packing.token_pieces(docs.drop("source"), f"{tokenizers}/word_bpe_49k.json", 1, 512)
    rows = packing.pack(pieces, 512).collect()
    assert Counter((r.doc_id, r.start, r.length, r.ids_crc32) for r in rows) == Counter(
        (i, k, len(ids[k:k + 512]), checksum(ids[k:k + 512])) for i, ids in expected_ids(docs.collect(), tokenizers, 1) for k in range(0, len(ids), 512))
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for row in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert row.offset == end
            end += row.length
        assert end <= 512
    assert packing.pack(packing.token_pieces(nothing, f"{tokenizers}/word_bpe_49k.json", 1, 512), 512).collect() == []


def test_packing_beats_best_fit_where_it_can():
    lengths = [6, 6, 5, 5, 5, 4, 4, 3, 2]
    assert len(packing.best_fit([4, 4, 3, 3, 3, 3], 10)) == 3
    assert len(packing.pack_lengths([4, 4, 3, 3, 3, 3], 10)) == 2
    assert sorted(x for b in packing.pack_lengths(lengths, 10) for x in b) == sorted(lengths)


def test_packing_tries_every_filling_of_many_lengths():
    counts = dict.fromkeys([58, 40, 35, 25, *range(61, 100, 2)], 1)
    assert (40, 35, 25) in packing.completions(counts, sorted(counts), 100)
    # Full sequences of three pieces each, with more than a thousand different lengths.
    lengths = [x for k in range(1400) for x in (700 + k % 601, 300 + k * 7 % 311, 1048 - k % 601 - k * 7 % 311)]
    assert len(packing.best_fit(lengths, 2048)) > len(packing.pack_lengths(lengths, 2048)) == 1400


def test_short_pieces_leave_few_sequences_part_filled(spark):
    pieces = spark.range(50_000).selectExpr("id", "15 + id % 11 as length")
    tokens = pieces.agg({"length": "sum"}).first()[0]
    assert packing.pack(pieces, 4096).select("sequence_id").distinct().count() <= -(-tokens // 4096) + 1


def test_byte_tokens_equal_the_public_library(docs, nothing, tokenizers):
    import tiktoken
    from pyspark.sql import functions as F

    ranks = byte_bpe.read_ranks(f"{tokenizers}/byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = byte_bpe.encode(docs, ranks).select("doc_id", "ids", byte_bpe.decode(F.col("ids"), ranks).alias("data")).collect()
    assert Counter((r.doc_id, tuple(r.ids), bytes(r.data)) for r in found) == Counter((r.doc_id, tuple(library.encode_ordinary(r.text or "")), (r.text or "").encode()) for r in docs.collect())
    assert byte_bpe.encode(nothing, ranks).collect() == []
