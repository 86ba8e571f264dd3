"""Entropy-coded token files: documents' token ids in id order, decodable block by block.

A token file is a folder with two Parquet tables.  ``frequencies`` holds the static
table that all blocks share.  ``blocks`` holds one row per block of whole documents:
the documents' ids and lengths, the number of tokens before the block, the coded
words, checkpoints from which decoding can start, and a checksum of the ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import batches, ordering, rans
from ledgerlens.llm.components import stored
from ledgerlens.llm.counting import bucket_totals
from ledgerlens.llm.tokens import encode_column, word_encoder

#: Tokens after which a block ends with its current document.
BLOCK_TOKENS = 1 << 19

BLOCKS = "part bigint, block bigint, first_token bigint, doc_ids binary, no_id binary, lengths binary, n_tokens bigint, lanes bigint, words binary, states binary, positions binary, checksum bigint"
NAMES = [c.split()[0] for c in BLOCKS.split(", ")]


def coded_block(part: int, number: int, before: int, rows: list[tuple], coding: rans.Table) -> dict:
    """One row of the ``blocks`` table from (id, ids) pairs."""
    tokens = np.concatenate([ids for _, ids in rows]).astype(np.uint32)
    block = rans.encode(tokens, coding)
    return {
        "part": part, "block": number, "first_token": before,
        "doc_ids": np.array([i or 0 for i, _ in rows], np.int64).tobytes(), "no_id": np.array([i is None for i, _ in rows], bool).tobytes(),
        "lengths": np.array([len(ids) for _, ids in rows], np.int64).tobytes(), "n_tokens": len(tokens), "lanes": block.lanes,
        "words": block.words.tobytes(), "states": block.states.tobytes(), "positions": block.positions.tobytes(), "checksum": zlib.crc32(tokens.tobytes()),
    }


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Writes the ids of all texts, in ascending ``doc_id`` order, to the folder ``path``.

    Every document ends with ``end_id``; null and empty texts have only that.  Null ids
    come first, and rows that repeat an id stay side by side.  The texts are encoded
    once; their packed ids are stored in the shared folder, to be counted first and
    then coded.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    found = ordering.cuts(docs, "doc_id")
    size, parts = word_encoder(tokenizer).tokenizer.get_vocab_size(), len(found) + 1
    kind = np.uint16 if max(size, end_id + 1) <= 1 << 16 else np.uint32

    def encode(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in batches.slices(batch_iter):
            ids, starts = encode_column(piece.column("text"), tokenizer, end_id)
            yield pa.RecordBatch.from_arrays([pa.array(ordering.part_of(piece.column("doc_id"), found), pa.int32()), piece.column("doc_id"), batches.binaries(ids.astype(kind), starts)], ["part", "doc_id", "ids"])

    encoded = stored(docs.mapInArrow(encode, "part int, doc_id bigint, ids binary"), "token-ids")

    def count(batch: pa.RecordBatch) -> np.ndarray:
        ids = batch.column("ids")
        lengths = pc.binary_length(ids).to_numpy() // np.dtype(kind).itemsize
        return np.concatenate([np.frombuffer(b"".join(ids.to_pylist()), kind), np.repeat(batch.column("part").to_numpy().astype(np.int64) + size, lengths)])

    counts = bucket_totals(encoded, size + parts, count)
    frequency = rans.frequencies(counts[:size])
    spark.createDataFrame([(int(k), int(frequency[k])) for k in np.flatnonzero(frequency)], "symbol bigint, frequency bigint").coalesce(1).write.parquet(f"{path}/frequencies")
    before = np.cumsum(counts[size:]) - counts[size:]

    def blocks(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coding = rans.table(frequency)
        rows, held, number, part, total = [], 0, 0, None, 0
        for batch in batch_iter:
            for p, doc_id, ids in zip(*(batch.column(k) for k in range(3))):
                part = p.as_py()
                rows.append((doc_id.as_py(), np.frombuffer(ids.as_buffer(), kind)))
                held += len(rows[-1][1])
                if held >= BLOCK_TOKENS:
                    yield pa.RecordBatch.from_pylist([coded_block(part, number, int(before[part]) + total, rows, coding)])
                    rows, held, number, total = [], 0, number + 1, total + held
        if rows:
            yield pa.RecordBatch.from_pylist([coded_block(part, number, int(before[part]) + total, rows, coding)])

    (encoded.repartitionById(parts, "part").sortWithinPartitions("part", "doc_id", "ids")
     .mapInArrow(blocks, BLOCKS).write.parquet(f"{path}/blocks"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token file: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids`` (packed 32-bit, little-endian).

    A block whose ids do not match its checksum raises an error.
    """
    rows = spark.read.schema("symbol bigint, frequency bigint").parquet(f"{path}/frequencies").collect()  # one row per id of the vocabulary
    frequency = np.zeros(max((r["symbol"] for r in rows), default=-1) + 1, np.int64)
    for row in rows:
        frequency[row["symbol"]] = row["frequency"]

    def decode(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coding = rans.table(frequency)
        for batch in batch_iter:
            for row in (batch.slice(k, 1).to_pylist()[0] for k in range(batch.num_rows)):
                numbers = lambda name, kind: np.frombuffer(row[name], kind)
                block = rans.Block(row["n_tokens"], row["lanes"], numbers("words", np.uint32), numbers("states", np.uint64).reshape(-1, row["lanes"]), numbers("positions", np.int64))
                ids = rans.decode(block, coding)
                if zlib.crc32(ids.tobytes()) != row["checksum"]:
                    raise ValueError(f"{path}: block {row['block']} of part {row['part']} is damaged")
                bounds = np.append(0, np.cumsum(numbers("lengths", np.int64)))
                yield pa.RecordBatch.from_arrays([
                    pa.array(numbers("doc_ids", np.int64), mask=numbers("no_id", bool)), pa.array(bounds[:-1] + row["first_token"]), pa.array(np.diff(bounds)), batches.binaries(ids, bounds)], ["doc_id", "start", "n_tokens", "ids"])

    return spark.read.schema(BLOCKS).parquet(f"{path}/blocks").mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
