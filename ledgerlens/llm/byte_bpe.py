"""Byte-level byte-pair encoding with Spark's higher-order functions.

Texts are split into words; each distinct word of a slice of documents is encoded once,
by a fold that merges the pair of neighbouring pieces with the lowest rank until no pair
has one.  Pieces are strings in which each character stands for one byte.  The ranks are
a literal: an array of small maps, since Spark searches a map from end to end.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import batches

#: Splits a text into words that are encoded separately: contractions, letters, digits, symbols and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text bytes whose distinct words are encoded together, and maps that the ranks are spread over.
SLICE_BYTES, MAPS = 16 << 20, 1 << 14


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a file with lines of a base64 piece and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), 0)


def ranker(spark: SparkSession, ranks: dict[bytes, int]) -> Callable[[Column], Column]:
    """A function from a piece to its rank, or null."""
    maps: list[dict[str, int]] = [{} for _ in range(MAPS)]
    place = lambda piece: F.hash(piece).bitwiseAND(MAPS - 1)
    pieces = spark.createDataFrame([(piece.decode("latin-1"), rank) for piece, rank in ranks.items()], "piece string, rank int")
    for row in pieces.select("piece", "rank", place("piece").alias("place")).collect():  # one row per vocabulary entry
        maps[row["place"]][row["piece"]] = row["rank"]
    table = F.from_json(F.lit(json.dumps(maps)), "array<map<string,int>>")
    return lambda piece: table[place(piece)][piece]


def encode_word(word: Column, rank: Callable[[Column], Column]) -> Column:
    """The ids of one word, given as one character per byte."""
    none = F.array().cast("array<int>")

    def merge(state: Column, k: Column) -> Column:
        """Joins pieces k and k + 1; only the two pairs around the new piece need new ranks."""
        pieces, ranks = state["pieces"], state["ranks"]

        def joined(piece: Column) -> Column:
            left = F.when(k > 1, F.array(rank(F.concat(F.get(pieces, k - 2), piece)))).otherwise(none)
            right = F.when(k + 1 < F.size(pieces), F.array(rank(F.concat(piece, F.get(pieces, k + 1))))).otherwise(none)
            return F.struct(
                F.concat(F.slice(pieces, F.lit(1), k - 1), F.array(piece), F.slice(pieces, k + 2, F.size(pieces))).alias("pieces"),
                F.concat(F.slice(ranks, F.lit(1), F.greatest(k - 2, F.lit(0))), left, right, F.slice(ranks, k + 2, F.size(pieces))).alias("ranks"))

        return let(F.concat(F.element_at(pieces, k), F.element_at(pieces, k + 1)), joined)

    def step(state: Column, _: Column) -> Column:
        lowest = F.array_position(state["ranks"], F.array_min(state["ranks"])).cast("int")
        return let(lowest, lambda k: F.when(k.isNull(), state).otherwise(merge(state, k)))

    def fold(single: Column) -> Column:
        pairs = F.transform(F.sequence(F.lit(1), F.size(single) - 1), lambda k: rank(F.concat(F.element_at(single, k), F.element_at(single, k + 1))))
        start = F.struct(single.alias("pieces"), pairs.alias("ranks"))
        return F.transform(F.aggregate(F.sequence(F.lit(2), F.size(single)), start, step)["pieces"], rank)

    split = F.filter(F.split(word, ""), lambda c: c != "")
    return let(rank(word), lambda whole: F.when(whole.isNotNull(), F.array(whole)).otherwise(let(split, fold)))


def word_lists(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per slice of documents: its distinct words, and each document as numbers of words."""
    import regex

    pattern = regex.compile(PATTERN)
    for batch in batches.slices(batch_iter, limit=SLICE_BYTES):
        numbers: dict[str, int] = {}
        docs = [{"doc_id": i, "words": [numbers.setdefault(w, len(numbers)) for w in pattern.findall(t or "")]} for i, t in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())]
        yield pa.RecordBatch.from_arrays([
            pa.array([[w.encode().decode("latin-1") for w in numbers]], pa.list_(pa.string())),
            pa.array([docs], pa.list_(pa.struct([("doc_id", pa.int64()), ("words", pa.list_(pa.int32()))])))], ["words", "docs"])


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id`` and ``ids`` of every text, without special tokens; null and empty texts have no ids."""
    rank = ranker(docs.sparkSession, ranks)
    lists = docs.select("doc_id", "text").mapInArrow(word_lists, "words array<string>, docs array<struct<doc_id: bigint, words: array<int>>>")
    encoded = let(F.transform("words", lambda w: encode_word(w, rank)), lambda ids: F.transform("docs", lambda d: F.struct(
        d["doc_id"].alias("doc_id"), F.flatten(F.transform(d["words"], lambda w: F.get(ids, w))).alias("ids"))))
    return lists.select(F.inline(encoded))


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that the ids stand for: their pieces, one after another."""
    pieces = [""] * (max(ranks.values(), default=-1) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece.decode("latin-1")
    table = F.from_json(F.lit(json.dumps(pieces)), "array<string>")
    return F.encode(F.array_join(F.transform(ids, lambda i: table[i]), ""), "ISO-8859-1")
