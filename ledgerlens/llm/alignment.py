"""Which tokens of two tokenizers stand for the same text, counted over a corpus.

Both tokenizers cut the same bytes.  Which token covers which byte is a sparse matrix of
ones, and the product of one tokenizer's matrix with the other's transposed links every two
tokens that share a byte.  Where tokens of both end at the same byte, a group ends; the same
product over groups links all tokens of one group.  The matrices are plain compressed rows,
multiplied row by row.

``align`` encodes each text once and stores the links; ``link_counts`` adds them up over the
corpus, a table that translates one vocabulary into the other; ``score_links`` tells how
usual each text's own links are.

Null and empty texts, and texts that a tokenizer does not give back byte for byte, have no
tokens and no links.
"""

from __future__ import annotations

import functools
import hashlib
import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import batches
from ledgerlens.llm.byte_bpe import PATTERN
from ledgerlens.llm.hash_tables import HashTable, mounted, part_of
from ledgerlens.llm.sorted_counts import merged, packed, unpacked
from ledgerlens.sources.workspace import fresh_folder

#: Text bytes aligned together, entries that a product expands at once, and links whose counts one part of the lookup table holds.
SLICE_BYTES, AT_ONCE, PART_LINKS = 1 << 20, 1 << 20, 1 << 20
#: Per-text numbers that ``align`` stores.
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


class Matrix(NamedTuple):
    """Compressed rows: row i has ``values[starts[i]:starts[i + 1]]`` in the ``columns`` of the same range."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def product(a: Matrix, b: Matrix, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows, columns and values of ``a`` times ``b``, which has ``width`` columns, in runs of whole rows.

    Each row of the product is the sum of those rows of ``b`` that a row of ``a`` names.
    """
    sizes = np.diff(b.starts)[a.columns]
    filled = np.concatenate([[0], np.cumsum(sizes)])[a.starts]
    first = 0
    while first < len(a.starts) - 1:
        last = max(first + 1, int(np.searchsorted(filled, filled[first] + AT_ONCE, "right")) - 1)
        inside = slice(a.starts[first], a.starts[last])
        lengths = sizes[inside]
        place = batches.ragged(b.starts[a.columns[inside]], lengths)
        rows = np.repeat(np.repeat(np.arange(first, last), np.diff(a.starts[first:last + 1])), lengths)
        keys, values = rows * width + b.columns[place], np.repeat(a.values[inside], lengths) * b.values[place]
        if (keys[1:] < keys[:-1]).any():
            order = np.argsort(keys, kind="stable")
            keys, values = keys[order], values[order]
        fresh = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
        yield keys[fresh] // width, keys[fresh] % width, np.add.reduceat(values, fresh) if len(fresh) else values
        first = last


class Pieces(NamedTuple):
    """The bytes of every token id, laid end to end."""

    data: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, pieces: list[bytes]) -> Pieces:
        return cls(np.frombuffer(b"".join(pieces), np.uint8), np.concatenate([[0], np.cumsum([len(p) for p in pieces])]).astype(np.int64))

    def lengths(self, ids: np.ndarray) -> np.ndarray:
        return self.starts[ids + 1] - self.starts[ids]

    def joined(self, ids: np.ndarray) -> np.ndarray:
        return self.data[batches.ragged(self.starts[ids], self.lengths(ids))]


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else the next free one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


@functools.lru_cache(maxsize=2)
def byte_level(path: str):
    """A tokenizer file's byte-level BPE as a fast encoder, and the bytes of its ids.

    Its merges must be numbered in the order in which they apply, as ids then serve as ranks.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    letters, vocabulary = byte_letters(), model["vocab"]
    merges = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if model["type"] != "BPE" or merges != sorted(merges):
        raise ValueError(f"{path}: not a byte-level BPE whose ids follow its merges")
    numbered = set(merges)
    ranks = {bytes(letters[c] for c in piece): k for piece, k in vocabulary.items() if k in numbered or piece in letters}
    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, k in ranks.items():
        pieces[k] = piece
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), Pieces.of(pieces)


@functools.lru_cache(maxsize=2)
def sentence_pieces(path: str):
    """A SentencePiece model and the bytes of its ids."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    piece = lambda k: bytes([int(model.id_to_piece(k)[3:5], 16)]) if model.is_byte(k) else model.id_to_piece(k).replace("\u2581", " ").encode()
    return model, Pieces.of([piece(k) for k in range(model.get_piece_size())])


class Tokens(NamedTuple):
    """Ids of all texts; text i has ``ids[bounds[i]:bounds[i + 1]]``."""

    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, lists: list) -> Tokens:
        return cls(np.concatenate([np.asarray(x, np.int64) for x in lists] or [np.zeros(0, np.int64)]), np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int64))

    def only(self, keep: np.ndarray) -> Tokens:
        """Without the tokens of the other texts."""
        counts = np.diff(self.bounds)
        return Tokens(self.ids[np.repeat(keep, counts)], np.concatenate([[0], np.cumsum(counts * keep)]))


def faithful(tokens: Tokens, pieces: Pieces, text: batches.Text) -> np.ndarray:
    """Whether each text's tokens give back its bytes."""
    same = batches.totals(pieces.lengths(tokens.ids), tokens.bounds) == np.diff(text.offsets)
    data = text.data[np.repeat(same, np.diff(text.offsets))]
    sizes = np.diff(text.offsets) * same
    same[same] = batches.totals(pieces.joined(tokens.only(same).ids) != data, np.concatenate([[0], np.cumsum(sizes)]))[same] == 0
    return same


class Aligned(NamedTuple):
    """Tokens ``a`` and ``b`` of some texts, where each token ends, and the group that it belongs to."""

    a: Tokens
    b: Tokens
    a_ends: np.ndarray
    b_ends: np.ndarray
    a_groups: np.ndarray
    b_groups: np.ndarray
    n_groups: int


def encode(column: pa.Array, a_path: str, b_path: str) -> Aligned:
    """Both tokenizations of a column's texts, each with a space before it."""
    (a_model, a_pieces), (b_model, b_pieces) = byte_level(a_path), sentence_pieces(b_path)
    texts = [t or "" for t in column.to_pylist()]
    a = Tokens.of([a_model.encode_to_numpy(" " + t, disallowed_special=()) if t else () for t in texts])
    b = Tokens.of(b_model.encode(texts, num_threads=1))
    spaced = batches.utf8(pa.array([" " + t if t else "" for t in texts], pa.large_string()))
    good = faithful(a, a_pieces, spaced) & faithful(b, b_pieces, spaced)
    a, b = a.only(good), b.only(good)
    a_ends, b_ends = np.cumsum(a_pieces.lengths(a.ids)), np.cumsum(b_pieces.lengths(b.ids))
    common = np.intersect1d(a_ends, b_ends, assume_unique=True)
    return Aligned(a, b, a_ends, b_ends, np.searchsorted(common, a_ends), np.searchsorted(common, b_ends), len(common))


def overlaps(found: Aligned) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Every two tokens that share bytes, and how many: tokens by bytes, times bytes by tokens."""
    size = int(found.a_ends[-1]) if len(found.a_ends) else 0
    ones = np.ones(size, np.int32)
    a = Matrix(np.concatenate([[0], found.a_ends]).astype(np.int64), np.arange(size), ones)
    b = Matrix(np.arange(size + 1), np.repeat(np.arange(len(found.b_ends)), np.diff(found.b_ends, prepend=0)), ones)
    return product(a, b, max(len(found.b_ends), 1))


def shared_groups(found: Aligned) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids of both tokenizers that stand in one group, and how often: ids by groups, times groups by ids."""
    (a, a_counts), (b, b_counts) = (merged(np.vstack(x), np.ones(len(x[0]), np.int64)) for x in ((found.a.ids, found.a_groups), (found.b_groups, found.b.ids)))
    a_ids = np.flatnonzero(np.diff(a[0], prepend=-1))
    b_width = int(b[1].max(initial=0)) + 1
    for rows, columns, counts in product(Matrix(np.append(a_ids, len(a_counts)), a[1], a_counts), Matrix(np.searchsorted(b[0], np.arange(found.n_groups + 1)), b[1], b_counts), b_width):
        yield a[0][a_ids][rows], columns, counts


def group_digests(found: Aligned) -> list[str]:
    """Digest of each text's groups, written as ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
    sides = (found.a, found.a_groups), (found.b, found.b_groups)
    (_, a_groups), (_, b_groups) = sides
    # A token comes after its own side's earlier tokens and the other side's tokens of earlier groups.
    places = [np.arange(len(a_groups)) + np.searchsorted(b_groups, a_groups), np.arange(len(b_groups)) + np.searchsorted(a_groups, b_groups, "right")]
    ids, marks = np.zeros(len(a_groups) + len(b_groups), np.int64), np.zeros(len(a_groups) + len(b_groups), np.uint8)
    for (tokens, groups), place, last in zip(sides, places, b"|;"):
        ids[place] = tokens.ids
        marks[place] = np.where(np.append(groups[1:] != groups[:-1], True)[:len(groups)], last, ord(","))
    numbers = decimals(int(ids.max(initial=0)) + 1)
    written = numbers.joined(ids)
    ends = np.concatenate([[0], np.cumsum(numbers.lengths(ids))])
    written[ends[1:] - 1] = marks
    bounds = ends[found.a.bounds + found.b.bounds].tolist()
    view = memoryview(written)
    return [hashlib.sha256(view[start:stop - 1]).hexdigest() if stop > start else "" for start, stop in zip(bounds[:-1], bounds[1:])]


@functools.lru_cache(maxsize=2)
def decimals(size: int) -> Pieces:
    """Whole numbers as text, each with room for a mark after it."""
    return Pieces.of([b"%d " % k for k in range(size)])


def align(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Encodes every text with both tokenizers and stores the links in the shared folder.

    ``a_path`` is a byte-level BPE file, ``b_path`` a SentencePiece model.  One row holds a slice of texts: their
    ``doc_id``, ``groups_sha256`` and the numbers of ``COUNTS`` as arrays; in ``links``, packed, each text's pairs of
    overlapping ids with their count; in ``groups``, packed, the pairs of ids that share a group.
    """
    doc_id = docs.schema["doc_id"].dataType.simpleString()

    def run(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches.slices(batch_iter, limit=SLICE_BYTES):
            found = encode(batch.column("text"), a_path, b_path)
            n = batch.num_rows
            owner = np.repeat(np.arange(n), np.diff(found.a.bounds))
            pairs = [(np.vstack([found.a.ids[i], found.b.ids[k], owner[i]]), np.ones(len(i), np.int64)) for i, k, _ in overlaps(found)]
            links = merged(np.hstack([np.zeros((3, 0), np.int64), *(p for p, _ in pairs)]), np.concatenate([np.zeros(0, np.int64), *(c for _, c in pairs)]))
            grouped = [np.vstack([a, b, c]) for a, b, c in shared_groups(found)]
            grouped = np.hstack([np.zeros((3, 0), np.int64), *grouped])
            numbers = [np.diff(found.a.bounds), np.diff(found.b.bounds), np.bincount(owner[np.flatnonzero(np.diff(found.a_groups, append=-1))], minlength=n),
                       np.bincount(links[0][2], weights=links[1], minlength=n).astype(np.int64)]
            one = lambda values: pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), values)
            yield pa.RecordBatch.from_arrays(
                [one(batch.column("doc_id")), one(pa.array(group_digests(found), pa.string())), *(one(pa.array(x, pa.int64())) for x in numbers),
                 pa.array([len(links[1])]), pa.array([packed(*links)], pa.binary()), pa.array([grouped.shape[1]]), pa.array([packed(grouped[:2], grouped[2])], pa.binary())],
                ["doc_id", "groups_sha256", *COUNTS, "size", "links", "group_size", "groups"])

    path = fresh_folder(docs.sparkSession, "token-links")
    arrays = ", ".join(f"{c} array<bigint>" for c in COUNTS)
    docs.select("doc_id", "text").mapInArrow(run, f"doc_id array<{doc_id}>, groups_sha256 array<string>, {arrays}, size bigint, links binary, group_size bigint, groups binary").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids overlaps (``links``) and shares a group (``shared``) in the corpus: ``a_id, b_id, links, shared``."""
    def run(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_iter:
            for size, links, group_size, groups in zip(*(batch.column(c) for c in ("size", "links", "group_size", "groups"))):
                for data, n, rows, column in ((links, size, 4, "links"), (groups, group_size, 3, "shared")):
                    table = unpacked(data.as_buffer(), n.as_py(), rows)
                    ids, counts = merged(table[:2], table[-1])
                    zeros = np.zeros(len(counts), np.int64)
                    yield pa.RecordBatch.from_arrays([*map(pa.array, ids), *map(pa.array, (counts, zeros) if column == "links" else (zeros, counts))], ["a_id", "b_id", "links", "shared"])

    rows = aligned.select("size", "links", "group_size", "groups").mapInArrow(run, "a_id bigint, b_id bigint, links bigint, shared bigint")
    return rows.groupBy("a_id", "b_id").agg(F.sum("links").alias("links"), F.sum("shared").alias("shared"))


def pair_hash(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return batches.mix(a.astype(np.uint64) << np.uint64(32) | b.astype(np.uint64))


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """One row per text: its ``doc_id``, ``groups_sha256`` and numbers, and how usual its links are.

    ``n_best`` counts links whose pair is the most frequent of its second id (ties included), ``count_sum`` adds up the
    frequencies of all links.  The frequencies are written to the shared folder, and tasks look them up through memory maps.
    """
    spark = aligned.sparkSession
    path = fresh_folder(spark, "link-counts")
    counts.where("links > 0").select("a_id", "b_id", "links").write.parquet(path)
    pairs = spark.read.parquet(path)
    table = HashTable(mounted(fresh_folder(spark, "link-table")), "pairs", 1 + pairs.count() // PART_LINKS)

    def place(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_iter:
            own = pair_hash(*(batch.column(c).to_numpy() for c in ("a_id", "b_id")))
            yield pa.RecordBatch.from_arrays([pa.array(part_of(own, table.parts)), pa.array(own.view(np.int64)), batch.column("links"), batch.column("best")], ["part", "pair", "links", "best"])

    def keep(key: tuple, rows: pa.Table) -> pa.Table:
        table.write(key[0].as_py(), rows["pair"].to_numpy().view(np.uint64), np.stack([rows["links"].to_numpy(), rows["best"].to_numpy()], axis=1))
        return pa.table({"stored": [rows.num_rows]})

    most = pairs.groupBy("b_id").agg(F.max("links").alias("most"))
    best = pairs.join(most, "b_id").select("a_id", "b_id", "links", (F.col("links") == F.col("most")).cast("bigint").alias("best"))
    best.mapInArrow(place, "part bigint, pair bigint, links bigint, best bigint").groupBy("part").applyInArrow(keep, "stored bigint").agg(F.sum("stored")).collect()

    def run(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_iter:
            for k in range(batch.num_rows):
                ids = batch.column("doc_id")[k].values
                a, b, owner, n = unpacked(batch.column("links")[k].as_buffer(), batch.column("size")[k].as_py(), 4)
                own = pair_hash(a, b)
                fresh = np.append(True, own[1:] != own[:-1])[:len(own)]  # links are sorted by pair
                links, best = table.find(own[fresh], part_of(own[fresh], table.parts), 2)[1][np.cumsum(fresh) - 1].T
                totals = np.zeros((2, len(ids)), np.int64)
                np.add.at(totals[0], owner, n * best)
                np.add.at(totals[1], owner, n * links)
                yield pa.RecordBatch.from_arrays([ids, *(batch.column(c)[k].values for c in ("groups_sha256", *COUNTS)), *map(pa.array, totals)], ["doc_id", "groups_sha256", *COUNTS, "n_best", "count_sum"])

    doc_id = aligned.schema["doc_id"].dataType.elementType.simpleString()
    return aligned.drop("groups", "group_size").mapInArrow(run, f"doc_id {doc_id}, groups_sha256 string, " + ", ".join(f"{c} bigint" for c in (*COUNTS, "n_best", "count_sum")))
