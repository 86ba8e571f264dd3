"""Packs documents into as few fixed-length token sequences as possible.

Documents are cut only where one is longer than a sequence.  The pieces are dealt
into groups of bounded size, and each group is packed by bin completion: take the
largest piece left, try the undominated ways to fill the rest of its sequence, and
give up a branch as soon as its waste shows that it cannot beat the best packing so
far.  That incumbent starts as best-fit decreasing, which usually meets the lower
bound already.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import batches
from ledgerlens.llm.tokens import encode_column

#: Tokens that one group holds on average; each group wastes less than one sequence more than a joint packing.
GROUP_TOKENS = 1 << 21
#: Tokens that a piece counts beyond its own, so that very short ones do not make a group large.
PIECE_COST = 16
#: Branches that the search of one group tries before it keeps the incumbent.
MOST_BRANCHES = 2000

PIECES = {"piece": "int", "start": "bigint", "length": "bigint", "ids_crc32": "bigint", "ids": "binary"}


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, keep_ids: bool = False) -> DataFrame:
    """The documents' token ids in pieces of at most ``capacity``: all columns but the text, once per piece.

    Each text is followed by ``end_id``; null and empty texts have only that.  ``ids``
    (packed 32-bit, little-endian) is null unless ``keep_ids``.
    """
    others = [f for f in docs.schema.fields if f.name != "text" and f.name not in PIECES]
    names = [f.name for f in others]

    def cut(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches.slices(batch_iter):
            ids, starts = encode_column(batch.column("text"), tokenizer, end_id)
            counts = -(-np.diff(starts) // capacity)
            owner = np.repeat(np.arange(len(counts)), counts)
            piece = batches.ragged(np.zeros(len(counts), np.int64), counts)
            begin = starts[owner] + piece * capacity
            bounds = np.append(begin, starts[-1])
            data = ids.astype(np.uint32)
            sums = [zlib.crc32(data[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:])]
            packed = batches.binaries(data, bounds) if keep_ids else pa.nulls(len(owner), pa.binary())
            rows = pa.array(owner)
            yield pa.RecordBatch.from_arrays([*(batch.column(n).take(rows) for n in names), pa.array(piece, pa.int32()), pa.array(piece * capacity), pa.array(np.diff(bounds)), pa.array(sums, pa.int64()), packed], [*names, *PIECES])

    types = [*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), *(f"{n} {t}" for n, t in PIECES.items())]
    return docs.mapInArrow(cut, ", ".join(types))


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Best-fit decreasing: each length, largest first, goes to the fullest bin with room."""
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        at = bisect_left(room, (length, -1))
        if at < len(room):
            left, chosen = room.pop(at)
        else:
            left, chosen = capacity, len(bins)
            bins.append([])
        bins[chosen].append(length)
        insort(room, (left - length, chosen))
    return bins


def fillings(counts: dict[int, int], sizes: list[int], room: int) -> Iterator[tuple[int, ...]]:
    """Undominated ways to fill ``room``, fullest first: none leaves space for a length still there."""
    fitting = [s for s in sizes[:bisect_left(sizes, room + 1)] if counts[s]]
    # Bit t of reach[k] tells whether the lengths from number k on can sum to t.
    reach, mask = [1], (2 << room) - 1
    for length in reversed(fitting):
        sums, copies, step = reach[-1], min(counts[length], room // length), 1
        while copies:
            step = min(step, copies)
            sums |= sums << step * length & mask
            copies, step = copies - step, 2 * step
        reach.append(sums)
    reach.reverse()

    def exact(total: int, start: int) -> Iterator[tuple[int, ...]]:
        """All fillings that sum to ``total`` with lengths from number ``start`` on, those of large pieces first."""
        if not total:
            yield ()
            return
        for k in range(bisect_left(fitting, total + 1) - 1, start - 1, -1):
            for copies in range(1, min(counts[fitting[k]], total // fitting[k]) + 1):
                rest = total - copies * fitting[k]
                if reach[k + 1] >> rest & 1:
                    for others in exact(rest, k + 1):
                        yield (*others, *[fitting[k]] * copies)

    # A filling that wastes some room holds every piece that would fit there.
    small, held = 0, 0
    for waste in range(room + 1):
        while small < len(fitting) and fitting[small] <= waste:
            held += counts[fitting[small]] * fitting[small]
            small += 1
        rest = room - waste - held
        if rest < 0:
            return
        if reach[small] >> rest & 1:
            forced = [s for s in reversed(fitting[:small]) for _ in range(counts[s])]
            for others in exact(rest, small):
                yield (*others, *forced)


def completions(counts: dict[int, int], sizes: list[int], room: int) -> Iterator[tuple[int, ...]]:
    """:func:`fillings`, without keeping its table while only the first is in use.

    ``counts`` must be the same whenever the next filling is taken.
    """
    yield next(fillings(counts, sizes, room))
    yield from islice(fillings(counts, sizes, room), 1, None)


def pack_lengths(lengths: list[int], capacity: int, branches: int = MOST_BRANCHES) -> list[list[int]]:
    """Bins of lengths, each summing to at most ``capacity``; as few as the search finds."""
    best = best_fit(lengths, capacity)
    least = -(-sum(lengths) // capacity)
    if len(best) <= least:
        return best
    counts: dict[int, int] = {}
    for length in lengths:
        counts[length] = counts.get(length, 0) + 1
    sizes, total = sorted(counts), sum(lengths)
    tried = 0
    # Depth-first: each level holds its bin's remaining choices and the one in use.
    chosen: list[list[int]] = []
    levels: list[tuple[int, Iterator[tuple[int, ...]]]] = []
    waste, left = 0, total

    def open_bin() -> None:
        largest = next(s for s in reversed(sizes) if counts[s])
        counts[largest] -= 1
        levels.append((largest, completions(counts, sizes, capacity - largest)))

    if left:
        open_bin()
    while levels and tried < branches + len(best):
        largest, choices = levels[-1]
        if len(chosen) == len(levels):  # back from below: undo this level's filling
            undone = chosen.pop()
            for length in undone[1:]:
                counts[length] += 1
            waste -= capacity - sum(undone)
            left += sum(undone)
        filling = next(choices, None)
        tried += 1
        if filling is None:
            counts[largest] += 1
            levels.pop()
            continue
        bin_ = [largest, *filling]
        for length in filling:
            counts[length] -= 1
        chosen.append(bin_)
        waste += capacity - sum(bin_)
        left -= sum(bin_)
        if not left:
            if len(chosen) < len(best):
                best = [list(b) for b in chosen]
                if len(best) <= least:
                    break
        elif -(-(total + waste) // capacity) < len(best):
            open_bin()
    return best


def places(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each piece and its offset there."""
    waiting: dict[int, list[int]] = {}
    for k in range(len(lengths) - 1, -1, -1):
        waiting.setdefault(int(lengths[k]), []).append(k)
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for number, content in enumerate(pack_lengths(lengths.tolist(), capacity)):
        offset = 0
        for length in content:
            k = waiting[length].pop()
            bins[k], offsets[k] = number, offset
            offset += length
    return bins, offsets


def group_count(docs: DataFrame) -> int:
    """Groups for the pieces of ``docs``, judged by the bytes of their texts, which takes no tokenizing."""
    return groups_of(docs, F.coalesce(F.octet_length("text"), F.lit(0)) / 4)


def groups_of(rows: DataFrame, tokens: Column) -> int:
    """Groups of bounded size for rows of so many tokens."""
    return max(1, round((rows.agg(F.sum(tokens + PIECE_COST)).first()[0] or 0) / GROUP_TOKENS))


def pack(pieces: DataFrame, capacity: int, groups: int | None = None) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; column ``length`` must lie between 1 and ``capacity``.

    Pieces are dealt to groups at random but reproducibly, so no key can make a group
    large.  Their number is taken from the lengths, which computes ``pieces`` once more,
    unless ``groups`` gives it.  Sequences have no gaps: offsets run on from piece to piece.
    """
    pieces = pieces.drop("sequence_id", "offset")
    groups = groups or groups_of(pieces, F.col("length"))

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        bins, offsets = places(table["length"].to_numpy(), capacity)
        group = table["packing_group"][0].as_py()
        return table.drop_columns(["packing_group"]).append_column("sequence_id", pa.array(bins + (group << 32))).append_column("offset", pa.array(offsets))

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    keys = [F.col(f.name) for f in pieces.schema.fields if f.dataType.simpleString() in ("bigint", "int", "string")]
    # The row's number within its task tells apart repeated rows.
    dealt = pieces.withColumn("packing_group", F.pmod(F.xxhash64(*keys, F.monotonically_increasing_id()), F.lit(groups)))
    return dealt.groupBy("packing_group").applyInArrow(run, f"{types}, sequence_id bigint, offset bigint")
