"""Packing of token pieces into as few sequences of a fixed capacity as possible.

Only the histogram of piece lengths decides how sequences are filled, and it has no more entries than
the capacity, whatever the size of the corpus. The driver solves the configuration program over it: how
many sequences to fill with which configuration, a multiset of lengths that fit together, so that all
pieces are covered. Multiplicative weights solve its fractional form. Every length has a price, the dearest
configuration comes from an unbounded knapsack solved by dynamic programming, and the more of a length is
covered, the cheaper it gets. The same prices bound how few sequences there can be. The solution is rounded
down, and what it leaves goes where it fits best; if best fit alone needs fewer sequences, that is taken.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.batches import map_batches
from matchday.llm.chunks import word_encoder
from matchday.llm.positions import with_running_sum
from matchday.session import materialize


# The program tells apart at most this many classes of lengths; a class counts as long as its longest member.
CLASSES = 16
# Of a length, at most one part in this many is covered between two updates of the prices.
STEPS = 400
# How fast prices fall with the share covered. Much faster than that many steps, they would swing back and forth.
RATE = 60.0


def _dearest(prices: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable configuration: its value, and how often it holds each of the ``lengths``."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for i, (price, length) in enumerate(zip(prices.tolist(), lengths.tolist())):
        for at in range(length, capacity + 1, length):
            here = slice(at, min(at + length, capacity + 1))
            with_it = best[at - length:here.stop - length] + price
            better = with_it > best[here]
            if not better.any():
                continue
            best[here] = np.where(better, with_it, best[here])
            last[here] = np.where(better, i, last[here])
    chosen, room = np.zeros(len(lengths), np.int64), capacity
    while last[room] >= 0:
        chosen[last[room]] += 1
        room -= lengths[last[room]]
    return float(best[capacity]), chosen


def fractional_plan(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[list[tuple[float, np.ndarray]], float]:
    """Solve the program without whole numbers: how much to use of which configuration, and a lower bound for any solution.

    Together the configurations cover ``counts`` pieces of each of the ``lengths``.
    """
    covered, fair, bound = np.zeros(len(lengths)), np.zeros(len(lengths)), 0.0
    plan: dict[tuple[int, ...], float] = {}
    while covered.min(initial=1.0) < 1:
        prices = np.exp(-RATE * (covered - covered.min())) / counts
        value, chosen = _dearest(prices, lengths, capacity)
        held = chosen > 0
        times = float((counts[held] / chosen[held]).min()) / STEPS
        fair += times * prices / value
        bound = max(bound, float(prices @ counts) / value)
        plan[tuple(chosen.tolist())] = plan.get(tuple(chosen.tolist()), 0.0) + times
        covered += times * chosen / counts
    # No sequence is worth more than the dearest one, so whatever the prices, there are at least as many sequences as
    # all pieces are worth of these. Average prices often show that best.
    bound = max(bound, float(fair @ counts) / _dearest(fair, lengths, capacity)[0])
    return [(times, np.array(chosen)) for chosen, times in plan.items()], bound


def _classes(counts: np.ndarray) -> np.ndarray:
    """The class of each length, numbered from 0: single lengths where these are few, otherwise neighbours with about equal tokens."""
    lengths = np.flatnonzero(counts)
    if len(lengths) <= CLASSES:
        return np.searchsorted(lengths, np.arange(len(counts)))
    tokens = (counts * np.arange(len(counts))).cumsum()
    return np.unique(np.minimum((tokens - 1) * CLASSES // tokens[-1], CLASSES - 1), return_inverse=True)[1]


def _rounded(plan: list[tuple[float, np.ndarray]], left: np.ndarray, kind: np.ndarray) -> list[tuple[int, Counter]]:
    """Use each configuration a whole number of times, on the longest pieces left of each class; takes these off ``left``."""
    out = []
    for times, chosen in sorted(plan, key=lambda x: -x[0]):
        whole = int(times + 1e-9)
        while whole:
            config: Counter = Counter()
            for i in np.flatnonzero(chosen).tolist():
                members = np.flatnonzero((kind == i) & (left > 0))[::-1]
                needed = int(chosen[i])
                for length in members.tolist():
                    taken = min(needed, int(left[length]))
                    config[length] += taken
                    needed -= taken
                    if not needed:
                        break
                if needed:
                    break
            else:
                same = min(whole, *(int(left[n]) // k for n, k in config.items()))
                for n, k in config.items():
                    left[n] -= k * same
                out.append((same, config))
                whole -= same
                continue
            break
    return out


def _best_fit(left: np.ndarray, capacity: int, begun: Sequence[tuple[int, Counter]] = ()) -> list[tuple[int, Counter]]:
    """Put the pieces left, longest first, where the least room remains, also in sequences already ``begun``.

    Sequences filled alike are handled together.
    """
    by_room: list[list[tuple[int, Counter]]] = [[] for _ in range(capacity + 1)]
    filled = np.zeros(capacity + 1, bool)
    for times, chosen in begun:
        room = capacity - sum(n * k for n, k in chosen.items())
        by_room[room].append((times, chosen))
        filled[room] = True
    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        while count:
            rooms = np.flatnonzero(filled[length:])
            if len(rooms):
                room = length + int(rooms[0])
                times, chosen = by_room[room].pop()
                filled[room] = bool(by_room[room])
                used, each = min(times, count), 1
                if times > used:
                    by_room[room].append((times - used, chosen))
                    filled[room] = True
            else:
                room, chosen = capacity, Counter()
                each = min(count, capacity // length)
                used = count // each
            rest = room - each * length
            by_room[rest].append((used, chosen + Counter({length: each})))
            filled[rest] = True
            count -= used * each
    return [x for same in by_room for x in same]


def configurations(counts: np.ndarray) -> list[tuple[int, Counter]]:
    """How often to use which configuration; together they hold ``counts[n]`` pieces of each length ``n``."""
    capacity = len(counts) - 1
    simple = _best_fit(counts, capacity)
    kind = _classes(counts)
    lengths = np.flatnonzero(counts)
    if not len(lengths):
        return simple
    sizes = np.bincount(kind[lengths], counts[lengths])
    longest = np.array([lengths[kind[lengths] == i].max() if n else 0 for i, n in enumerate(sizes)])
    used = np.flatnonzero(sizes)
    plan, _ = fractional_plan(longest[used], sizes[used], capacity)
    left = counts.copy()
    begun = _rounded(plan, left, np.searchsorted(used, kind))
    solved = _best_fit(left, capacity, begun)
    return min(solved, simple, key=lambda x: sum(times for times, _ in x))


@dataclass
class Placement:
    """For each length, which run of its pieces goes to which sequences, as parallel arrays ordered by (length, first)."""

    key: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    each: np.ndarray
    offset: np.ndarray

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.key, length * RANKS + rank, side="right") - 1
        nth = rank - self.first[at]
        return self.sequence[at] + nth // self.each[at], self.offset[at] + nth % self.each[at] * length


RANKS = 1 << 48


def placement(plan: list[tuple[int, Counter]], capacity: int) -> Placement:
    used = np.zeros(capacity + 1, np.int64)
    rows, sequence = [], 0
    for times, chosen in plan:
        offset = 0
        for length, each in sorted(chosen.items(), reverse=True):
            rows.append((length * RANKS + used[length], used[length], sequence, each, offset))
            used[length] += times * each
            offset += length * each
        sequence += times
    return Placement(*np.array(sorted(rows), np.int64).reshape(-1, 5).T)


def pack(pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows that each need ``length`` (1 to ``capacity``) places.

    Offsets of a sequence follow each other without gaps from 0. ``order`` names columns that tell the
    rows apart; ``pieces`` is read several times and should be materialized.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    places = pieces.sparkSession.sparkContext.broadcast(placement(configurations(counts), capacity))
    ranked = with_running_sum(pieces.withColumn("_one", F.lit(1)), "_rank", "_one", ["length"], order).drop("_one")
    names = pieces.columns

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        sequence, offset = places.value.place(*(batch.column(c).to_numpy().astype(np.int64) for c in ("length", "_rank")))
        return pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(sequence), pa.array(offset)],
                                          [*names, "sequence_id", "offset"])

    schema = ", ".join([*(f"`{c}` {t}" for c, t in pieces.dtypes), "sequence_id bigint", "offset bigint"])
    return map_batches(ranked, work, schema, rows=100_000)


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Pieces of at most ``capacity`` ids of every row's text and the ``end_id`` after it.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it), ``length`` and
    ``ids_crc32``, the checksum of the piece's ids as little-endian unsigned 32-bit numbers.
    """
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoded = word_encoder(tokenizer).encode(batch.column("text"))
        ids, ends = encoded.values.to_numpy(), encoded.offsets.to_numpy()
        row, piece, start, length, check = [], [], [], [], []
        for i in range(len(encoded)):
            whole = np.append(ids[ends[i]:ends[i + 1]], end_id).astype("<u4")
            for n, at in enumerate(range(0, len(whole), capacity)):
                part = whole[at:at + capacity]
                for column, value in zip((row, piece, start, length, check), (i, n, at, len(part), crc32(part.tobytes()))):
                    column.append(value)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
             *(pa.array(x, pa.int64()) for x in (start, length, check))], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return map_batches(docs.select("doc_id", "text"), work, f"doc_id {dict(docs.dtypes)['doc_id']}, piece int, start bigint, length bigint, ids_crc32 bigint", rows=1024)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """Where every document's ids go: one row per piece, with its ``sequence_id`` and ``offset``.

    Only documents longer than ``capacity`` are cut. A NULL or empty text is its ``end_id`` alone.
    Repeated rows are packed each. ``tokenizer`` is a path that every executor can open.
    """
    pieces = materialize(cut_documents(docs, tokenizer, end_id, capacity), "pieces")
    return pack(pieces, capacity, ["doc_id", "piece", "ids_crc32"])
