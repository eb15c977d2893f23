"""Packing of token streams into windows that all hold the same mixture of sources.

Each source is a queue of its documents' tokens. Windows are filled by deficit round-robin: in every window
a source is owed its share of the room, takes it in pieces of a minimum length, and what it took too little
or too much is carried into the next window. As shares follow from the totals alone, the queues are cut into
runs of windows of known content; a run starts with what the ones before it left owing, and its tokens'
places can be computed wherever its documents lie.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.llm.batches import map_batches
from matchday.llm.chunks import word_encoder
from matchday.session import materialize

TEXTS_AT_ONCE = 1024
# Windows of a run. Longer runs carry deficits further, shorter ones are quicker to compute.
RUN = 64


@dataclass
class Mixture:
    """How much of each source lies before any position of the packed stream.

    ``reached`` are the positions at which a source runs out, and ``taken`` what each source has given by
    then; in between, every source gives at its own steady rate.
    """

    capacity: int
    reached: np.ndarray
    taken: np.ndarray

    @classmethod
    def of(cls, totals: np.ndarray, weights: np.ndarray, capacity: int) -> Mixture:
        """Sources give by ``weights``; when one runs out, the others share its part by theirs."""
        left, taken = totals.astype(np.int64), [np.zeros(len(totals), np.int64)]
        while left.any():
            rate = np.where(left > 0, weights, 0.0)
            first = np.min(left[left > 0] / rate[left > 0])
            given = np.where(left <= rate * first * (1 + 1e-12), left, np.floor(rate * first).astype(np.int64))
            taken.append(taken[-1] + given)
            left = left - given
        steps = np.array(taken)
        return cls(capacity, steps.sum(1), steps)

    @property
    def tokens(self) -> int:
        return int(self.reached[-1])

    def starts(self, runs: np.ndarray) -> np.ndarray:
        """How many tokens of each source lie before each run; runs are as long as ``RUN`` windows, but for rounding."""
        at = np.minimum(runs * self.capacity * RUN, self.tokens)
        return np.column_stack([np.floor(np.interp(at, self.reached, x)).astype(np.int64) for x in self.taken.T])

    def runs_of(self, source: int, first: int, last: int) -> np.ndarray:
        """Runs that may hold the tokens ``first`` to ``last`` of a source."""
        given = self.taken[:, source]
        used = slice(0, int(np.searchsorted(given, given[-1])) + 1)
        near = np.interp([first, last + 1], given[used], self.reached[used]) // (self.capacity * RUN)
        return np.arange(max(0, int(near[0]) - 1), min(int(near[1]) + 2, -(-self.tokens // (self.capacity * RUN))))

    def tail(self) -> np.ndarray:
        """Where sequences begin after the last full one: what is left is cut into powers of two, which need no padding."""
        full, rest = divmod(self.tokens, self.capacity)
        sizes = [1 << i for i in range(rest.bit_length()) if rest >> i & 1][::-1]
        return full * self.capacity + np.cumsum([0, *sizes])[:len(sizes)]

    def sequence(self, position: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence that holds each position of the stream, and the offset there."""
        tail, full = self.tail(), self.tokens // self.capacity
        if not len(tail):
            return position // self.capacity, position % self.capacity
        at = np.maximum(np.searchsorted(tail, position, side="right") - 1, 0)
        late = position >= full * self.capacity
        return np.where(late, full + at, position // self.capacity), np.where(late, position - tail[at], position % self.capacity)


    def rooms(self, begin: int, end: int) -> np.ndarray:
        """The room of each window between two positions; the first and last may go on outside."""
        inner = np.arange(begin // self.capacity + 1, -(-end // self.capacity)) * self.capacity
        tail = self.tail()
        return np.diff(np.unique(np.concatenate([[begin, end], inner, tail[(tail > begin) & (tail < end)]])))


def _in_turn(order: np.ndarray, wanted: np.ndarray, room: np.ndarray) -> np.ndarray:
    """What each queue gets if they are served in ``order`` until the room is used up."""
    wanted = np.take_along_axis(wanted, order, 1)
    given = np.clip(room[:, None] - np.cumsum(wanted, axis=1) + wanted, 0, wanted)
    served = np.zeros_like(given)
    np.put_along_axis(served, order, given, 1)
    return served


def take_turns(queues: np.ndarray, rooms: np.ndarray, least: int) -> np.ndarray:
    """Deficit round-robin: what each window (second axis) of each run (first) takes from each queue (third).

    ``queues`` holds the tokens per run and source, ``rooms`` those per run and window; both add up to the
    same per run. Queues give multiples of ``least`` unless little is left. All runs are served side by side.
    """
    # Deficits are counted in parts of a token, as many as the run has tokens, so that nothing is rounded.
    parts = np.maximum(queues.sum(1), 1)[:, None]
    left, owed = queues.copy(), np.zeros_like(queues)
    taken = np.zeros((*rooms.shape, queues.shape[1]), np.int64)
    for window, room in enumerate(rooms.T):
        owed += queues * room[:, None]
        whole = np.minimum(np.maximum(owed // (parts * least), 0) * least, left)
        take = _in_turn(np.argsort(-owed, axis=1, kind="stable"), whole, room)
        while (take.sum(1) < room).any():
            # What is still free goes to those owed most, who may borrow from their next windows.
            order = np.argsort(take * parts - owed, axis=1, kind="stable")
            take += _in_turn(order, np.minimum(left - take, least), room - take.sum(1))
        taken[:, window] = take
        left -= take
        owed -= take * parts
    return taken


def _segments(mixture: Mixture, runs: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each run, window and source: the first token taken, how many, and their place in the stream."""
    begin, end = mixture.starts(runs), mixture.starts(runs + 1)
    rooms = [mixture.rooms(*x) for x in zip(begin.sum(1).tolist(), end.sum(1).tolist())]
    width = max(map(len, rooms))
    room = np.array([np.pad(x, (0, width - len(x))) for x in rooms])
    taken = take_turns(end - begin, room, least)
    first = begin[:, None] + taken.cumsum(1) - taken
    place = (begin.sum(1)[:, None] + room.cumsum(1) - room)[:, :, None] + taken.cumsum(2) - taken
    return first, taken, place


def place(mixture: Mixture, source: np.ndarray, start: np.ndarray, length: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Cut stretches of ``length`` tokens from ``start`` of their sources' queues where the windows end.

    Returns per piece: the number of its stretch, the tokens of the stretch before it, its length and its place in the stream.
    """
    chosen = [(s, np.flatnonzero(source == s)) for s in np.unique(source)]
    runs = np.unique(np.concatenate([mixture.runs_of(s, start[at].min(), (start[at] + length[at]).max() - 1) for s, at in chosen]))
    segments = _segments(mixture, runs, least)
    found = []
    for s, at in chosen:
        first, taken, position = (x[:, :, s][segments[1][:, :, s] > 0] for x in segments)
        low = np.searchsorted(first + taken, start[at], side="right")
        times = np.searchsorted(first, start[at] + length[at], side="left") - low
        owner = np.repeat(at, times)
        segment = np.arange(times.sum()) + np.repeat(low - times.cumsum() + times, times)
        begin = np.maximum(first[segment], start[owner])
        size = np.minimum(first[segment] + taken[segment], start[owner] + length[owner]) - begin
        found.append((owner, begin - start[owner], size, position[segment] + begin - first[segment]))
    return tuple(np.concatenate(x) for x in zip(*found))


def queued_tokens(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """The ids of every text and the ``end_id`` after it, with the tokens of its source before it in the same ``part``."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(tokenizer), TaskContext.get().partitionId()
        queued: dict[str, int] = {}
        for batch in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, TEXTS_AT_ONCE)):
            encoded = encoder.encode(batch.column("text"))
            ids, ends = encoded.values.to_numpy().astype("<u4"), encoded.offsets.to_numpy()
            last = np.array([end_id], "<u4").tobytes()
            whole = [ids[a:b].tobytes() + last for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            before = []
            for source, text in zip(batch.column("source").to_pylist(), whole):
                before.append(queued.get(source, 0))
                queued[source] = before[-1] + len(text) // 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"), pa.array(whole, pa.binary()), pa.array(np.diff(ends) + 1, pa.int64()),
                 pa.array([part] * len(whole), pa.int32()), pa.array(before, pa.int64())], ["doc_id", "source", "ids", "doc_tokens", "part", "before"])

    rows = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), "text")
    return rows.mapInArrow(encode, f"doc_id {dict(docs.dtypes)['doc_id']}, source string, ids binary, doc_tokens bigint, part int, before bigint")


def pack_mixture(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 2048, shares: Mapping[str, float] | None = None,
                 least: int = 64) -> DataFrame:
    """Pack all tokens of ``docs`` (``doc_id``, ``source``, ``text``) into sequences that mix the sources evenly.

    Every sequence holds the sources by their ``shares``, by default those that they have of all tokens, but
    for pieces of ``least`` tokens, which later sequences make up for. A source without a share counts as 1;
    once a source has run out, the others share its room. All sequences are full except a few last ones, whose
    lengths are powers of two. ``capacity`` should be a power of two as well.

    Returns one row per piece: ``doc_id``, ``start`` (ids of its document before it), ``length``, ``ids``
    (little-endian unsigned 32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` there. A NULL or
    empty text is its ``end_id`` alone, a NULL source is an empty one, and repeated rows are packed each. The
    number of sources, not of documents, must fit into memory. ``tokenizer`` is a path that every executor can open.
    """
    queued = materialize(queued_tokens(docs, tokenizer, end_id), "queued-tokens")
    parts = queued.groupBy("source", "part").agg(F.sum("doc_tokens").alias("tokens"))
    totals = {r["source"]: r["tokens"] for r in parts.groupBy("source").agg(F.sum("tokens").alias("tokens")).orderBy("source").collect()}
    schema = (f"doc_id {dict(docs.dtypes)['doc_id']}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")
    if not totals:
        return docs.sparkSession.createDataFrame([], schema)
    sizes = np.array(list(totals.values()), np.int64)
    weights = sizes.astype(float) if shares is None else np.array([float(shares.get(x, 1.0)) for x in totals])
    mixture = docs.sparkSession.sparkContext.broadcast(Mixture.of(sizes, weights, capacity))
    number = {name: i for i, name in enumerate(totals)}
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # Written first, so that Spark knows how small they are and leaves the ids where they lie.
    bases = materialize(parts.select("source", "part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("base")), "queue-starts")
    placed = queued.join(bases, ["source", "part"]).select("doc_id", "source", "ids", "doc_tokens", (F.col("base") + F.col("before")).alias("start"))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        start, length = (batch.column(c).to_numpy() for c in ("start", "doc_tokens"))
        source = np.array([number[x] for x in batch.column("source").to_pylist()])
        row, first, size, position = place(mixture.value, source, start, length, least)
        texts = batch.column("ids").to_pylist()
        pieces = [texts[i][4 * a:4 * (a + n)] for i, a, n in zip(row.tolist(), first.tolist(), size.tolist())]
        sequence, offset = mixture.value.sequence(position)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(row)), pa.array(first), pa.array(size), pa.array(pieces, pa.binary()), pa.array(length[row]),
             pa.array(sequence), pa.array(offset)], ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return map_batches(placed, work, schema, rows=TEXTS_AT_ONCE)
