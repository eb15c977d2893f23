"""Near-duplicates by SimHash: texts whose fingerprints differ in few bits.

Two fingerprints that differ in at most two of six bit blocks agree in the other four. For each of the
fifteen choices of four blocks, the fingerprints that share these bits meet in one task, which sorts
them by Gray rank, so that neighbours share as many bits as possible, and builds a hierarchical index:
the bits that all fingerprints below a node have in common are factored into that node. A search goes
down from the top, adds up the differences in the factored bits, and leaves out a whole group as soon
as the sum exceeds the limit. A group has at most two blocks of free bits, so whatever the data it
holds no more than four million different fingerprints.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from matchday.llm.batches import as_bytes, map_batches
from matchday.llm.components import connected_components
from matchday.session import materialize

BLOCKS = (11, 11, 11, 11, 10, 10)
FANOUT = 8
QUERIES_AT_ONCE = 50_000
ALL_BITS = np.uint64(0xFFFFFFFFFFFFFFFF)


def _block_masks() -> list[int]:
    masks, shift = [], 0
    for width in BLOCKS:
        masks.append(((1 << width) - 1) << shift)
        shift += width
    return masks


def shared_masks(max_bits: int) -> list[int]:
    """Masks of the blocks that can stay equal when ``max_bits`` blocks hold all differences."""
    return [sum(chosen) for chosen in combinations(_block_masks(), len(BLOCKS) - max_bits)]


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """64 bits: each is set if over half the hashed word shingles have it; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))) or [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), np.uint64, len(shingles))
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(shingles)).view(np.uint64)[0])


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each value in Gray order, where consecutive values differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values ^ (values >> np.uint64(shift))
    return values


def _pairs_within(values: np.ndarray, group: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of one group that differ in at most ``max_bits`` bits.

    Groups lie together, each in Gray order. Level 0 holds the values; a node of a higher level
    covers up to ``FANOUT`` nodes of one group and keeps their common bits.
    """
    pattern, shared, owner = values, np.full(len(values), ALL_BITS), group
    levels = []
    while True:
        first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        place = np.arange(len(owner)) - np.repeat(first, np.diff(np.r_[first, len(owner)]))
        start = np.flatnonzero(place % FANOUT == 0)
        size = np.diff(np.r_[start, len(owner)])
        parent = np.repeat(np.arange(len(start)), size)
        alike = np.bitwise_and.reduceat(shared, start) & ~np.bitwise_or.reduceat(pattern ^ pattern[start][parent], start)
        levels.append((pattern, shared & ~alike[parent], start, size))
        pattern, shared, owner = pattern[start], alike, owner[start]
        if len(start) == len(first):
            break
    tops = np.repeat(np.arange(len(owner)), np.diff(np.r_[np.flatnonzero(np.r_[True, group[1:] != group[:-1]]), len(group)]))
    left, right = [], []
    for at in range(0, len(values), QUERIES_AT_ONCE):
        query = np.arange(at, min(at + QUERIES_AT_ONCE, len(values)))
        node = tops[query]
        apart = np.bitwise_count((values[query] ^ pattern[node]) & shared[node])
        for below, own, start, size in reversed(levels):
            near = apart <= max_bits
            query, node, apart = query[near], node[near], apart[near]
            count = size[node]
            child = np.repeat(start[node] - np.r_[0, count.cumsum()[:-1]], count) + np.arange(count.sum())
            query, apart, node = np.repeat(query, count), np.repeat(apart, count), child
            apart = apart + np.bitwise_count((values[query] ^ below[node]) & own[node])
        near = (apart <= max_bits) & (query < node)
        left.append(query[near])
        right.append(node[near])
    return np.concatenate(left), np.concatenate(right)


def _smallest_reachable(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    root = np.arange(size)
    while True:
        low = np.minimum(root[left], root[right])
        after = root.copy()
        np.minimum.at(after, root[left], low)
        np.minimum.at(after, root[right], low)
        after = after[after]
        if (after == root).all():
            return root
        root = after


def linked_fingerprints(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links that connect all fingerprints within ``max_bits`` bits of one another, directly or in steps.

    ``fingerprints`` has one column of different 64-bit numbers. A task returns one link per
    fingerprint to the smallest one that it reaches there, not all its pairs.
    """
    name = fingerprints.columns[0]
    masks = [m - (1 << 64) if m >> 63 else m for m in shared_masks(max_bits)]
    spread = fingerprints.select(F.col(name).alias("value"), F.explode(F.array(*map(F.lit, range(len(masks))))).alias("mask"))
    mask = F.element_at(F.array(*(F.lit(m).cast("bigint") for m in masks)), F.col("mask") + 1)
    spread = spread.withColumn("common", F.col("value").bitwiseAND(mask)).repartition("mask", "common")

    def search(batches):
        found = [b for b in batches if b.num_rows]
        if not found:
            return
        table = pa.Table.from_batches(found)
        value, choice, common = (table.column(c).to_numpy() for c in ("value", "mask", "common"))
        order = np.lexsort((gray_rank(value.view(np.uint64)), common, choice))
        value, choice, common = value[order], choice[order], common[order]
        group = np.cumsum(np.r_[False, (choice[1:] != choice[:-1]) | (common[1:] != common[:-1])])
        several = np.bincount(group)[group] > 1
        if not several.any():
            return
        value, group = value[several], group[several]
        left, right = _pairs_within(value.view(np.uint64), group, max_bits)
        nodes, at = np.unique(value, return_inverse=True)
        root = _smallest_reachable(len(nodes), at[left], at[right])
        linked = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[root[linked]])], ["high", "low"])

    return spread.mapInArrow(search, "high bigint, low bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (a signed 64-bit number) and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reached through fingerprints that differ in at most
    ``max_bits`` bits, the row's own included. A NULL or empty text has fingerprint 0 and is linked
    like any other. A row without ``doc_id`` links its neighbours, but never names a component.
    """
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = np.array([fingerprint(x, shingle_words) for x in as_bytes(batch.column("text"))], np.uint64).view(np.int64)
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "fingerprint"])

    id_type = dict(docs.dtypes)["doc_id"]
    printed = materialize(map_batches(docs.select("doc_id", "text"), work, f"doc_id {id_type}, fingerprint bigint"), "fingerprints")
    distinct = materialize(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-ids")
    groups = connected_components(linked_fingerprints(distinct.select("fingerprint"), max_bits))
    named = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    components = materialize(named.join(smallest, "component").select("fingerprint", "component_id"), "components")
    return printed.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")
