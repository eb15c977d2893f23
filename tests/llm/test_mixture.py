"""Mixture packing: every token once, full sequences, and the sources' shares in each of them."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from matchday.llm.mixture import Mixture, pack_mixture, place

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def docs(spark):
    """Invented prose of three sources, one of them with most of the words, and odd rows."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghilmnorstu", k=rng.randint(1, 7))) for _ in range(300)]
    rows = [(i, " ".join(rng.choices(words, k=rng.choice([3, 40, 200, 900]))), "a" if i % 10 < 7 else "b" if i % 10 < 9 else "c", 1) for i in range(400)]
    rows += [(900, None, None, 1), (901, "", "", 1), (902, "twice", "c", 1), (902, "twice", "c", 1), (None, "no id", "b", 1)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, length int").repartition(6).cache()


def _checked(pieces, capacity):
    """The pieces by sequence, after a look at their places."""
    sequences = defaultdict(list)
    for p in pieces:
        assert 0 < p.length == len(p.ids) // 4
        sequences[p.sequence_id].append(p)
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        size = sum(p.length for p in own)
        assert size == capacity or size < capacity and size & (size - 1) == 0
    assert sum(sum(p.length for p in own) < capacity for own in sequences.values()) <= capacity.bit_length()
    return sequences


@pytest.mark.parametrize("shares", [None, {"a": 1.0, "b": 1.0, "c": 1.0}])
def test_every_token_is_packed_once(docs, shares):
    pieces = pack_mixture(docs, FILE, capacity=256, least=16, shares=shares).collect()
    _checked(pieces, 256)
    texts = defaultdict(list)
    for p in pieces:
        texts[p.doc_id].append(p)
    encode = Tokenizer.from_file(FILE).encode
    for row in docs.collect():
        own = sorted(texts[row.doc_id], key=lambda p: p.start)
        ids = np.array([*encode(row.text or "", add_special_tokens=False).ids, 1], "<u4")
        assert {p.doc_tokens for p in own} == {len(ids)}
        if row.doc_id != 902:
            assert b"".join(p.ids for p in own) == ids.tobytes()
            assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
    assert sum(p.length for p in texts[902]) == 2 * texts[902][0].doc_tokens


def test_each_sequence_holds_the_sources_by_their_shares(docs):
    source = {r.doc_id: r.source or "" for r in docs.collect()}
    pieces = pack_mixture(docs, FILE, capacity=256, least=16).collect()
    total = sum(p.length for p in pieces)
    for name in "abc":
        share = sum(p.length for p in pieces if source[p.doc_id] == name) / total
        for own in _checked(pieces, 256).values():
            size = sum(p.length for p in own)
            if size == 256:
                assert abs(sum(p.length for p in own if source[p.doc_id] == name) - share * 256) <= 2 * 16


def test_sources_that_run_out_leave_their_room_to_others():
    mixture = Mixture.of(np.array([10_000, 100_000, 7]), np.array([1.0, 1.0, 0.5]), 64)
    assert mixture.tokens == 110_007
    starts = np.array([0, 0, 0])
    lengths = np.array([10_000, 100_000, 7])
    owner, before, size, position = place(mixture, np.arange(3), starts, lengths, 8)
    assert np.bincount(owner, size).tolist() == lengths.tolist()
    order = np.argsort(position)
    assert (position[order] == np.cumsum(size[order]) - size[order]).all()
    early = position < 64 * 250
    assert abs(size[early & (owner == 0)].sum() - size[early & (owner == 1)].sum()) < 64
    again = place(mixture, np.array([1]), np.array([60_001]), np.array([500]), 8)
    inside = (owner == 1) & (before >= 60_100) & (before + size <= 60_501)
    assert set(position[inside]) <= set(again[3].tolist())


def test_an_empty_table_gives_no_pieces(docs):
    assert pack_mixture(docs.limit(0), FILE).count() == 0
