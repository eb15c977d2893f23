"""The packing program on invented histograms of lengths."""

import numpy as np
import pytest

from matchday.llm.packing import _best_fit, configurations, fractional_plan


def _histogram(capacity, pieces):
    counts = np.zeros(capacity + 1, np.int64)
    for length, times in pieces.items():
        counts[length] = times
    return counts


def _sequences(plan):
    return sum(times for times, _ in plan)


def _check_complete(plan, counts):
    packed = np.zeros_like(counts)
    for times, chosen in plan:
        assert sum(n * k for n, k in chosen.items()) < len(counts)
        for n, k in chosen.items():
            packed[n] += times * k
    assert (packed == counts).all()


def test_the_program_finds_configurations_that_best_fit_misses():
    # 51 + 26 + 23 and 27 + 27 + 23 + 23 fill 1500 sequences exactly; best fit puts 51 and 27 together.
    counts = _histogram(100, {51: 1000, 27: 1000, 26: 1000, 23: 2000})
    plan = configurations(counts)
    _check_complete(plan, counts)
    assert _sequences(plan) <= 1515 < 1800 < _sequences(_best_fit(counts, 100))


@pytest.mark.parametrize("seed", range(6))
def test_never_more_sequences_than_best_fit_nor_fewer_than_the_bound(seed):
    rng = np.random.default_rng(seed)
    capacity = int(rng.choice([60, 300, 700]))
    lengths = np.sort(rng.choice(np.arange(1, capacity + 1), rng.choice([1, 4, 8]), replace=False))
    counts = _histogram(capacity, dict(zip(lengths.tolist(), rng.integers(1, 5000, len(lengths)).tolist())))
    plan = configurations(counts)
    _check_complete(plan, counts)
    fractional, bound = fractional_plan(lengths, counts[lengths], capacity)
    assert (sum(times * chosen for times, chosen in fractional) >= counts[lengths] * (1 - 1e-9)).all()
    assert bound - 1e-6 <= _sequences(plan) <= _sequences(_best_fit(counts, capacity))
    assert sum(times for times, _ in fractional) >= bound - 1e-6


def test_many_lengths_share_classes():
    rng = np.random.default_rng(9)
    counts = np.append(0, rng.integers(0, 40, 400))
    plan = configurations(counts)
    _check_complete(plan, counts)
    assert _sequences(plan) <= _sequences(_best_fit(counts, 400))


def test_no_pieces_need_no_sequences():
    assert configurations(np.zeros(11, np.int64)) == []
