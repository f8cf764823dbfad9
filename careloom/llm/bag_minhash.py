"""BagMinHash signatures (Ertl, 2018), whose collision rate is the weighted Jaccard similarity.

Weights are discretised to integer counts. Each weight level of each element has its own unit-rate
Poisson process, whose points are assigned to random signature components. A component stores the
earliest point across all levels covered by the bag. Rather than visiting every level, one process
represents a range of levels and is bisected only if its first point is early enough to affect the
signature, so the cost per element is logarithmic in its weight.

Times are integer ticks, so that a point has exactly the same time in every bag and on every
machine.
"""

import numpy as np

from careloom.llm.shingles import Bags, enumerate_repeats, mix64

_TICKS = 2**44
_COMPONENT_BITS = 24


def bag_signatures(bags: Bags, size: int) -> np.ndarray:
    """Compute a signature of ``size`` components for each bag. Bags must be non-empty."""
    weights = np.bincount(bags.owners, bags.counts)
    signatures = np.full((len(weights), size), np.iinfo(np.int64).max)
    # Most bags fill every component within this time horizon. The rest retry with it doubled.
    horizons = (size * (np.log(size) + 2.5) * _TICKS / weights).astype(np.int64)
    while len(bags.owners):
        _update_signatures(signatures, horizons, _first_points(bags, horizons))
        unfinished = (signatures.max(axis=1) > horizons)[bags.owners]
        bags, horizons = Bags(*(column[unfinished] for column in bags)), 2 * horizons
    return signatures


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Hash each LSH band of consecutive components to a signed key, salted by band index."""
    rows = signatures.view(np.uint64).reshape(len(signatures), bands, -1)
    return mix64(
        mix64(rows, np.arange(rows.shape[2])).sum(axis=2), np.arange(bands)
    ).view(np.int64)


def _exponential_wait_times(draws: np.ndarray) -> np.ndarray:
    """Convert the high bits of random draws to unit-mean exponential waiting times, in ticks."""
    uniform = ((draws >> _COMPONENT_BITS).view(np.int64) + 0.5) / 2 ** (
        64 - _COMPONENT_BITS
    )
    return (np.log(uniform) * -_TICKS).astype(np.int64)


def _first_points(bags: Bags, horizons: np.ndarray) -> list[np.ndarray]:
    """Return the bag index, seed and first arrival time of each covered level within its horizon.

    The hierarchy starts from the ranges (0, 1], (1, 2], (2, 4] and so on. When a range is split,
    a random half inherits its first point, and the other half starts a new process at that time.
    """

    def hash_ranges() -> np.ndarray:
        return mix64(bags.elements[entry], (low << 32) + width)

    entry, exponent = enumerate_repeats(np.frexp(bags.counts - 1)[1] + 1)
    low = (1 << exponent) >> 1
    width = np.maximum(low, 1)
    time, levels = _exponential_wait_times(hash_ranges()) // width, []
    while len(entry):
        within_horizon = time <= horizons[bags.owners[entry]]
        active_idx = np.flatnonzero(within_horizon & (low < bags.counts[entry]))
        entry, low, width, time = (
            column[active_idx] for column in (entry, low, width, time)
        )
        draws, split = mix64(hash_ranges()), width > 1
        levels.append((bags.owners[entry[~split]], draws[~split], time[~split]))
        entry, low, half, time, draws = (
            c[split] for c in (entry, low, width >> 1, time, draws)
        )
        in_upper_half = (draws & 1).view(np.int64)
        entry, width = np.tile(entry, 2), np.tile(half, 2)
        low = np.concatenate(
            [low + in_upper_half * half, low + (1 - in_upper_half) * half]
        )
        time = np.concatenate([time, time + _exponential_wait_times(draws) // half])
    return [np.concatenate(column) for column in zip(*levels)]


def _update_signatures(
    signatures: np.ndarray, horizons: np.ndarray, levels: list[np.ndarray]
) -> None:
    """Update signatures in place with each level's points up to its horizon.

    Points are drawn in batches sized to the expected number remaining.
    """
    bag_idx, seed, time = levels
    size, num_drawn = signatures.shape[1], np.zeros_like(bag_idx)
    while len(bag_idx):
        steps = (horizons[bag_idx] - time) // _TICKS + 1
        level, step = enumerate_repeats(steps)
        draws = mix64(seed[level], num_drawn[level] + step)
        cumulative_wait = np.concatenate(
            [[0], np.cumsum(_exponential_wait_times(draws))]
        )
        ends = np.cumsum(steps)
        time_offset = time - cumulative_wait[ends - steps]
        component = (
            draws.view(np.int64) & (2**_COMPONENT_BITS - 1)
        ) * size >> _COMPONENT_BITS
        arrival_times = time_offset[level] + cumulative_wait[:-1]
        np.minimum.at(
            signatures.ravel(), bag_idx[level] * size + component, arrival_times
        )
        time = time_offset + cumulative_wait[ends]
        active = time <= horizons[bag_idx]
        bag_idx, seed, time, num_drawn = (
            c[active] for c in (bag_idx, seed, time, num_drawn + steps)
        )
