"""64-bit SimHash fingerprints of sliding windows, and an index for Hamming radius search.

The index uses multi-index hashing (Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index
Hashing", 2012).
"""

import numpy as np

from flowwarden.llm.batches import lengths_to_bounds, ranges, slice_by_size

_BLOCKS = 4
_BLOCK_VALUES = 1 << 16
_CANDIDATES_AT_ONCE = 1 << 18


def fingerprint(features: np.ndarray) -> np.uint64:
    """Compute the SimHash of the features by majority vote on each bit."""
    votes = np.unpackbits(features.view(np.uint8)).reshape(-1, 64).sum(axis=0)
    return np.packbits(votes > len(features) // 2).view(np.uint64)[0]


class BitCounts:
    """Prefix sums of each of the 64 feature bits, which give any window's bit counts in one subtraction.

    Several counters are packed into a machine word. Overflow between them cancels out in the subtraction, as long
    as the window size fits in one counter.
    """

    def __init__(self, features: np.ndarray, max_window_size: int):
        self.counter_bits = next(
            bits for bits in (8, 16, 32) if max_window_size < 1 << bits
        )
        self.ones = sum(1 << shift for shift in range(0, 64, self.counter_bits))
        self.totals = np.zeros((self.counter_bits, len(features) + 1), np.uint64)
        for bit, prefix_sums in enumerate(self.totals):
            np.cumsum((features >> bit) & self.ones, out=prefix_sums[1:])

    def fingerprints(self, window_size: int) -> np.ndarray:
        """Return the ``fingerprint`` of every sliding window of ``window_size`` features."""
        simhashes = np.zeros(max(self.totals.shape[1] - window_size, 0), "<u8")
        counts = np.empty_like(simhashes)
        high_bit = self.counter_bits - 1
        for bit, prefix_sums in enumerate(self.totals):
            np.subtract(
                prefix_sums[window_size:], prefix_sums[: len(simhashes)], out=counts
            )
            # The offset sets a counter's high bit if and only if the count exceeds half the window size.
            counts += ((1 << high_bit) - 1 - window_size // 2) * self.ones
            counts &= self.ones << high_bit
            counts >>= high_bit - bit
            simhashes |= counts
        return simhashes


class HammingIndex:
    """An index for finding all fingerprints within Hamming distance ``radius`` of a probe.

    Fingerprints are split into four 16-bit blocks, each with its own lookup table. Two fingerprints within the
    radius differ by at most ``radius // 4`` bits in some block, so each is indexed under all block values within
    that distance.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        self.tables = []
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _BLOCKS]
        for block in self._blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(keys, minlength=_BLOCK_VALUES).astype(np.int32)
            postings = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self.tables.append(
                (counts > 0, lengths_to_bounds(counts), counts, postings)
            )

    @staticmethod
    def _blocks(fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints.view("<u2").reshape(-1, _BLOCKS).T

    def search(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe indices and fingerprint indices of all distinct pairs within the radius."""
        matches = [np.zeros(0, np.int64)]
        for block, (occupied, starts, counts, postings) in zip(
            self._blocks(probes), self.tables
        ):
            hits = np.flatnonzero(occupied.take(block))
            keys = block[hits].astype(np.intp)
            start, count = starts[keys], counts[keys]
            for chunk in slice_by_size(count, _CANDIDATES_AT_ONCE):
                probe_idx = np.repeat(hits[chunk], count[chunk])
                entry_idx = postings[ranges(start[chunk], count[chunk])]
                in_radius = (
                    np.bitwise_count(
                        probes[probe_idx] ^ self.fingerprints.take(entry_idx)
                    )
                    <= self.radius
                )
                matches.append(
                    probe_idx[in_radius] * len(self.fingerprints) + entry_idx[in_radius]
                )
        return np.divmod(np.unique(np.concatenate(matches)), len(self.fingerprints))
