"""Compute MinHash signatures and compare them incrementally with a Bayesian stopping rule.

The rule comes from BayesLSH-Lite (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search", 2012).
"""

import math
from dataclasses import dataclass

import numpy as np

from flowwarden.llm.words import HashSequences, mix64

# Chosen so that the comparison results of one step fit in a 32-bit mask.
HASHES_PER_STEP = 32


@dataclass(frozen=True)
class SignatureScheme:
    """Signature length and LSH banding parameters for a similarity ``threshold``.

    ``tolerance`` bounds both the probability that a pair at the threshold collides in no band and, at each step,
    the posterior probability that a pruned pair reaches the threshold.
    """

    threshold: float
    tolerance: float

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.tolerance < 1):
            raise ValueError(
                "the threshold must be in (0, 1] and the tolerance in (0, 1)"
            )

    @property
    def _agreement(self) -> float:
        return min(self.threshold, 1 - 1e-9)

    @property
    def band_width(self) -> int:
        """The largest band width at which a pair at the threshold collides with probability at least 0.3."""
        return min(
            max(int(math.log(0.3) / math.log(self._agreement)), 1), HASHES_PER_STEP
        )

    @property
    def bands_per_step(self) -> int:
        return HASHES_PER_STEP // self.band_width

    @property
    def steps(self) -> int:
        n_bands = math.log(self.tolerance) / math.log1p(
            -(self._agreement**self.band_width)
        )
        return math.ceil(n_bands / self.bands_per_step)

    def band_starts(self) -> list[int]:
        """Return the start offset of each band in the signature. No band spans two steps."""
        band_offsets = range(0, self.bands_per_step * self.band_width, self.band_width)
        return [
            step * HASHES_PER_STEP + offset
            for step in range(self.steps)
            for offset in band_offsets
        ]

    def posterior(self, n_compared: int) -> np.ndarray:
        """Return P(similarity >= threshold) for 0 to ``n_compared`` matches, assuming a uniform prior.

        The posterior after m matches is Beta(m + 1, n_compared - m + 1), whose tail is a binomial sum.
        """
        trials = n_compared + 1
        successes = np.arange(n_compared + 1)
        log_binom_coeffs = np.concatenate(
            [[0], np.cumsum(np.log((trials - successes[:-1]) / successes[1:]))]
        )
        log_probs = successes * math.log(self._agreement) + (
            trials - successes
        ) * math.log1p(-self._agreement)
        return np.cumsum(np.exp(log_binom_coeffs + log_probs))

    def matches_needed(self) -> list[int]:
        """Return the minimum cumulative match count a pair needs after each step to avoid pruning."""
        hash_counts = [HASHES_PER_STEP * (step + 1) for step in range(self.steps)]
        return [
            min(int(np.searchsorted(self.posterior(count), self.tolerance)), count)
            for count in hash_counts
        ]


def compute_signatures(sets: HashSequences, scheme: SignatureScheme) -> np.ndarray:
    """Compute one row of 16-bit MinHash values per set. Empty sets get all zeros."""
    multipliers = (
        mix64(np.arange(1, scheme.steps * HASHES_PER_STEP + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    hashes = sets.hashes.astype(np.uint32) | 1
    non_empty = np.flatnonzero(sets.lengths())
    starts = sets.bounds[non_empty]
    permuted = np.empty_like(hashes)
    min_hashes = np.zeros((len(multipliers), len(sets.bounds) - 1), np.uint64)
    for row, multiplier in zip(min_hashes, multipliers):
        row[non_empty] = np.minimum.reduceat(
            np.multiply(hashes, multiplier, out=permuted), starts
        )
    return mix64(min_hashes).T.astype("<u2", order="C")


def earlier_band_matches(
    signatures: np.ndarray,
    band: np.ndarray,
    anchor: np.ndarray,
    scheme: SignatureScheme,
) -> np.ndarray:
    """Return a bitmask per row of the bands before its own (up to 63) in which it matches its ``anchor`` row.

    Two rows with the same anchor and a common bit have already collided in an earlier band. In a cluster of very
    similar rows, this eliminates nearly all pairs.
    """
    starts = np.array(scheme.band_starts()[:63])
    is_equal = signatures == signatures[anchor]
    band_matches = np.logical_and.reduce(
        [is_equal[:, starts + offset] for offset in range(scheme.band_width)]
    )
    band_idx = np.arange(len(starts))
    return (band_matches & (band_idx < band[:, None])) @ (1 << band_idx)


def prune_pairs(
    signatures: np.ndarray,
    band: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    scheme: SignatureScheme,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the candidate pairs that may still reach the threshold after all steps.

    ``band`` is the band in which each row collided with its candidates. A pair that also collides in an earlier
    band is handled there, so each pair is emitted at most once.
    """
    band_masks = np.cumsum(
        [0, *(1 << start for start in scheme.band_starts()[: scheme.bands_per_step])]
    )
    match_counts = np.zeros(len(left), np.int32)
    for step, min_matches in enumerate(scheme.matches_needed()):
        if not len(left):
            break
        columns = np.ascontiguousarray(
            signatures[:, step * HASHES_PER_STEP : (step + 1) * HASHES_PER_STEP]
        )
        match_bits = np.packbits(
            columns.take(left, 0) == columns.take(right, 0), bitorder="little"
        ).view("<u4")
        match_counts += np.bitwise_count(match_bits)
        prior_hits = (
            match_bits
            & band_masks[
                np.clip(band - step * scheme.bands_per_step, 0, scheme.bands_per_step)
            ][left]
        )
        for shift in range(1, scheme.band_width):
            prior_hits &= match_bits >> shift
        keep_mask = (match_counts >= min_matches) & (prior_hits == 0)
        left = left[keep_mask]
        right = right[keep_mask]
        match_counts = match_counts[keep_mask]
    return left, right
