"""Weighted word shingles, ProbMinHash signatures and exact probability Jaccard similarity.

The similarity is defined in Moulton and Jiang, "Maximally Consistent Sampling and the Jaccard Index
of Probability Distributions" (2018). With equal weights it reduces to the standard Jaccard index.
The signature algorithm is from Ertl, "ProbMinHash" (2020).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from eventknit.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_bounds,
    hash_windows,
    lookup_sorted,
    concat_ranges,
    run_start_mask,
    mix64,
    ragged_indices,
)
from eventknit.llm.texts import TextBlock

ARRIVAL_BATCH_SIZE = 2**15
# Floating-point tolerance, so a similarity exactly at the threshold still counts as a match.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class Shingles:
    """The sorted `hashes` of each text's distinct shingles, with `weights` that sum to 1."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: TextBlock, n_words: int) -> Shingles:
        """Build ASCII-lowercased shingles of `n_words` words. A shorter text yields one shingle.

        A shingle that occurs n times has weight 1 + ln n, so a single repeated line cannot make
        two otherwise different texts similar.
        """
        block_results = [_count_shingles(block, n_words) for block in texts.blocks()]
        hashes, frequencies, counts = map(np.concatenate, zip(*block_results))
        weights = 1 + np.log(frequencies)
        bounds = sizes_to_bounds(counts)
        totals = np.add.reduceat(weights, bounds[:-1])
        return cls(hashes, weights / np.repeat(totals, counts), bounds)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def signatures(self, size: int) -> np.ndarray:
        """Compute a ProbMinHash signature of `size` registers for each text.

        The probability that two texts match in a register equals their similarity.

        Each shingle seeds a Poisson process with its weight as the rate. Each arrival is assigned
        to a random register, which keeps the shingle with the earliest arrival. Sampling stops for
        a shingle once it can no longer update any register, usually after one arrival.
        """
        min_times = np.full(len(self) * size, np.inf)
        signatures = np.zeros(len(self) * size, np.uint64)
        hashes = self.hashes
        rates = self.weights
        last_times = 0.0
        text_indices = np.repeat(np.arange(len(self)), np.diff(self.bounds))
        n_sampled = 0
        while len(hashes):
            n_steps = max(1, min(n_sampled, ARRIVAL_BATCH_SIZE // len(hashes)))
            counters = np.arange(
                n_sampled + 1, n_sampled + n_steps + 1, dtype=np.uint64
            )
            random_bits = mix64(hashes + counters[:, None] * GOLDEN_GAMMA)
            interarrival_times = -np.log(((random_bits >> 16) + 0.5) / 2**48) / rates
            interarrival_times[0] += last_times
            arrival_times = np.cumsum(interarrival_times, axis=0)
            registers = text_indices * size + (
                (random_bits & 0xFFFF) * size >> 16
            ).astype(np.int64)
            np.minimum.at(min_times, registers.ravel(), arrival_times.ravel())
            is_min = min_times[registers] == arrival_times
            signatures[registers[is_min]] = np.broadcast_to(hashes, is_min.shape)[
                is_min
            ]

            is_active = (
                arrival_times[-1]
                < min_times.reshape(-1, size).max(axis=1)[text_indices]
            )
            hashes = hashes[is_active]
            rates = rates[is_active]
            text_indices = text_indices[is_active]
            last_times = arrival_times[-1, is_active]
            n_sampled = n_sampled + n_steps
        return signatures.reshape(-1, size)

    def similarity(self, left_index: int, right_index: int) -> float:
        """Compute the exact probability Jaccard similarity of two texts.

        This is the sum, over shared shingles i, of 1 / sum_j max(x_j / x_i, y_j / y_i). Sorting by
        x / y turns each inner sum into two cumulative sums.
        """
        left = self._span(left_index)
        right = self._span(right_index)
        matches = lookup_sorted(self.hashes[right], self.hashes[left])
        x = self.weights[left][matches >= 0]
        y = self.weights[right][matches[matches >= 0]]
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        return float(
            np.sum(1 / ((1 - np.cumsum(x)) / x + (1 - y.sum() + np.cumsum(y)) / y))
        )

    def classes(self, probes: np.ndarray, threshold: float) -> np.ndarray:
        """Label each text with the smallest index in its connected component of similar texts.

        Only pairs that include one of the `probes` are compared. A pair is skipped if it is already
        connected or shares too little weight to reach the threshold. That bound is checked first
        with the weight each text shares with any other text, then with the pair's actual overlap.
        """
        _, term_ids, doc_freqs = np.unique(
            self.hashes, return_inverse=True, return_counts=True
        )
        overlaps = np.add.reduceat(
            self.weights * (doc_freqs[term_ids] > 1), self.bounds[:-1]
        )
        labels = np.arange(len(self))
        unprobed = np.ones(len(self), bool)
        sizes = np.diff(self.bounds)
        probe_weights = np.zeros(len(doc_freqs))
        for probe in probes:
            unprobed[probe] = False
            is_eligible = unprobed & (labels != labels[probe])
            candidates = np.flatnonzero(
                is_eligible & can_reach_threshold(overlaps[probe], overlaps, threshold)
            )
            if not len(candidates):
                continue
            probe_span = self._span(probe)
            candidate_positions = concat_ranges(
                self.bounds[candidates], sizes[candidates]
            )
            probe_weights[term_ids[probe_span]] = self.weights[probe_span]
            matched_weights = probe_weights[term_ids[candidate_positions]]
            starts = sizes_to_bounds(sizes[candidates])[:-1]
            probe_weights[term_ids[probe_span]] = 0
            probe_overlaps = np.add.reduceat(matched_weights, starts)
            candidate_overlaps = np.add.reduceat(
                self.weights[candidate_positions] * (matched_weights > 0), starts
            )
            for candidate in candidates[
                can_reach_threshold(probe_overlaps, candidate_overlaps, threshold)
            ]:
                low, high = sorted((labels[probe], labels[candidate]))
                if (
                    low != high
                    and self.similarity(probe, candidate) >= threshold - TOLERANCE
                ):
                    labels[labels == high] = low
        return labels

    def _span(self, text_index: int) -> slice:
        return slice(self.bounds[text_index], self.bounds[text_index + 1])


def can_reach_threshold(left_overlap, right_overlap, threshold: float):
    """Check whether the upper bound on two texts' similarity reaches `threshold`.

    Each overlap is the maximum fraction of one text's weight shared with the other. The similarity
    is at most 1 / (1 / left_overlap + 1 / right_overlap - 1). Accepts arrays or columns.
    """
    product = left_overlap * right_overlap
    min_similarity = threshold - 2 * TOLERANCE
    return (product > 0) & (
        product >= min_similarity * (left_overlap + right_overlap - product)
    )


def _count_shingles(
    block: TextBlock, n_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct 48-bit shingle hashes, their frequencies and distinct count."""
    words = block.lower().words()
    padded_counts = np.maximum(words.counts, n_words)
    offsets = sizes_to_bounds(padded_counts)
    padded_hashes = np.zeros(offsets[-1], np.uint64)
    padded_hashes[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    text_indices, positions = ragged_indices(padded_counts - n_words + 1)
    hashes = hash_windows(padded_hashes, n_words)[offsets[text_indices] + positions]
    keys = np.sort(text_indices.astype(np.uint64) << 48 | hashes >> 16)
    run_starts = np.flatnonzero(run_start_mask(keys))
    distinct_counts = np.bincount((keys[run_starts] >> 48).astype(np.int64))
    return (
        keys[run_starts] % 2**48,
        np.diff(run_starts, append=len(keys)),
        distinct_counts,
    )
