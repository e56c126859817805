"""Hidden Markov model forward-backward algorithm, vectorized over batches of symbol sequences.

Long sequences are split into segments that are processed in parallel, which bounds both the number
of time steps and the state vectors held in memory. Transfer matrices propagate state across
segment boundaries, so all results remain exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from eventknit.llm.arrays import iter_batch_ranges, sizes_to_bounds, ragged_indices

# Added to every expected count so that no sequence has zero probability.
PSEUDO_COUNT = 0.01
FACTORING_STEPS = 60
SEGMENT_SYMBOLS = 2**13
SYMBOLS_AT_ONCE = 2**19


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM probabilities: `start[state]`, `transition[state, next]`, `emission[symbol, state]`."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> HiddenMarkovModel:
        """Estimate a model from summed `expected_counts` (the Baum-Welch M-step)."""
        counts = counts + PSEUDO_COUNT
        start, transition, emission = np.split(counts, [1, 1 + counts.shape[1]])
        return cls(
            start[0] / start.sum(), _normalise(transition, 1), _normalise(emission, 0)
        )

    @classmethod
    def from_pairs(
        cls, bigram_counts: np.ndarray, n_states: int, seed: int
    ) -> HiddenMarkovModel:
        """Initialize a model from symbol bigram counts.

        The counts are factorized over the hidden states (Saul and Pereira, "Aggregate and
        mixed-order Markov models", 1997). This avoids the many passes over the corpus that random
        initialization would need to break the symmetry between states.
        """
        rng = np.random.default_rng(seed)
        symbol_to_state = _normalise(
            rng.gamma(0.5, size=(len(bigram_counts), n_states)) + 1e-3, 1
        )
        emission = _normalise(
            rng.gamma(0.5, size=(len(bigram_counts), n_states)) + 1e-3, 0
        )
        for _ in range(FACTORING_STEPS):
            ratios = bigram_counts / (symbol_to_state @ emission.T)
            context_counts = symbol_to_state * (ratios @ emission)
            emission_counts = emission * (ratios.T @ symbol_to_state)
            symbol_to_state = _normalise(context_counts + PSEUDO_COUNT, 1)
            emission = _normalise(emission_counts + PSEUDO_COUNT, 0)
        return cls.from_counts(
            np.vstack(
                [
                    emission_counts.sum(axis=0),
                    emission_counts.T @ symbol_to_state,
                    emission_counts,
                ]
            )
        )

    def log10_likelihoods(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each sequence's log10 likelihood, marginalized over all state paths."""
        segments = self._cut(symbols, bounds)
        totals = np.zeros(len(bounds) - 1)
        for segment_ids, batch_symbols, steps in segments.by_step(symbols):
            priors = segments.priors[segment_ids[steps[0]]]
            scales = self._forward(self.emission[batch_symbols], steps, priors)
            totals += np.bincount(
                segments.owners[segment_ids], np.log10(scales), len(totals)
            )
        return totals

    def expected_counts(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return expected start, transition and emission counts, stacked by row (the E-step)."""
        segments = self._cut(symbols, bounds)
        start_counts = np.zeros_like(self.start)
        emission_counts = np.zeros_like(self.emission)
        transition_counts = segments.moves_between.copy()
        for segment_ids, batch_symbols, steps in segments.by_step(symbols):
            segment_order = segment_ids[steps[0]]
            posteriors, batch_transitions = self._smooth(
                batch_symbols, steps, segments, segment_order
            )
            start_counts += posteriors[steps[0]][segments.is_first[segment_order]].sum(
                axis=0
            )
            transition_counts += batch_transitions
            for state, weights in enumerate(posteriors.T):
                emission_counts[:, state] += np.bincount(
                    batch_symbols, weights, len(emission_counts)
                )
        return np.vstack([start_counts, transition_counts, emission_counts])

    def _forward(
        self, probs: np.ndarray, steps: list[slice], priors: np.ndarray
    ) -> np.ndarray:
        """Convert emission probabilities to normalized forward probabilities in place.

        Returns the scaling factors: each symbol's probability given the preceding symbols.
        """
        transition = self.transition.astype(probs.dtype)
        ones = np.ones(len(transition), probs.dtype)
        scales = np.empty(len(probs), probs.dtype)
        prev_alpha = None
        for step in steps:
            alpha = probs[step]
            alpha *= (
                priors if prev_alpha is None else prev_alpha[: len(alpha)] @ transition
            )
            scales[step] = alpha @ ones
            alpha /= scales[step, None]
            prev_alpha = alpha
        return scales

    def _smooth(
        self,
        symbols: np.ndarray,
        steps: list[slice],
        segments: _Segments,
        segment_order: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward to get per-symbol state posteriors and expected transitions."""
        emission = self.emission.astype(np.float32)
        transition = self.transition.astype(np.float32)
        posteriors = emission[symbols]
        scales = self._forward(posteriors, steps, segments.priors[segment_order])

        lengths = np.diff(segments.bounds)[segment_order].tolist()
        final_alphas = posteriors[
            [steps[length - 1].start + rank for rank, length in enumerate(lengths)]
        ]
        beta = segments.futures[segment_order].astype(np.float32)
        beta /= (final_alphas * beta).sum(axis=1, keepdims=True)
        transition_weights = np.zeros_like(self.transition)
        weighted_beta = posteriors[:0]
        for step in reversed(steps):
            # Segments that continue to the next time step occupy the first rows of this step.
            step_probs = posteriors[step]
            transition_weights += step_probs[: len(weighted_beta)].T @ weighted_beta
            beta[: len(weighted_beta)] = weighted_beta @ transition.T
            step_probs *= beta[: len(step_probs)]
            weighted_beta = emission.take(symbols[step], axis=0)
            weighted_beta /= scales[step, None]
            weighted_beta *= beta[: len(step_probs)]
        return posteriors, transition_weights * self.transition

    def _cut(self, symbols: np.ndarray, bounds: np.ndarray) -> _Segments:
        """Split sequences into segments and link them with segment-level forward-backward."""
        sequence_ids, positions = ragged_indices(-(-np.diff(bounds) // SEGMENT_SYMBOLS))
        segment_bounds = np.append(
            bounds[sequence_ids] + positions * SEGMENT_SYMBOLS, bounds[-1]
        )
        continuation_ids = np.flatnonzero(positions)
        linked_ids = np.union1d(continuation_ids - 1, continuation_ids)
        transfers = dict(
            zip(
                linked_ids,
                self._transfers(
                    symbols, segment_bounds[linked_ids], segment_bounds[linked_ids + 1]
                ),
            )
        )

        priors = np.tile(self.start, (len(sequence_ids), 1))
        final_alphas = np.empty_like(priors)
        final_betas = np.ones_like(priors)
        transition_counts = np.zeros_like(self.transition)
        for i in continuation_ids:
            final_alphas[i - 1] = _normalise(priors[i - 1] @ transfers[i - 1])
            priors[i] = final_alphas[i - 1] @ self.transition
        for i in reversed(continuation_ids):
            weighted_transition = self.transition * (transfers[i] @ final_betas[i])
            final_betas[i - 1] = _normalise(weighted_transition.sum(axis=1))
            transition_counts += _normalise(
                final_alphas[i - 1, :, None] * weighted_transition
            )
        return _Segments(
            segment_bounds,
            sequence_ids,
            positions == 0,
            priors,
            final_betas,
            transition_counts,
        )

    def _transfers(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return per-segment transfer matrices: P(symbols, last state | first state) up to scale."""
        order = np.argsort(starts - ends)
        n_states = len(self.start)
        sorted_starts = starts[order]
        products = np.eye(n_states) * self.emission[symbols[sorted_starts], None]
        for step, n_active in enumerate(
            _count_active_segments(ends - starts)[1:].tolist(), start=1
        ):
            active = products[:n_active]
            emission_probs = self.emission[
                symbols[sorted_starts[:n_active] + step], None
            ]
            emission_probs /= active.sum(axis=(1, 2), keepdims=True)
            propagated = active.reshape(-1, n_states) @ self.transition
            np.multiply(propagated.reshape(active.shape), emission_probs, out=active)
        return products[np.argsort(order)]


@dataclass(frozen=True)
class _Segments:
    """Sequence segments with the boundary probabilities needed to process them independently.

    `owners` maps each segment to its sequence. `priors` is the distribution of a segment's first
    state given the preceding symbols. `futures` is proportional to the probability of the
    following symbols given its last state.
    """

    bounds: np.ndarray
    owners: np.ndarray
    is_first: np.ndarray
    priors: np.ndarray
    futures: np.ndarray
    moves_between: np.ndarray

    def by_step(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, list[slice]]]:
        """Iterate over batches in time-major order, with segments sorted by descending length.

        Yields each symbol's segment ID, the reordered symbols, and one slice per time step.
        """
        lengths = np.diff(self.bounds)
        for start, stop in iter_batch_ranges(lengths, SYMBOLS_AT_ONCE):
            n_active = _count_active_segments(lengths[start:stop])
            step, rank = ragged_indices(n_active)
            segment_ids = (start + np.argsort(-lengths[start:stop], kind="stable"))[
                rank
            ]
            step_bounds = sizes_to_bounds(n_active).tolist()
            steps = list(map(slice, step_bounds, step_bounds[1:]))
            yield segment_ids, symbols[self.bounds[segment_ids] + step].astype(
                np.intp
            ), steps


def _normalise(counts: np.ndarray, axis: int | None = None) -> np.ndarray:
    return counts / counts.sum(axis=axis, keepdims=True)


def _count_active_segments(lengths: np.ndarray) -> np.ndarray:
    """Count the segments that still have a symbol at each time step."""
    return len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
