"""A suffix array over one shard's tokens, with batched search for token sequences."""

from __future__ import annotations

import numpy as np

from eventknit.llm.arrays import run_start_mask


class SuffixArray:
    """A suffix array: `order` holds the start of every suffix of `tokens` in lexicographic order.

    Tokens are non-negative integers. The last token must be a sentinel that appears in no query.
    """

    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        self.order = np.arange(len(tokens))
        # Build by prefix doubling, re-sorting only the suffixes whose ranks are still tied.
        ranks = np.append(tokens.astype(np.int64) + 1, 0)
        tied_rows = np.arange(len(tokens))
        prefix_length = 1
        while len(tied_rows):
            suffixes = self.order[tied_rows]
            keys = (
                ranks[suffixes] << 32
                | ranks[np.minimum(suffixes + prefix_length, len(tokens))]
            )
            key_order = np.argsort(keys)
            self.order[tied_rows] = suffixes = suffixes[key_order]
            is_run_start = run_start_mask(keys[key_order])
            ranks[suffixes] = np.maximum.accumulate(
                np.where(is_run_start, tied_rows + 1, 0)
            )
            tied_rows = tied_rows[~(is_run_start & np.append(is_run_start[1:], True))]
            prefix_length *= 2

    def search(
        self, query: np.ndarray, starts: np.ndarray, min_lengths: np.ndarray
    ) -> np.ndarray:
        """Find matches of at least `min_lengths` tokens for the suffixes of `query` at `starts`.

        Each result row is (start, length, first, stop): the suffixes `order[first:stop]` share a
        prefix of exactly `length` tokens with `query[start:]`. Rows are sorted by ascending length.
        A negative token matches nothing, and `query` must end with one.
        """
        first = np.zeros(len(starts), np.int64)
        stop = np.full(len(starts), len(self.order))
        matches, length = [np.zeros((0, 4), np.int64)], 0
        while len(starts):
            targets = query[starts + length]
            next_first = self._bisect(first, stop, length, targets)
            next_stop = self._bisect(next_first, stop, length, targets + 1)
            for low, high in ((first, next_first), (next_stop, stop)):
                finished = np.flatnonzero((low < high) & (length >= min_lengths))
                lengths = np.full(len(finished), length)
                matches.append(
                    np.column_stack(
                        [starts[finished], lengths, low[finished], high[finished]]
                    )
                )
            is_active = next_first < next_stop
            starts = starts[is_active]
            min_lengths = min_lengths[is_active]
            first = next_first[is_active]
            stop = next_stop[is_active]
            length = length + 1
        return np.concatenate(matches)

    def _bisect(
        self, first: np.ndarray, stop: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the first row whose token at `depth` is >= its target."""
        low, high = first.copy(), stop.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            is_below = self.tokens[self.order[middle] + depth] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
            active = active[low[active] < high[active]]
        return low
