"""Hypothesis strategies that generate service logs for property-based tests."""

from __future__ import annotations

from itertools import accumulate

from hypothesis import strategies as st

from tests.support.tables import Log, log

_GAPS = [0, 0, 0, 0, 0.000_001, 1, 1, 1, 1, 1, 9, 60, 60.000_001, 120, 120.000_001]


@st.composite
def traffic(draw: st.DrawFn, min_keys: int = 1, max_keys: int = 3) -> list[Log]:
    """Generate logs with tied timestamps, duplicates, near-TTL gaps and slow-closing hot keys."""
    logs = []
    for key in range(draw(st.integers(min_keys, max_keys))):
        rng = draw(st.randoms(use_true_random=True))
        n_events = draw(st.sampled_from([1, 5, 12, 40, 150]))
        type_codes = draw(st.sampled_from(["ABCDE", "ABC", "ABC" * 12 + "DE"]))
        gaps = draw(
            st.sampled_from([_GAPS, _GAPS[:6], _GAPS[:-1], _GAPS[:5] * 9 + _GAPS])
        )
        for seconds in accumulate(rng.choices(gaps, k=n_events)):
            log_id = rng.randrange(1000) * 10**6 + len(logs)
            payload = rng.choice([None, str(log_id), str(log_id)])
            event = log(log_id, f"k{key}", rng.choice(type_codes), seconds, payload)
            logs += [event] * rng.choice([1, 1, 1, 2])
    return logs
