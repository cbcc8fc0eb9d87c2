"""Detect periodic runs in the timestamps of groups of matching trades.

A run's *pace* is the interval between its slices, and a *beat* is a position in that schedule, filled or not.

Paces are searched one octave (a factor of two) at a time, fastest first. Timestamps are bucketed at the pace's
tolerance, and the lags between non-empty buckets give the candidate paces, in a bounded number of steps per timestamp.
A run is then extended by looking up the expected time of its next beat, ignoring any trades in between.

Nearly all candidates are false positives, so they are first screened in a vectorized pass over many groups. Only groups
with a significant candidate are then processed sequentially, since each run's timestamps are excluded from later runs.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tapemill.functions.clock import HOUR, MILLISECOND

# Length of a search window in beats. Consecutive windows overlap by half.
_WINDOW_PERIODS = 128
# Minimum log-likelihood ratio for an autocorrelation peak to become a candidate.
_MIN_PEAK_SCORE = 6.0
# Approximate number of distinguishable paces, used to correct for multiple testing.
_DISTINCT_PACES = 1000
# Maximum number of recent slices used to predict the next beat.
_MEMORY = 6
# Approximate number of timestamps processed per chunk.
_CHUNK_SIZE = 2**17


@dataclass(frozen=True)
class PacingSettings:
    """Thresholds for detecting a sliced order.

    The pace must be between ``fastest`` and ``slowest``. A slice may deviate from its beat by ``jitter`` plus
    ``drift`` times the pace, and up to ``max_missed`` consecutive slices may be missing from the data. A run needs
    at least ``min_slices`` slices, and more where matching trades are frequent, to limit the false positive rate
    per search to ``false_alarms``.
    """

    fastest: int = 500 * MILLISECOND
    slowest: int = HOUR
    jitter: int = 300 * MILLISECOND
    drift: float = 0.01
    max_missed: int = 2
    min_slices: int = 6
    false_alarms: float = 1e-3

    def tolerance(self, pace: float | np.ndarray) -> float | np.ndarray:
        """Return the maximum allowed deviation of a slice from its expected time."""
        return np.minimum(self.jitter + self.drift * pace, pace / 4)


class _GroupedTimes:
    """Search index over integer-valued ``times`` and their ``group`` IDs, sorted by group and then by time."""

    def __init__(self, times: np.ndarray, group_ids: np.ndarray):
        self.times = times
        self.group = group_ids
        self.sizes = np.bincount(group_ids)
        self.ends = np.cumsum(self.sizes)
        self.starts = self.ends - self.sizes
        self._stride = int(times.max()) + 2
        self._keys = group_ids * self._stride + times.astype(np.int64)

    def search(self, group_ids: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the index of the first row at or after each target within its group."""
        offsets = np.ceil(targets).clip(0, self._stride - 1).astype(np.int64)
        return np.searchsorted(self._keys, group_ids * self._stride + offsets)

    def nearest(self, group_ids: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the timestamp nearest to each target within its group."""
        rows = self.search(group_ids, targets).clip(
            self.starts[group_ids] + 1, self.ends[group_ids] - 1
        )
        before = self.times[rows - 1]
        after = self.times[rows]
        return np.where(targets - before <= after - targets, before, after)


class _PaceCandidates(NamedTuple):
    """Candidate paces, each with the row range of its window from ``first`` to ``end`` (exclusive)."""

    first: np.ndarray
    end: np.ndarray
    pace: np.ndarray


class _RunEndpoints(NamedTuple):
    """The beat and timestamp at one end of each run, with the run's slice count."""

    beat: np.ndarray
    time: np.ndarray
    slices: np.ndarray


def _find_change_indices(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the row indices at which a new group or value begins."""
    is_new = np.ones(len(group_ids), bool)
    is_new[1:] = (group_ids[1:] != group_ids[:-1]) | (values[1:] != values[:-1])
    return np.flatnonzero(is_new)


def _split_into_chunks(sizes: np.ndarray) -> list[np.ndarray]:
    return np.split(
        np.arange(len(sizes)),
        np.flatnonzero(np.diff(np.cumsum(sizes) // _CHUNK_SIZE)) + 1,
    )


def _expand_windows(
    first: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand window row ranges into parallel arrays of window IDs and row indices."""
    window_ids = np.repeat(np.arange(len(first)), end - first)
    return (
        window_ids,
        np.arange(len(window_ids)) + (end - np.cumsum(end - first))[window_ids],
    )


def _find_candidate_windows(
    groups: _GroupedTimes, octave: float, pacing: PacingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end row indices of the windows dense enough to contain a run."""
    buckets = (groups.times / (octave / 2)).astype(np.int64)
    min_intervals = pacing.min_slices - 1
    distinct_rows = _find_change_indices(groups.group, buckets)
    group_ids, buckets = groups.group[distinct_rows], buckets[distinct_rows]
    is_close = (
        buckets[min_intervals:] - buckets[:-min_intervals]
        <= 4 * (min_intervals + pacing.max_missed) + 1
    )
    dense_indices = np.flatnonzero(
        is_close & (group_ids[min_intervals:] == group_ids[:-min_intervals])
    )
    first_per_window = dense_indices[
        _find_change_indices(
            group_ids[dense_indices], buckets[dense_indices] // _WINDOW_PERIODS
        )
    ]
    group_ids, window_ids = (
        group_ids[first_per_window],
        buckets[first_per_window] // _WINDOW_PERIODS,
    )
    return tuple(
        groups.search(group_ids, (window_ids + offset) * _WINDOW_PERIODS * octave / 2)
        for offset in (0, 2)
    )


def _count_pairs_by_lag(
    times: np.ndarray, first: np.ndarray, end: np.ndarray, width: float, reach: int
) -> np.ndarray:
    """Count pairs of non-empty time buckets per window and lag, for lags below ``reach``."""
    window_ids, rows = _expand_windows(first, end)
    buckets = ((times[rows] - times[first][window_ids]) / width).astype(np.int64)
    distinct_rows = _find_change_indices(window_ids, buckets)
    stride = buckets.max(initial=0) + reach
    window_ids = window_ids[distinct_rows]
    buckets = np.append(
        window_ids * stride + buckets[distinct_rows], len(first) * stride
    )
    counts = np.zeros(len(first) * reach, np.int64)
    active = np.arange(len(window_ids))
    for offset in range(1, reach):
        lags = buckets[active + offset] - buckets[active]
        if not len(in_range := np.flatnonzero(lags < reach)):
            break
        active = active[in_range]
        np.add.at(counts, window_ids[active] * reach + lags[in_range], 1)
    return counts.reshape(-1, reach)


def _find_pace_candidates(
    groups: _GroupedTimes, octave: float, pacing: PacingSettings
) -> _PaceCandidates:
    """Find each window's autocorrelation peaks at lags of about one to two times ``octave``, strongest first."""
    width, (first, end) = pacing.tolerance(octave), _find_candidate_windows(
        groups, octave, pacing
    )
    lags = np.arange(int(octave / width) - 1, int(2 * octave / width) + 2)
    window_ids = [np.empty(0, np.int64)]
    paces = [np.empty(0)]
    for chunk in _split_into_chunks(end - first + len(lags)):
        pair_counts = _count_pairs_by_lag(
            groups.times, first[chunk], end[chunk], width, lags[-1] + 2
        )
        lower, center, upper = (
            pair_counts[:, lags[0] + offset : lags[-1] + offset + 1]
            for offset in (-1, 0, 1)
        )
        counts = lower + center + upper
        baseline = np.maximum(np.median(counts, axis=1, keepdims=True), 0.25)
        scores = counts * np.log(np.maximum(counts / baseline, 1)) - np.maximum(
            counts - baseline, 0
        )
        active = np.arange(len(chunk))
        while len(active := active[scores[active].max(axis=1) >= _MIN_PEAK_SCORE]):
            peak = scores[active].argmax(axis=1)
            window_ids.append(chunk[active])
            paces.append(
                width
                * (
                    lags[peak]
                    + (upper[active, peak] - lower[active, peak]) / counts[active, peak]
                )
            )
            scores[
                active[:, None],
                (peak[:, None] + np.arange(-2, 3)).clip(0, len(lags) - 1),
            ] = 0
    window_ids = np.concatenate(window_ids)
    order = np.argsort(window_ids, kind="stable")
    return _PaceCandidates(
        first[window_ids[order]], end[window_ids[order]], np.concatenate(paces)[order]
    )


def _extend_runs(
    groups: _GroupedTimes,
    group_ids: np.ndarray,
    beats: np.ndarray,
    times: np.ndarray,
    anchors: _RunEndpoints,
    direction: int,
    pacing: PacingSettings,
) -> tuple[_RunEndpoints, np.ndarray, np.ndarray]:
    """Extend runs away from their fixed endpoints, ``anchors``. This is the vectorized form of ``_extend``.

    ``beats`` and ``times`` hold one column of recent slices per run, padded with leading zeros for short runs.
    Returns the new endpoints and, in the same layout, the beats and times for extending in the opposite direction.
    """
    endpoints = _RunEndpoints(beats[-1].copy(), times[-1].copy(), anchors.slices.copy())
    reverse_order = (
        2 * _MEMORY
        - 1
        - np.arange(_MEMORY)[:, None]
        - np.minimum(anchors.slices, _MEMORY)
    ) % _MEMORY
    reverse_beats = np.take_along_axis(beats, reverse_order, 0)
    reverse_times = np.take_along_axis(times, reverse_order, 0)
    run_ids = np.arange(len(group_ids))
    slice_counts = anchors.slices
    while len(run_ids):
        pace = (times[-1] - anchors.time[run_ids]) / (beats[-1] - anchors.beat[run_ids])
        phase = (times - beats * pace).sum(axis=0) / np.minimum(slice_counts, _MEMORY)
        tolerance = pacing.tolerance(pace)
        steps = np.zeros(len(run_ids), np.int64)
        next_times = np.zeros(len(run_ids))
        unmatched = np.arange(len(run_ids))
        for offset in direction * np.arange(1, pacing.max_missed + 2):
            expected = (
                phase[unmatched] + (beats[-1][unmatched] + offset) * pace[unmatched]
            )
            nearest = groups.nearest(group_ids[run_ids[unmatched]], expected)
            is_match = (np.abs(nearest - expected) <= tolerance[unmatched]) & (
                nearest != times[-1][unmatched]
            )
            steps[unmatched], next_times[unmatched], unmatched = (
                offset * is_match,
                nearest,
                unmatched[~is_match],
            )
        extended = np.flatnonzero(steps)
        run_ids = run_ids[extended]
        slice_counts = slice_counts[extended] + 1
        steps = steps[extended]
        beats = np.vstack(
            [beats[1:].take(extended, axis=1), beats[-1][extended] + steps]
        )
        times = np.vstack([times[1:].take(extended, axis=1), next_times[extended]])
        consecutive = np.flatnonzero(steps == direction)
        short_runs = np.flatnonzero(slice_counts <= _MEMORY)
        for values, latest in zip(endpoints, (beats[-1], times[-1], slice_counts)):
            values[run_ids[consecutive]] = latest[consecutive]
        positions = _MEMORY - slice_counts[short_runs], run_ids[short_runs]
        reverse_beats[positions], reverse_times[positions] = (
            beats[-1][short_runs],
            times[-1][short_runs],
        )
    is_in_run = np.arange(_MEMORY)[:, None] >= _MEMORY - endpoints.slices
    return endpoints, reverse_beats * is_in_run, reverse_times * is_in_run


def _are_significant(
    length: np.ndarray,
    beats: np.ndarray,
    slices: np.ndarray,
    count_within_margin: Callable,
    total: np.ndarray,
    pacing: PacingSettings,
) -> np.ndarray:
    """Test whether each run matches significantly more beats than the local background trade rate would explain.

    ``count_within_margin(margin)`` counts the timestamps in ``[first slice - margin, last slice + margin)``.
    """
    hits, trials = slices - 2, beats - 1
    margin = np.maximum(length / 4, _WINDOW_PERIODS / 8 * length / beats)
    background_nearby = count_within_margin(margin) - slices
    background_inside = count_within_margin(0) + 1 - slices
    background_rate = np.maximum(
        (background_nearby + 0.5) / (length + 2 * margin), background_inside / length
    )
    log_miss_prob = -2 * pacing.tolerance(length / beats) * background_rate
    hit_prob = -np.expm1(log_miss_prob)
    misses = trials - hits
    log_likelihood_ratio = hits * np.log(hits / trials / hit_prob) + misses * (
        np.log(np.maximum(misses, 1) / trials) - log_miss_prob
    )
    meets_threshold = log_likelihood_ratio >= np.log(
        total * _DISTINCT_PACES / pacing.false_alarms
    )
    return (slices >= pacing.min_slices) & (hits > hit_prob * trials) & meets_threshold


def _find_seed_triples(
    groups: _GroupedTimes, candidates: _PaceCandidates, pacing: PacingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Find all timestamp triples spaced at a candidate pace. Returns a candidate ID and a column of times for each."""
    candidate_ids, rows = _expand_windows(candidates.first, candidates.end)
    times = groups.times[None, rows]
    for beat in (1, 2):
        pace = candidates.pace[candidate_ids]
        expected = times[0] + beat * pace
        nearest = groups.nearest(
            groups.group[candidates.first][candidate_ids], expected
        )
        matches = np.flatnonzero(np.abs(nearest - expected) <= pacing.tolerance(pace))
        candidate_ids = candidate_ids[matches]
        times = np.vstack([times.take(matches, axis=1), nearest[matches]])
    return candidate_ids, times


def _holding(
    groups: _GroupedTimes, candidates: _PaceCandidates, pacing: PacingSettings
) -> np.ndarray:
    """Return the indices of the candidates that yield a significant run when no timestamps are excluded."""
    candidate_ids, triples = _find_seed_triples(groups, candidates, pacing)
    group_ids = groups.group[candidates.first][candidate_ids]
    beats = np.zeros((_MEMORY, len(group_ids)), np.int64)
    times = np.zeros((_MEMORY, len(group_ids)))
    beats[-3:], times[-3:] = np.arange(3)[:, None], triples
    last, beats, times = _extend_runs(
        groups,
        group_ids,
        beats,
        times,
        _RunEndpoints(beats[-3], times[-3], beats[-1] + 1),
        1,
        pacing,
    )
    first, _, _ = _extend_runs(groups, group_ids, beats, times, last, -1, pacing)

    def count_within_margin(margin: np.ndarray) -> np.ndarray:
        return groups.search(group_ids, last.time + margin) - groups.search(
            group_ids, first.time - margin
        )

    durations = last.time - first.time
    group_sizes = groups.sizes[group_ids]
    is_significant = _are_significant(
        durations,
        last.beat - first.beat,
        first.slices,
        count_within_margin,
        group_sizes,
        pacing,
    )
    return np.unique(candidate_ids[is_significant])


def _find_nearest_times(times: np.ndarray, targets: np.ndarray) -> np.ndarray:
    rows = np.searchsorted(times, targets).clip(1, len(times) - 1)
    return np.where(
        targets - times[rows - 1] <= times[rows] - targets, times[rows - 1], times[rows]
    )


def _extend(
    times: np.ndarray, run: dict[int, float], direction: int, pacing: PacingSettings
) -> None:
    """Extend ``run``, a mapping from beat number to timestamp, in place with the slices that follow or precede it."""
    beats = sorted(run, reverse=direction < 0)
    offsets = direction * np.arange(1, pacing.max_missed + 2)
    while True:
        pace, recent_beats = (run[beats[-1]] - run[beats[0]]) / (
            beats[-1] - beats[0]
        ), beats[-_MEMORY:]
        expected = (
            sum(run[beat] - beat * pace for beat in recent_beats) / len(recent_beats)
            + (beats[-1] + offsets) * pace
        )
        nearest = _find_nearest_times(times, expected)
        matches = np.flatnonzero(
            (np.abs(nearest - expected) <= pacing.tolerance(pace))
            & (nearest != run[beats[-1]])
        )
        if not len(matches):
            break
        beats.append(beats[-1] + int(offsets[matches[0]]))
        run[beats[-1]] = nearest[matches[0]]
    # Trim trailing matches that follow a gap: they are more likely unrelated trades than slices.
    while abs(beats[-1] - beats[-2]) > 1:
        del run[beats.pop()]


def _is_significant(
    times: np.ndarray, slices: np.ndarray, beats: int, pacing: PacingSettings
) -> bool:
    def count_within_margin(margin: float) -> int:
        return np.searchsorted(times, slices[-1] + margin) - np.searchsorted(
            times, slices[0] - margin
        )

    return _are_significant(
        slices[-1] - slices[0],
        beats,
        len(slices),
        count_within_margin,
        len(times),
        pacing,
    )


def _extract_runs(
    times: np.ndarray,
    candidates: Iterable[tuple[np.ndarray, float]],
    pacing: PacingSettings,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the timestamps and beat numbers of each run found from one group's candidates. Runs share no timestamps."""
    for window_times, pace in candidates:
        if len(times) < pacing.min_slices:
            return
        expected = window_times[:, None] + np.arange(3) * pace
        triples = _find_nearest_times(times, expected)
        visited = set()
        errors = np.abs(triples - expected).max(axis=1)
        for triple in triples[
            np.argsort(errors)[: np.count_nonzero(errors <= pacing.tolerance(pace))]
        ].tolist():
            if visited.isdisjoint(triple):
                run = dict(enumerate(triple))
                _extend(times, run, 1, pacing)
                _extend(times, run, -1, pacing)
                visited.update(run.values())
                beats, slice_times = map(np.array, zip(*sorted(run.items())))
                if len(run) >= pacing.min_slices and _is_significant(
                    times, slice_times, beats[-1] - beats[0], pacing
                ):
                    yield slice_times, beats
                    times = np.delete(times, np.searchsorted(times, slice_times))


def find_periodic_runs(
    times: np.ndarray, group_ids: np.ndarray, pacing: PacingSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and beat numbers of each periodic run. Each row belongs to at most one run.

    ``group_ids`` must be sorted ascending. Within each group, ``times`` must be integer-valued and ascend from 0.
    """
    is_available = np.ones(len(times), bool)
    for octave in pacing.fastest * 2.0 ** np.arange(
        math.log2(pacing.slowest / pacing.fastest)
    ):
        is_available &= (
            np.bincount(group_ids, is_available)[group_ids] >= pacing.min_slices
        )
        if not len(rows := np.flatnonzero(is_available)):
            return
        groups = _GroupedTimes(times[rows], group_ids[rows])
        candidates = _find_pace_candidates(groups, octave, pacing)
        significant_ids = np.concatenate(
            [
                chunk[
                    _holding(
                        groups,
                        _PaceCandidates(*(values[chunk] for values in candidates)),
                        pacing,
                    )
                ]
                for chunk in _split_into_chunks(candidates.end - candidates.first)
            ]
        )
        candidate_groups = groups.group[candidates.first]
        for group_id, first_index in zip(
            *np.unique(candidate_groups[significant_ids], return_index=True)
        ):
            group_rows = slice(groups.starts[group_id], groups.ends[group_id])
            remaining = zip(
                *(
                    values[
                        significant_ids[first_index] : np.searchsorted(
                            candidate_groups, group_id, "right"
                        )
                    ]
                    for values in candidates
                )
            )
            windows = (
                (groups.times[first:end], pace) for first, end, pace in remaining
            )
            for slice_times, beats in _extract_runs(
                groups.times[group_rows], windows, pacing
            ):
                run_rows = rows[group_rows][
                    np.searchsorted(groups.times[group_rows], slice_times)
                ]
                is_available[run_rows] = False
                yield run_rows, beats
