"""Executor-side logic for one-to-one matching, run on records that Spark has already partitioned and sorted."""

import heapq
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

from echoless.model import PAIR_HEADERS

# A row with null positions marks a key that needs another pass. If its timestamps are set, they are each other's
# unique nearest match and have more records than the task received.
OUTCOME_SCHEMA = f"rec_key string, {PAIR_HEADERS}, left_ms bigint, right_ms bigint"

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def match_partition(
    batches: Iterator[pd.DataFrame], window_ms: int, stretch_rows: int
) -> Iterator[pd.DataFrame]:
    """Yield match outcomes for every segment in a partition, buffering at most about ``stretch_rows`` records."""
    for chunk, starts in _iter_chunks(batches, stretch_rows):
        keys, times = chunk["rec_key"].tolist(), chunk["_ms"].tolist()
        positions = list(
            zip(chunk["partition_no"].tolist(), chunk["offset_no"].tolist())
        )
        columns = (
            times,
            (chunk["side"] == "right").tolist(),
            positions,
            chunk["_hides_more"].tolist(),
        )
        ends = [*starts[1:], len(chunk)]
        lower_bounds = (
            chunk[["previous_left", "previous_right"]].to_numpy()[starts].tolist()
        )
        upper_bounds = (
            chunk[["next_left", "next_right"]].to_numpy()[np.subtract(ends, 1)].tolist()
        )
        outcomes = []
        for start, end, low, high in zip(starts, ends, lower_bounds, upper_bounds):
            timeline = _SegmentTimeline(
                *(column[start:end] for column in columns), window_ms, low, high
            )
            for left, right in timeline.certain_pairs():
                left, right = start + left, start + right
                outcomes.append(
                    (
                        keys[start],
                        *positions[left],
                        *positions[right],
                        times[left],
                        times[right],
                    )
                )
            if not timeline.is_settled():
                hot_pair_times = [
                    times[start + row] for row in timeline.crowded_pair
                ] or [None, None]
                outcomes.append((keys[start], None, None, None, None, *hot_pair_times))
        if outcomes:
            yield pd.DataFrame(outcomes, dtype=object)


def _iter_chunks(
    batches: Iterator[pd.DataFrame], max_rows: int
) -> Iterator[tuple[pd.DataFrame, list[int]]]:
    """Yield the sorted rows in chunks of at most ``max_rows``, each with the start indices of its segments.

    A key's range is split only if it does not fit in one chunk.
    """

    def find_segment_starts(pdf: pd.DataFrame) -> list[int]:
        keys = pdf["rec_key"].to_numpy()
        range_ids = pdf["_range"].to_numpy()
        return [
            0,
            *(
                np.flatnonzero(
                    (keys[1:] != keys[:-1]) | (range_ids[1:] != range_ids[:-1])
                )
                + 1
            ).tolist(),
        ]

    buffer = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) > max_rows:
            pdf = pd.concat(buffer)
            split_index = find_segment_starts(pdf.iloc[: max_rows + 1])[-1] or max_rows
            buffer = [pdf.iloc[split_index:]]
            yield pdf.iloc[:split_index], find_segment_starts(pdf.iloc[:split_index])
    if buffer:
        pdf = pd.concat(buffer)
        yield pdf, find_segment_starts(pdf)


class _SegmentTimeline:
    """One segment of a key's sorted records, stored as a linked list of runs (records with the same side and time).

    ``low`` and ``high`` hold, per side, the nearest timestamp at each end where an unresolved record may exist. They
    start outside the segment and move inwards past every pair that such a record could invalidate.
    """

    def __init__(
        self,
        times: list,
        sides: list,
        positions: list,
        truncated: list,
        window: int,
        low: list,
        high: list,
    ):
        self.heads = [
            i
            for i in range(len(times))
            if i == 0 or times[i] != times[i - 1] or sides[i] != sides[i - 1]
        ]
        self.ends = [*self.heads[1:], len(times)]
        self.times, self.sides = [times[i] for i in self.heads], [
            sides[i] for i in self.heads
        ]
        self.previous, self.next = list(range(-1, len(self.heads) - 1)), list(
            range(1, len(self.heads) + 1)
        )
        self.positions = positions
        self.hides_more = truncated
        self.window = window
        self.low = low
        self.high = high
        self.candidates = []
        self.in_doubt = False
        self.crowded_pair = ()

    def certain_pairs(self) -> Iterator[tuple[int, int]]:
        """Greedily match the nearest records, and yield the left and right row indices of each confirmed pair."""
        for run in range(len(self.heads) - 1):
            self._offer(run, run + 1)
        while self.candidates:
            lag, _, _, rows, runs = heapq.heappop(self.candidates)
            if rows == (self.heads[runs[0]], self.heads[runs[1]]):
                is_confirmed = self._is_certain(runs, lag)
                if is_confirmed:
                    yield rows
                else:
                    self.in_doubt = True
                if self.hides_more[rows[0]] or self.hides_more[rows[1]]:
                    self.in_doubt = True
                    self.crowded_pair = (
                        rows if is_confirmed and not self._is_tied(runs, lag) else ()
                    )
                    return
                self._use(runs[0])
                self._use(runs[1])
            self._offer(min(runs), max(runs))

    def is_settled(self) -> bool:
        """Return whether the yielded pairs are the only possible matches for this segment. Call after matching."""
        unmatched_runs = (
            run
            for run, (head, end) in enumerate(zip(self.heads, self.ends))
            if head < end
        )
        return not self.in_doubt and all(
            min(self._distances_to_doubt(run)) > self.window for run in unmatched_runs
        )

    def _offer(self, first: int, second: int) -> None:
        if self._can_pair(first, second):
            runs = (second, first) if self.sides[first] else (first, second)
            rows = self.heads[runs[0]], self.heads[runs[1]]
            lag = self.times[second] - self.times[first]
            heapq.heappush(
                self.candidates,
                (lag, self.positions[rows[0]], self.positions[rows[1]], rows, runs),
            )

    def _can_pair(self, first: int, second: int) -> bool:
        return (
            first >= 0
            and second < len(self.heads)
            and self.sides[first] != self.sides[second]
            and self.times[second] - self.times[first] <= self.window
            and self.heads[first] < self.ends[first]
            and self.heads[second] < self.ends[second]
        )

    def _use(self, run: int) -> None:
        self.heads[run] += 1
        if self.heads[run] == self.ends[run]:
            previous_run = self.previous[run]
            next_run = self.next[run]
            if previous_run >= 0:
                self.next[previous_run] = next_run
            if next_run < len(self.heads):
                self.previous[next_run] = previous_run
            self._offer(previous_run, next_run)

    def _distances_to_doubt(self, run: int) -> tuple[int, int]:
        other_side = not self.sides[run]
        return (
            self.times[run] - self.low[other_side],
            self.high[other_side] - self.times[run],
        )

    def _is_certain(self, runs: tuple[int, int], lag: int) -> bool:
        low_distance, high_distance = map(
            min, self._distances_to_doubt(runs[0]), self._distances_to_doubt(runs[1])
        )
        if low_distance > lag and high_distance > lag:
            return True
        bounds, tighten = (self.low, max) if low_distance <= lag else (self.high, min)
        for side, run in enumerate(runs):
            bounds[side] = tighten(bounds[side], self.times[run])
        return False

    def _is_tied(self, runs: tuple[int, int], lag: int) -> bool:
        adjacent_pairs = (self.previous[min(runs)], min(runs)), (
            max(runs),
            self.next[max(runs)],
        )
        return any(
            self._can_pair(a, b) and self.times[b] - self.times[a] == lag
            for a, b in adjacent_pairs
        )
