"""Build the suffix array of one shard using induced sorting with disk-backed queues.

This follows SA-IS (Nong, Zhang and Chan, 2009) and its external-memory variant with longest common prefix (LCP)
computation (Bingmann, Fischer and Osipov, 2013). A suffix is *L-type* if the next suffix is smaller and *S-type*
otherwise; an S-type suffix that follows an L-type one is *LMS* (leftmost S-type). Given the sorted LMS suffixes, an
ascending pass over a priority queue sorts all L-type suffixes, and a descending pass sorts all S-type suffixes. The
same two passes first name the LMS substrings, and the LMS suffixes are ordered by recursively sorting the reduced
text of those names.

A text starts with a 0 and concatenates strings of positive symbols, each terminated by a 0 sentinel. Sentinels
compare by position and never match. Every text-sized array comes from a :class:`ScratchAllocator` and is accessed
in batches, so a task's own memory usage does not grow with shard size.
"""

import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from footfall.llm.arrays import run_start_mask

# Each position is encoded as 2 * symbol, plus 1 if its suffix is S-type, so code order agrees with suffix order.
_SENTINEL = 1


@dataclass(frozen=True)
class ScratchAllocator:
    """Array allocator that backs arrays larger than ``memory_bytes`` with memory-mapped temp files in ``folder``."""

    folder: str | None = None
    memory_bytes: int = 8 << 20
    batch: int = 1 << 15

    def zeros(self, length: int, dtype: np.dtype) -> np.ndarray:
        """Allocate a zero-filled array. Any backing file is removed when the array is freed or the process exits."""
        if (
            self.folder is None
            or length * np.dtype(dtype).itemsize <= self.memory_bytes
        ):
            return np.zeros(length, dtype)
        with tempfile.TemporaryFile(dir=self.folder) as file:
            return np.memmap(file, dtype, "w+", shape=length).view(np.ndarray)

    def numbers(self, length: int, max_value: int) -> np.ndarray:
        """Allocate an array with the smallest signed integer dtype that holds 0 to ``max_value``."""
        return self.zeros(length, np.min_scalar_type(-max_value - 1))

    def batches(self, length: int) -> Iterator[slice]:
        """Return batch-sized slices covering an array of the given length."""
        return (
            slice(start, min(start + self.batch, length))
            for start in range(0, length, self.batch)
        )


class _MonotonePriorityQueue:
    """A monotone priority queue of (position, value) tuples, FIFO within each priority.

    The number of tuples per priority is known in advance, so each priority appends to its own preallocated bucket.
    Once drained, the backing arrays hold all tuples in sorted order.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        max_position: int,
        max_value: int,
        scratch: ScratchAllocator,
    ):
        self._batch, length = scratch.batch, 0
        self._tails = scratch.zeros(len(sizes), np.int64)
        for batch in scratch.batches(len(sizes)):
            bucket_ends = length + np.cumsum(sizes[batch])
            self._tails[batch], length = bucket_ends - sizes[batch], int(
                bucket_ends[-1]
            )
        self.positions = scratch.numbers(length, max_position)
        self.values = scratch.numbers(length + 1, max_value)

    def push(
        self, priorities: np.ndarray, positions: np.ndarray, values: np.ndarray | int
    ) -> None:
        """Push tuples already sorted by priority. Positions must be nonzero because 0 marks an empty slot."""
        indices = np.arange(len(priorities))
        slots = (
            self._tails[priorities]
            + indices
            - np.maximum.accumulate(indices * run_start_mask(priorities))
        )
        np.add.at(self._tails, priorities, 1)
        self.positions[slots], self.values[slots] = positions, values

    def drain(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pop all tuples in batches. Each batch stops before the first slot that has not been filled yet."""
        head, window_size = 0, self._batch
        while head < len(self.positions):
            window = self.positions[head : head + window_size]
            first_empty = int(window.argmin())
            num_ready = len(window) if window[first_empty] else first_empty
            yield window[:num_ready].astype(np.int64), self.values[
                head : head + num_ready
            ]
            head = head + num_ready
            window_size = min(self._batch, 4 * num_ready + 1024)


class _EmptyPayload:
    """Base payload for queue tuples. Stores nothing and is used when only the sort order is needed."""

    greatest = 0
    # Offset from a tuple's slot in the ascending queue to the value it uses in the descending pass.
    turn = 0

    def of_seeds(self, positions: np.ndarray) -> np.ndarray | int:
        """Return the payload values for the next batch of LMS seeds."""
        return 0

    def passed_on(
        self,
        positions: np.ndarray,
        values: np.ndarray,
        source_indices: np.ndarray,
        priorities: np.ndarray,
    ):
        """Return the values of the tuples induced at ``priorities`` by ``source_indices`` of a popped batch."""
        return 0


class _NamePayload(_EmptyPayload):
    """Payload holding the successor's lexicographic name, shared by suffixes equal up to their next LMS position."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        self._last = None
        self._name = 0
        self.greatest = 2 * len(codes)

    def passed_on(self, positions, values, source_indices, priorities):
        return self.name(positions, values)[source_indices]

    def name(self, positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Assign names (dense ranks) to the next batch of a sorted sequence of tuples."""
        codes = self._codes[positions]
        is_run_start = run_start_mask(codes) | run_start_mask(values)
        is_run_start[0] = (codes[0], values[0]) != self._last
        names = self._name + is_run_start.cumsum()
        self._last, self._name = (codes[-1], values[-1]), names[-1]
        return names


class _LcpPayload(_EmptyPayload):
    """Payload holding the LCP length with the previous tuple, capped at ``limit``."""

    turn = 1

    def __init__(self, codes: np.ndarray, num_priorities: int, limit: int):
        self._codes = codes
        self._windows = sliding_window_view(codes, limit)
        self._limit = limit
        self._last_seed = self._last_popped = 0
        self._least_since_push = np.zeros(num_priorities, np.int64)
        self.greatest = limit + 1

    def _compare(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        symbols = self._windows[a] >> 1
        is_mismatch = (symbols != self._windows[b] >> 1) | (symbols == 0)
        first_mismatch = is_mismatch.argmax(axis=1)
        return np.where(
            is_mismatch[np.arange(len(a)), first_mismatch], first_mismatch, self._limit
        )

    def of_seeds(self, positions):
        prev_positions = np.append(self._last_seed, positions)
        self._last_seed = prev_positions[-1]
        return self._compare(positions, prev_positions[:-1])

    def passed_on(self, positions, values, source_indices, priorities):
        prev_positions = np.append(self._last_popped, positions)
        self._last_popped = prev_positions[-1]
        # Recompute the LCP of each bucket's first tuple, which was pushed before its predecessor was known.
        bucket_starts = np.flatnonzero(run_start_mask(self._codes[prev_positions])[1:])
        values[bucket_starts] = self._compare(
            positions[bucket_starts], prev_positions[bucket_starts]
        )

        # The LCP of consecutive tuples in a bucket is 1 plus the range minimum of the LCPs between their successors.
        padded = np.append(values, values.dtype.type(self._limit))
        range_min = np.roll(np.minimum.reduceat(padded, source_indices + 1), 1)
        run_starts = np.flatnonzero(run_start_mask(priorities))
        run_ends = np.roll(run_starts - 1, -1)
        run_priorities = priorities[run_starts]
        range_min[run_starts] = np.minimum(
            self._least_since_push[run_priorities],
            np.minimum.accumulate(values)[source_indices[run_starts]],
        )
        suffix_min = np.minimum.accumulate(padded[::-1])[::-1]
        np.minimum(self._least_since_push, suffix_min[0], out=self._least_since_push)
        self._least_since_push[run_priorities] = suffix_min[
            source_indices[run_ends] + 1
        ]
        return np.minimum(range_min + 1, self._limit)


class _RecursionLevel:
    """One level of the SA-IS recursion: the encoded text, its LMS positions and its queue bucket sizes."""

    def __init__(
        self,
        text: np.ndarray,
        alphabet_size: int,
        padding: int,
        scratch: ScratchAllocator,
    ):
        self._scratch = scratch
        self.top = 2 * alphabet_size - 1
        self.codes = scratch.numbers(len(text) + padding, self.top)
        self.codes[0] = self.codes[len(text) :] = _SENTINEL
        self._upward_sizes, self._downward_sizes = (
            scratch.zeros(self.top + 1, np.int64) for _ in range(2)
        )
        # A run of equal symbols takes the type of its last position, so classify the text from right to left.
        for batch in reversed(list(scratch.batches(len(text)))):
            self.codes[batch] = self._classify(
                text[batch].astype(np.int64), int(self.codes[batch.stop])
            )
        lms_positions = scratch.numbers(len(text), len(text))
        count = 0
        for batch in scratch.batches(len(text)):
            positions = np.arange(max(batch.start, 1), batch.stop)
            codes = self.codes[positions]
            is_lms = self._is_valley(positions)
            np.add.at(self._upward_sizes, codes[is_lms | (codes & 1 == 0)], 1)
            np.add.at(self._downward_sizes, self.top - codes[codes != _SENTINEL], 1)
            batch_lms = positions[is_lms]
            lms_positions[count : count + len(batch_lms)] = batch_lms
            count += len(batch_lms)
        self._valleys = lms_positions[:count]

    @staticmethod
    def _classify(symbols: np.ndarray, next_code: int) -> np.ndarray:
        deltas = np.append(np.diff(symbols), (next_code > 2 * symbols[-1]) - 0.5)
        indices = np.arange(len(deltas))
        run_ends = np.minimum.accumulate(
            np.where(deltas != 0, indices, len(deltas))[::-1]
        )[::-1]
        return 2 * symbols + (deltas[run_ends] > 0)

    def _is_valley(self, positions: np.ndarray) -> np.ndarray:
        codes = self.codes[positions]
        return (codes == _SENTINEL) | (codes & ~self.codes[positions - 1] & 1 == 1)

    def _valleys_in_text_order(self) -> Iterator[np.ndarray]:
        return (
            self._valleys[batch] for batch in self._scratch.batches(len(self._valleys))
        )

    def sort(self, payload: _EmptyPayload) -> _MonotonePriorityQueue:
        """Return a drained queue of all non-sentinel suffixes in descending order."""
        sentinels = (
            lms_positions[self.codes[lms_positions] == _SENTINEL]
            for lms_positions in self._valleys_in_text_order()
        )
        return self._induce(chain(sentinels, self._sorted_valleys()), payload)

    def _sorted_valleys(self) -> Iterator[np.ndarray]:
        """Return batches of non-sentinel LMS positions in ascending suffix order."""
        scratch = self._scratch
        substring_queue = self._induce(
            self._valleys_in_text_order(), _NamePayload(self.codes)
        )
        name_payload = _NamePayload(self.codes)
        lms_descending, count, num_names = (
            scratch.numbers(len(self._valleys), len(self.codes)),
            0,
            0,
        )
        names_by_position = scratch.numbers(
            len(self.codes) // 2 + 1, len(self._valleys)
        )
        for batch in scratch.batches(len(substring_queue.positions)):
            is_lms = self._is_valley(substring_queue.positions[batch])
            if len(lms_positions := substring_queue.positions[batch][is_lms]):
                names_by_position[lms_positions // 2] = batch_names = name_payload.name(
                    lms_positions, substring_queue.values[batch][is_lms]
                )
                lms_descending[count : count + len(lms_positions)] = lms_positions
                count, num_names = count + len(lms_positions), int(batch_names[-1])
        if num_names == count:
            return (
                lms_descending[:count][::-1][batch] for batch in scratch.batches(count)
            )

        reduced_text = scratch.numbers(len(self._valleys) + 1, num_names)
        for batch in scratch.batches(len(self._valleys)):
            lms_positions = self._valleys[batch]
            reduced_text[1:][batch] = np.where(
                self.codes[lms_positions] == _SENTINEL,
                0,
                num_names - (names_by_position[lms_positions // 2] - 1),
            )
        del substring_queue, lms_descending, names_by_position
        order = (
            _RecursionLevel(reduced_text, num_names + 1, 1, scratch)
            .sort(_EmptyPayload())
            .positions[::-1]
        )
        return (self._valleys[order[batch] - 1] for batch in scratch.batches(count))

    def _induce(
        self, seeds: Iterable[np.ndarray], payload: _EmptyPayload
    ) -> _MonotonePriorityQueue:
        asc_queue = _MonotonePriorityQueue(
            self._upward_sizes, len(self.codes), payload.greatest, self._scratch
        )
        for lms_positions in seeds:
            order, codes = _stable_sort(
                self.codes[lms_positions], np.arange(len(lms_positions))
            )
            asc_queue.push(
                codes, lms_positions[order], payload.of_seeds(lms_positions[order])
            )
        for positions, values in asc_queue.drain():
            prev_codes = self.codes[positions - 1]
            l_indices = np.flatnonzero(prev_codes & 1 == 0)
            source_indices, priorities = _stable_sort(prev_codes[l_indices], l_indices)
            asc_queue.push(
                priorities,
                positions[source_indices] - 1,
                payload.passed_on(positions, values, source_indices, priorities),
            )

        desc_queue = _MonotonePriorityQueue(
            self._downward_sizes, len(self.codes), payload.greatest, self._scratch
        )
        count = len(asc_queue.positions)
        all_positions = asc_queue.positions[::-1]
        all_values = asc_queue.values[payload.turn :][:count][::-1]
        for batch in self._scratch.batches(count):
            codes = self.codes[all_positions[batch]]
            l_indices = np.flatnonzero(codes & 1 == 0)
            desc_queue.push(
                self.top - codes[l_indices],
                all_positions[batch][l_indices],
                all_values[batch][l_indices],
            )
        del asc_queue, all_positions, all_values
        for positions, values in desc_queue.drain():
            prev_codes = self.codes[positions - 1]
            s_indices = np.flatnonzero(
                (prev_codes & 1 == 1) & (prev_codes != _SENTINEL)
            )
            source_indices, priorities = _stable_sort(
                self.top - prev_codes[s_indices], s_indices
            )
            desc_queue.push(
                priorities,
                positions[source_indices] - 1,
                payload.passed_on(positions, values, source_indices, priorities),
            )
        return desc_queue


def _stable_sort(
    priorities: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed = priorities.astype(np.int64) << 24 | indices
    packed.sort()
    return packed & 0xFFFFFF, packed >> 24


def sort_suffixes(
    text: np.ndarray, alphabet_size: int, limit: int, scratch: ScratchAllocator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array of ``text``, excluding sentinels.

    Symbols must be less than ``alphabet_size``. Suffixes are fully sorted; each suffix's LCP with the previous one
    is capped at ``limit``.
    """
    level = _RecursionLevel(text, alphabet_size, limit, scratch)
    queue = level.sort(_LcpPayload(level.codes, level.top + 1, limit))
    return queue.positions[::-1], queue.values[:0:-1]
