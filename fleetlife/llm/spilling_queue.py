"""A priority queue that keeps only a bounded number of its items in memory."""

from __future__ import annotations

import heapq
import pickle
import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from itertools import chain, count, islice

from fleetlife.llm.shared_files import resolve_file_system

# Number of same-level runs merged into one, which keeps the open file count logarithmic.
_FAN_IN = 16


class SpillingQueue:
    """A min-priority queue that spills sorted runs to ``spill_dir`` above ``capacity`` items.

    The larger half is spilled because it is needed last, and each run is read back one block at a
    time. The directory is not accessed until the first spill. Use the queue as a context manager
    to delete its spill files on exit.
    """

    def __init__(self, capacity: int, spill_dir: str) -> None:
        if capacity < 1:
            raise ValueError("the capacity must be positive")
        self._capacity, self._folder = capacity, spill_dir
        self._heap: list = []
        # One entry per run: (next item, tiebreaker, merge level, remaining items).
        self._runs: list[tuple[object, int, int, Iterator]] = []
        self._numbers = count()
        self._readers = ExitStack()
        self.n_spilled = 0

    def __enter__(self) -> SpillingQueue:
        return self

    def __exit__(self, *error: object) -> None:
        self._readers.close()

    def __bool__(self) -> bool:
        return bool(self._heap or self._runs)

    def push(self, item: object) -> None:
        heapq.heappush(self._heap, item)
        if len(self._heap) > self._capacity:
            self._spill()

    def peek(self) -> object:
        return self._runs[0][0] if self._is_next_in_a_run() else self._heap[0]

    def pop(self) -> object:
        if not self._is_next_in_a_run():
            return heapq.heappop(self._heap)
        item, _, level, rest = heapq.heappop(self._runs)
        self._add_run(rest, level)
        return item

    def _is_next_in_a_run(self) -> bool:
        return bool(self._runs) and (not self._heap or self._runs[0][0] < self._heap[0])

    def _spill(self) -> None:
        self._heap.sort()
        items, level = self._heap[self._capacity // 2 :], 0
        del self._heap[self._capacity // 2 :]
        self.n_spilled += len(items)
        while (
            len(level_runs := [run for run in self._runs if run[2] == level])
            >= _FAN_IN - 1
        ):
            self._runs = sorted(run for run in self._runs if run[2] != level)
            items = heapq.merge(
                items, *(chain([first], rest) for first, _, _, rest in level_runs)
            )
            level += 1
        reader = self._through_file(items)
        self._readers.callback(reader.close)
        self._add_run(reader, level)

    def _add_run(self, items: Iterator, level: int) -> None:
        for first in islice(items, 1):
            heapq.heappush(self._runs, (first, next(self._numbers), level, items))

    def _through_file(self, items: Iterable) -> Iterator:
        """Write the items to a new spill file, stream them back, and then delete the file."""
        file_system, root = resolve_file_system(self._folder)
        file_system.create_dir(root)
        path = f"{root}/run-{uuid.uuid4().hex}"
        pending = iter(items)
        block_sizes = []
        with file_system.open_output_stream(path) as file:
            while block := list(
                islice(pending, max(self._capacity // (4 * _FAN_IN), 1))
            ):
                block_sizes.append(file.write(pickle.dumps(block)))
        del items, pending
        try:
            with file_system.open_input_stream(path) as file:
                for size in block_sizes:
                    yield from pickle.loads(file.read(size))
        finally:
            file_system.delete_file(path)
