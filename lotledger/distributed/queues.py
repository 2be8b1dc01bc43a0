"""A priority queue for sweep state that can exceed task memory, such as the open lots of a very large book."""

import heapq
import io
import math
import pickle
import uuid
from typing import Any

from pyarrow import fs
from pyspark import cloudpickle

_PAGES_IN_MEMORY = 32
_LENGTH_BYTES = 8


class SpillingPriorityQueue:
    """A min-priority queue that can spill to storage. Ties are broken by insertion order.

    The queue stays in memory until `snapshot` assigns it a spill directory. From then on, whenever it exceeds its
    capacity, all but the highest-priority items are written there as one sorted run, of which only the first key stays
    in memory. A run is read one page at a time, when that key reaches the head of the queue. Spilled values are
    returned as copies, so do not mutate values in place.
    """

    def __init__(self):
        self._folder, self._most_items = "", math.inf
        self._items: list[tuple[Any, int, Any]] = []
        self._runs: list[tuple[Any, int, str, int]] = []
        self._pushed = self._popped = 0

    def __len__(self) -> int:
        return self._pushed - self._popped

    def push(self, key: Any, value: Any) -> None:
        """Add a value with the given priority key."""
        self._pushed += 1
        heapq.heappush(self._items, (key, self._pushed, value))
        self._spill_if_full()

    def first(self) -> tuple[Any, Any]:
        """Return the smallest key and its value without removing them."""
        while self._runs and (not self._items or self._runs[0] < self._items[0]):
            self._read_page(*heapq.heappop(self._runs)[2:])
        return self._items[0][::2]

    def pop(self) -> tuple[Any, Any]:
        """Remove and return the smallest key and its value."""
        head = self.first()
        heapq.heappop(self._items)
        self._popped += 1
        return head

    def replace_first(self, value: Any) -> None:
        """Replace the value at the head of the queue, keeping its key."""
        self.first()
        self._items[0] = (*self._items[0][:2], value)

    def overflow_to(self, spill_uri: str, max_items: int) -> None:
        """Keep at most `max_items` in memory and spill the rest to the shared directory at `spill_uri`."""
        self._folder, self._most_items = spill_uri, max_items
        self._spill_if_full()

    def _spill_if_full(self) -> None:
        if len(self._items) <= self._most_items:
            return
        items = sorted(self._items)
        run_id = uuid.uuid4().hex
        num_retained = self._most_items // 4 + 1
        page_size = self._most_items // _PAGES_IN_MEMORY + 1
        filesystem, path = fs.FileSystem.from_uri(f"{self._folder}/{run_id}")
        filesystem.create_dir(path.rpartition("/")[0])
        with filesystem.open_output_stream(path) as run_file:
            for start in range(num_retained, len(items), page_size):
                next_page_key = (
                    items[start + page_size][:2]
                    if start + page_size < len(items)
                    else None
                )
                page = cloudpickle.dumps(
                    (items[start : start + page_size], next_page_key)
                )
                run_file.write(len(page).to_bytes(_LENGTH_BYTES) + page)
        self._items = items[:num_retained]
        heapq.heappush(self._runs, (*items[num_retained][:2], run_id, 0))

    def _read_page(self, run_id: str, offset: int) -> None:
        filesystem, path = fs.FileSystem.from_uri(f"{self._folder}/{run_id}")
        with filesystem.open_input_file(path) as run_file:
            run_file.seek(offset)
            items, next_page_key = pickle.loads(
                run_file.read(int.from_bytes(run_file.read(_LENGTH_BYTES)))
            )
            if next_page_key:
                heapq.heappush(self._runs, (*next_page_key, run_id, run_file.tell()))
        for item in items:
            heapq.heappush(self._items, item)
        self._spill_if_full()


class _SpillingPickler(cloudpickle.Pickler):
    def __init__(self, file: io.BytesIO, spill_uri: str, max_items: int):
        super().__init__(file)
        self._overflow = spill_uri, max_items

    def reducer_override(self, obj: Any) -> Any:
        if isinstance(obj, SpillingPriorityQueue):
            obj.overflow_to(*self._overflow)
        return super().reducer_override(obj)


def snapshot(state: Any, spill_uri: str, max_items: int) -> bytes:
    """Pickle `state` with at most `max_items` per queue, spilling the rest as sorted runs under `spill_uri`.

    Runs are immutable, so a failed task can be retried from the same snapshot.
    """
    buffer = io.BytesIO()
    _SpillingPickler(buffer, spill_uri, max_items).dump(state)
    return buffer.getvalue()
