"""Run a task's requests concurrently without stalling on slow requests or batch boundaries."""

from __future__ import annotations

import time
from collections import deque
from collections.abc import Generator, Hashable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from heapq import heappop, heappush
from queue import Empty, SimpleQueue
from typing import Any, NamedTuple

# Stop reading input once this many calls are pending, including those paused or queued in a lane.
_MAX_LOOKAHEAD = 20_000


class Pause(NamedTuple):
    """Yielded by a call to request a delay before its next step."""

    seconds: float


class Call(NamedTuple):
    """A generator of blocking ``steps`` whose outputs are tagged with ``label``.

    Calls that share a ``lane`` run sequentially in input order. A lane of None imposes no ordering.
    """

    label: Any
    steps: Generator
    lane: Hashable | None = None


def run_concurrently(
    calls: Iterable[Call | None], max_workers: int
) -> Iterator[tuple[Any, Any]]:
    """Run up to ``max_workers`` steps at a time, yielding ``(label, output)`` in completion order.

    Outputs include both yielded and returned values. Worker slots are refilled as soon as they are
    free. A paused call releases its slot but still blocks its lane. To apply backpressure, a call
    resumes only after its previous output has been consumed.

    A None in ``calls`` means no input is currently available. If no calls are pending at that
    point, iteration ends.
    """
    calls = iter(calls)
    max_workers = max(max_workers, 1)
    ready = deque()
    lane_queues = {}
    paused = []
    running = {}
    done = SimpleQueue()
    n_pending = 0
    with ThreadPoolExecutor(max_workers) as pool:
        while True:
            while paused and paused[0][0] <= time.monotonic():
                ready.append(heappop(paused)[-1])
            while (
                len(running) + len(ready) < max_workers and n_pending < _MAX_LOOKAHEAD
            ):
                if (call := next(calls, None)) is None:
                    break
                n_pending += 1
                lane_queues.get(call.lane, ready).append(call)
                if call.lane is not None:
                    lane_queues.setdefault(call.lane, deque())
            while ready and len(running) < max_workers:
                future = pool.submit(_step, ready[0].steps)
                running[future] = ready.popleft()
                future.add_done_callback(done.put)
            if not n_pending:
                return

            try:
                timeout = max(paused[0][0] - time.monotonic(), 0) if paused else None
                future = done.get(timeout=timeout)
            except Empty:
                continue
            call, (output, is_finished) = running.pop(future), future.result()
            if isinstance(output, Pause):
                heappush(paused, (time.monotonic() + output.seconds, id(call), call))
                continue
            n_pending -= is_finished
            if not is_finished:
                ready.appendleft(call)
            elif lane_queues.get(call.lane):
                ready.append(lane_queues[call.lane].popleft())
            else:
                lane_queues.pop(call.lane, None)
            yield call.label, output


def run_blocking(steps: Generator) -> Any:
    """Run a generator that yields only pauses, sleeping for each one, and return its result."""
    while not (step := _step(steps))[1]:
        time.sleep(step[0].seconds)
    return step[0]


def _step(steps: Generator) -> tuple[Any, bool]:
    try:
        return next(steps), False
    except StopIteration as exc:
        return exc.value, True
