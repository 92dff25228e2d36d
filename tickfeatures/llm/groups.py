"""Groups of sorted rows, one at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa


def by_group(names: list[str], handle: Callable[[pa.Table], pa.RecordBatch | None]):
    """A function for mapInArrow that calls ``handle`` with all rows of each group.

    Rows must come sorted by the columns ``names``; only one group is held at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            if not len(batch):
                continue
            keys = np.stack([batch[n].to_numpy() for n in names], axis=1)
            edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(batch)]
            for start, end in zip(edges, edges[1:]):
                if held and (keys[start] != last).any():
                    yield from filter(None, [handle(pa.Table.from_batches(held))])
                    held = []
                held.append(batch.slice(start, end - start))
                last = keys[start]
        if held:
            yield from filter(None, [handle(pa.Table.from_batches(held))])

    return run
