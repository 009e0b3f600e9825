"""Groups of rows in sorted Arrow batches, for tasks that handle a group at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def group_starts(keys: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Where each run of equal keys begins, and the number of rows as the last entry."""
    if isinstance(keys, pa.ChunkedArray):
        keys = keys.combine_chunks()
    if not len(keys):
        return np.zeros(1, dtype=np.int64)
    ends = pc.run_end_encode(keys).run_ends.to_numpy(zero_copy_only=False)
    return np.concatenate([[0], ends]).astype(np.int64)


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Cut batches that are sorted by the key anew, so that no group lies in two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = int(group_starts(batch.column(key))[-2])
        if last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)
