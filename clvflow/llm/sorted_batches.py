"""Sorted rows of a task in blocks that keep equal keys together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def key_blocks(batches: Iterator[pa.RecordBatch], key: str, size: str, least: int) -> Iterator[pa.Table]:
    """Blocks of whole keys that end with the key in which the column ``size`` sums to ``least``.

    Rows must be sorted by ``key``, which is never NULL.
    """
    held, total, last = [], 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.asarray(batch.column(key))
        sums = np.cumsum(np.asarray(batch.column(size)))
        begins = np.flatnonzero(np.append(last is not None and keys[0] != last, keys[1:] != keys[:-1]))
        before = np.append(0, sums)[begins]  # what stands in the batch before each new key
        start = given = 0
        while (i := int(np.searchsorted(before, least - total + given))) < len(begins):
            end = int(begins[i])
            yield pa.Table.from_batches([*held, batch.slice(start, end - start)])
            held, total, start, given = [], 0, end, int(before[i])
            begins, before = begins[i + 1 :], before[i + 1 :]
        held.append(batch.slice(start))
        total += int(sums[-1]) - given
        last = keys[-1]
    if held:
        yield pa.Table.from_batches(held)
