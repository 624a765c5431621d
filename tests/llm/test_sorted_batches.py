"""Blocks of sorted rows: whole keys, and no key more than needed."""

import random

import pyarrow as pa

from clvflow.llm.sorted_batches import key_blocks


def test_blocks_end_with_the_key_that_fills_them():
    rng = random.Random(6)
    for _ in range(300):
        keys = sorted(rng.choices(range(rng.randint(1, 20)), k=rng.randint(0, 60)))
        rows = [{"k": k, "n": rng.randint(0, 5)} for k in keys]
        batches, at = [], 0
        while at < len(rows):
            step = rng.randint(0, 12)
            batches.append(pa.RecordBatch.from_pylist(rows[at : at + step], pa.schema([("k", pa.int64()), ("n", pa.int64())])))
            at += step
        expected, block, total = [], [], 0
        for i, row in enumerate(rows):
            if total >= 9 and row["k"] != rows[i - 1]["k"]:
                expected.append(block)
                block, total = [], 0
            block.append(row)
            total += row["n"]
        expected += [block] if block else []
        assert [b.to_pylist() for b in key_blocks(iter(batches), "k", "n", 9)] == expected
