"""Suffix arrays and the removal of repeated passages against plain versions, on invented texts."""

import random
from collections import Counter

import numpy as np

from clvflow.llm import repeated_passages
from clvflow.llm.suffix_array import common_prefixes, leading_bytes, suffix_array


def test_suffix_arrays_equal_plain_sorting():
    rng = random.Random(1)
    for _ in range(150):
        letters = rng.choice([b"a", b"ab", b"abc", b"\0a"])
        text = b"".join(bytes(rng.choices(letters, k=rng.randint(0, 40))) + b"\xff" for _ in range(rng.randint(1, 5))) + b"\xfe"
        data = np.frombuffer(text, np.uint8)
        first = leading_bytes(data)
        order = suffix_array(data, first)
        plain = sorted(range(len(text)), key=lambda i: text[i:])
        assert order.tolist() == plain

        def shared(a: int, b: int) -> int:
            return next(n for n in range(len(text)) if text[a + n : a + n + 1] != text[b + n : b + n + 1])

        assert common_prefixes(data, first, order).tolist() == [0, *(shared(a, b) for a, b in zip(plain, plain[1:]))]


def plain_removal(texts: list[str | None]) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Removed spans and remaining bytes, by counting all passages."""
    n = repeated_passages.LENGTH
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + n] for d in data for i in range(len(d) - n + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - n + 1):
            if seen[d[i : i + n]] > 1:
                gone[i : i + n] = b"\1" * n
        edges = [i for i in range(len(d) + 1) if (i > 0 and gone[i - 1]) != (i < len(d) and gone[i])]
        out.append((list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(d, gone) if not g)))
    return out


def invented_texts(rng: random.Random) -> list[str | None]:
    def prose(k: int) -> str:
        return "".join(rng.choices("abcdefgh é", k=k))

    passages = [prose(rng.randint(300, 1500)) for _ in range(6)]
    texts = [None, "", "a" * 399, "a" * 400, "b" * 5000, "ab" * 3000, "ab" * 250, prose(30000), "\0" * 401]
    for _ in range(60):
        texts.append("".join(rng.choice(passages) if rng.random() < 0.4 else prose(rng.randint(0, 900)) for _ in range(rng.randint(1, 6))))
    edited = prose(3000)
    for i in range(25):
        texts.append(edited[: i * 100] + "#" + edited[i * 100 + 1 :])
    return texts + texts[20:24]


def compare(spark, texts: list[str | None]) -> None:
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, seed string").repartition(5)
    found = {r.doc_id: ([tuple(s) for s in r.removed], bytes(r.rest)) for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert found == dict(enumerate(plain_removal(texts)))


def test_removal_equals_counting_all_passages(spark):
    compare(spark, invented_texts(random.Random(3)))


def test_seeds_spread_over_shards_and_cut_runs_change_nothing(spark, monkeypatch):
    # Tasks see changed constants only through the functions that are sent to them, so the driver's sharding changes alone.
    monkeypatch.setattr(repeated_passages, "SHARD_RUNS", 3)
    compare(spark, invented_texts(random.Random(4)))


def test_an_empty_table_has_no_passages(spark):
    assert repeated_passages.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
