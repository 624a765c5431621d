"""Token alignment against a plain version of both tokenizers, on invented texts."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from clvflow.llm import token_alignment

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no tokenizers")


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    """(n_a, n_b, n_groups, n_links, n_best, count_sum, groups) per text, token by token."""
    import sentencepiece
    from tokenizers import Tokenizer

    one = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    letters = token_alignment._letter_bytes()

    def of_two(i: int) -> bytes:
        piece = two.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if two.is_byte(i) else piece.replace("▁", " ").encode()

    links, groups, counts = [], [], []
    for text in texts:
        a = one.encode(" " + text, add_special_tokens=False).ids if text else []
        b = two.encode(text) if text else []
        bytes_a, bytes_b = [bytes(letters[c] for c in one.id_to_token(i)) for i in a], [of_two(i) for i in b]
        if text and not (b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode()):
            a, b, bytes_a, bytes_b = [], [], [], []
        mine, parts, i, j, end_a, end_b = [], [], 0, 0, 0, 0
        left, right = [], []
        while i < len(a) or j < len(b):
            if end_a <= end_b:
                left.append(a[i])
                end_a, i = end_a + len(bytes_a[i]), i + 1
            else:
                right.append(b[j])
                end_b, j = end_b + len(bytes_b[j]), j + 1
            if end_a == end_b:
                mine.append((left[-1], right[-1]))
                parts.append(",".join(map(str, left)) + "|" + ",".join(map(str, right)))
                left, right = [], []
        links.append(mine)
        groups.append(";".join(parts) if parts else None)
        counts.append((len(a), len(b), len(parts), len(mine)))
    total = Counter(pair for mine in links for pair in mine)
    best = {}
    for (_, b), n in total.items():
        best[b] = max(best.get(b, 0), n)
    return [(*c, sum(total[p] == best[p[1]] for p in mine), sum(total[p] for p in mine), g) for c, mine, g in zip(counts, links, groups)]


def invented_texts() -> list[str | None]:
    rng = random.Random(8)
    words = ["the", "Größe", "déjà", "running", "token's", "12345", "\n\n", "  ", "日本語", "<|endoftext|>", "x" * 40, "🙂", "...", "<s>", "a\tb", " ", "▁"]
    texts = [None, "", " ", "a", "▁", "\0", "<unk>", "<0x41>", "y" * 3000, " " * 2500, "é ﬁ ²"]
    return texts + [rng.choice(["", " "]).join(rng.choices(words[: rng.choice([4, 17])], k=rng.randint(1, 60))) for _ in range(150)]


def test_alignments_equal_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "FAN_IN", 2)
    monkeypatch.setattr(token_alignment, "RUNS_PER_TASK", 2)
    texts = invented_texts()
    texts += texts[20:40]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, row int").repartition(6)
    files = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
    found = {r.doc_id: tuple(r)[1:] for r in token_alignment.align_tokens(docs, *files).collect()}
    for i, expected in enumerate(plain_alignment(texts)):
        assert found[i] == expected, texts[i]
    assert token_alignment.align_tokens(docs.limit(0), *files).count() == 0


def test_texts_cut_into_pieces_have_the_same_tokens(monkeypatch):
    with open(f"{FOLDER}/byte_bpe_50k.json", encoding="utf-8") as f, open(f"{FOLDER}/piece_bpe_32k.model", "rb") as g:
        encoders = token_alignment.Encoders(f.read(), g.read())
    for text in filter(None, invented_texts()):
        whole = encoders.encode(text * 5)
        monkeypatch.setattr(token_alignment, "PIECE_CHARS", 20)
        cut = encoders.encode(text * 5)
        monkeypatch.undo()
        assert (whole is None) == (cut is None)
        assert whole is None or all(np.array_equal(x, y) for x, y in zip(whole, cut))


def test_merging_equals_adding_up(monkeypatch):
    monkeypatch.setattr(token_alignment, "CHUNK", 3)
    rng, total, runs = random.Random(2), Counter(), []
    for _ in range(9):
        rows = Counter(rng.randrange(40) for _ in range(rng.randrange(30)))
        total += rows
        keys = np.array(sorted(rows), np.int64)
        runs.append(token_alignment._pack(keys, np.array([rows[k] for k in keys.tolist()], np.int64)))
    parts = list(token_alignment.merged(runs))
    assert [k for keys, _ in parts for k in keys.tolist()] == sorted(total)
    assert {k: n for keys, counts in parts for k, n in zip(keys.tolist(), counts.tolist())} == total
