"""Languages of texts, span by span, and the main one of each document.

Every word gets a score per language from its letter trigrams. The scripts that
a word is written in narrow its candidates to languages that use them. Viterbi
then labels the words: a change of language costs a penalty, so spans of another
language stand out while single odd words don't.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TRIGRAM_BITS = 16
# Labelled documents per language that a model learns from; all of them where there are fewer.
SAMPLE_DOCS = 4000
SWITCH_PENALTY = 12.0
# A language that uses a script in a smaller part of its words doesn't count as written in it.
SCRIPT_SHARE = 0.001
FOREIGN_SCRIPT = -20.0
UNKNOWN = "und"
BATCH_BYTES = 1 << 22


def _byte_classes() -> tuple[np.ndarray, np.ndarray]:
    """Per UTF-8 byte: whether it is part of a word, and the script that it starts."""
    letter, script = np.zeros(256, dtype=bool), np.zeros(256, dtype=np.int8)
    letter[ord("a") : ord("z") + 1] = letter[0x80:] = True
    # First bytes of the scripts' ranges: Greek, Cyrillic, Hebrew, Arabic, Indic and Thai, kana, Han, Hangul.
    starts = [(0xC3, 0), (0xCD, 1), (0xD0, 2), (0xD6, 3), (0xD8, 4), (0xE0, 5), (0xE1, 0), (0xE3, 6), (0xE4, 7), (0xEA, 8), (0xEE, 0)]
    for first, number in starts:
        script[first:] = number
    return letter, script


LETTER, SCRIPT = _byte_classes()
SCRIPTS = 9


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram number at every byte, and the first and past-the-end offsets of the words."""
    letters = LETTER[data]
    gap = np.diff(np.concatenate([[False], letters, [False]]).astype(np.int8))
    codes = np.where(letters, data, 0x20).astype(np.uint32)
    near = np.concatenate([[0x20], codes, [0x20]]).astype(np.uint32)
    grams = (near[:-2] * np.uint32(65599) + near[1:-1]) * np.uint32(65599) + near[2:]
    grams = (grams * np.uint32(2654435761)) >> np.uint32(32 - TRIGRAM_BITS)
    return grams, np.flatnonzero(gap == 1), np.flatnonzero(gap == -1)


def _parts(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Lower-case text in blocks of whole documents: first and last row, bytes and the documents' ends."""
    low = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    group = np.cumsum(np.asarray(pc.binary_length(low), dtype=np.int64) + 1) // BATCH_BYTES
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(low)]
    for first, last in zip(edges[:-1], edges[1:]):
        if first < last:
            rows = low.slice(first, last - first).to_pylist()
            ends = np.cumsum([len(t.encode()) + 1 for t in rows])
            yield first, last, np.frombuffer(("\n".join(rows) + "\n").encode(), dtype=np.uint8), ends


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language: how often each trigram (kind 0) and each script (kind 1) occurs."""
    grams, scripts = {}, {}
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for first, last, data, ends in _parts(batch.column("text")):
            for row, (a, b) in enumerate(zip(np.concatenate([[0], ends[:-1]]), ends), first):
                found, start, _ = _words(data[a:b])
                if not len(start):
                    continue
                mask = LETTER[data[a:b]]
                lang = langs[row]
                grams[lang] = grams.get(lang, 0) + np.bincount(found[mask], minlength=1 << TRIGRAM_BITS)
                kinds = np.maximum.reduceat(SCRIPT[data[a:b]], start)
                scripts[lang] = scripts.get(lang, 0) + np.bincount(kinds, minlength=SCRIPTS)
    for kind, table in ((0, grams), (1, scripts)):
        for lang, counts in table.items():
            slot = np.flatnonzero(counts)
            columns = [pa.array([lang] * len(slot)), pa.array(np.full(len(slot), kind, np.int32)), pa.array(slot), pa.array(counts[slot].astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "kind", "slot", "n"])


class LanguageModel:
    """Learned languages with their log probability per trigram and allowed scripts."""

    def __init__(self, counts: list):
        self.languages = sorted({r["lang"] for r in counts})
        at = {lang: i for i, lang in enumerate(self.languages)}
        grams = np.full((1 << TRIGRAM_BITS, len(at)), 0.5)
        scripts = np.zeros((SCRIPTS, len(at)))
        for r in counts:
            (scripts if r["kind"] else grams)[r["slot"], at[r["lang"]]] += r["n"]
        self.scores = np.log(grams / grams.sum(axis=0)).astype(np.float32) if at else grams
        used = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1)
        self.scripts = np.where(used | ~used.any(axis=1, keepdims=True), 0.0, FOREIGN_SCRIPT)

    def word_scores(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score per word and language, with the words' first and past-the-end offsets."""
        grams, start, end = _words(data)
        if not len(start):
            return np.zeros((0, len(self.languages))), start, end
        # Bytes between two words must not count for the first of them.
        values = self.scores[grams]
        values[~LETTER[data]] = 0
        scores = np.add.reduceat(values, start, axis=0).astype(np.float64)
        return scores + self.scripts[np.maximum.reduceat(SCRIPT[data], start)], start, end

    def labels(self, scores: np.ndarray, penalty: float) -> np.ndarray:
        """The best language per word when every change costs ``penalty``."""
        best = int(scores.sum(axis=0).argmax())
        # Beside words in the best language, every run of others costs a change of its own. Without
        # any, the first run and the last share one: both together must gain more than it costs.
        gain = np.cumsum(scores - scores[:, best : best + 1], axis=0)
        before = np.vstack([np.zeros(gain.shape[1]), gain[:-1]])
        run = (gain - np.minimum.accumulate(before, axis=0)).max()
        if max(run, gain.max() + (gain[-1] - before).max()) <= penalty:
            return np.full(len(scores), best)
        return self._viterbi(scores, penalty)

    @staticmethod
    def _viterbi(scores: np.ndarray, penalty: float) -> np.ndarray:
        count = scores.shape[1]
        came, total = [], scores[0].tolist()
        for row in scores[1:].tolist():
            top = max(range(count), key=total.__getitem__)
            switch = total[top] - penalty
            came.append([k if total[k] >= switch else top for k in range(count)])
            total = [max(total[k], switch) + row[k] for k in range(count)]
        path = [max(range(count), key=total.__getitem__)]
        for back in reversed(came):
            path.append(back[path[-1]])
        return np.array(path[::-1])


def fit_languages(labelled: DataFrame, key: str = "doc_id", sample: int = SAMPLE_DOCS) -> LanguageModel:
    """Learn from ``text`` and ``lang``, up to about ``sample`` documents per language, picked by a hash of ``key``."""
    labelled = labelled.filter("lang is not null and text is not null")
    sizes = labelled.groupBy("lang").count().collect()
    share = F.lit(0.0)
    for r in sizes:
        share = F.when(F.col("lang") == r["lang"], F.lit(sample / r["count"])).otherwise(share)
    picked = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 20)) < share * (1 << 20)
    counts = labelled.filter(picked).select("lang", "text").mapInArrow(_count, "lang string, kind int, slot long, n long")
    return LanguageModel(counts.groupBy("lang", "kind", "slot").agg(F.sum("n").alias("n")).collect())


def predict_languages(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Per document: its columns ``keep``, lang_pred, score (the part of the words' letters in that language)
    and spans, each with its language and the number of its words.

    lang_pred is UNKNOWN, with score 0 and no spans, for NULL texts and texts without letters.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = model.languages
        for batch in batches:
            rows = []
            for first, last, data, ends in _parts(batch.column("text")):
                scores, start, stop = model.word_scores(data)
                words = np.searchsorted(start, np.concatenate([[0], ends]))
                for row, (a, b) in enumerate(zip(words[:-1], words[1:]), first):
                    text = batch.column("text")[row]
                    if a == b or not names or (data[start[a] : stop[b - 1]].max() >= 0x80 and not _has_letter(text.as_py())):
                        rows.append((UNKNOWN, 0.0, []))
                        continue
                    labels = model.labels(scores[a:b], penalty)
                    letters = np.bincount(labels, weights=stop[a:b] - start[a:b], minlength=len(names))
                    main = int(letters.argmax())
                    edges = np.concatenate([[0], np.flatnonzero(np.diff(labels)) + 1, [len(labels)]])
                    spans = [{"lang": names[labels[i]], "words": int(j - i)} for i, j in zip(edges[:-1], edges[1:])]
                    rows.append((names[main], float(letters[main] / letters.sum()), spans))
            lang, score, spans = zip(*rows) if rows else ((), (), ())
            kind = pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int64())]))
            columns = [*map(batch.column, keep), pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(spans, kind)]
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, "lang_pred", "score", "spans"])

    found = StructType.fromDDL("lang_pred string, score double, spans array<struct<lang:string,words:long>>")
    schema = StructType([*docs.select(*keep).schema, *found])
    return docs.select(*dict.fromkeys((*keep, "text"))).mapInArrow(run, schema)


def _has_letter(text: str) -> bool:
    return any(c.isalpha() for c in text)


def held_out(folds: int, fold: int):
    """Whether a document belongs to the fold that models must not learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark, source_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = fit_languages(docs.filter(~held_out(5, 0)))
    found = predict_languages(docs, model)
    return found.select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score", "spans")
