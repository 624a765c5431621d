"""Secrets in texts, and credentials whose parts stand apart.

Three patterns find secrets that show by themselves: values assigned to a
telling name, cloud access ids, and long hexadecimal runs. Weaker signs, such as
an account name, a short password or a service address, are common in clean
text. They are reported only where an identifier and a secret stand near each
other; an address near such a pair joins it. All positions count code points.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvflow.llm.tables import stored

KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")
# Parts of one credential stand at most this many code points apart.
SCOPE = 200
# Length of the cells of a text in which its parts are joined.
CELL = 1000

# The patterns run on UTF-8 with A-Z in lower case, except ACCESS.
ASSIGN = re.compile(rb"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([a-z0-9+/_.=-]+)")
ACCESS = re.compile(rb"AKIA[A-Z0-9]{14,}")
HEX = re.compile(rb"[0-9a-f]{16,}")
IDENTIFIER = re.compile(rb"\b(?:user(?:name)?|login|account|client_id|access_key_id)[\"']?\x20*[:=]\x20*[\"']?[a-z0-9+/_.@=-]{3,}")
SECRET = re.compile(rb"\b(?:pwd|pass(?:word|wd|phrase)?|secret|token|api_?key|private_key)[\"']?\x20*[:=]\x20*[\"']?[a-z0-9+/_.=!$%-]{6,}")
ENDPOINT = re.compile(rb"\b(?:https?|ftp|ssh|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\x00-\x20\"'<>]+|\b(?:host|endpoint|server)[\"']?\x20*[:=]\x20*[\"']?[a-z0-9.:-]{4,}")
LEAST_ASSIGNED = 12


def scan_text(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of all matches, strong and weak, by start and kind."""
    data = text.encode("utf-8", "surrogatepass")
    low = data.lower()  # changes A-Z alone
    found = [(m.start(), m.end(), 1) for m in ACCESS.finditer(data)]
    found += [(m.start(), m.end(), 2) for m in HEX.finditer(data)]
    if b"=" in low or b":" in low:
        found += [(m.start(), m.end(), 0) for m in ASSIGN.finditer(low) if len(m[1]) >= LEAST_ASSIGNED]
        for kind, pattern in ((3, IDENTIFIER), (4, SECRET), (5, ENDPOINT)):
            found += [(m.start(), m.end(), kind) for m in pattern.finditer(low)]
    if not text.isascii():
        # Matches are ASCII but for an endpoint's tail; offsets become code points.
        at, last, points = {}, 0, 0
        for byte in sorted({b for start, end, _ in found for b in (start, end)}):
            points += len(data[last:byte].decode("utf-8", "ignore"))
            at[byte], last = points, byte
        found = [(at[start], at[end], kind) for start, end, kind in found]
    return sorted(found, key=lambda m: (m[0], m[2]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.int32())]))
    for batch in batches:
        strong, weak, digest = [], [], []
        for text in batch.column("text"):
            found = [dict(zip(("start", "end", "kind"), m)) for m in scan_text(text.as_py() or "")]
            own = [m for m in found if m["kind"] < 3]
            strong.append(own)
            weak.append([m for m in found if m["kind"] >= 3])
            joined = ",".join(f"{KINDS[m['kind']]}:{m['start']}:{m['end']}" for m in own)
            digest.append(hashlib.sha256(joined.encode()).hexdigest())
        columns = [batch.column("row"), batch.column("doc_id"), pa.array(strong, kind), pa.array(weak, kind), pa.array(digest, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=["row", "doc_id", "strong", "weak", "base_sha256"])


def _near(one: DataFrame, other: DataFrame) -> DataFrame:
    """Pairs of parts, as ``a`` and ``b``, of the same text with at most SCOPE code points between them.

    An interval join: every part reaches SCOPE beyond its end, and two parts are near when
    these reaches overlap. Parts meet in the cells of their text that they reach, so that a
    text with very many is joined cell by cell; the later start tells in which cell a pair counts.
    """

    def cells(parts: DataFrame, name: str) -> DataFrame:
        reach = F.sequence(F.floor(F.col("start") / CELL), F.floor((F.col("end") + SCOPE) / CELL))
        return parts.select("row", F.struct("start", "end", "kind").alias(name), F.explode(reach).alias("cell"))

    met = cells(one, "a").join(cells(other, "b"), ["row", "cell"])
    later = F.greatest("a.start", "b.start")
    overlap = (F.col("a.start") <= F.col("b.end") + SCOPE) & (F.col("b.start") <= F.col("a.end") + SCOPE)
    return met.filter(overlap & (F.floor(later / CELL) == F.col("cell"))).select("row", "a", "b")


def _linked(found: DataFrame) -> DataFrame:
    """(row, linked): the weak parts that belong to a credential.

    An identifier and a secret near each other are one; strong secrets count as parts too.
    An address belongs to it when it is near either. A weak part inside a strong one says nothing new.
    """
    within = lambda w: F.exists("strong", lambda s: (s["start"] <= w["start"]) & (w["end"] <= s["end"]))
    new = F.filter("weak", lambda w: ~within(w))
    parts = found.filter(F.size("weak") > 0).select("row", F.explode(F.concat("strong", new)).alias("p")).select("row", "p.*")
    pairs = _near(parts.filter(F.col("kind").isin(1, 3)), parts.filter(F.col("kind").isin(0, 2, 4)))
    members = stored(pairs.select("row", F.explode(F.array("a", "b")).alias("p")).distinct().select("row", "p.*"))
    addresses = _near(parts.filter("kind = 5"), members).select("row", "a.*").distinct()
    weak = members.filter("kind >= 3").unionByName(addresses)
    return weak.groupBy("row").agg(F.collect_list(F.struct("start", "end", "kind")).alias("linked"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, base_sha256, and matches, each with start, end (exclusive) and kind (an index of KINDS).

    base_sha256 is the digest of the strong matches' "kind:start:end", joined by
    commas. NULL texts count as empty. Repeated rows are scanned each on its own.
    """
    rows = docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    match = "array<struct<start:long,end:long,kind:int>>"
    found = stored(rows.mapInArrow(_scan, f"row long, doc_id long, strong {match}, weak {match}, base_sha256 string"))
    joined = found.drop("weak").join(_linked(found), "row", "left")
    order = lambda m: F.struct(m["start"].alias("start"), m["kind"].alias("kind"), m["end"].alias("end"))
    both = F.concat("strong", F.coalesce("linked", F.array().cast(match)))
    return joined.select("doc_id", "base_sha256", F.array_sort(F.transform(both, order)).alias("matches"))


def document_secrets(spark, source_dir: str) -> DataFrame:
    """Secrets in every document: counts of the strong kinds, their digest, and all spans as text."""
    found = find_secrets(spark.read.parquet(f"{source_dir}/documents.parquet"))
    name = F.array(*[F.lit(k) for k in KINDS])
    count = lambda kind: F.size(F.filter("matches", lambda m: m["kind"] == kind)).cast("long")
    counts = [count(k).alias(f"n_{KINDS[k]}") for k in range(3)]
    span = F.transform("matches", lambda m: F.concat_ws(":", F.element_at(name, m["kind"] + 1), m["start"], m["end"]))
    return found.select("doc_id", *counts, "base_sha256", F.array_join(span, ",").alias("spans"))
