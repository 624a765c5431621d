"""Plain-text chat transcripts to turns with roles, through a hidden Markov model.

Speakers are marked in many ways ("User:", "### Assistant", "[bot]"), and some
marks are missing or use names. Each line is an observation: the kind of mark it
opens with, whether a blank line stands before it, its length and whether it asks
something. The hidden state is the line's role and whether it opens a turn.
Viterbi finds the likeliest states of all lines together, and the turns are
rendered in one canonical form.

Long conversations come in parts, each parsed on its own. Every part first tells how
likely it leads from each role before it to each role at its end; the likeliest chain
of these roles then fixes both for all parts, as if the conversation were read in one.

How roles follow each other and what their lines look like is learned from
conversations whose roles are known.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvflow.llm.tables import stored

ROLES = ("system", "user", "assistant")
# Roles that can stand before a part: none at the start of a conversation.
BEFORE = (None, *ROLES)
# Speaker names that tell the role.
SPEAKERS = {
    "system": "system", "instructions": "system",
    "user": "user", "human": "user", "question": "user", "q": "user", "customer": "user", "me": "user", "prompter": "user",
    "assistant": "assistant", "ai": "assistant", "bot": "assistant", "answer": "assistant", "a": "assistant", "agent": "assistant", "model": "assistant",
}
MARK = re.compile(r"^\s*(?:#{1,4}\s*(\w[\w ]{0,19}?)\s*:?\s*$|[\[<(*]{1,2}\|?(\w[\w ]{0,19}?)\|?[\]>)*]{1,2}\s*:?|(\w[\w ]{0,19}?)\s*:(?=\s|$))\s*", re.UNICODE)
# Chance of a turn's first line to bear its role's mark, none, an unknown name or another role's mark.
OPENING = {"own": 0.80, "none": 0.14, "name": 0.05, "other": 0.005}
# The same for lines inside a turn, which may quote anything.
INSIDE = {"own": 0.002, "none": 0.967, "name": 0.03, "other": 0.0005}
BLANK_BEFORE = {True: 0.5, False: 0.1}
LONG_LINE = 120
TEMPLATE = "<|{role}|>\n{text}\n"


def fit_roles(turns: DataFrame) -> dict:
    """Counts of how roles follow each other and of their lines, from conv_id, turn, role and text.

    Rows without a known role or conv_id teach nothing.
    """
    known = turns.filter(F.col("role").isin(*ROLES) & F.col("conv_id").isNotNull())
    # A turn's predecessor is the row one turn earlier; joining on it needs no group as a whole.
    now = known.select("conv_id", "turn", "role").distinct()
    before = now.select("conv_id", (F.col("turn") + 1).alias("turn"), F.col("role").alias("previous"))
    follow = now.join(before, ["conv_id", "turn"], "left").groupBy("previous", "role").count().collect()
    line = known.select("role", F.explode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("line"))
    looks = line.groupBy("role").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum((F.length("line") >= LONG_LINE).cast("long")).alias("long"),
        F.sum(F.rtrim("line").endswith("?").cast("long")).alias("asks"),
    )
    count = {r["role"]: r["count"] for r in known.groupBy("role").count().collect()}
    return {
        "follow": {(r["previous"], r["role"]): r["count"] for r in follow},
        "looks": {r["role"]: (r["lines"], r["long"], r["asks"], count[r["role"]]) for r in looks.collect()},
    }


class RoleModel:
    """Log probabilities over the states (role, opens a turn)."""

    def __init__(self, counts: dict):
        self.states = [(role, opens) for role in ROLES for opens in (True, False)]
        follow, looks = counts["follow"], counts["looks"]
        chance = {}
        for before in (None, *ROLES):
            total = sum(follow.get((before, r), 0) + 1 for r in ROLES)
            chance[before] = {r: (follow.get((before, r), 0) + 1) / total for r in ROLES}
        self.step = []
        for before, _ in self.states:
            lines, _, _, count = looks.get(before, (2, 1, 1, 1))
            ends = (count + 1) / (lines + 2)
            row = [ends * chance[before][role] if opens else (1 - ends) * (role == before) for role, opens in self.states]
            self.step.append([math.log(p) if p > 0 else -math.inf for p in row])
        # A part's first line opens a turn.
        self.enter = {before: [math.log(chance[before][role]) if opens else -math.inf for role, opens in self.states] for before in BEFORE}
        self.long = {r: (looks.get(r, (2, 1, 1, 1))[1] + 1) / (looks.get(r, (2, 1, 1, 1))[0] + 2) for r in ROLES}
        self.asks = {r: (looks.get(r, (2, 1, 1, 1))[2] + 1) / (looks.get(r, (2, 1, 1, 1))[0] + 2) for r in ROLES}
        self.seen: dict[tuple, list[float]] = {}

    def emission(self, mark: str, blank: bool, long: bool, asks: bool) -> list[float]:
        """Log probability of one line's features in each state."""
        key = (mark, blank, long, asks)
        if key not in self.seen:
            out = []
            for role, opens in self.states:
                kind = mark if mark in ("none", "name") else "own" if mark == role else "other"
                parts = [(OPENING if opens else INSIDE)[kind]]
                parts.append(BLANK_BEFORE[opens] if blank else 1 - BLANK_BEFORE[opens])
                parts.append(self.long[role] if long else 1 - self.long[role])
                parts.append(self.asks[role] if asks else 1 - self.asks[role])
                out.append(sum(map(math.log, parts)))
            self.seen[key] = out
        return self.seen[key]

    def path(self, features: list[tuple], before: str | None = None, after: str | None = None) -> list[tuple[str, bool]]:
        """The likeliest states of the lines that follow the role ``before`` and end in ``after``, if given."""
        total, came = None, []
        for f in features:
            here = self.emission(*f)
            if total is None:
                total = [a + b for a, b in zip(self.enter[before], here)]
                continue
            back = [max(range(len(total)), key=lambda k, s=s: total[k] + self.step[k][s]) for s in range(len(total))]
            total = [total[k] + self.step[k][s] + here[s] for s, k in enumerate(back)]
            came.append(back)
        at = max((k for k, (role, _) in enumerate(self.states) if after in (None, role)), key=total.__getitem__)
        out = [at]
        for back in reversed(came):
            at = back[at]
            out.append(at)
        return [self.states[s] for s in reversed(out)]

    def gains(self, transcript: str) -> np.ndarray:
        """Log probability of the likeliest states from each role before the transcript to each at its end."""
        features = self.lines(transcript)[1]
        if not features:
            return np.where(np.eye(len(BEFORE), dtype=bool), 0.0, -np.inf)
        step = np.array(self.step)
        total = np.array([self.enter[before] for before in BEFORE]) + self.emission(*features[0])
        for f in features[1:]:
            total = (total[:, :, None] + step).max(axis=1) + self.emission(*f)
        ends = total.reshape(len(BEFORE), len(ROLES), 2).max(axis=2)
        return np.hstack([np.full((len(BEFORE), 1), -np.inf), ends])

    @staticmethod
    def lines(transcript: str) -> tuple[list[tuple], list[tuple]]:
        """The lines that aren't blank, each as a whole, without its mark and with the blank ones after it, and their features."""
        lines, features, blank = [], [], False
        for line in transcript.split("\n"):
            if not line.strip():
                blank = True
                if lines:
                    lines[-1][2].append(line)
                continue
            mark = MARK.match(line)
            name = next((g for g in mark.groups() if g), "").lower() if mark else ""
            kind = SPEAKERS.get(name, "name" if mark else "none")
            rest = line[mark.end() :] if kind in ROLES else line
            features.append((kind, blank and bool(lines), len(rest) >= LONG_LINE, rest.rstrip().endswith("?")))
            lines.append((line, rest, []))
            blank = False
        return lines, features

    def turns(self, transcript: str, before: str | None = None, after: str | None = None) -> list[dict[str, str]]:
        """The transcript's turns; none for a blank one. A known mark is no part of its turn's text."""
        lines, features = self.lines(transcript)
        out = []
        for (line, rest, blanks), (role, opens) in zip(lines, self.path(features, before, after) if lines else []):
            if opens or not out:
                out.append([role, [rest, *blanks]])
            else:
                out[-1][1] += [line, *blanks]
        return [{"role": role, "text": "\n".join(text).strip()} for role, text in out]


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The roles before and at the end of each part, from rows sorted by conversation and part."""

    def chain() -> pa.RecordBatch:
        at, ends = int(total.argmax()), []
        for back in reversed(came):
            ends.append((int(back[at]), at))
            at = int(back[at])
        before, after = zip(*reversed(ends))
        columns = [pa.array([conversation] * len(parts), pa.int64()), pa.array(parts, pa.int64())]
        columns += [pa.array([BEFORE[k] for k in roles], pa.string()) for roles in (before, after)]
        return pa.RecordBatch.from_arrays(columns, names=["conv_id", "part", "before", "after"])

    conversation, parts, came, total = None, [], [], None
    for batch in batches:
        for conv_id, part, gains in zip(*(c.to_pylist() for c in batch.columns)):
            if parts and conv_id != conversation:
                yield chain()
                parts, came, total = [], [], None
            if total is None:
                conversation, total = conv_id, np.where(np.arange(len(BEFORE)) == 0, 0.0, -np.inf)
            ways = total[:, None] + np.array(gains).reshape(len(BEFORE), -1)
            parts.append(part)
            came.append(ways.argmax(axis=0).astype(np.int8))
            total = ways.max(axis=0)
    if parts:
        yield chain()


def _part_roles(transcripts: DataFrame, counts: dict) -> DataFrame:
    """(conv_id, part, before, after) for the parts of conversations that have several."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = RoleModel(counts)
        for batch in batches:
            gains = [model.gains(t.as_py() or "").ravel() for t in batch.column("transcript")]
            columns = [batch.column("conv_id"), batch.column("part"), pa.array(gains, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "part", "gains"])

    rows = transcripts.select("conv_id", "part", "transcript")
    several = rows.filter("part > 0").select(F.col("conv_id").alias("_id")).distinct()
    rows = rows.join(several, F.col("conv_id").eqNullSafe(F.col("_id")), "left_semi")
    gains = rows.mapInArrow(run, "conv_id long, part long, gains array<double>")
    sorted_parts = gains.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return stored(sorted_parts.mapInArrow(_chained, "conv_id long, part long, before string, after string"))


def parse_transcripts(transcripts: DataFrame, counts: dict, template: str = TEMPLATE) -> DataFrame:
    """``transcripts`` rows (conv_id, part, transcript) with ``turns``, each with role and text, and ``rendered``.

    NULL and blank transcripts have no turns and render as an empty text. ``part``
    counts the parts of a conversation from 0 on; they are cut between turns.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = RoleModel(counts)
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            texts, before, after = (batch.column(name).to_pylist() for name in ("transcript", "before", "after"))
            turns = [model.turns(t or "", b, a) for t, b, a in zip(texts, before, after)]
            rendered = ["".join(template.format(**t) for t in rows) for rows in turns]
            columns = [batch.column("conv_id"), batch.column("part"), pa.array(turns, kind), pa.array(rendered, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "part", "turns", "rendered"])

    schema = "conv_id long, part long, turns array<struct<role:string,text:string>>, rendered string"
    rows = transcripts.select("conv_id", "part", "transcript")
    if rows.filter("part > 0").isEmpty():
        rows = rows.withColumns({"before": F.lit(None).cast("string"), "after": F.lit(None).cast("string")})
    else:
        roles = _part_roles(transcripts, counts).toDF("_id", "_part", "before", "after")
        rows = rows.join(roles, F.col("conv_id").eqNullSafe(F.col("_id")) & (F.col("part") == F.col("_part")), "left").drop("_id", "_part")
    return rows.mapInArrow(run, schema)
