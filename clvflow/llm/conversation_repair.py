"""Repair of conversations whose turns are lost, empty, repeated, cut off or given to the wrong speaker.

A conversation should read as an optional system turn and then user and assistant
turns in pairs. The cheapest edits that lead there depend only on each turn's role and
fault, written as one letter per turn: the conversation's signature.

Signatures that end alike share the nodes of one automaton, built from the end. A
node knows, for every state of the grammar, the cost of the turns still to come, the
best edits before the next turn and the state they lead to; following these links
spells the best edits of the whole rest. Different signatures are sorted from their
last letter on and dealt out in ranges, so that each keeps the nodes that it shares
with the one before and computes the others once, however many conversations have it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clvflow.llm.tables import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
SPACE = r"\x20\x09-\x0D"

# Grammar states: nothing said yet, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# The role that an inserted or rewritten turn takes in each state, and the state after it.
EXPECTED = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
ACCEPTED = (START, ASSISTANT)
# Where a kept turn leads, by its role's first letter; other turns can't stay as they are.
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
# Letter of a turn that must go. Complete turns have their role's first letter, o for others; truncated ones the capital.
GONE = "x"


def _in_order() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in ("turn", "role", "text")]


def _fault(seen: Column) -> Column:
    """A turn's first fault; NULL for none."""
    text = F.coalesce("text", F.lit(""))
    return (
        F.when(~text.rlike(f"[^{SPACE}]"), BLANK)
        .when(seen > 1, DUPLICATE)
        .when(~text.rlike(f"[.!?][{SPACE}]*\\z"), TRUNCATED)
    )


def find_faults(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text, fault and symbol (the signature's letter) of every turn.

    A turn without text is blank, one whose role and text stood earlier in its
    conversation a duplicate, one that doesn't end in . ! or ? truncated. Turns stand by
    number, NULL first; equal numbers by role and text. A NULL conv_id is one conversation.
    """
    rows = turns.select("conv_id", "turn", "role", "text")
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    first = F.substring("role", 1, 1)
    known = F.when(first.isin("s", "u", "a"), first).otherwise("o")
    faulty = rows.withColumn("_seen", F.row_number().over(earlier)).withColumn("fault", _fault(F.col("_seen")))
    symbol = F.when(F.col("fault").isin(BLANK, DUPLICATE), GONE).when(F.col("fault") == TRUNCATED, F.upper(known)).otherwise(known)
    return faulty.withColumn("symbol", symbol).drop("_seen")


def _summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signature and counts of each conversation, from rows sorted by conversation and turn."""
    nothing = object()
    conversation, kind, done = nothing, None, []

    def close() -> None:
        numbers = [t for t in (least, greatest) if t is not None]
        gaps = greatest - least + 1 - different if numbers else 0
        done.append((conversation, "".join(letters), gaps, *counts, illegal))

    def flush() -> pa.RecordBatch:
        names = ("conv_id", "signature", "gaps", BLANK, DUPLICATE, TRUNCATED, "illegal")
        types = (kind, pa.string(), *[pa.int64()] * 5)
        columns = [pa.array(c, t) for c, t in zip(zip(*done), types)]
        done.clear()
        return pa.RecordBatch.from_arrays(columns, names=names)

    for batch in batches:
        kind = batch.schema.field(0).type
        for conv_id, turn, initial, fault, symbol in zip(*(c.to_pylist() for c in batch.columns)):
            if conv_id != conversation:
                if conversation is not nothing:
                    close()
                conversation, letters, counts, illegal = conv_id, [], [0, 0, 0], 0
                least = greatest = before = None
                different = 0
            elif before + initial not in ("su", "ua", "au"):
                illegal += 1
            if turn is not None and turn != greatest:
                least, greatest, different = turn if least is None else least, turn, different + 1
            if fault:
                counts[(BLANK, DUPLICATE, TRUNCATED).index(fault)] += 1
            letters.append(symbol)
            before = initial
        if done:
            yield flush()
    if conversation is not nothing:
        close()
        yield flush()


class Automaton:
    """Suffix-shared nodes of the signature at hand: for each of its ends, the cost to go and the best edits per state."""

    def __init__(self):
        # For the end of all turns: what is left to insert, its cost and the state after it.
        last = []
        for state in range(4):
            edits, at = "", state
            while at not in ACCEPTED:
                edits, at = edits + INSERT, EXPECTED[at][1]
            last.append((INSERT_COST * len(edits), edits, at))
        self.signature = ""  # read from its end
        self.costs = [tuple(cost for cost, _, _ in last)]
        self.steps = [tuple((edits, at) for _, edits, at in last)]
        self.seen: dict[tuple, tuple] = {}

    @staticmethod
    def _node(symbol: str, later: tuple[int, ...]) -> tuple[tuple, tuple]:
        """Costs and first edits per state before a turn, from the costs after it."""
        best = []
        for state in range(4):
            ways, at = [], state
            # A third insertion would return to a state passed before.
            for inserted in range(3):
                cost, edits = INSERT_COST * inserted, INSERT * inserted
                ways.append((cost + DELETE_COST + later[at], edits + DELETE, at))
                if symbol != GONE:
                    own = cost + TRUNCATED_COST * symbol.isupper()
                    if (at, symbol.lower()) in KEPT:
                        to = KEPT[at, symbol.lower()]
                        ways.append((own + later[to], edits + KEEP, to))
                    to = EXPECTED[at][1]
                    ways.append((own + REROLE_COST + later[to], edits + REROLE, to))
                at = EXPECTED[at][1]
            # No way's edits begin another's, so these letters alone settle which whole string is least.
            best.append(min(ways))
        return tuple(cost for cost, _, _ in best), tuple((edits, to) for _, edits, to in best)

    def audit(self, reversed_signature: str) -> tuple[int, str]:
        """Least cost and the edits' letters; signatures given in sorted order reuse most nodes."""
        shared, most = 0, min(len(self.signature), len(reversed_signature))
        while shared < most and self.signature[shared] == reversed_signature[shared]:
            shared += 1
        del self.costs[shared + 1 :], self.steps[shared + 1 :]
        for symbol in reversed_signature[shared:]:
            # Only differences between the states' costs matter for the edits, and these are few.
            base = min(self.costs[-1])
            key = symbol, tuple(c - base for c in self.costs[-1])
            if key not in self.seen:
                self.seen[key] = self._node(*key)
            costs, steps = self.seen[key]
            self.costs.append(tuple(c + base for c in costs))
            self.steps.append(steps)
        self.signature = reversed_signature
        state, edits = START, []
        for steps in reversed(self.steps):
            part, state = steps[state]
            edits.append(part)
        return self.costs[-1][START], "".join(edits)


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = Automaton()
    for batch in batches:
        found = [automaton.audit(s) for s in batch.column(0).to_pylist()]
        costs, audits = zip(*found) if found else ((), ())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(costs, pa.int64()), pa.array(audits, pa.string())], names=["_reversed", "cost", "audit"])


def audit_conversations(faults: DataFrame) -> DataFrame:
    """Per conversation of :func:`find_faults`: conv_id, signature, gaps in the turn numbers, blank,
    duplicate, truncated and illegal (neighbouring roles that can't follow each other) counts,
    the least cost of a repair and audit, its edits' letters; of equally cheap ones the ASCII-least.
    """
    kind = faults.schema["conv_id"].dataType.simpleString()
    initial = F.coalesce(F.substring("role", 1, 1), F.lit(" ")).alias("initial")
    ordered = faults.repartition("conv_id").sortWithinPartitions(F.col("conv_id").asc_nulls_first(), *_in_order())
    schema = f"conv_id {kind}, signature string, gaps long, blank long, duplicate long, truncated long, illegal long"
    summaries = stored(ordered.select("conv_id", "turn", initial, "fault", "symbol").mapInArrow(_summarize, schema))
    different = summaries.select(F.reverse("signature").alias("_reversed")).distinct()
    ranges = different.repartitionByRange("_reversed").sortWithinPartitions("_reversed")
    audits = ranges.mapInArrow(_audit, "_reversed string, cost long, audit string")
    return summaries.join(audits, F.reverse("signature") == F.col("_reversed")).drop("_reversed")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edited turns from each conversation's audit row and then its turns in order."""
    todo, state, place = "", START, 0
    for batch in batches:
        out = []

        def edit(letter: str, conv_id, role: str | None, text: str | None) -> None:
            nonlocal state, place
            if letter == KEEP:
                state = KEPT[state, role[0]]
            elif letter != DELETE:
                role, state = EXPECTED[state]
            out.append((conv_id, place, letter, role, text))
            place += 1

        for conv_id, audit, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if audit is not None:
                todo, at, state, place = audit, 0, START, 0
            else:
                while todo[at] == INSERT:
                    edit(INSERT, conv_id, None, "")
                    at += 1
                edit(todo[at], conv_id, role, text)
                at += 1
            if not todo[at:].strip(INSERT):  # only insertions are left after the last turn
                for letter in todo[at:]:
                    edit(letter, conv_id, None, "")
                at = len(todo)
        types = (batch.schema.field(0).type, pa.int64(), pa.string(), pa.string(), pa.string())
        columns = [pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 5, types)]
        yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "place", "edit", "role", "text"])


def apply_audits(faults: DataFrame, audits: DataFrame) -> DataFrame:
    """All turns after their edits: conv_id, place, edit (a letter), role and text.

    Deleted turns stay in the result, marked D. A conversation's rows stand together and in order.
    """
    kind = faults.schema["conv_id"].dataType.simpleString()
    nothing = F.lit(None)
    heads = audits.select("conv_id", "audit", nothing.cast("long").alias("turn"), *[nothing.cast("string").alias(c) for c in ("role", "text")])
    rows = heads.unionByName(faults.select("conv_id", nothing.cast("string").alias("audit"), F.col("turn").cast("long").alias("turn"), "role", "text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions(F.col("conv_id").asc_nulls_first(), F.col("audit").isNull(), *_in_order())
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(_apply, f"conv_id {kind}, place long, edit string, role string, text string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's remaining turns, from rows that stand together."""
    open_id, digest, begun = None, None, False
    for batch in batches:
        done = []
        for conv_id, place, edit, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if place == 0:
                if digest is not None:
                    done.append((open_id, digest.hexdigest()))
                open_id, digest, begun = conv_id, hashlib.sha256(), False
            if edit != DELETE:
                digest.update(("\n" * begun + f"{role}:{text}").encode())
                begun = True
        last = batch.schema.field(0).type
        yield _digests(done, last)
    if digest is not None:
        yield _digests([(open_id, digest.hexdigest())], last)


def _digests(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    ids, digests = zip(*rows) if rows else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(digests, pa.string())], names=["_id", "repaired_sha256"])


def repair_summary(turns: DataFrame) -> DataFrame:
    """The audit of each conversation and the SHA-256 of its repaired turns as role:text lines.

    Columns are those of :func:`audit_conversations` but signature, and repaired_sha256.
    """
    faults = stored(find_faults(turns))
    audits = stored(audit_conversations(faults))
    kind = turns.schema["conv_id"].dataType.simpleString()
    digests = apply_audits(faults, audits).mapInArrow(_digest, f"_id {kind}, repaired_sha256 string")
    return audits.drop("signature").join(digests, F.col("conv_id").eqNullSafe(F.col("_id"))).drop("_id")
