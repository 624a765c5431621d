"""Conversation repair against a plain search over all edits, on invented turns with made-up faults."""

import hashlib
import itertools
import random
from functools import cache

from clvflow.llm.conversation_repair import Automaton, apply_audits, audit_conversations, find_faults, repair_summary

GRAMMAR = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def plain_audit(symbols: str) -> tuple[int, str]:
    """Least cost and ASCII-least edits of role letters: tries every edit at every place."""

    @cache
    def rest(i: int, last: str, inserted: int) -> tuple[int, str]:
        ways = []
        if i == len(symbols) and last in ("", "a"):
            ways.append((0, ""))
        if inserted < 4:
            ways += [(3 + c, "I" + e) for r in "ua" if (last, r) in GRAMMAR for c, e in [rest(i, r, inserted + 1)]]
        if i < len(symbols):
            s = symbols[i]
            ways += [(4 + c, "D" + e) for c, e in [rest(i + 1, last, 0)]]
            if s != "x":
                cut = 3 * s.isupper()
                if (last, s.lower()) in GRAMMAR:
                    ways += [(cut + c, "K" + e) for c, e in [rest(i + 1, s.lower(), 0)]]
                ways += [(cut + 3 + c, "R" + e) for r in "ua" if (last, r) in GRAMMAR for c, e in [rest(i + 1, r, 0)]]
        return min(ways, default=(10**9, ""))

    return rest(0, "", 0)


def test_audits_equal_a_search_over_all_edits():
    symbols = "suaoSUAOx"
    signatures = ["".join(s) for n in range(4) for s in itertools.product(symbols, repeat=n)]
    rng = random.Random(5)
    signatures += ["".join(rng.choices(symbols, k=rng.randint(4, 12))) for _ in range(1500)]
    automaton = Automaton()
    for reversed_signature in sorted(s[::-1] for s in signatures):
        assert automaton.audit(reversed_signature) == plain_audit(reversed_signature[::-1]), reversed_signature[::-1]


def test_a_damaged_conversation_is_repaired(spark):
    # Made-up turns: one blank, one repeated, one cut off, one without a role.
    rows = [
        (1, 0, "system", "Be brief"), (1, 1, "user", "Hi there!"), (1, 2, "user", "Hi there!"), (1, 3, "assistant", "Hello."),
        (1, 5, "user", "And then?"), (1, 6, "assistant", "  \t"), (2, None, None, "Who?"), (2, None, "assistant", None), (2, None, "assistant", "Me."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    faults = find_faults(turns)
    audits = audit_conversations(faults)
    found = {r.conv_id: r for r in audits.collect()}
    assert (found[1].gaps, found[1].blank, found[1].duplicate, found[1].truncated, found[1].illegal) == (1, 1, 1, 1, 1)
    assert (found[1].cost, found[1].audit) == (4 + 3 + 4 + 3, "KKDKKDI")
    assert found[2].gaps == 0 and found[2].audit == "RDK"
    fixed = [(r.conv_id, r.edit, r.role, r.text) for r in apply_audits(faults, audits).collect() if r.edit != "D"]
    assert [f for f in fixed if f[0] == 1][-2:] == [(1, "K", "user", "And then?"), (1, "I", "assistant", "")]
    assert [f for f in fixed if f[0] == 2] == [(2, "R", "user", "Who?"), (2, "K", "assistant", "Me.")]


def test_digests_cover_the_repaired_turns_and_empty_tables_work(spark):
    schema = "conv_id long, turn long, role string, text string, signature string"
    rows = [(c, t, r, f"Turn {t} of {c}.", "clash") for c in (None, 3, 4) for t, r in enumerate(["user", "assistant"] * 3)] + [(5, 0, "tool", "", "clash")]
    found = {r.conv_id: r for r in repair_summary(spark.createDataFrame(rows, schema)).collect()}
    assert found.keys() == {None, 3, 4, 5} and found[3].audit == "KKKKKK"
    text = "\n".join(f"{r}:Turn {t} of 3." for t, r in enumerate(["user", "assistant"] * 3))
    assert found[3].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert found[5].audit == "D" and found[5].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert repair_summary(spark.createDataFrame([], schema)).count() == 0
