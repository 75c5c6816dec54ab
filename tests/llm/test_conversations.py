"""Conversation repair against a plain search. All turns are made up for the tests."""

import heapq
import random
from hashlib import sha256

import pytest

from termsync.llm.conversations import conversation_reports, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_repair(rows):
    """Cost, letters and lines of the cheapest repair, alphabetically first; rows are (role, text, fault)."""
    after = {"": "u", "s": "u", "u": "a", "a": "u"}
    heap, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, letters, i, last, out = heapq.heappop(heap)
        if i == len(rows) and last in ("", "a"):
            return cost, letters, out
        if (i, last) in seen:
            continue
        seen.add((i, last))
        want, name = after[last], {"u": "user", "a": "assistant"}[after[last]]
        heapq.heappush(heap, (cost + 5, letters + "I", i, want, (*out, f"{name}:")))
        if i < len(rows):
            role, text, fault = rows[i]
            heapq.heappush(heap, (cost + 2, letters + "D", i + 1, last, out))
            if fault not in "bd":
                extra = 5 * (fault == "t")
                heapq.heappush(heap, (cost + extra + 1, letters + "R", i + 1, want, (*out, f"{name}:{text}")))
                if role[0] == want or not last and role[0] == "s":
                    heapq.heappush(heap, (cost + extra, letters + "K", i + 1, role[0], (*out, f"{role}:{text}")))


def plain_report(turns):
    """What the report of a conversation must say; turns are (turn, role, text)."""
    turns = sorted(((t, r or " ", " " if x is None else x) for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))
    rows, seen = [], set()
    for _, role, text in turns:
        written = text.strip(" \t\n\r\x0b\x0c")
        fault = "b" if not written else "d" if (role, text) in seen else "t" if written[-1] not in ".!?" else "-"
        seen.add((role, text))
        rows.append((role, text, fault))
    cost, letters, out = plain_repair(rows)
    numbers = [t[0] for t in turns if t[0] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    return (gaps, *(sum(r[2] == f for r in rows) for f in "bdt"), illegal, cost, letters, sha256("\n".join(out).encode()).hexdigest())


def reports(spark, rows):
    found = conversation_reports(repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()
    return {r["conv_id"]: tuple(r)[1:] for r in found}


def test_reports_match_a_plain_search(spark):
    rng = random.Random(5)
    texts = ["Yes.", "No!", "Why?", "Well", "", " \n", None, "Ends here. ", "Ünï.", "two\nlines."]
    rows = [(c if c else None, rng.choice([None, *range(6)]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]),
             rng.choice(texts) if rng.random() < 0.5 else f"Turn {rng.randrange(99)}.") for c in range(120) for _ in range(rng.randrange(1, 12))]
    want = {c: plain_report([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    assert reports(spark, rows) == want


def test_a_very_long_conversation_and_a_very_long_text(spark):
    rows = [(1, i, "user" if i % 3 else "assistant", f"Turn {i}.") for i in range(3000)] + [(2, 0, "user", "x" * 2_000_000 + "."), (2, 1, "assistant", "Fine.")]
    got = reports(spark, rows)
    assert got[1] == plain_report([r[1:] for r in rows if r[0] == 1]) and got[2][5:7] == (0, "KK")


def test_edits_hold_the_repaired_turns(spark):
    rows = [(7, 0, "user", "Hello."), (7, 1, "user", "Hello."), (7, 2, "user", "Good morning."), (7, 4, "assistant", "Bye")]
    edits = repair_conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("step").collect()
    assert [(e["edit"], e["turn"], e["role"], e["text"]) for e in edits] == [
        ("K", 0, "user", "Hello."), ("D", 1, None, None), ("R", 2, "assistant", "Good morning."), ("D", 4, None, None)]


@pytest.mark.parametrize("extra", ["at", "pass", "nth", "fault", "step"])
def test_other_columns_and_empty_tables_do_no_harm(spark, extra):
    turns = spark.createDataFrame([(1, 0, "user", "Hi.", "x"), (1, 1, "assistant", "Hi!", "y")], f"{SCHEMA}, {extra} string")
    assert [e["edit"] for e in repair_conversations(turns).collect()] == ["K", "K"]
    assert conversation_reports(repair_conversations(turns.limit(0))).count() == 0
