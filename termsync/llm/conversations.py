"""Repair conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is an optional system turn and then user and assistant turns in alternation,
ending with the assistant; it may also be empty. Each turn can be kept, given the role user or
assistant, or deleted, and an empty turn of either role can be inserted anywhere. The cheapest way
there is a shortest path through a lattice of (turns used, role of the last turn kept).

It is found by an auction. Each place of the lattice has a price, at first a lower bound of the
cost from there to the end. A path is extended over an arc that costs just the fall in price;
where there is none, the price of the last place rises and the path is taken back by one place.
Going from the last turn to the first, every path soon meets a place whose price is final. At the
end all prices are exact costs, so every arc that costs just the fall in price belongs to a cheapest
repair; following the first of them by letter gives the alphabetically first repair.

Turns are taken in order of their number, NULL first, then role and text. Only one letter pair per
turn is held for a whole conversation; its texts stream past, whatever their length. A NULL or empty
role and a NULL text count as a single space. Rows without a conversation id are one conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

DELETE, RELABEL, INSERT, CUT_OFF = 2, 1, 5, 5  # costs; CUT_OFF is for each such turn that stays
START, SYSTEM, USER, ASSISTANT = range(4)  # the last turn of the repaired conversation so far
ACCEPTED = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
WANTED = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # by inserted and relabelled turns
ROLES = {USER: "user", ASSISTANT: "assistant"}
IN_ORDER = {"su", "ua", "au"}
ROWS_AT_ONCE = 1000
WRITTEN = r"[^\x20\x09-\x0D]"


def arcs(code: str, last: int) -> list[tuple[str, int, bool, int]]:
    """(letter, cost, whether the turn is used up, last role afterwards) in order of the letters.

    ``code`` is the turn's role initial and its fault; empty after the last turn.
    """
    insert = ("I", INSERT, False, WANTED[last])
    if not code:
        return [insert]
    initial, fault = code
    found = [("D", DELETE, True, last), insert]
    if fault not in "bd":
        extra = CUT_OFF if fault == "t" else 0
        if initial in ACCEPTED[last]:
            found.append(("K", extra, True, ACCEPTED[last][initial]))
        found.append(("R", RELABEL + extra, True, WANTED[last]))
    return found


@lru_cache(100_000)
def settled_prices(code: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Exact costs to the end from each last role before a turn, given those ``after`` it, by auction."""
    price, settled = [min(after)] * 4, set()
    for origin in range(4):
        path = [origin]
        while origin not in settled:
            place = path[-1]
            choices = [(cost + (after if used else price)[to], not used, to) for _, cost, used, to in arcs(code, place)]
            if not code and place in (START, ASSISTANT):
                choices.append((0, False, place))  # the conversation may end here
            least, inside, to = min(choices)
            if price[place] < least:
                price[place] = least
                path = path[:-1] or path
            elif inside and to not in settled:
                path.append(to)
            else:
                settled.update(path)
    return tuple(price)


def cheapest_repair(codes: list[str]) -> tuple[int, Iterator[tuple[str, int]]]:
    """The cost of the cheapest repair, and its edits: letter and last role afterwards."""
    prices, base = [settled_prices("", (0,) * 4)], [0]
    for code in reversed(codes):  # prices are kept relative to the least one, as few patterns of them occur
        least = min(prices[-1])
        prices.append(settled_prices(code, tuple(p - least for p in prices[-1])))
        base.append(base[-1] + least)

    def edits():
        left, last = len(codes), START
        while left or last not in (START, ASSISTANT):
            code = codes[-left] if left else ""
            for letter, cost, used, to in arcs(code, last):
                then = left - used
                if prices[left][last] + base[left] == cost + prices[then][to] + base[then]:
                    yield letter, to
                    left, last = then, to
                    break

    return prices[-1][START] + base[-1], edits()


def examined(turns: DataFrame) -> DataFrame:
    """The turns with ``at``, their place in the conversation, and the first ``fault`` that applies.

    b: blank; d: role and text stood earlier in the conversation; t: cut off, as the last character
    isn't a full stop, exclamation or question mark; -: none.
    """
    rows = turns.repartition("conv_id").select(
        "conv_id", "turn", F.when(F.col("role") == "", " ").otherwise(F.coalesce("role", F.lit(" "))).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("at")
    return (rows.withColumn("at", F.row_number().over(order)).withColumn("nth", F.row_number().over(alike))
            .withColumn("fault", F.when(~F.col("text").rlike(WRITTEN), "b").when(F.col("nth") > 1, "d")
                        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "t").otherwise("-")).drop("nth"))


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            yield from batch.slice(start, ROWS_AT_ONCE).to_pylist()


def batches_of(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    some = []
    for row in rows:
        some.append(row)
        if len(some) == ROWS_AT_ONCE:
            yield pa.RecordBatch.from_pylist(some, schema)
            some = []
    yield pa.RecordBatch.from_pylist(some, schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each edit of the cheapest repair, in order of ``step``.

    ``edit`` is K (keep), R (new role), D (delete) or I (insert). ``role`` and ``text`` are those of the
    repaired turn, NULL if it was deleted; ``turn``, ``old_role`` and ``fault`` those of the turn as it came,
    NULL if it was inserted.
    """
    # Every turn comes twice: first those of a conversation without their texts, to plan the repair.
    twice = examined(turns).withColumn("pass", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn(
        "text", F.when(F.col("pass") == 1, F.col("text"))).sortWithinPartitions("conv_id", "pass", "at")
    schema = turns.select("conv_id", "turn").schema
    out = schema.add("step", "long").add("edit", "string").add("old_role", "string").add("fault", "string").add(
        "role", "string").add("text", "string")

    def repaired(rows):
        for conv_id, both in groupby(rows, key=lambda r: r["conv_id"]):
            plan = iter(())
            for second, part in groupby(both, key=lambda r: r["pass"]):
                if not second:
                    plan = enumerate(cheapest_repair([r["role"][0] + r["fault"] for r in part])[1])
                    continue
                turn = next(part)
                for step, (edit, last) in plan:
                    row = {"conv_id": conv_id, "step": step, "edit": edit}
                    if edit != "I":
                        row |= {"turn": turn["turn"], "old_role": turn["role"], "fault": turn["fault"]}
                    if edit != "D":
                        row |= {"role": turn["role"] if edit == "K" else ROLES[last], "text": "" if edit == "I" else turn["text"]}
                    yield row
                    if edit != "I":
                        turn = next(part, None)

    def repair(batches):
        yield from batches_of(repaired(rows_of(batches)), arrow)

    arrow = to_arrow_schema(out)
    return twice.mapInArrow(repair, out)


def conversation_reports(edits: DataFrame) -> DataFrame:
    """One row per conversation: its faults, its repair and a hash of the repaired text.

    ``gaps`` counts the turn numbers missing between the first and the last, ``illegal`` the neighbours
    whose roles are out of order, ``cost`` is that of the repair and ``audit`` its letters.
    ``repaired_sha256`` is of the lines role:text.
    """
    out = edits.select("conv_id").schema
    for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"):
        out = out.add(name, "long")
    out = out.add("audit", "string").add("repaired_sha256", "string")

    def reported(rows):
        for conv_id, mine in groupby(rows, key=lambda r: r["conv_id"]):
            faults, letters, turns, first, latest = dict.fromkeys("bdt-", 0), [], 0, None, None
            illegal, cost, before, digest, written = 0, 0, "", sha256(), False
            for r in mine:
                letters.append(r["edit"])
                cost += {"K": 0, "R": RELABEL, "D": DELETE, "I": INSERT}[r["edit"]]
                if r["edit"] != "D":
                    digest.update(("\n" * written + f"{r['role']}:{r['text']}").encode())
                    written = True
                if r["edit"] == "I":
                    continue
                faults[r["fault"]] += 1
                cost += CUT_OFF * (r["fault"] == "t" and r["edit"] != "D")
                illegal += bool(before) and before + r["old_role"][0] not in IN_ORDER
                before = r["old_role"][0]
                if r["turn"] is not None and r["turn"] != latest:
                    first = r["turn"] if first is None else first
                    latest, turns = r["turn"], turns + 1
            yield {"conv_id": conv_id, "gaps": latest - first + 1 - turns if turns else 0, "blank": faults["b"],
                   "duplicate": faults["d"], "truncated": faults["t"], "illegal": illegal, "cost": cost,
                   "audit": "".join(letters), "repaired_sha256": digest.hexdigest()}

    def report(batches):
        yield from batches_of(reported(rows_of(batches)), arrow)

    arrow = to_arrow_schema(out)
    return edits.repartition("conv_id").sortWithinPartitions("conv_id", "step").mapInArrow(report, out)
