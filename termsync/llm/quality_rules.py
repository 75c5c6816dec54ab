"""Keep or drop documents by a decision list learnt from labelled text statistics.

Sequential covering learns one rule at a time: a rule is a conjunction of thresholds on
statistics, grown by the condition that best separates the remaining bad documents, then pruned
on rows it was not grown on, and kept only if it is right there as well. The rows it covers are
set aside for the next rule. The list becomes one Spark CASE expression.

Every step of the learner is one aggregate over the statistics of the labelled rows; only
counts per statistic and threshold reach the caller.

NULL and empty texts have zero for every count. Without usable labels there are no learnt
rules, and every document passes them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsync.llm.text import blank_words, stored, whole

SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals"]


def repeated_words(words: str) -> Column:
    """How many words stand in a three-word window that the text has at least twice."""
    starts = F.when(F.size(words) >= 3, F.sequence(F.lit(1), F.size(words) - 2))
    windows = F.transform(starts, lambda i: F.xxhash64(F.get(words, i - 1), F.get(words, i), F.get(words, i + 1)))
    return windows.alias("windows")


def covered_words(windows: str) -> Column:
    """Words covered by the windows whose hash occurs at least twice; ``windows`` in text order."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def again(s: Column) -> Column:
        same = F.filter(s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"]))
        return F.sort_array(F.transform(same, lambda x: x["i"]))

    def total(at: Column) -> Column:
        return F.aggregate(F.transform(at, lambda p, i: F.least(F.coalesce(F.get(at, i + 1) - p, F.lit(3)), F.lit(3))),
                           F.lit(0), lambda a, x: a + x)

    def bound(value: Column, use) -> Column:  # evaluates ``value`` once, however often ``use`` refers to it
        return F.transform(F.array(value), use)[0]

    return F.when(F.size(windows) == F.size(F.array_distinct(windows)), F.lit(0)).otherwise(
        bound(bound(placed, again), total))


def statistics(documents: DataFrame, kept: list[str]) -> DataFrame:
    """The columns ``kept`` and the counts of COUNTS for every whole text."""
    text = whole("text")
    words = documents.select(*kept, text.alias("text"), blank_words(text).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = words.select(
        *kept, F.size("words").alias("n_words"), F.length(F.array_join("words", "")).alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).alias("n_symbols"), lines.alias("lines"),
        repeated_words("words"), F.regexp_count("text", F.lit("[A-Z]{2,}")).alias("n_capitals"))
    return measured.select(
        *kept, "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.coalesce(covered_words("windows"), F.lit(0)).alias("n_repeat_words"), "n_capitals",
    ).select(*kept, *(F.col(c).cast("long").alias(c) for c in COUNTS))


# What rules may test: name -> expression over the counts.
MEASURES = {
    "n_words": F.col,
    "chars_per_word": lambda _: F.col("word_chars") / F.greatest("n_words", F.lit(1)),
    "symbols_per_word": lambda _: F.col("n_symbols") / F.greatest("n_words", F.lit(1)),
    "repeated_share": lambda _: F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)),
    "dup_lines_per_word": lambda _: F.col("n_dup_lines") / F.greatest("n_words", F.lit(1)),
    "capitals_per_word": lambda _: F.col("n_capitals") / F.greatest("n_words", F.lit(1)),
}


@dataclass(frozen=True)
class Condition:
    """A threshold on one measure."""

    measure: str
    at_least: bool
    threshold: float

    def column(self) -> Column:
        value = MEASURES[self.measure](self.measure)
        return value >= F.lit(self.threshold) if self.at_least else value < F.lit(self.threshold)


def holds(rule: list[Condition]) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


def _thresholds(rows: DataFrame, steps: int) -> dict[str, list[float]]:
    shares = [(i + 1) / (steps + 1) for i in range(steps)] + [0.98, 0.99]
    found = rows.agg(*(F.percentile_approx(MEASURES[m](m).cast("double"), shares, 1000).alias(m)
                       for m in MEASURES)).first()
    return {m: sorted(set(found[m] or [])) for m in MEASURES}


def _best_condition(rows: DataFrame, thresholds: dict[str, list[float]], base: float) -> Condition | None:
    """The condition whose rows hold most bad documents beyond the share ``base``, by weighted gain."""
    def reached(measure: str, cuts: list[float]) -> Column:
        value = MEASURES[measure](measure)
        return F.struct(F.lit(measure).alias("measure"), F.size(F.filter(
            F.array(*map(F.lit, cuts)), lambda cut: value >= cut)).alias("bin"))

    binned = rows.select("bad", F.explode(F.array(*(
        reached(m, cuts) for m, cuts in thresholds.items() if cuts))).alias("b"))
    counts = binned.groupBy("b.measure", "b.bin").agg(F.sum("bad").alias("bad"), F.count("*").alias("n")).collect()
    best, best_gain = None, 0.0
    for measure, cuts in thresholds.items():
        mine = [r for r in counts if r["measure"] == measure]
        for i, cut in enumerate(cuts, 1):
            for at_least in (True, False):
                side = [r for r in mine if (r["bin"] >= i) == at_least]
                bad, n = sum(r["bad"] for r in side), sum(r["n"] for r in side)
                gain = bad * ((bad + 1) / (n + 2) - base) if n else 0.0
                if gain > best_gain:
                    best, best_gain = Condition(measure, at_least, cut), gain
    return best


def _shares(rows: DataFrame, rules: list[list[Condition]]) -> list[tuple[int, int]]:
    """(bad rows, rows) that each rule covers."""
    found = rows.agg(*(x for i, rule in enumerate(rules) for x in (
        F.sum(F.when(holds(rule), F.col("bad"))).alias(f"bad{i}"), F.count_if(holds(rule)).alias(f"n{i}")))).first()
    return [(found[f"bad{i}"] or 0, found[f"n{i}"]) for i in range(len(rules))]


def learn_rules(labelled: DataFrame, max_rules: int = 6, max_conditions: int = 3, steps: int = 20,
                min_precision: float = 0.95, min_covered: int = 5) -> list[list[Condition]]:
    """Rules for bad documents from rows with the counts and ``bad`` (1 or 0), in order.

    A third of the rows, chosen by their hash and another one each time, serves only for pruning and
    accepting a rule. Where a rule fails there, the rows it covers are left out of growing the next ones.
    """
    rows = labelled.withColumn("fold", F.pmod(F.xxhash64(*COUNTS), F.lit(3)))
    thresholds, rules, failed = _thresholds(rows, steps), [], []
    for attempt in range(2 * max_rules):
        held_out = F.col("fold") == attempt % 3
        grown, left = [], rows.filter(~held_out)
        for rule in failed:
            left = left.filter(~holds(rule))
        while len(grown) < max_conditions:
            (bad, n), = _shares(left, [grown])
            if not bad or bad / n >= min_precision + (1 - min_precision) / 2:
                break
            condition = _best_condition(left, thresholds, bad / n)
            if condition is None:
                break
            grown, left = [*grown, condition], left.filter(condition.column())
        if not grown:
            break
        prefixes = [grown[:i + 1] for i in range(len(grown))]
        found = _shares(rows.filter(held_out), prefixes)
        good = [(bad, -len(rule), rule) for rule, (bad, n) in zip(prefixes, found, strict=True)
                if n >= min_covered and bad >= min_precision * n]
        if good:
            rules.append(max(good, key=lambda x: x[:2])[2])
            rows = rows.filter(~holds(rules[-1]))
        else:
            failed.append(grown)
        if len(rules) == max_rules:
            break
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """True for documents that no rule drops, as one ordered CASE expression."""
    out = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        out = out.when(holds(rule), F.lit(False))
    return out.otherwise(F.lit(True))


def labelled_statistics(documents: DataFrame, labels: DataFrame, max_labelled: int = 12_000) -> DataFrame:
    """The counts and ``bad`` of labelled documents; ``labels`` has doc_id and bad (1 or 0).

    Beyond ``max_labelled`` ids an even share of them is taken by the hash of the id. An id
    labelled twice is bad if either label says so.
    """
    labels = (labels.filter(F.col("bad").isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("bad").alias("bad")))
    share = min(1.0, max_labelled / max(1, labels.count()))
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = statistics(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), ["bad"])
    return stored(rows, "labelled-statistics")
