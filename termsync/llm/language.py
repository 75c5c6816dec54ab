"""Tell the language of a text with one character model per language.

Each model is an interpolated Kneser-Ney model over three characters: letters in lower case,
with every run of other characters as one gap. The trigram counts cover all documents that may
be learnt from. A text gets the language whose model needs the fewest nats per character.

The log probability of a character is a sum: a floor that every character has, plus what the
character alone, the last two and the last three add to it, plus the weights of the contexts that
the model backs off from. So the models are one table of (gram, language, value), built and stored by
Spark, and only what a language has seen takes a row. A text's cost is the sum of its grams' values.
A table of more than ``max_grams`` rows is applied in blocks of about that size, with one scan of
the texts per block, so no process ever holds more than one block.

A result is marked as not accepted when even its own language explains the text worse than
nearly all texts it was learnt from; the cut is measured on all such texts. Texts that are NULL or
have no letter are ``und``; documents without a language are classified, not learnt from.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from termsync.llm.hashing import text_runs
from termsync.llm.text import stored, whole

UNKNOWN = "und"
BITS = 18  # of a letter: the last ones stand in plane 3
DISCOUNT = 0.75
MAX_GRAMS = 2_000_000
SLICE = 1 << 17  # characters looked up at once

# What a row of the table is about, written above the bits of its characters.
EMPTY, ONE, TWO, THREE, AFTER_ONE, AFTER_TWO = (kind << 3 * BITS for kind in range(6))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is none."""
    table = np.zeros(0x110000, np.int64)
    for i in range(0x32400):  # letters end in plane 3
        c = chr(i)
        if c.isalpha():
            table[i] = ord(c.lower()[0])
    return table


def characters(texts: pa.Array):
    """(texts, text of each character, trigram ending there) by runs of texts; the first says how many texts."""
    for _, data, ends in text_runs(texts):
        points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        cuts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[ends] if len(data) else np.zeros(len(ends), int)
        text = np.repeat(np.arange(len(ends)), np.diff(cuts, prepend=0))
        letter = _letters()[points]
        new = np.diff(text, prepend=-1) > 0
        used = (letter > 0) | (~new & (np.concatenate([[0], letter[:-1]]) > 0))
        text, letter = text[used], letter[used]
        trigram = letter.copy()
        for i in (1, 2):
            trigram[i:] |= np.where(text[i:] == text[:-i], letter[:-i], 0) << BITS * i
        yield len(ends), text, trigram


def trigram_counts(documents: DataFrame) -> DataFrame:
    """lang, gram, n over all texts with a language."""
    def count(batches):
        for batch in batches:
            langs, first = batch.column("lang").to_numpy(zero_copy_only=False), 0
            for n, text, trigram in characters(batch.column("text")):
                own = langs[first:first + n]
                first += n
                for lang in dict.fromkeys(own):
                    found, counts = np.unique(trigram[(own == lang)[text]], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(counts)],
                        ["lang", "gram", "n"])

    known = documents.filter(F.col("lang").isNotNull()).select("lang", "text")
    return known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _last(characters_: int) -> Column:
    return F.col("gram").bitwiseAND(F.lit((1 << BITS * characters_) - 1))


def _shares(grams: DataFrame) -> DataFrame:
    """own: a gram's discounted share among those of its context; weight: what that leaves to shorter grams."""
    same = Window.partitionBy("lang", "context")
    total, kinds = F.sum("n").over(same), F.count("n").over(same)
    return grams.withColumn("context", F.shiftright("gram", BITS)).select(
        "lang", "gram", "context", ((F.col("n") - DISCOUNT) / total).alias("own"),
        (DISCOUNT * kinds / total).alias("weight"), kinds.alias("kinds"))


def gram_values(trigrams: DataFrame) -> DataFrame:
    """lang, gram, value: what each gram adds to the log probability of a character, from (lang, gram, n).

    Shorter grams count by how many different characters stand before them.
    """
    pairs = trigrams.groupBy("lang", _last(2).alias("gram")).agg(F.count("*").alias("n"))
    letters = pairs.groupBy("lang", _last(1).alias("gram")).agg(F.count("*").alias("n"))
    floor = F.col("weight") / (F.col("kinds") + 1)
    known = _shares(letters).select("lang", "gram", F.log(floor).alias("floor"), F.log(F.col("own") + floor).alias("log_p"))
    values = [known.select("lang", F.lit(EMPTY).alias("gram"), F.col("floor").alias("value")).distinct(),
              known.select("lang", F.col("gram") + F.lit(ONE), F.col("log_p") - F.col("floor"))]
    for grams, size, kind, after in ((pairs, 2, TWO, AFTER_ONE), (trigrams, 3, THREE, AFTER_TWO)):
        shorter = known.select("lang", F.col("gram").alias("end"), F.col("log_p").alias("end_log_p"))
        known = _shares(grams).withColumn("end", _last(size - 1)).join(shorter, ["lang", "end"]).withColumn(
            "log_p", F.log(F.col("own") + F.col("weight") * F.exp("end_log_p")))
        values += [known.select("lang", F.col("gram") + F.lit(kind), F.col("log_p") - F.log("weight") - F.col("end_log_p")),
                   known.select("lang", F.col("context") + F.lit(after), F.log("weight")).distinct()]
    return reduce(DataFrame.union, values)


@dataclass
class GramTable:
    """One block of the models in memory, sorted by gram."""

    languages: int
    grams: np.ndarray
    language: np.ndarray
    value: np.ndarray

    def log_p(self, trigrams: np.ndarray) -> np.ndarray:
        """This block's part of the log probability of each trigram's last character, by language."""
        n, two = len(trigrams), (1 << 2 * BITS) - 1
        one = two >> BITS
        before = trigrams >> BITS
        out = np.zeros(self.languages * n)
        for part in (np.full(n, EMPTY), ONE | trigrams & one, TWO | trigrams & two, THREE | trigrams,
                     AFTER_ONE | before & one, AFTER_TWO | before):
            start = np.searchsorted(self.grams, part)
            rows = np.searchsorted(self.grams, part, "right") - start
            at = np.repeat(start - np.cumsum(rows) + rows, rows) + np.arange(rows.sum())
            out += np.bincount(self.language[at] * n + np.repeat(np.arange(n), rows), self.value[at], len(out))
        return out.reshape(self.languages, n)

    def nats(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Characters of each text, and this block's part of its nats per character in each language."""
        sizes, costs = [np.zeros(0, int)], [np.zeros((0, self.languages))]
        for n, text, trigram in characters(texts):
            cost = np.zeros((self.languages, n))
            for i in range(0, len(text), SLICE):
                which, distinct = pd.factorize(trigram[i:i + SLICE])
                for own, log_p in zip(cost, self.log_p(distinct), strict=True):
                    own -= np.bincount(text[i:i + SLICE], log_p[which], n)
            sizes.append(np.bincount(text, minlength=n))
            costs.append((cost / np.maximum(sizes[-1], 1)).T)
        return np.concatenate(sizes), np.concatenate(costs)


@dataclass
class Languages:
    """The stored models of all languages, and the most nats per character that each accepts."""

    names: list[str]
    grams: DataFrame
    blocks: int
    limits: dict[str, float] = field(default_factory=dict)

    def block(self, number: int) -> GramTable:
        rows = self.grams.filter(F.pmod(F.xxhash64("gram"), F.lit(self.blocks)) == number).toArrow().to_pandas()
        rows = rows.sort_values("gram")
        language = pd.Categorical(rows["lang"], self.names).codes.astype(np.int64)
        return GramTable(len(self.names), rows["gram"].to_numpy(np.int64), language, rows["value"].to_numpy(float))


def _block_costs(documents: DataFrame, table: GramTable, kept: list[str]) -> DataFrame:
    schema = documents.select(*kept).schema.add("size_", "long").add("costs_", ArrayType(DoubleType()))

    def cost(batches):
        for batch in batches:
            size, costs = table.nats(batch.column("text"))
            starts = pa.array(np.arange(len(size) + 1) * table.languages, pa.int32())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(size),
                                              pa.ListArray.from_arrays(starts, pa.array(costs.ravel()))], schema.names)

    return documents.select(*dict.fromkeys([*kept, "text"])).mapInArrow(cost, schema)


def text_costs(documents: DataFrame, languages: Languages, kept: list[str]) -> DataFrame:
    """``kept`` columns, size_ (characters) and costs_ (nats per character in each language).

    With several blocks, each one's part is stored by a digest of the text, and the parts are added up.
    """
    if languages.blocks == 1:
        return _block_costs(documents, languages.block(0), kept)
    keyed = documents.withColumn("text_", F.md5(whole("text")))
    parts = [stored(_block_costs(keyed, languages.block(i), ["text_"]), "language-costs").withColumn("block_", F.lit(i))
             for i in range(languages.blocks)]
    sums = F.array(*(F.sum(F.col("costs_")[i]) for i in range(len(languages.names))))
    added = reduce(DataFrame.union, parts).dropDuplicates(["text_", "block_"]).groupBy("text_").agg(
        F.max("size_").alias("size_"), sums.alias("costs_"))
    return keyed.join(added, "text_").select(*kept, "size_", "costs_")


def classify(documents: DataFrame, languages: Languages, kept: list[str]) -> DataFrame:
    """``kept`` columns, lang_pred, score (0 to 1), nats (per character) and accepted."""
    if not languages.names:
        return documents.select(*kept, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                                F.lit(0.0).alias("nats"), F.lit(False).alias("accepted"))
    least, letters = F.array_min("costs_"), F.col("size_") > 0
    sure = F.least("size_", F.lit(30))
    others = F.aggregate("costs_", F.lit(0.0), lambda total, cost: total + F.exp((least - cost) * sure))

    def of_best(values):
        return F.element_at(F.array(*map(F.lit, values)), F.array_position("costs_", least).cast("int"))

    limit = of_best([languages.limits.get(name, float("-inf")) for name in languages.names])
    return text_costs(documents, languages, kept).select(
        *kept, F.when(letters, of_best(languages.names)).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(letters, 1 / others).otherwise(0.0).alias("score"), F.when(letters, least).otherwise(0.0).alias("nats"),
        (letters & (least <= limit)).alias("accepted"))


def learn_languages(documents: DataFrame, max_grams: int = MAX_GRAMS) -> Languages:
    """Models of every value of ``lang`` in ``documents`` (lang, text).

    Every trigram is kept, so the models grow with the letters in use and a rare language keeps
    all of its own. The acceptance limits come from all documents that their own language explains
    best; a language without any accepts nothing.
    """
    grams = stored(gram_values(stored(trigram_counts(documents), "trigrams")), "language-models")
    names = sorted(r["lang"] for r in grams.filter(F.col("gram") == EMPTY).select("lang").collect())
    languages = Languages(names, grams, max(1, -(-grams.count() // max_grams)))
    if names:
        limits = classify(documents, languages, ["lang"]).filter("lang = lang_pred").groupBy("lang").agg(
            F.percentile_approx("nats", 0.995).alias("limit")).collect()
        languages.limits = {r["lang"]: r["limit"] * 1.1 for r in limits}
    return languages
