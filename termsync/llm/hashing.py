"""Hashes of words and word n-grams for whole Arrow columns of text, with numpy.

A text's words are found and hashed for many texts at once: a running sum of
``byte * base**position`` gives the hash of any stretch of bytes by one subtraction.
Work goes in runs of about 128 kilobytes of text, so memory follows the run (or the
longest single text), not the Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RUN_BYTES = 1 << 17
STEM_BYTES = 5
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

_bytes = np.arange(256, dtype=np.uint8)
_upper = (_bytes >= 65) & (_bytes <= 90)
FOLDED = np.where(_upper, _bytes + 32, _bytes).astype(np.uint8)
BLANK = (_bytes == 32) | ((_bytes >= 9) & (_bytes <= 13))
ALNUM = ((_bytes >= 48) & (_bytes <= 57)) | ((FOLDED >= 97) & (FOLDED <= 122)) | (_bytes >= 128)
# Classes of bytes: 0 separates words, and a change of class ends a word.
BLANK_SEPARATED = (~BLANK).astype(np.uint8)
ALNUM_WORDS = ALNUM.astype(np.uint8)
WORDS_AND_MARKS = np.where(BLANK, 0, np.where(ALNUM, 1, 2)).astype(np.uint8)

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((BASE, BASE_INVERSE)):
            steps = np.full(max(n, RUN_BYTES + 1), base)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class WordRun:
    """Hashed words of consecutive texts: ``first`` is the row of the first text."""

    first: int
    n_texts: int
    words: np.ndarray
    stems: np.ndarray  # of the first STEM_BYTES bytes of each word
    ends: np.ndarray  # for each text, the number of words up to its end

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.ends, prepend=0)

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.n_texts), self.counts)


def text_runs(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, end offset of each text) for runs of texts; NULL counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + RUN_BYTES, "right")) - 1)
        last = min(last, n)
        yield first, data[offsets[first]:offsets[last]], offsets[first + 1:last + 1] - offsets[first]
        first = last


def word_runs(texts: pa.Array, classes: np.ndarray = ALNUM_WORDS) -> Iterator[WordRun]:
    """Hashes of all words of all texts, ASCII letters folded to lower case."""
    for first, data, ends in text_runs(texts):
        n = len(data)
        kind = np.zeros(n + 2, np.uint8)
        kind[1:-1] = classes[data]
        cut = np.zeros(n + 1, bool)
        cut[ends] = True
        cut |= kind[1:] != kind[:-1]
        starts = np.flatnonzero(cut[:-1] & (kind[1:-1] > 0))
        stops = np.flatnonzero(cut[1:] & (kind[1:-1] > 0)) + 1
        power, inverse = _power_tables(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((FOLDED[data].astype(np.uint64) + np.uint64(1)) * power[:n], out=sums[1:])
        words = mixed((sums[stops] - sums[starts]) * inverse[starts])
        heads = mixed((sums[np.minimum(stops, starts + STEM_BYTES)] - sums[starts]) * inverse[starts])
        yield WordRun(first, len(ends), words, heads, np.searchsorted(starts, ends))


def joined(words: np.ndarray, steps: tuple[int, ...]) -> np.ndarray:
    """Hash of the words at ``i + step`` for each i at which all of them exist."""
    n = max(0, len(words) - steps[-1])
    h = np.full(n, len(steps), np.uint64)
    for step in steps:
        h = h * BASE + words[step:step + n]
    return mixed(h)


def within_text(run: WordRun, reach: int) -> np.ndarray:
    """For each i with a word at ``i + reach``: whether both stand in the same text."""
    text = run.text_of_word
    n = max(0, len(text) - reach)
    return text[:n] == text[reach:reach + n]
