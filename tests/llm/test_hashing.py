"""Hashing works in small runs of text, so many tasks fit on one machine; the texts are made up for the test."""

import tracemalloc

import pyarrow as pa

from termsync.llm.hashing import word_runs


def test_words_of_many_texts_are_hashed_in_little_memory():
    texts = pa.array(["some words of a made-up text " * 40] * 4000)
    tracemalloc.start()
    try:
        words = sum(len(run.words) for run in word_runs(texts))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert words == 4000 * 40 * 7
    assert peak < 16 << 20
