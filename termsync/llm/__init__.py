"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions of DataFrames; ``termsync.llm.queries`` applies
them to a folder of tables. Documents are rows with at least ``doc_id`` and ``text``.
"""
