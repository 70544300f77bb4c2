"""Corpus preparation for language-model training data.

Each module holds one operator that takes and returns DataFrames; the thin
queries over the standard tables are in ``rostra.llm.queries``.
"""
