"""Prepare a corpus of documents for training a language model: score, filter, deduplicate and tokenize it.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. They select only the columns they need, so extra
columns cannot cause name collisions. Unless documented otherwise, null text is treated as an empty string, each
input row produces one output row (including duplicates and rows with a null id), and empty input gives empty output.
"""
