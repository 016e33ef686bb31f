"""Operators that prepare a text corpus for training language models.

Operators take a DataFrame of documents with the columns `doc_id` and `text`. Null text is treated as empty, long texts
are never truncated, and empty input produces empty output. An operator that adds columns overwrites existing columns
of the same name and leaves all others unchanged.
"""
