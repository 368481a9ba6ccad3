"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``. All operators treat null text as empty, process texts
without truncation, return empty output for empty input, and are unaffected by other columns, regardless of their
names. Each operator documents how it handles ties, duplicate rows and null ids.
"""
