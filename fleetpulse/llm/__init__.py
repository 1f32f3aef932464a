"""Operators that turn a table of documents into training data for language models.

A document table has ``doc_id`` (long) and ``text`` columns. All operators treat null text as an empty string, read
texts without truncation, and are unaffected by extra columns, regardless of their names.
"""
