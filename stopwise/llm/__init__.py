"""Operators that turn a text corpus into training data for language models.

Each takes a DataFrame with an integer ``doc_id`` and a string ``text``. Extra columns may have any
name. Operators that pass them through overwrite any whose name matches an output column.
"""
