"""Operators that turn a text corpus into training data for language models.

Unless documented otherwise, operators take a DataFrame with ``doc_id`` and ``text`` columns. Other columns are not
read, so they cannot collide with internal column names. Operators that return input rows pass them through unchanged.
"""
