"""Operators that prepare text for training language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. All operators treat null
text as empty, drop rows with a null ID, and ignore other columns regardless of their names. Text is
never truncated.
"""
