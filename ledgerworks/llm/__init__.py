"""Operators that prepare text for training language models.

Every operator takes a DataFrame of documents (``doc_id``, ``text``; further
columns are ignored unless stated) and returns a DataFrame.
"""
