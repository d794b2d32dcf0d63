"""Operators that turn a text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Reports return one
row per input row and ignore all other columns, regardless of name. Filters, named ``drop_*``,
preserve the input columns. Embedding operators read ``vec_id`` and ``embedding`` instead.
"""
