"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a ``documents`` table (``doc_id``, ``text``, and any
other columns).  ``jobs`` applies them to the tables of a data folder.
"""
