"""Operators that prepare a text corpus for training language models.

Documents are rows with ``doc_id`` and ``text``; vectors are rows with ``vec_id`` and ``embedding``. Each operator
reads only its documented columns. Operators that add columns to their input overwrite existing columns of the same
name and leave all others unchanged. No other part of the library depends on this package.
"""
