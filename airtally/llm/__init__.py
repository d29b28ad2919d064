"""Operators that turn raw pages and documents into training data for language models.

Documents have ``doc_id`` and ``text`` columns; some operators also read ``lang`` and ``source``.
Nothing else in the library depends on this package. ``queries`` binds each operator to the tables
in a data folder.
"""
