"""Operators for preparing language-model training text.

Each module holds one operator over a table of documents (``doc_id``,
``text`` and any other columns).  Nothing else in the library imports them.
"""
