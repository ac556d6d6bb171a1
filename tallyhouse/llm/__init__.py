"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with an integer ``doc_id`` and a string ``text``. Per-document operators
return the input rows with their result columns added, and require no shuffle. ``queries`` applies
every operator to a directory of tables. Nothing else in the library imports this package.
"""
