"""Operators that turn a raw text corpus into training data for language models.

They take a table of documents with an integer ``doc_id`` and a ``text``. Unless its docstring says
otherwise, an operator returns every input row with all its columns and adds columns of its own,
which replace input columns of the same name. Nothing else in the library imports this package.
"""
