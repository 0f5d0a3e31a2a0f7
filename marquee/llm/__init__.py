"""Operators that prepare text for language-model training.

Each module is one operator over a table of documents (``doc_id``, ``text``,
``source``), web pages or conversations, and works on any DataFrame with the
columns that its docstring names. Nothing outside this package imports it.
"""
