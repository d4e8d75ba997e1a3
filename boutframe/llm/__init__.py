"""Operators that prepare a corpus of texts and web pages for training language models.

Each module implements one DataFrame-to-DataFrame operator, and :mod:`boutframe.llm.jobs` applies them to a
directory of tables. Nothing else in the library depends on this package.
"""
