"""Operators that prepare a text corpus for training language models.

This package depends only on the library's shared helpers, and no other package imports it.
``jobs`` applies each operator to the tables in a data directory.
"""
