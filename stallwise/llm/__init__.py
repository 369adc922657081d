"""Operators that prepare a text corpus for training language models.

Operators take DataFrames; a documents table has at least ``doc_id`` and ``text`` columns.
``stallwise.llm.jobs`` applies each operator to a directory of tables. Nothing else in the library
depends on this package.
"""
