"""Operators that prepare a text corpus for training language models.

They take DataFrames with a ``text`` column, plus an integer ``doc_id`` for operations across documents. Unless an
operator documents otherwise, null text is treated as empty, every row is evaluated even if it is a duplicate, empty
input produces empty output, and an output column overwrites an input column of the same name.
"""
