"""Operators that prepare text corpora for training language models.

Each module is one operator on a DataFrame with a ``text`` column and an id
column; ``text`` holds what they share about words. Nothing outside this
subpackage imports it.
"""
