"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and returns DataFrames; ``queries`` applies
them to the stored tables. Nothing else in the library imports this package.
"""
