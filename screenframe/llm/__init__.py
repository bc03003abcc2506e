"""Operators that turn a raw document corpus into language-model training data.

Each module holds one operator on DataFrames; ``jobs`` applies them to the
tables of a data folder.  Nothing outside this subpackage imports it.
"""
