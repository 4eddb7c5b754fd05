"""Operators for preparing text collections for language-model training.

Each module holds one operator: it takes DataFrames, returns DataFrames and
keeps every column it is given.  ``queries`` applies the operators to stored
tables.
"""
