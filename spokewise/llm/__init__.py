"""Operators that turn a text corpus into training data for language models.

Each operator takes DataFrames and returns a DataFrame. `queries` applies them to the tables in a
data directory. The rest of the library does not depend on this package.
"""
