"""Operators that prepare text, web pages and vectors for training language models.

Each module holds one operator with a general interface over DataFrames. `jobs` holds the
jobs that apply the operators to a folder of tables. Operators select the columns they name
and ignore all others, so extra columns never clash with their own.
"""
