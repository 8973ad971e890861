"""Operators that prepare web-scale text for training language models.

Each module holds one operator on a DataFrame of documents or pages. A column
that an operator adds replaces an input column of the same name; every other
column passes through unchanged. Names that begin with two underscores are kept
for the operators.
"""
