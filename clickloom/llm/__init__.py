"""Operators that prepare a text corpus for training language models.

Unless an operator documents otherwise, null text is treated as empty, rows with a null id are dropped,
duplicate rows are counted and reported individually, extra input columns are ignored regardless of
their names, and empty input produces an empty result.
"""
