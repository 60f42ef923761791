"""Operators for preparing text corpora: mixing, deduplication, tokenising, scoring and filtering.

Every operator takes a DataFrame of documents (or vectors) and returns one row per input row unless
its docstring says otherwise. Operators read only the columns they name, so further columns of the
input, whatever their names, neither clash nor matter.
"""
